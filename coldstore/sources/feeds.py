"""Schemas for the source feeds from stores, gateways and technicians."""

from coldstore.sources.definitions import Field, TableDefinition, strip_constraints
from coldstore.sources.tables import READINGS, STORE_ID_FIELD, STORES

GATEWAY_ID = Field("gateway_id", "string", "The gateway that sent it", required=True)

STORE_ENTRIES = TableDefinition(
    name="installation_entries",
    description="Hand-typed forms that add a store or change one",
    fields=(
        Field("entry_id", "bigint", "Identifies the form", required=True),
        Field(
            "entered_at", "timestamp_ntz", "When it was filled in, UTC", required=True
        ),
        *strip_constraints(
            column
            for column in STORES.fields
            if column.name not in ("created_at", "updated_at")
        ),
    ),
)

# Reading columns that are derived by the loader and absent from raw uploads.
_LOADER_COLUMNS = (
    "energy_consumption_kwh",
    "current_phase_a",
    "current_phase_b",
    "current_phase_c",
    "alarm_high_temp",
    "alarm_low_pressure",
    "alarm_high_pressure",
    "ingestion_timestamp",
)

UPLOADS = TableDefinition(
    name="sensor_uploads",
    description="Raw batches of readings that the loader still has to complete",
    fields=(
        *strip_constraints(
            column for column in READINGS.fields if column.name not in _LOADER_COLUMNS
        ),
        Field("ventilator_state", "boolean", "Whether the fans are running"),
        Field("condenser_state", "boolean", "Whether the condenser is running"),
    ),
)

CONTROLLER_RECORD = READINGS.pick(
    "timestamp_utc",
    "temp_cabinet",
    "pressure_suction",
    "compressor_status",
    "defrost_cycle_active",
)
_RECORD_TYPE = ",".join(f"{column.name}:{column.type}" for column in CONTROLLER_RECORD)

GATEWAY_MESSAGES = TableDefinition(
    name="gateway_messages",
    description="Buffers of controller records, usually twenty to a message",
    fields=(
        Field(
            "message_id",
            "bigint",
            "Identifies a message; copies share it",
            required=True,
        ),
        STORE_ID_FIELD,
        GATEWAY_ID,
        Field("sent_at", "timestamp_ntz", "When it was sent, UTC", required=True),
        Field("readings", f"array<struct<{_RECORD_TYPE}>>", "The buffered records"),
    ),
)

METER_FRAMES = TableDefinition(
    name="meter_frames",
    description="The energy meter's raw answers to a poll",
    fields=(
        Field(
            "frame_id", "bigint", "Identifies a frame; copies share it", required=True
        ),
        STORE_ID_FIELD,
        GATEWAY_ID,
        Field(
            "polled_at",
            "timestamp_ntz",
            "When the meter was polled, UTC",
            required=True,
        ),
        Field("registers", "array<int>", "The answer as 16-bit words"),
    ),
)

EXPORT_LINES = TableDefinition(
    name="gateway_export_lines",
    description="Lines of the CSV files that gateways export from their local databases",
    fields=(
        Field("line_id", "bigint", "Identifies the line", required=True),
        Field(
            "file_name", "string", "The file that the line comes from", required=True
        ),
        Field("line_text", "string", "The line without its line end"),
    ),
)

STORE_REPORTS = TableDefinition(
    name="store_reports",
    description="KPI messages that stores publish to head office",
    fields=(
        Field(
            "report_id",
            "bigint",
            "Identifies a message; copies share it",
            required=True,
        ),
        Field(
            "published_at", "timestamp_ntz", "When it was published, UTC", required=True
        ),
        Field("payload", "string", "A JSON object with the store, a date and the KPI"),
    ),
)

FAILURES = TableDefinition(
    name="equipment_failures",
    description="Technicians' reports of breakdowns",
    fields=(
        Field("failure_id", "bigint", "Identifies the report", required=True),
        STORE_ID_FIELD,
        Field(
            "failed_at",
            "timestamp_ntz",
            "When the plant broke down, UTC",
            required=True,
        ),
        Field("failure_kind", "string", "What the technician found"),
        Field("repaired_at", "timestamp_ntz", "When the plant ran again, UTC"),
        Field("remarks", "string", "Free remarks"),
    ),
)

WATERMARKS = TableDefinition(
    name="etl_watermark",
    description="The runs of the incremental load and how far each one got",
    labels={"layer": "control"},
    fields=(
        Field("run_id", "bigint", "Identifies the run", required=True),
        Field(
            "last_processed",
            "timestamp_ntz",
            "Latest arrival it loaded; null if it failed",
        ),
    ),
)

PLANTS = TableDefinition(
    name="refrigeration_plants",
    description="What each store's plant is filled with and how its pressure sensors read",
    fields=(
        STORE_ID_FIELD,
        Field("refrigerant", "string", "The refrigerant's name, typed by hand"),
        Field(
            "pressure_basis",
            "string",
            "What its pressures count from: absolute or gauge",
        ),
    ),
)

REFRIGERANT_SHEETS = TableDefinition(
    name="refrigerant_properties",
    description="The refrigerants' data sheets, one row per refrigerant and pressure",
    fields=(
        Field("refrigerant", "string", "The refrigerant's name", required=True),
        Field("pressure_bar", "double", "Absolute pressure, bar", required=True),
        Field(
            "saturation_temp",
            "double",
            "Boiling point at that pressure, °C",
            required=True,
        ),
        Field(
            "liquid_enthalpy", "double", "Of the boiling liquid, kJ/kg", required=True
        ),
        Field(
            "vapour_enthalpy",
            "double",
            "Of the gas at the boiling point, kJ/kg",
            required=True,
        ),
        Field(
            "vapour_heat_capacity",
            "double",
            "Of the gas above it, kJ/(kg K)",
            required=True,
        ),
    ),
)
