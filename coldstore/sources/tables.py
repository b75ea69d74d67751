"""Definitions of the four core warehouse tables: stores, readings, staging and monthly KPIs."""

from dataclasses import replace

from coldstore.functions.clock import UTC_NOW
from coldstore.sources.definitions import Field, TableDefinition

STORE_KEY = "installation_id"

STORE_ID_FIELD = Field(
    STORE_KEY, "string", "The store, as listed in the master table", required=True
)

RETENTION_DAYS = 730

# The country and the three device models default to those of a standard installation.
STORES = TableDefinition(
    name="installation_metadata",
    description="Master list of the monitored stores, one row each",
    labels={"layer": "silver", "source": "manual_entry", "data_type": "metadata"},
    fields=(
        STORE_ID_FIELD,
        Field(
            "cabinet_type",
            "string",
            "What is kept cold: fruit, meat or frozen",
            required=True,
        ),
        Field(
            "target_operation_temp", "double", "Temperature the cabinet should hold, °C"
        ),
        Field("square_meters", "double", "Floor area, m²", required=True),
        Field("geographic_location", "string", "Where the store is, as free text"),
        Field("city", "string", "City"),
        Field("country", "string", "Country", default="'Argentina'"),
        Field(
            "gateway_model",
            "string",
            "Device that sends the data",
            default="'SIMATIC IOT2040'",
        ),
        Field(
            "controller_model",
            "string",
            "Device that runs the plant",
            default="'EWCM9100'",
        ),
        Field(
            "energy_meter_model",
            "string",
            "Device that meters power",
            default="'CVM-MINI'",
        ),
        Field("installation_date", "date", "Day on which monitoring was installed"),
        Field(
            "is_active",
            "boolean",
            "Whether the store counts in the KPIs",
            default="true",
        ),
        Field("notes", "string", "Free remarks"),
        Field(
            "created_at",
            "timestamp_ntz",
            "When the store was entered, UTC",
            default=UTC_NOW,
        ),
        Field(
            "updated_at",
            "timestamp_ntz",
            "When it was last changed, UTC",
            default=UTC_NOW,
        ),
    ),
)

READINGS = TableDefinition(
    name="sensor_measurements",
    description="Readings as they arrived, nominally one per store and minute",
    labels={
        "layer": "bronze",
        "source": "iot_gateway",
        "frequency": "1min",
        "retention_days": str(RETENTION_DAYS),
    },
    partition_by="timestamp_utc",
    cluster_by=(STORE_KEY, "timestamp_utc"),
    fields=(
        Field(
            "measurement_id",
            "string",
            "Identifies a reading; copies share it",
            required=True,
        ),
        STORE_ID_FIELD,
        Field(
            "timestamp_utc", "timestamp_ntz", "When it was measured, UTC", required=True
        ),
        Field("temp_evaporator", "double", "Temperature of the evaporator coil, °C"),
        Field(
            "temp_suction",
            "double",
            "Temperature of the gas entering the compressor, °C",
        ),
        Field(
            "temp_discharge",
            "double",
            "Temperature of the gas leaving the compressor, °C",
        ),
        Field("temp_ambient", "double", "Temperature of the surrounding air, °C"),
        Field("temp_cabinet", "double", "Temperature around the goods, °C"),
        Field("pressure_suction", "double", "Pressure before the compressor, bar"),
        Field("pressure_discharge", "double", "Pressure after the compressor, bar"),
        Field("power_consumption_kw", "double", "Electrical power being drawn, kW"),
        Field("energy_consumption_kwh", "double", "The cumulative energy meter, kWh"),
        Field("current_phase_a", "double", "Current in phase A, amperes"),
        Field("current_phase_b", "double", "Current in phase B, amperes"),
        Field("current_phase_c", "double", "Current in phase C, amperes"),
        Field("voltage", "double", "Supply voltage, volts"),
        Field("power_factor", "double", "Real power over apparent power"),
        Field("compressor_status", "boolean", "Whether the compressor is running"),
        Field(
            "defrost_cycle_active",
            "boolean",
            "Whether the evaporator is being defrosted",
        ),
        Field("door_open", "boolean", "Whether the cabinet door is open"),
        Field(
            "alarm_high_temp",
            "boolean",
            "The cabinet is far from its target temperature",
        ),
        Field("alarm_low_pressure", "boolean", "Suction pressure is too low"),
        Field("alarm_high_pressure", "boolean", "Suction pressure is too high"),
        Field("data_quality", "string", "The sender's own mark: good, suspect or bad"),
        Field(
            "gateway_connection_status",
            "string",
            "Link state: online, offline or intermittent",
        ),
        Field(
            "ingestion_timestamp",
            "timestamp_ntz",
            "When it was loaded, UTC",
            default=UTC_NOW,
        ),
        Field(
            "source_system",
            "string",
            "The system that sent it",
            default="'IoT_Gateway'",
        ),
    ),
)

STAGING = replace(
    READINGS,
    name="sensor_measurements_staging",
    description="Deliveries of readings that wait to be merged into bronze",
    labels={"layer": "staging", "temporary": "true"},
)

KPIS = TableDefinition(
    name="kpi_energy_monthly",
    description="Energy and operating figures of each active store and month",
    labels={"layer": "gold", "frequency": "monthly", "data_type": "kpi"},
    partition_by="report_month",
    cluster_by=(STORE_KEY,),
    fields=(
        Field(
            "kpi_id",
            "string",
            "Hash of store and month, the same in every run",
            required=True,
        ),
        STORE_ID_FIELD,
        Field("report_month", "date", "First day of the UTC month", required=True),
        Field("energy_per_sqm", "double", "The headline KPI: kWh per m² of floor area"),
        Field(
            "total_energy_kwh",
            "double",
            "Range of the energy meter over the month, kWh",
        ),
        Field("avg_power_kw", "double", "Mean power, kW"),
        Field("peak_power_kw", "double", "Highest power, kW"),
        Field("min_power_kw", "double", "Lowest power, kW"),
        Field(
            "compressor_runtime_hours", "double", "Hours for which the compressor ran"
        ),
        Field("compressor_cycles", "bigint", "Runtime in nominal cycles of two hours"),
        Field(
            "defrost_cycles_count",
            "bigint",
            "Defrost time in nominal cycles of 20 minutes",
        ),
        Field("avg_temp_cabinet", "double", "Mean cabinet temperature, °C"),
        Field(
            "temp_deviation_hours",
            "double",
            "Hours spent more than 2 °C from the target",
        ),
        Field(
            "cop_estimated",
            "double",
            "Degrees held below 20 °C per kW, a proxy for the COP",
        ),
        Field(
            "energy_efficiency_ratio",
            "double",
            "kWh per m² relative to the month's average",
        ),
        Field("data_completeness_pct", "double", "Percentage of readings marked good"),
        Field("alarm_count", "bigint", "Readings with at least one alarm"),
        Field(
            "calculated_at",
            "timestamp_ntz",
            "When it was calculated, UTC",
            default=UTC_NOW,
        ),
        Field(
            "calculation_source",
            "string",
            "The job that calculated it",
            default="'coldstore'",
        ),
    ),
)

CORE_TABLES = (STORES, READINGS, STAGING, KPIS)

# Columns that load jobs return to summarize the readings they processed.
READING_SUMMARY_COLUMNS = (
    "measurement_id",
    STORE_KEY,
    "timestamp_utc",
    "temp_cabinet",
    "power_consumption_kw",
    "data_quality",
    "ingestion_timestamp",
)
