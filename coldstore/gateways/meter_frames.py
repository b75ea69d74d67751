"""Decode the energy meter's register frames into electrical measurements."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.functions.validation import first_failed_check
from coldstore.sources.definitions import Field, TableDefinition
from coldstore.sources.feeds import METER_FRAMES
from coldstore.sources.inputs import InputTables
from coldstore.sources.quarantine import (
    REJECTION_REASON,
    define_quarantine_table,
    split_valid_and_rejected,
)
from coldstore.sources.tables import READINGS, STORE_KEY
from coldstore.sources.warehouse import Warehouse

# The meter's register map: measurements in frame order, with scale factors in raw counts per unit.
# Each value is a signed 32-bit integer in two 16-bit words, high word first.
REGISTER_SCALE_FACTORS = {
    "voltage": 10,
    "current_phase_a": 1000,
    "current_phase_b": 1000,
    "current_phase_c": 1000,
    "power_consumption_kw": 1000,
    "power_factor": 100,
    "energy_consumption_kwh": 1000,
    "frequency_hz": 100,
    "reactive_power_kvar": 1000,
    "apparent_power_kva": 1000,
}

_HEADER = ("frame_id", STORE_KEY, "gateway_id", "polled_at")

METER_READINGS = TableDefinition(
    name="meter_readings",
    description="The energy meter's well-formed frames, decoded",
    labels={"layer": "bronze"},
    partition_by="polled_at",
    cluster_by=(STORE_KEY, "polled_at"),
    fields=(
        *METER_FRAMES.pick(*_HEADER),
        *(field for field in READINGS.fields if field.name in REGISTER_SCALE_FACTORS),
        Field("frequency_hz", "double", "Mains frequency, Hz"),
        Field("reactive_power_kvar", "double", "Reactive power, kvar"),
        Field("apparent_power_kva", "double", "Apparent power, kVA"),
    ),
)
REJECTED_FRAMES = define_quarantine_table(METER_FRAMES)


def decode_frames(frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated (decoded, rejected) frames. Rejected frames keep their raw registers."""
    rejection_reason = first_failed_check(
        {
            "bad_length": F.size("registers") == 2 * len(REGISTER_SCALE_FACTORS),
            "bad_word": F.forall("registers", lambda word: word.between(0, 0xFFFF)),
        }
    )
    valid_df, rejected_df = split_valid_and_rejected(frames, rejection_reason)
    measurement_cols = [
        (_decode_int32(index) / scale_factor).alias(name)
        for index, (name, scale_factor) in enumerate(REGISTER_SCALE_FACTORS.items())
    ]
    return (
        valid_df.select(*_HEADER, *measurement_cols).distinct(),
        rejected_df.distinct(),
    )


def ingest_frames(warehouse: Warehouse, frames: DataFrame) -> None:
    """Decode and insert new frames, and quarantine malformed ones."""
    decoded_df, rejected_df = decode_frames(frames)
    warehouse.table(REJECTED_FRAMES).insert_new(rejected_df, ["frame_id"])
    warehouse.table(METER_READINGS).insert_new(decoded_df, ["frame_id"])


def _decode_int32(index: int) -> Column:
    """Decode a register pair as a 32-bit integer; the high word's top bit becomes the sign bit."""
    high = F.get("registers", 2 * index)
    low = F.get("registers", 2 * index + 1)
    return F.shiftleft(high, 16).bitwiseOR(low)


def meter_frame_decode(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Decode and store the meter frames, and return every frame with its status."""
    warehouse = Warehouse(spark, warehouse_dir)
    ingest_frames(warehouse, InputTables(spark, data_dir).read(METER_FRAMES))
    decoded_df = warehouse.table(METER_READINGS).read()
    rejected_df = warehouse.table(REJECTED_FRAMES).read()
    status = F.coalesce(REJECTION_REASON, F.lit("ok")).alias("status")
    frames = decoded_df.unionByName(rejected_df, allowMissingColumns=True)
    return frames.select(
        "frame_id", STORE_KEY, "polled_at", status, *REGISTER_SCALE_FACTORS
    )
