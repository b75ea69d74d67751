"""Build the silver tables: validated readings, and readings deduplicated to one per minute."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.defaults import RUN_TIME
from coldstore.functions.clock import minute_number, minute_start, timestamp_literal
from coldstore.functions.validation import USABLE_QUALITIES, failed_sanity_check
from coldstore.operators.picking import first_per_key, nulls_last
from coldstore.sources.definitions import Field
from coldstore.sources.inputs import InputTables
from coldstore.sources.quarantine import (
    REJECTION_REASON,
    define_quarantine_table,
    split_valid_and_rejected,
)
from coldstore.sources.tables import READINGS, STORE_KEY
from coldstore.sources.warehouse import Warehouse

VALID_READINGS = replace(
    READINGS,
    name="sensor_measurements_silver",
    description="The readings that pass every sanity rule",
    labels={"layer": "silver"},
)
REJECTED_READINGS = define_quarantine_table(READINGS)

MINUTE_READINGS = replace(
    READINGS,
    name="sensor_measurements_by_minute",
    description="The best reading of each store and minute",
    labels={"layer": "silver", "frequency": "1min"},
    fields=(
        *READINGS.fields,
        Field("rows_merged", "bigint", "Readings that the minute had"),
    ),
)


def promote_to_silver(
    warehouse: Warehouse, readings: DataFrame, run_time: datetime
) -> None:
    """Overwrite silver with the valid readings and its quarantine table with the rejected ones."""
    valid, rejected = split_valid_and_rejected(
        readings, failed_sanity_check(timestamp_literal(run_time))
    )
    warehouse.table(VALID_READINGS).overwrite(valid, whole=True)
    warehouse.table(REJECTED_READINGS).overwrite(rejected)


def deduplicate_by_minute(readings: DataFrame) -> DataFrame:
    """Keep one full row per store and minute, preferring best quality, then earliest ingestion."""
    quality_order = [
        ~F.col("data_quality").eqNullSafe(quality) for quality in USABLE_QUALITIES
    ]
    return first_per_key(
        readings.select(*READINGS.columns, minute_number().alias("minute")),
        keys=[STORE_KEY, "minute"],
        order=[*quality_order, *nulls_last("ingestion_timestamp"), "measurement_id"],
        rows_merged=F.count("*"),
    ).drop("minute")


def silver_promotion(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Promote valid readings to silver and return the validation outcome of every reading."""
    warehouse = Warehouse(spark, warehouse_dir)
    promote_to_silver(warehouse, InputTables(spark, data_dir).readings, run_time)
    accepted = warehouse.table(VALID_READINGS).read()
    rejected = warehouse.table(REJECTED_READINGS).read()
    return accepted.select(
        *READINGS.required, F.lit("accepted").alias("outcome")
    ).union(rejected.select(*READINGS.required, REJECTION_REASON))


def minute_grain_compaction(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compact readings to one per store and minute, the grain that duration metrics assume."""
    table = Warehouse(spark, warehouse_dir).table(MINUTE_READINGS)
    table.overwrite(
        deduplicate_by_minute(InputTables(spark, data_dir).readings), whole=True
    )
    return table.read().select(
        STORE_KEY,
        minute_start(minute_number()).alias("minute"),
        "measurement_id",
        "timestamp_utc",
        "temp_cabinet",
        "power_consumption_kw",
        "data_quality",
        "rows_merged",
    )
