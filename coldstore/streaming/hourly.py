"""Hourly dashboard metrics, updated incrementally from the readings stream.

Each micro-batch appends partial aggregates per store and hour, so its cost does not depend on how
many days its late readings span. The `hourly_metrics` view merges them into one current row per
store and hour, and compaction reduces the underlying table to the same grain.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coldstore.functions.clock import hour_number, hour_start
from coldstore.functions.measures import any_alarm
from coldstore.sources.definitions import DAY_PARTITION, Field, TableDefinition
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import READINGS, STORE_KEY, STORE_ID_FIELD
from coldstore.sources.views import View
from coldstore.sources.warehouse import Table, Warehouse
from coldstore.streaming.runner import (
    BATCH_ID,
    AVAILABLE_NOW,
    TriggerConfig,
    append_batch,
    start,
)

HOUR_FIELD = Field(
    "hour", "timestamp_ntz", "Start of the clock hour, UTC", required=True
)
STORE_HOUR_KEYS = [STORE_KEY, "hour"]

_MEAN_COLUMNS = (
    "temp_cabinet",
    "temp_ambient",
    "pressure_suction",
    "power_consumption_kw",
)

_SUM_FIELDS = (
    Field("readings", "bigint", "Readings in the hour"),
    Field("running", "bigint", "Readings with the compressor on"),
    Field("defrost_minutes", "bigint", "Readings taken while defrosting"),
    Field("alarm_count", "bigint", "Readings with at least one alarm"),
    *(Field(f"{sensor}_sum", "double", f"Sum of {sensor}") for sensor in _MEAN_COLUMNS),
    *(
        Field(f"{sensor}_count", "bigint", f"Values of {sensor}")
        for sensor in _MEAN_COLUMNS
    ),
)

HOURLY_TOTALS = TableDefinition(
    name="hourly_totals",
    description="Each store's hours; a late reading adds a row until the next compaction",
    labels={"layer": "gold", "frequency": "hourly"},
    partition_by="hour",
    cluster_by=tuple(STORE_HOUR_KEYS),
    fields=(
        STORE_ID_FIELD,
        HOUR_FIELD,
        *_SUM_FIELDS,
        Field("meter_low", "double", "Lowest value of the energy meter"),
        Field("meter_high", "double", "Highest value of the energy meter"),
        BATCH_ID,
    ),
)

HOURLY_METRICS = View(
    "hourly_metrics",
    "One current row per store and hour; filter on date to read only those days",
    f"""
    SELECT
        installation_id,
        hour,
        sum(readings) AS readings,
        try_divide(sum(temp_cabinet_sum), sum(temp_cabinet_count)) AS avg_temp_cabinet,
        try_divide(sum(temp_ambient_sum), sum(temp_ambient_count)) AS avg_temp_ambient,
        try_divide(sum(pressure_suction_sum), sum(pressure_suction_count)) AS avg_pressure_suction,
        try_divide(sum(power_consumption_kw_sum), sum(power_consumption_kw_count)) AS avg_power_kw,
        max(meter_high) - min(meter_low) AS energy_delta_kwh,
        sum(running) / sum(readings) AS compressor_utilization,
        sum(defrost_minutes) AS defrost_minutes,
        sum(alarm_count) AS alarm_count,
        {DAY_PARTITION} AS date
    FROM {{totals}}
    GROUP BY installation_id, hour, {DAY_PARTITION}
    """,
)


def start_hourly_metrics(
    readings_df: DataFrame, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Create the view and append each batch's totals once. Late readings count by event time."""
    table = warehouse.table(HOURLY_TOTALS)
    HOURLY_METRICS.create_in(warehouse, totals=table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = _merge_partial_totals(
            batch_df.withColumn("batch_id", F.lit(batch_id))
        )
        append_batch(table, totals_df, batch_id, STORE_HOUR_KEYS)

    return start(
        HOURLY_TOTALS.name,
        _to_partial_totals(readings_df),
        process_batch,
        warehouse,
        pace,
    )


def compact_hourly_totals(table: Table) -> None:
    """Compact partitions with unmerged partial aggregates to one row per store and hour.

    The stream must be stopped. Each row keeps its latest batch ID so replays are still detected.
    """
    fragmented_hours_df = (
        table.read().groupBy(STORE_HOUR_KEYS).count().filter(F.col("count") > 1)
    )
    table.rewrite(
        lambda _: _merge_partial_totals(table.read_around(fragmented_hours_df))
    )


def _to_partial_totals(readings_df: DataFrame) -> DataFrame:
    """Convert each reading to a single-reading partial aggregate for its hour."""
    count_conditions = {
        "readings": F.lit(True),
        "running": F.col("compressor_status"),
        "defrost_minutes": F.col("defrost_cycle_active"),
        "alarm_count": any_alarm(),
        **{f"{sensor}_count": F.isnotnull(sensor) for sensor in _MEAN_COLUMNS},
    }
    return readings_df.select(
        STORE_KEY,
        hour_start(hour_number()).alias("hour"),
        F.col("energy_consumption_kwh").alias("meter_low"),
        F.col("energy_consumption_kwh").alias("meter_high"),
        *(F.col(sensor).alias(f"{sensor}_sum") for sensor in _MEAN_COLUMNS),
        *(
            condition.eqNullSafe(True).cast("long").alias(name)
            for name, condition in count_conditions.items()
        ),
    )


def _merge_partial_totals(totals_df: DataFrame) -> DataFrame:
    return totals_df.groupBy(STORE_HOUR_KEYS).agg(
        *(F.sum(field.name).alias(field.name) for field in _SUM_FIELDS),
        F.min("meter_low").alias("meter_low"),
        F.max("meter_high").alias("meter_high"),
        F.max("batch_id").alias("batch_id"),
    )


def stream_hourly_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream readings into the hourly totals table and return the hourly metrics."""
    warehouse = Warehouse(spark, warehouse_dir)
    readings_df = InputTables(spark, data_dir).stream(READINGS, pace.files_per_batch)
    start_hourly_metrics(readings_df, warehouse, pace).awaitTermination()
    return spark.table(HOURLY_METRICS.name_in(warehouse)).drop("date")


def hourly_metrics_compaction(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process pending readings, then compact the hourly totals to one row per store and hour."""
    warehouse = Warehouse(spark, warehouse_dir)
    stream_hourly_metrics(spark, data_dir, str(warehouse.location))
    compact_hourly_totals(warehouse.table(HOURLY_TOTALS))
    return spark.table(HOURLY_METRICS.name_in(warehouse)).drop("date")
