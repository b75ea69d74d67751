"""Raise one alert for each store-hour whose alarm count exceeds the critical threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coldstore.functions.clock import hour_number, hour_start
from coldstore.functions.grades import CRITICAL_ALARMS_ABOVE
from coldstore.functions.measures import any_alarm
from coldstore.operators.joins import join_lookup
from coldstore.operators.reuse import working_copy
from coldstore.sources.definitions import Field, TableDefinition, strip_constraints
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import READINGS, STORE_KEY, STORE_ID_FIELD, STORES
from coldstore.sources.warehouse import Warehouse
from coldstore.streaming.hourly import HOUR_FIELD, STORE_HOUR_KEYS
from coldstore.streaming.runner import (
    BATCH_ID,
    AVAILABLE_NOW,
    TriggerConfig,
    append_batch,
    start,
)

ALARM_COUNTS = TableDefinition(
    name="hourly_alarm_counts",
    description="The readings with an alarm that each micro-batch adds to each store-hour",
    labels={"layer": "state"},
    partition_by="hour",
    cluster_by=tuple(STORE_HOUR_KEYS),
    fields=(
        STORE_ID_FIELD,
        HOUR_FIELD,
        Field("alarms", "bigint", "Readings with an alarm"),
        BATCH_ID,
    ),
)

ALERTS = TableDefinition(
    name="critical_alerts",
    description="The log of alerts; rows are only ever added",
    labels={"layer": "gold"},
    partition_by="hour",
    cluster_by=tuple(STORE_HOUR_KEYS),
    fields=(
        STORE_ID_FIELD,
        HOUR_FIELD,
        *strip_constraints(STORES.pick("city", "cabinet_type")),
        Field(
            "alarms_when_raised",
            "bigint",
            "The hour's alarm readings when it was alerted",
        ),
        BATCH_ID,
    ),
)


def start_alerts(
    readings_df: DataFrame,
    stores_df: DataFrame,
    warehouse: Warehouse,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append exactly one alert per store-hour, in the micro-batch where it becomes critical."""
    counts_table = warehouse.table(ALARM_COUNTS)
    alerts_table = warehouse.table(ALERTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with working_copy(
            batch_df.groupBy(STORE_HOUR_KEYS).agg(F.count("*").alias("alarms"))
        ) as batch_counts_df:
            append_batch(counts_table, batch_counts_df, batch_id, STORE_HOUR_KEYS)
            affected_df = join_lookup(
                counts_table.read_near(batch_counts_df),
                batch_counts_df,
                STORE_HOUR_KEYS,
                "left_semi",
            )
            new_alerts_df = _find_newly_critical_hours(affected_df, batch_id).join(
                stores_df, STORE_KEY, "left"
            )
            append_batch(alerts_table, new_alerts_df, batch_id, STORE_HOUR_KEYS)

    alarms_df = readings_df.filter(any_alarm()).select(
        STORE_KEY, hour_start(hour_number()).alias("hour")
    )
    return start(ALERTS.name, alarms_df, process_batch, warehouse, pace)


def _find_newly_critical_hours(counts_df: DataFrame, batch_id: int) -> DataFrame:
    previous_count = F.sum(
        F.when(F.col("batch_id") < batch_id, F.col("alarms")).otherwise(0)
    )
    return (
        counts_df.groupBy(STORE_HOUR_KEYS)
        .agg(
            previous_count.alias("before"), F.sum("alarms").alias("alarms_when_raised")
        )
        .filter(F.col("before") <= CRITICAL_ALARMS_ABOVE)
        .filter(F.col("alarms_when_raised") > CRITICAL_ALARMS_ABOVE)
    )


def stream_critical_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Monitor the readings stream for critical store-hours and return the alert log."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    readings_df = inputs.stream(READINGS, pace.files_per_batch)
    start_alerts(readings_df, inputs.stores, warehouse, pace).awaitTermination()
    return warehouse.table(ALERTS).read().select(ALERTS.columns).drop("batch_id")
