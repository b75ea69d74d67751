"""Sessionization of each store's readings to measure gateway connectivity.

Each micro-batch writes partial sessions, split at midnight, to an append-only table. They are
merged on read, so a late-arriving reading extends or bridges adjacent sessions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coldstore.functions.clock import day_of, slot_number
from coldstore.functions.measures import degraded_connection
from coldstore.operators.spans import merge_spans_across_days, merge_spans
from coldstore.sources.definitions import Field, TableDefinition
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import READINGS, STORE_KEY, STORE_ID_FIELD
from coldstore.sources.warehouse import Warehouse
from coldstore.streaming.runner import (
    BATCH_ID,
    AVAILABLE_NOW,
    TriggerConfig,
    append_batch,
    start,
)

SESSION_GAP_MINUTES = 5

PARTIAL_SESSIONS = TableDefinition(
    name="connection_session_pieces",
    description="The pieces of reporting sessions in each micro-batch, cut at midnight",
    labels={"layer": "state"},
    partition_by="day",
    cluster_by=(STORE_KEY,),
    fields=(
        STORE_ID_FIELD,
        Field("day", "date", "The UTC day of the piece", required=True),
        Field("start", "timestamp_ntz", "Time of its first reading"),
        Field("end", "timestamp_ntz", "Time of its last reading"),
        Field("readings", "bigint", "Its readings"),
        Field("degraded_readings", "bigint", "Those sent over a degraded connection"),
        BATCH_ID,
    ),
)

_STORE_DAY_KEYS = [STORE_KEY, "day"]
_SESSION_GAP = timedelta(minutes=SESSION_GAP_MINUTES)
_AGGREGATIONS = {"readings": F.sum, "degraded_readings": F.sum}


def start_sessions(
    readings: DataFrame, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that appends each micro-batch's partial sessions exactly once."""
    table = warehouse.table(PARTIAL_SESSIONS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Readings in a time bucket no longer than the session gap always belong to one session.
        buckets = batch_df.groupBy(
            STORE_KEY, day_of().alias("day"), slot_number(SESSION_GAP_MINUTES)
        ).agg(
            F.min("timestamp_utc").alias("start"),
            F.max("timestamp_utc").alias("end"),
            F.count("*").alias("readings"),
            F.count_if("degraded").alias("degraded_readings"),
        )
        append_batch(table, _merge_within_days(buckets), batch_id, [STORE_KEY, "start"])

    connection_events = readings.select(
        STORE_KEY, "timestamp_utc", degraded_connection().alias("degraded")
    )
    return start(
        PARTIAL_SESSIONS.name, connection_events, process_batch, warehouse, pace
    )


def merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge the stored partial sessions into complete sessions."""
    return merge_spans_across_days(
        _merge_within_days(partial_sessions), [STORE_KEY], _SESSION_GAP, _AGGREGATIONS
    ).select(
        STORE_KEY,
        F.col("start").alias("first_reading_at"),
        F.col("end").alias("last_reading_at"),
        *_AGGREGATIONS,
    )


def _merge_within_days(partial_sessions: DataFrame) -> DataFrame:
    return merge_spans(partial_sessions, _STORE_DAY_KEYS, _SESSION_GAP, _AGGREGATIONS)


def stream_connection_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the readings and return each store's connection sessions."""
    warehouse = Warehouse(spark, warehouse_dir)
    readings = InputTables(spark, data_dir).stream(READINGS, pace.files_per_batch)
    start_sessions(readings, warehouse, pace).awaitTermination()
    return merge_partial_sessions(warehouse.table(PARTIAL_SESSIONS).read())
