"""Helpers for streaming into the warehouse with exactly-once semantics per micro-batch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coldstore.functions.clock import UTC_NOW, timestamp_literal
from coldstore.sources.definitions import Field
from coldstore.sources.warehouse import Table, Warehouse

BATCH_ID = Field(
    "batch_id", "bigint", "The micro-batch that wrote the row", required=True
)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a file stream.

    If `every` is set (e.g. "5 minutes"), the query runs until stopped. Otherwise it processes the
    available files and terminates, and the next run resumes from the checkpoint.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def get_future_cutoff(run_time: datetime, trigger_config: TriggerConfig) -> Column:
    """Return the timestamp after which a reading is considered future-dated.

    Available-now queries use `run_time`; long-running queries must use the current time.
    """
    return F.expr(UTC_NOW) if trigger_config.every else timestamp_literal(run_time)


def start(
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` on each micro-batch.

    Spark may replay the last batch after a restart, so `process_batch` must be idempotent.
    The checkpoint is stored in the warehouse because it is only valid together with the tables.
    """
    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    return (
        stream.writeStream.queryName(f"{warehouse.database}.{name}")
        .outputMode("update")
        .option("checkpointLocation", str(warehouse.location / f"_streams/{name}"))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def start_upserts(
    aggregated_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    warehouse: Warehouse,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start a streaming aggregation and upsert each micro-batch's updated rows into a table.

    The number of state partitions is taken from `spark.sql.shuffle.partitions` on the first run
    and is fixed for the lifetime of the checkpoint.
    """

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.upsert(updates_df, keys)

    return start(
        table.definition.name, aggregated_df, upsert_batch, warehouse, trigger_config
    )


def append_batch(
    table: Table, partial_aggregates: DataFrame, batch_id: int, keys: Sequence[str]
) -> None:
    """Idempotently append partial aggregates, unique on `keys`, to a table with a `batch_id`.

    Existing rows are not read or rewritten, even for late-arriving data. Only a batch replayed
    after a restart checks which of its rows have already been written.
    """
    batch_df = partial_aggregates.withColumn("batch_id", F.lit(batch_id))
    if table.is_retry(f"batch-{batch_id}"):
        table.insert_new(batch_df, keys, among=F.col("batch_id") == batch_id)
    else:
        table.append(batch_df)
