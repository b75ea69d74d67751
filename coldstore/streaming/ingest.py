"""Streaming ingestion of staged deliveries into the bronze table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coldstore.defaults import RUN_TIME
from coldstore.operators.reuse import working_copy
from coldstore.plans.deployment import get_or_create_bronze
from coldstore.plans.staging import new_readings, validate_deliveries
from coldstore.sources.definitions import TableDefinition
from coldstore.sources.id_index import IdIndex
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import READING_SUMMARY_COLUMNS, READINGS, STAGING
from coldstore.sources.warehouse import Warehouse
from coldstore.streaming.runner import (
    BATCH_ID,
    AVAILABLE_NOW,
    TriggerConfig,
    append_batch,
    get_future_cutoff,
    start,
)

INGEST_LOG = TableDefinition(
    name="ingest_log",
    description="The readings that each micro-batch appended to bronze",
    labels={"layer": "control"},
    fields=(*READINGS.pick(*READING_SUMMARY_COLUMNS), BATCH_ID),
)


def start_ingest(
    deliveries_df: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Quarantine invalid deliveries and append new, valid readings to the ingest log and bronze.

    Deduplication uses an index of all bronze IDs, so it catches duplicates however late they arrive.
    The log is written first because a replayed batch would skip readings already in bronze.
    """
    bronze_table = warehouse.table(READINGS)
    log_table = warehouse.table(INGEST_LOG)
    id_index = IdIndex(warehouse, bronze_table, "measurement_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = validate_deliveries(warehouse, batch_df, F.col("received_at"))
        with working_copy(new_readings(valid_df, id_index.near(valid_df))) as new_df:
            append_batch(log_table, new_df, batch_id, ["measurement_id"])
            bronze_table.append(new_df)

    received_df = deliveries_df.withColumn(
        "received_at", get_future_cutoff(run_time, pace)
    )
    return start("ingest", received_df, process_batch, warehouse, pace)


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Stream staged deliveries into bronze and return a summary of the ingested readings."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    get_or_create_bronze(warehouse, inputs)
    deliveries_df = inputs.stream(STAGING, pace.files_per_batch)
    start_ingest(deliveries_df, warehouse, run_time, pace).awaitTermination()
    return warehouse.table(INGEST_LOG).read().select(*READING_SUMMARY_COLUMNS)
