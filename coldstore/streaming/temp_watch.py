"""Monitoring of mean cabinet temperature over a 30-minute sliding window.

The stream appends partial aggregates for 10-minute panes, so batches never rewrite existing rows.
Each window combines three panes and is evaluated on read, so late-arriving readings can either
raise or clear an alert.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coldstore.functions.clock import slot_number, slot_start
from coldstore.functions.measures import out_of_range, temp_offset
from coldstore.operators.readings import filter_active_stores, with_target_temp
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

WINDOW_MINUTES = 30
PANE_MINUTES = 10

TEMP_PANES = TableDefinition(
    name="cabinet_temp_panes",
    description="What each micro-batch adds to each store's ten-minute panes",
    labels={"layer": "state"},
    partition_by="pane",
    cluster_by=(STORE_KEY, "pane"),
    fields=(
        STORE_ID_FIELD,
        Field("pane", "timestamp_ntz", "Start of the pane, UTC", required=True),
        Field("readings", "bigint", "Readings with a cabinet temperature"),
        Field("temp_sum", "double", "Sum of their temperatures"),
        BATCH_ID,
    ),
)


def start_temp_watch(
    readings: DataFrame, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that appends each micro-batch's pane aggregates exactly once."""
    table = warehouse.table(TEMP_PANES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        panes = (
            batch_df.groupBy(STORE_KEY, slot_number(PANE_MINUTES).alias("pane"))
            .agg(
                F.count("*").alias("readings"), F.sum("temp_cabinet").alias("temp_sum")
            )
            .withColumn("pane", slot_start(PANE_MINUTES, "pane"))
        )
        append_batch(table, panes, batch_id, [STORE_KEY, "pane"])

    temperatures = readings.select(STORE_KEY, "timestamp_utc", "temp_cabinet").dropna()
    return start(TEMP_PANES.name, temperatures, process_batch, warehouse, pace)


def find_out_of_range_windows(panes: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the windows in which an active store's mean temperature is out of tolerance."""
    window = F.window("pane", f"{WINDOW_MINUTES} minutes", f"{PANE_MINUTES} minutes")
    return (
        with_target_temp(panes, filter_active_stores(stores))
        .groupBy(STORE_KEY, "target_operation_temp", window.start.alias("window_start"))
        .agg(
            F.sum("readings").alias("readings"),
            (F.sum("temp_sum") / F.sum("readings")).alias("temp_cabinet"),
        )
        .filter(out_of_range())
        .select(
            STORE_KEY,
            "window_start",
            "readings",
            F.col("temp_cabinet").alias("avg_temp_cabinet"),
            temp_offset().alias("deviation"),
        )
    )


def stream_temp_watch(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the cabinet temperatures and return the 30-minute windows that are out of range."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    readings = inputs.stream(READINGS, pace.files_per_batch)
    start_temp_watch(readings, warehouse, pace).awaitTermination()
    return find_out_of_range_windows(warehouse.table(TEMP_PANES).read(), inputs.stores)
