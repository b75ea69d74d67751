"""Incrementally load the readings ingested since the last run."""

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.defaults import RUN_TIME
from coldstore.functions.clock import timestamp_literal
from coldstore.operators.readings import filter_date_range
from coldstore.sources.feeds import WATERMARKS
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import READING_SUMMARY_COLUMNS, READINGS
from coldstore.sources.warehouse import Table, Warehouse

# Readings with an event time older than this are ignored, which bounds each run's scan.
LOOKBACK_PERIOD = timedelta(days=7)

INCREMENTAL_READINGS = replace(
    READINGS,
    name="sensor_measurements_incremental",
    description="Readings copied by the incremental load",
    labels={"layer": "bronze"},
)


def load_increment(
    source: DataFrame, target: Table, watermarks: Table, run_date: date
) -> None:
    """Append recent readings ingested after the watermark, then advance the watermark.

    Target rows newer than the watermark come from a run that failed between the two writes and
    are not reloaded. Nothing is loaded until an initial watermark has been set.
    """
    watermark, last_run_id = (
        watermarks.read().agg(F.max("last_processed"), F.max("run_id")).first()
    )
    if watermark is None:
        return

    def filter_after_watermark(readings: DataFrame) -> DataFrame:
        recent = filter_date_range(readings, run_date - LOOKBACK_PERIOD).select(
            READINGS.columns
        )
        return recent.filter(
            F.col("ingestion_timestamp") > timestamp_literal(watermark)
        )

    incoming = filter_after_watermark(source)
    already_loaded = filter_after_watermark(target.read())
    target.append(
        incoming if already_loaded.isEmpty() else incoming.exceptAll(already_loaded)
    )
    new_watermark = filter_after_watermark(target.read()).agg(
        F.lit(last_run_id + 1).alias("run_id"),
        F.max("ingestion_timestamp").alias("last_processed"),
    )
    watermarks.append(new_watermark.dropna())


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the incremental load and return the target table's rows with the new watermark."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    watermarks = warehouse.table(WATERMARKS).fill_once(lambda: inputs.read(WATERMARKS))
    target = warehouse.table(INCREMENTAL_READINGS)
    load_increment(inputs.readings, target, watermarks, run_time.date())
    new_watermark = watermarks.read().agg(F.max("last_processed")).scalar()
    return target.read().select(
        *READING_SUMMARY_COLUMNS, new_watermark.alias("new_watermark")
    )
