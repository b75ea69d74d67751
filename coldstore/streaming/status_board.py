"""A live status board with each store's latest reading."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coldstore.defaults import RUN_TIME
from coldstore.functions.clock import timestamp_literal, seconds_between
from coldstore.functions.measures import any_alarm, out_of_range
from coldstore.operators.picking import last_per_key
from coldstore.sources.definitions import Field, TableDefinition
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import READINGS, STORE_KEY
from coldstore.sources.warehouse import Warehouse
from coldstore.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    get_future_cutoff,
    start_upserts,
)

LATEST_READINGS = TableDefinition(
    name="latest_readings",
    description="The latest reading of each store",
    labels={"layer": "gold"},
    fields=(
        *READINGS.pick(STORE_KEY, "measurement_id", "timestamp_utc", "temp_cabinet"),
        *READINGS.pick(
            "power_consumption_kw", "compressor_status", "gateway_connection_status"
        ),
        Field("any_alarm", "boolean", "Whether the reading has an alarm"),
    ),
)


def start_status(
    readings: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert each store's latest reading, ignoring future-dated ones that would block updates."""
    valid_readings = (
        readings.filter(F.col("timestamp_utc") <= get_future_cutoff(run_time, pace))
        .withColumn("any_alarm", any_alarm().eqNullSafe(True))
        .select(LATEST_READINGS.columns)
    )
    latest_readings = last_per_key(
        valid_readings, [STORE_KEY], ["timestamp_utc", "measurement_id"]
    )
    return start_upserts(
        latest_readings, warehouse.table(LATEST_READINGS), [STORE_KEY], warehouse, pace
    )


def build_status_board(
    warehouse: Warehouse, stores: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each store's latest reading with an out-of-range flag and its age at `as_of`."""
    return (
        warehouse.table(LATEST_READINGS)
        .read()
        .join(stores, STORE_KEY, "left")
        .withColumn("as_of", timestamp_literal(as_of))
        .select(
            *LATEST_READINGS.columns,
            out_of_range().alias("out_of_range"),
            F.floor(seconds_between("timestamp_utc", "as_of") / 60).alias(
                "minutes_silent"
            ),
        )
    )


def stream_store_status(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Stream the readings into the `latest_readings` table and return the status board."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    readings = inputs.stream(READINGS, pace.files_per_batch)
    start_status(readings, warehouse, run_time, pace).awaitTermination()
    return build_status_board(warehouse, inputs.stores, run_time)
