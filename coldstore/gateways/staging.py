"""Load the three raw gateway feeds into bronze through the staging table."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.defaults import RUN_TIME
from coldstore.functions.clock import minute_number, minute_start, timestamp_literal
from coldstore.functions.electrical import PHASE_CURRENTS
from coldstore.functions.validation import failed_value_check
from coldstore.gateways.buffers import RECORD_KEY, REJECTED_RECORDS, split_messages
from coldstore.gateways.csv_exports import REJECTED_LINES, parse_lines
from coldstore.gateways.meter_frames import REJECTED_FRAMES, decode_frames
from coldstore.operators.picking import last_per_key
from coldstore.operators.reuse import materialize_large
from coldstore.plans.deployment import get_or_create_bronze
from coldstore.plans.staging import (
    failed_retention_check,
    quarantine_and_filter_deliveries,
)
from coldstore.sources.feeds import EXPORT_LINES, GATEWAY_MESSAGES, METER_FRAMES
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import READINGS, STAGING, STORE_KEY
from coldstore.sources.warehouse import Warehouse

MEASUREMENT_COLUMNS = (
    "temp_cabinet",
    "pressure_suction",
    "power_consumption_kw",
    "energy_consumption_kwh",
    *PHASE_CURRENTS,
    "voltage",
    "power_factor",
    "compressor_status",
    "defrost_cycle_active",
)

_STORE_MINUTE_KEY = [STORE_KEY, "minute"]


def build_minute_readings(
    records: DataFrame, frames: DataFrame, lines: DataFrame
) -> DataFrame:
    """Join the latest record, frame and CSV line for each store and minute into one reading.

    Values are coalesced in that order. `measurement_id` is a hash of the store and minute.
    """
    feeds = {
        "record": _get_latest_per_minute(records, "timestamp_utc", RECORD_KEY),
        "frame": _get_latest_per_minute(frames, "polled_at", ["frame_id"]),
        "line": _get_latest_per_minute(lines, "timestamp_utc", ["line_id"]),
    }
    aliased_dfs = (df.alias(feed) for feed, df in feeds.items())
    joined_df = reduce(
        lambda left, right: left.join(right, _STORE_MINUTE_KEY, "full"), aliased_dfs
    )
    source_cols = {
        name: [f"{feed}.{name}" for feed, df in feeds.items() if name in df.columns]
        for name in MEASUREMENT_COLUMNS
    }
    return joined_df.select(
        STORE_KEY,
        minute_start("minute").alias("timestamp_utc"),
        F.sha2(F.concat_ws("|", *_STORE_MINUTE_KEY), 256).alias("measurement_id"),
        *(F.coalesce(*columns).alias(name) for name, columns in source_cols.items()),
    )


def stage_feeds(warehouse: Warehouse, inputs: InputTables, load_time: datetime) -> None:
    """Quarantine rows that cannot be decoded and upsert minute readings into the staging table.

    Previously staged minutes are replaced, so late-arriving feeds can fill in missing values.
    """
    records, rejected_records = split_messages(inputs.read(GATEWAY_MESSAGES))
    frames, rejected_frames = decode_frames(inputs.read(METER_FRAMES))
    lines, rejected_lines = parse_lines(inputs.read(EXPORT_LINES))
    warehouse.table(REJECTED_RECORDS).insert_new(rejected_records, RECORD_KEY)
    warehouse.table(REJECTED_FRAMES).insert_new(rejected_frames, ["frame_id"])
    warehouse.table(REJECTED_LINES).insert_new(rejected_lines, ["file_name", "line_id"])
    readings = build_minute_readings(records, frames, lines)
    warehouse.table(STAGING).upsert(
        readings.withColumn("ingestion_timestamp", timestamp_literal(load_time)),
        ["measurement_id"],
    )


def load_staged_minutes(warehouse: Warehouse, load_time: datetime) -> DataFrame:
    """Append valid staged readings to bronze for store-minutes that are not already loaded.

    Return every staged reading with its `outcome`. A minute is only `present` if bronze has it
    under a different `measurement_id`, so reruns report the same outcomes and append nothing.
    """
    bronze = warehouse.table(READINGS)
    staged_df = warehouse.table(STAGING).read()
    rejection_reason = F.coalesce(
        failed_value_check(timestamp_literal(load_time)), failed_retention_check(bronze)
    )
    valid_df = quarantine_and_filter_deliveries(warehouse, staged_df, rejection_reason)
    existing_minutes = (
        bronze.read_near(valid_df)
        .groupBy(STORE_KEY, minute_number().alias("minute"))
        .agg(
            F.min("measurement_id").alias("first_id"),
            F.max("measurement_id").alias("last_id"),
        )
    )
    has_other_id = F.expr("first_id != measurement_id OR last_id != measurement_id")
    outcomes_df = materialize_large(
        staged_df.withColumn("minute", minute_number())
        .join(existing_minutes, _STORE_MINUTE_KEY, "left")
        .withColumn(
            "outcome",
            F.coalesce(
                rejection_reason, F.when(has_other_id, "present"), F.lit("accepted")
            ),
        )
    )
    bronze.append(outcomes_df.filter("outcome = 'accepted' AND first_id IS NULL"))
    return outcomes_df


def _get_latest_per_minute(
    df: DataFrame, time_col: str, order_cols: list[str]
) -> DataFrame:
    measurement_cols = [name for name in MEASUREMENT_COLUMNS if name in df.columns]
    minute_df = df.select(
        STORE_KEY,
        minute_number(time_col).alias("minute"),
        *order_cols,
        *measurement_cols,
    )
    return last_per_key(minute_df, _STORE_MINUTE_KEY, order_cols)


def gateway_staging_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Stage the gateway feeds as minute readings, validate them and append new rows to bronze."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    get_or_create_bronze(warehouse, inputs)
    stage_feeds(warehouse, inputs, run_time)
    return load_staged_minutes(warehouse, run_time).select(
        STORE_KEY,
        "timestamp_utc",
        "measurement_id",
        *MEASUREMENT_COLUMNS,
        "source_system",
        "ingestion_timestamp",
        "outcome",
    )
