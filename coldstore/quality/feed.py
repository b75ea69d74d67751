"""Exact data quality checks on the readings feed: profiling, daily metrics and reporting gaps."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.defaults import COLLECTION_START, RUN_TIME
from coldstore.functions.clock import (
    MINUTES_PER_DAY,
    day_of,
    in_period,
    hour_number,
    minute_number,
    minute_start,
    timestamp_literal,
)
from coldstore.functions.measures import degraded_connection
from coldstore.functions.minute_masks import minute_mask
from coldstore.functions.validation import first_null_column
from coldstore.operators.readings import reading_day
from coldstore.operators.spans import find_coverage_runs
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import READINGS, STORE_KEY

QUALITY_FLAGS = ("good", "suspect", "bad")

_SENSOR_COLUMNS = [column.name for column in READINGS.fields if column.type == "double"]


def profile_readings(readings: DataFrame) -> DataFrame:
    """Return a single row of summary statistics for sanity-checking a load."""
    uptime_pct = F.try_divide(
        F.count_if("compressor_status") * 100, F.count("compressor_status")
    )
    return readings.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct(STORE_KEY).alias("stores"),
        F.avg("power_consumption_kw").alias("avg_power_kw"),
        F.avg("temp_cabinet").alias("avg_temp_cabinet"),
        uptime_pct.alias("compressor_uptime_pct"),
        F.count_if("alarm_high_temp").alias("total_alarms_temp"),
    )


def compute_daily_quality(readings: DataFrame) -> DataFrame:
    """Compute daily coverage, duplicate, quality, connectivity and lateness metrics per store."""
    quality = F.col("data_quality")
    count_conditions = {
        **{f"{flag}_rows": quality == flag for flag in QUALITY_FLAGS},
        "unmarked_rows": quality.isNull() | ~quality.isin(*QUALITY_FLAGS),
        "disconnected_rows": degraded_connection(),
        "incomplete_rows": first_null_column(_SENSOR_COLUMNS).isNotNull(),
        "late_rows": day_of("ingestion_timestamp") > day_of(),
    }
    with_day = readings.withColumn("day", reading_day(readings))
    daily_counts = (
        with_day.groupBy(STORE_KEY, "day", hour_number())
        .agg(
            F.count("*").alias("total_rows"),
            F.bit_count(minute_mask()).alias("covered_minutes"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        .groupBy(STORE_KEY, "day")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_rows", "covered_minutes", *count_conditions)
            )
        )
    )
    # A distinct count shuffles every ID. Run it separately to keep other metrics out of that shuffle.
    id_counts = with_day.groupBy(STORE_KEY, "day").agg(
        F.count_distinct("measurement_id").alias("ids")
    )
    return daily_counts.join(id_counts, [STORE_KEY, "day"]).select(
        STORE_KEY,
        "day",
        "total_rows",
        (F.col("total_rows") - F.col("ids")).alias("exact_copies"),
        "covered_minutes",
        (F.col("covered_minutes") * 100 / MINUTES_PER_DAY).alias("coverage_pct"),
        *count_conditions,
    )


def find_reporting_gaps(
    readings: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Return each run of minutes with no readings, from a store's first reading up to `until`."""
    coverage_runs = find_coverage_runs(
        readings.filter(in_period(since, until)), [STORE_KEY]
    )
    gap_start = F.col("end") + 1
    gap_end = F.coalesce(F.col("next_start") - 1, minute_number("last_instant"))
    return (
        coverage_runs.withColumn(
            "last_instant", timestamp_literal(until - timedelta.resolution)
        )
        .filter(gap_start <= gap_end)
        .select(
            STORE_KEY,
            minute_start(gap_start).alias("gap_start"),
            minute_start(gap_end).alias("gap_end"),
            (gap_end - gap_start + 1).alias("missing_minutes"),
            F.isnull("next_start").alias("ongoing"),
        )
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the readings in one row, as a sanity check after a load."""
    return profile_readings(InputTables(spark, data_dir).readings)


def daily_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality metrics for the raw feed per store and day."""
    return compute_daily_quality(InputTables(spark, data_dir).readings)


def reporting_gaps(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """List every run of minutes in which a store sent no readings."""
    return find_reporting_gaps(
        InputTables(spark, data_dir).readings, COLLECTION_START, run_time
    )
