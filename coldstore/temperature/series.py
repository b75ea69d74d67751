"""Time series analysis of cabinet temperature: excursions, spikes and gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldstore.functions.clock import (
    MINUTES_PER_DAY,
    day_of,
    minute_number,
    minute_start,
)
from coldstore.functions.measures import TEMP_TOLERANCE_C, out_of_range, temp_offset
from coldstore.functions.validation import plausible_cabinet_temp
from coldstore.operators.readings import filter_active_stores, with_target_temp
from coldstore.operators.rolling import with_rolling_mean
from coldstore.operators.spans import find_minute_runs, run_length
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY

# A spike deviates by more than the threshold from the mean of the current and preceding readings.
SPIKE_THRESHOLD_C = 5
SPIKE_PRECEDING_READINGS = 30

MAX_INTERPOLATION_GAP_MINUTES = 30


def find_excursions(readings: DataFrame, stores: DataFrame) -> DataFrame:
    """Find runs of consecutive minutes in which an active store's cabinet was too warm or cold.

    `degree_minutes` measures severity as the sum of each minute's deviation beyond the tolerance.
    """
    abs_deviation = F.abs(temp_offset())
    out_of_range_minutes = (
        with_target_temp(readings, filter_active_stores(stores))
        .groupBy(STORE_KEY, minute_number().alias("minute"), "target_operation_temp")
        .agg(F.avg("temp_cabinet").alias("temp_cabinet"))
        .filter(out_of_range())
        .select(
            STORE_KEY,
            "minute",
            F.when(temp_offset() > 0, "warm").otherwise("cold").alias("direction"),
            abs_deviation.alias("peak_deviation"),
            (abs_deviation - TEMP_TOLERANCE_C).alias("degree_minutes"),
        )
    )
    aggregations = {"peak_deviation": F.max, "degree_minutes": F.sum}
    return find_minute_runs(
        out_of_range_minutes, [STORE_KEY, "direction"], aggregations
    ).select(
        STORE_KEY,
        minute_start("start").alias("started_at"),
        minute_start("end").alias("ended_at"),
        "direction",
        run_length().alias("duration_min"),
        *aggregations,
    )


def detect_spikes(readings: DataFrame) -> DataFrame:
    """Return readings that deviate from their store's moving average by more than the threshold.

    The window is row-based rather than time-based, so it spans gaps in the data.
    """
    deviation = F.col("temp_cabinet") - F.col("temp_30min_avg")
    return with_rolling_mean(
        readings.select("measurement_id", STORE_KEY, "timestamp_utc", "temp_cabinet"),
        keys=[STORE_KEY],
        order=["timestamp_utc", "measurement_id"],
        blocks=[minute_number(), day_of()],
        value="temp_cabinet",
        preceding=SPIKE_PRECEDING_READINGS,
        name="temp_30min_avg",
        keep=F.abs(deviation) > SPIKE_THRESHOLD_C,
    ).withColumn("temp_deviation", deviation)


def interpolate_gaps(readings: DataFrame) -> DataFrame:
    """Linearly interpolate a temperature for each missing minute in a short gap.

    The window is partitioned by store and day. The first minutes of each day are replicated into
    the previous day's partition, where they can end a gap but not start one.
    """
    minute = F.col("minute")
    reading_day = F.floor(minute / MINUTES_PER_DAY)
    earliest_day = F.floor(
        (minute - MAX_INTERPOLATION_GAP_MINUTES - 1) / MINUTES_PER_DAY
    )
    observed_temps = (
        readings.filter(plausible_cabinet_temp())
        .groupBy(STORE_KEY, minute_number().alias("minute"))
        .agg(F.avg("temp_cabinet").alias("temp"))
        .withColumn("day", F.explode(F.sequence(earliest_day, reading_day)))
    )
    day_window = Window.partitionBy(STORE_KEY, "day").orderBy("minute")
    gap_minutes = F.col("hole_minutes")
    step = F.col("step")
    gaps = observed_temps.withColumns(
        {
            "hole_minutes": F.lead("minute").over(day_window) - minute - 1,
            "rise": F.lead("temp").over(day_window) - F.col("temp"),
        }
    ).filter(
        (F.col("day") == reading_day)
        & gap_minutes.between(1, MAX_INTERPOLATION_GAP_MINUTES)
    )
    return gaps.withColumn("step", F.explode(F.sequence(F.lit(1), gap_minutes))).select(
        STORE_KEY,
        minute_start(minute + step).alias("minute"),
        (F.col("temp") + F.col("rise") * step / (gap_minutes + 1)).alias(
            "temp_cabinet"
        ),
        "hole_minutes",
    )


def temp_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each continuous period in which a cabinet was too warm or too cold."""
    inputs = InputTables(spark, data_dir)
    return find_excursions(inputs.readings, inputs.stores)


def rolling_temp_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cabinet temperature spikes against each store's moving average."""
    return detect_spikes(InputTables(spark, data_dir).readings)


def temp_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate short gaps in each store's per-minute cabinet temperature series."""
    return interpolate_gaps(InputTables(spark, data_dir).readings)
