"""Detect refrigerant leaks early with a one-sided CUSUM chart (Page, 1954) of suction pressure.

For each minute, `deficit = max(0, deficit + baseline - pressure - slack)`. The slack absorbs noise,
while a small but sustained pressure drop accumulates until it triggers a warning.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldstore.functions.clock import day_of, minute_number, minute_start
from coldstore.operators.joins import join_lookup
from coldstore.operators.reuse import materialize
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY

SLACK_BAR = 0.15
DEFICIT_WARNING_THRESHOLD = 5


def compute_daily_deficits(readings: DataFrame) -> DataFrame:
    """Compute the peak deficit and warnings per store and day, using only compressor-on minutes.

    The recurrence spans a store's full history, but days are processed in parallel: the first pass
    computes each day's opening deficit, and the second runs that day's CUSUM from that value.
    """
    daily = materialize(_collect_daily_pressures(readings))
    baselines = daily.groupBy(STORE_KEY).agg(
        (F.sum("pressure_sum") / F.sum(F.size("minutes"))).alias("baseline_bar")
    )
    daily = join_lookup(daily, materialize(baselines), [STORE_KEY])
    daily_cusum = daily.join(
        _compute_opening_deficits(daily), [STORE_KEY, "day"]
    ).withColumn("chart", _accumulate_daily_deficit())
    return daily_cusum.select(
        STORE_KEY,
        "day",
        "baseline_bar",
        F.col("chart.peak").alias("peak_deficit"),
        F.col("chart.warnings").alias("warning_minutes"),
        minute_start("chart.first_warning").alias("first_warning_at"),
    )


def _collect_daily_pressures(readings: DataFrame) -> DataFrame:
    """Collect a time-ordered array of per-minute mean pressures (at most 1,440) per store-day."""
    return (
        readings.filter("compressor_status AND pressure_suction IS NOT NULL")
        .groupBy(STORE_KEY, day_of().alias("day"), minute_number().alias("minute"))
        .agg(F.avg("pressure_suction").alias("pressure"))
        .groupBy(STORE_KEY, "day")
        .agg(
            F.sort_array(F.collect_list(F.struct("minute", "pressure"))).alias(
                "minutes"
            ),
            F.sum("pressure").alias("pressure_sum"),
        )
    )


def _update_deficit(deficit: Column, minute: Column) -> Column:
    return F.greatest(
        deficit + F.col("baseline_bar") - minute.pressure - SLACK_BAR, F.lit(0.0)
    )


def _compute_opening_deficits(daily: DataFrame) -> DataFrame:
    """Compute the deficit carried into each day from two aggregates per day.

    A day's closing deficit is the greater of its opening deficit plus its total drift, and the
    deficit it accumulates from zero. This recurrence unrolls to a running sum plus a running max.
    """
    reference_pressure = F.col("baseline_bar") - SLACK_BAR
    daily_stats = daily.select(
        STORE_KEY,
        "day",
        (reference_pressure * F.size("minutes") - F.col("pressure_sum")).alias("drift"),
        F.aggregate("minutes", F.lit(0.0), _update_deficit).alias("from_zero"),
    )
    window = Window.partitionBy(STORE_KEY).orderBy("day")
    preceding_days = window.rowsBetween(Window.unboundedPreceding, -1)
    cum_drift = F.col("drifted")
    offset = F.greatest(
        F.max(F.col("from_zero") - cum_drift).over(preceding_days), F.lit(0.0)
    )
    return daily_stats.withColumn("drifted", F.sum("drift").over(window)).select(
        STORE_KEY,
        "day",
        (F.lag(cum_drift, default=0.0).over(window) + offset).alias("opening"),
    )


def _accumulate_daily_deficit() -> Column:
    def build_state(
        deficit: Column, peak: Column, warnings: Column, first_warning: Column
    ) -> Column:
        return F.struct(
            deficit.alias("deficit"),
            peak.alias("peak"),
            warnings.cast("long").alias("warnings"),
            first_warning.cast("long").alias("first_warning"),
        )

    def update_state(acc: Column, minute: Column) -> Column:
        deficit = _update_deficit(acc.deficit, minute)
        exceeds_threshold = deficit > DEFICIT_WARNING_THRESHOLD
        return build_state(
            deficit,
            F.greatest(acc.peak, deficit),
            acc.warnings + exceeds_threshold.cast("long"),
            F.coalesce(acc.first_warning, F.when(exceeds_threshold, minute.minute)),
        )

    return F.aggregate(
        "minutes",
        build_state(F.col("opening"), F.lit(0.0), F.lit(0), F.lit(None)),
        update_state,
    )


def refrigerant_leak_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag possible leaks from a sustained drop in suction pressure, before the alarm triggers."""
    return compute_daily_deficits(InputTables(spark, data_dir).readings)
