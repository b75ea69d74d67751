"""Power and temperature baselines computed by iterative sigma clipping.

A single error value such as -99.9 °C inflates the standard deviation enough to mask real anomalies.
Repeatedly dropping values beyond three sigmas and recomputing converges on the normal behaviour.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.anomalies.zscores import ZSCORE_THRESHOLD
from coldstore.operators.joins import join_lookup
from coldstore.operators.readings import unpivot_measures
from coldstore.operators.reuse import materialize, materialize_large
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY

MEASURES = ("power_consumption_kw", "temp_cabinet")
MAX_CLIP_ITERATIONS = 5

_SERIES_KEY = [STORE_KEY, "measure"]


def compute_sigma_clipped_baselines(
    readings: DataFrame, max_iterations: int = MAX_CLIP_ITERATIONS
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation per store and measure.

    Clipping stops when no outliers remain or after `max_iterations`. The readings are scanned once
    to build value counts. The retained values always form an interval, so the state between
    iterations is just one row per series.
    """
    unpivoted = unpivot_measures(readings, [STORE_KEY], MEASURES)
    value_counts = materialize_large(unpivoted.groupBy(*_SERIES_KEY, "value").count())
    initial_state = value_counts.groupBy(_SERIES_KEY).agg(
        _mode_value(), F.lit(0).alias("clips"), F.sum("count").alias("all")
    )
    stats = _compute_weighted_stats(
        join_lookup(value_counts, materialize(initial_state), _SERIES_KEY)
    )

    min_value, mean, max_value, value = map(
        F.col, ("lowest", "mean", "highest", "value")
    )
    threshold = F.col("stddev") * ZSCORE_THRESHOLD
    has_outliers = (max_value > min_value) & (
        F.greatest(max_value - mean, mean - min_value) > threshold
    )
    for _ in range(max_iterations):
        stats = materialize(stats)
        unconverged = stats.filter(has_outliers)
        if unconverged.isEmpty():
            break
        inliers = (
            join_lookup(value_counts, unconverged, _SERIES_KEY)
            .filter(
                value.between(min_value, max_value) & (F.abs(value - mean) <= threshold)
            )
            .withColumn("clips", F.col("clips") + 1)
        )
        stats = stats.filter(~has_outliers).unionByName(
            _compute_weighted_stats(inliers)
        )
    return stats.select(
        *_SERIES_KEY,
        F.col("clips").cast("long").alias("rounds"),
        F.col("kept").alias("kept_values"),
        (F.col("all") - F.col("kept")).alias("dropped_values"),
        mean.alias("baseline_mean"),
        F.col("stddev").alias("baseline_stddev"),
    )


def _compute_weighted_stats(value_counts: DataFrame) -> DataFrame:
    """Compute count-weighted statistics, shifting by the mode to avoid catastrophic cancellation."""
    n = F.sum("count")
    shifted = F.col("value") - F.col("commonest")
    shifted_sum = F.sum(shifted * F.col("count"))
    shifted_sum_sq = F.sum(shifted * shifted * F.col("count"))
    has_variance = F.max("value") > F.min("value")
    sum_sq_dev = F.when(
        has_variance,
        F.greatest(shifted_sum_sq - shifted_sum * shifted_sum / n, F.lit(0.0)),
    ).otherwise(0.0)
    return value_counts.groupBy(*_SERIES_KEY, "clips", "all").agg(
        _mode_value(),
        n.alias("kept"),
        F.min("value").alias("lowest"),
        (F.max("commonest") + shifted_sum / n).alias("mean"),
        F.max("value").alias("highest"),
        F.sqrt(F.try_divide(sum_sq_dev, n - 1)).alias("stddev"),
    )


def _mode_value() -> Column:
    return F.max_by("value", "count").alias("commonest")


def clipped_sensor_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's power and temperature baselines, excluding outliers."""
    return compute_sigma_clipped_baselines(InputTables(spark, data_dir).readings)
