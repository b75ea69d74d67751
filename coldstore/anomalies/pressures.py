"""Pressure anomaly detection using the median and the median absolute deviation (MAD).

A leak or a blocked condenser lasts for hours and would bias the mean and standard deviation.
Medians are robust to these sustained outliers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.anomalies.zscores import ZSCORE_THRESHOLD
from coldstore.operators.cumulative import exact_median
from coldstore.operators.joins import join_lookup
from coldstore.operators.readings import unpivot_measures
from coldstore.operators.reuse import materialize, materialize_large
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY

PRESSURES = ("pressure_suction", "pressure_discharge")

# Scale factor that converts the MAD to a standard deviation for normally distributed values.
SIGMA_PER_MAD = 1.4826

_SERIES_KEY = [STORE_KEY, "measure"]


def compute_pressure_baselines(running_readings: DataFrame) -> DataFrame:
    """Compute the exact median and scaled MAD per store and pressure, after deduplication."""
    deduplicated = running_readings.select(
        "measurement_id", STORE_KEY, *PRESSURES
    ).distinct()
    unpivoted = unpivot_measures(deduplicated, [STORE_KEY], PRESSURES)
    value_counts = materialize_large(unpivoted.groupBy(*_SERIES_KEY, "value").count())
    medians = materialize(
        exact_median(value_counts, _SERIES_KEY, "value", "count", "median_bar")
    )
    abs_deviations = join_lookup(value_counts, medians, _SERIES_KEY).withColumn(
        "distance", F.abs(F.col("value") - F.col("median_bar"))
    )
    return (
        exact_median(
            abs_deviations, [*_SERIES_KEY, "median_bar"], "distance", "count", "mad"
        )
        .withColumn("spread", F.col("mad") * SIGMA_PER_MAD)
        .drop("mad")
    )


def detect_pressure_anomalies(readings: DataFrame) -> DataFrame:
    """Return compressor-on pressure readings whose absolute robust z-score exceeds three."""
    running_readings = readings.filter("compressor_status")
    unpivoted = unpivot_measures(
        running_readings, ["measurement_id", STORE_KEY, "timestamp_utc"], PRESSURES
    )
    robust_z = F.try_divide(F.col("value") - F.col("median_bar"), "spread")
    return (
        join_lookup(
            unpivoted,
            materialize(compute_pressure_baselines(running_readings)),
            _SERIES_KEY,
        )
        .filter(F.abs(robust_z) > ZSCORE_THRESHOLD)
        .select(
            "measurement_id",
            "measure",
            STORE_KEY,
            "timestamp_utc",
            F.col("value").alias("pressure_bar"),
            "median_bar",
            robust_z.alias("robust_z"),
        )
        .distinct()
    )


def pressure_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suction and discharge pressures that are abnormal for their store."""
    return detect_pressure_anomalies(InputTables(spark, data_dir).readings)
