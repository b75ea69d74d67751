"""Z-score (three-sigma) anomaly detection on power and cabinet temperature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.functions import grades
from coldstore.operators.joins import join_lookup
from coldstore.operators.reuse import materialize
from coldstore.operators.totals import Totals
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY
from coldstore.sources.views import create_temp_view

ZSCORE_THRESHOLD = 3
DEFAULT_ANOMALY_LIMIT = 100


def compute_store_statistics(readings: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of power and cabinet temperature per store."""
    totals = Totals.over(readings)
    return readings.groupBy(STORE_KEY).agg(
        totals.mean("power").alias("avg_power"),
        totals.deviation("power").alias("stddev_power"),
        totals.mean("temp").alias("avg_temp"),
        totals.deviation("temp").alias("stddev_temp"),
    )


def detect_zscore_anomalies(
    readings: DataFrame, hourly_totals: DataFrame | None = None
) -> DataFrame:
    """Return readings whose power or temperature is over three sigmas from the store's mean.

    If available, pass the output of `aggregate_store_hours` as `hourly_totals` to avoid an extra
    scan of the readings for the statistics.
    """
    stats = materialize(
        compute_store_statistics(readings if hourly_totals is None else hourly_totals)
    )
    power_z = F.try_divide(
        F.col("power_consumption_kw") - F.col("avg_power"), "stddev_power"
    )
    temp_z = F.try_divide(F.col("temp_cabinet") - F.col("avg_temp"), "stddev_temp")
    return (
        join_lookup(readings, stats, [STORE_KEY])
        .filter(F.greatest(F.abs(power_z), F.abs(temp_z)) > ZSCORE_THRESHOLD)
        .select(
            STORE_KEY,
            "timestamp_utc",
            F.round("power_consumption_kw", 2).alias("power_kw"),
            F.round("temp_cabinet", 2).alias("temp"),
            F.round(power_z, 2).alias("power_zscore"),
            F.round(temp_z, 2).alias("temp_zscore"),
            grades.anomaly_type(F.abs(power_z) > ZSCORE_THRESHOLD).alias(
                "anomaly_type"
            ),
        )
    )


def limit_anomalies(
    anomalies: DataFrame, limit: int = DEFAULT_ANOMALY_LIMIT
) -> DataFrame:
    """Return the first anomalies by store and time, breaking ties by value for determinism."""
    return anomalies.orderBy(STORE_KEY, "timestamp_utc", "power_kw", "temp").limit(
        limit
    )


def sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means and standard deviations used to score each store's readings."""
    return compute_store_statistics(InputTables(spark, data_dir).readings)


def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all three-sigma anomalies and register the first 100 as the view `first_anomalies`."""
    anomalies = detect_zscore_anomalies(InputTables(spark, data_dir).readings)
    create_temp_view("first_anomalies", limit_anomalies(anomalies))
    return anomalies


def first_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 three-sigma anomalies by store and time, for display."""
    return limit_anomalies(
        detect_zscore_anomalies(InputTables(spark, data_dir).readings)
    )
