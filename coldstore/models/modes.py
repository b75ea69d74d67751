"""Identify typical operating modes by clustering store-hours instead of using fixed thresholds."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.functions.clock import hour_number, hour_start
from coldstore.functions.measures import deviation, fraction_where, temp_offset
from coldstore.operators.reuse import materialize
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY

log = logging.getLogger(__name__)

NUM_MODES = 5
FEATURES = ("temp_offset", "avg_pressure_suction", "compressor_share", "defrost_share")

# K-means has converged once the centroids move less than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.002

# k-means|| initialization steps per attempt: MLlib's default first, then more on each retry.
_KMEANS_INIT_STEPS = (2, 8, 16, 32)


def build_hourly_features(readings: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute hourly features for each store in `stores`, dropping rows with any null feature."""
    return (
        readings.groupBy(STORE_KEY, hour_number().alias("hour"))
        .agg(
            F.avg("temp_cabinet").alias("temp_cabinet"),
            F.avg("pressure_suction").alias("avg_pressure_suction"),
            fraction_where("compressor_status").alias("compressor_share"),
            fraction_where("defrost_cycle_active").alias("defrost_share"),
        )
        .join(stores, STORE_KEY)
        .withColumns({"hour": hour_start("hour"), "temp_offset": temp_offset()})
        .select(STORE_KEY, "hour", *FEATURES)
        .dropna()
    )


def with_mode(hourly_df: DataFrame, num_modes: int = NUM_MODES) -> DataFrame:
    """Add `mode_id` by running k-means on features scaled to unit standard deviation."""
    hourly_df = materialize(hourly_df)
    stddevs = (
        hourly_df.agg(*(deviation(name).alias(name) for name in FEATURES))
        .first()
        .asDict()
    )
    scaled_cols = [F.col(name) / stddev for name, stddev in stddevs.items() if stddev]
    if not scaled_cols:
        return hourly_df.withColumn("mode_id", F.lit(0))
    features_df = hourly_df.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    return _fit_kmeans(features_df, num_modes).transform(features_df).drop("features")


def _fit_kmeans(features_df: DataFrame, num_modes: int) -> KMeansModel:
    """Fit k-means, retrying if random initialization leaves a cluster empty.

    This can happen when there are few distinct points.
    """
    for init_steps in _KMEANS_INIT_STEPS:
        kmeans = KMeans(
            k=num_modes,
            initSteps=init_steps,
            seed=init_steps,
            maxIter=100,
            tol=_CONVERGENCE_TOLERANCE,
        )
        model = kmeans.setPredictionCol("mode_id").fit(features_df)
        sizes = [size for size in model.summary.clusterSizes if size]
        if (
            len(sizes) == num_modes
            or len(sizes) == features_df.select(*FEATURES).distinct().count()
        ):
            break
    log.info("store-hours per operating mode: %s", sizes)
    return model


def operating_mode_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster store-hours into five typical operating modes."""
    tables = InputTables(spark, data_dir)
    return with_mode(build_hourly_features(tables.readings, tables.stores))
