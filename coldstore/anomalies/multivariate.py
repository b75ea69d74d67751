"""Multivariate anomaly detection on temperature, pressure and power.

Full power at the suction pressure of an idle compressor is a fault, even though each value is
common on its own. The Mahalanobis distance detects this because it accounts for sensor correlation.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.functions.measures import deviation
from coldstore.operators.joins import join_lookup
from coldstore.operators.reuse import materialize
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY

SENSORS = {"t": "temp_cabinet", "s": "pressure_suction", "p": "power_consumption_kw"}

# A store is modelled only if it has enough readings and its correlation matrix is not near-singular.
MIN_READINGS = 30
MIN_DETERMINANT = 1e-6

# Chi-squared critical value (three degrees of freedom) with the tail probability of three sigmas.
MAHALANOBIS_SQ_THRESHOLD = 14.16


def fit_store_models(readings: DataFrame) -> DataFrame:
    """Compute sensor means, standard deviations and pairwise correlations per store.

    Stores with too few readings or a near-singular correlation matrix are excluded.
    """
    agg_exprs = [F.count("*").alias("readings")]
    for key, sensor in SENSORS.items():
        agg_exprs += [
            F.avg(sensor).alias(f"mean_{key}"),
            deviation(sensor).alias(f"stddev_{key}"),
        ]
    for (a, sensor_a), (b, sensor_b) in combinations(SENSORS.items(), 2):
        stddev_product = deviation(sensor_a) * deviation(sensor_b)
        agg_exprs.append(
            F.try_divide(F.covar_samp(sensor_a, sensor_b), stddev_product).alias(
                f"r_{a}{b}"
            )
        )
    return (
        readings.groupBy(STORE_KEY)
        .agg(*agg_exprs)
        .filter(
            (F.col("readings") >= MIN_READINGS) & (_determinant() >= MIN_DETERMINANT)
        )
    )


def detect_multivariate_anomalies(readings: DataFrame) -> DataFrame:
    """Return readings whose squared Mahalanobis distance exceeds the threshold.

    Only good-quality readings with no nulls in the required columns are used. Duplicates count once.
    """
    valid_readings = (
        readings.filter(F.col("data_quality") == "good")
        .select("measurement_id", STORE_KEY, "timestamp_utc", *SENSORS.values())
        .dropna()
    )
    models = fit_store_models(valid_readings.drop("timestamp_utc").distinct())
    return (
        join_lookup(valid_readings, materialize(models), [STORE_KEY])
        .select(
            "measurement_id",
            STORE_KEY,
            "timestamp_utc",
            _mahalanobis_sq().alias("distance_sq"),
        )
        .filter(F.col("distance_sq") > MAHALANOBIS_SQ_THRESHOLD)
        .distinct()
    )


def _determinant() -> Column:
    return F.expr(
        "1 + 2 * r_ts * r_tp * r_sp - r_ts * r_ts - r_tp * r_tp - r_sp * r_sp"
    )


def _mahalanobis_sq() -> Column:
    """Return the squared Mahalanobis distance, inverting the correlation matrix via cofactors."""
    z_t, z_s, z_p = (
        (F.col(sensor) - F.col(f"mean_{key}")) / F.col(f"stddev_{key}")
        for key, sensor in SENSORS.items()
    )
    ts = F.col("r_ts")
    tp = F.col("r_tp")
    sp = F.col("r_sp")
    diagonal_terms = (
        z_t * z_t * (1 - sp * sp)
        + z_s * z_s * (1 - tp * tp)
        + z_p * z_p * (1 - ts * ts)
    )
    cross_terms = (
        z_t * z_s * (tp * sp - ts)
        + z_t * z_p * (ts * sp - tp)
        + z_s * z_p * (ts * tp - sp)
    )
    return (diagonal_terms + 2 * cross_terms) / _determinant()


def multivariate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings with an anomalous combination of temperature, pressure and power."""
    return detect_multivariate_anomalies(InputTables(spark, data_dir).readings)
