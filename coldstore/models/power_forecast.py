"""Forecast each store's mean power one hour ahead, as a baseline for anomaly detection.

All stores share one linear model. Power is normalized by each store's own level, so large hubs do
not dominate the fit and stores unseen in training can still be forecast.
"""

import math
from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldstore.defaults import HOLD_OUT_END, HOLD_OUT_START
from coldstore.functions.clock import (
    in_period,
    hour_number,
    hour_start,
    timestamp_literal,
)
from coldstore.functions.measures import mean_where, fraction_where
from coldstore.models.linear import fit, linear_score
from coldstore.models.records import record_run
from coldstore.operators.reuse import materialize
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY

HOURS_PER_DAY = 24
DEFAULT_DEFROST_INTERVAL_HOURS = 6

# Lower bound that keeps normalized features finite for stores with near-zero historical power.
_MIN_LEVEL_KW = 1.0

_REGULARISATION = 0.02


def aggregate_hourly_power(readings: DataFrame) -> DataFrame:
    """Aggregate power and defrost metrics for each store-hour and for its last ten minutes."""
    power_col = "power_consumption_kw"
    is_cooling = F.expr(
        f"compressor_status AND NOT defrost_cycle_active AND {power_col} >= 0"
    )
    is_end_of_hour = F.minute("timestamp_utc") >= 50
    return (
        readings.dropna(subset=power_col)
        .groupBy(STORE_KEY, hour_number().alias("hour"))
        .agg(
            F.avg(power_col).alias("actual_kw"),
            mean_where(power_col, is_cooling).alias("cooling_kw"),
            mean_where(power_col, is_end_of_hour).alias("closing_kw"),
            fraction_where("defrost_cycle_active").alias("defrost_share"),
            fraction_where(is_end_of_hour & F.col("defrost_cycle_active")).alias(
                "closing_defrost_share"
            ),
        )
    )


def build_hourly_examples(readings: DataFrame) -> DataFrame:
    """Build `features` from earlier hours only, dropping rows whose previous hour is missing.

    The label is the normalized residual from the baseline `guess_kw`, which averages the previous
    hour's power and the historical mean.
    """
    store_window = Window.partitionBy(STORE_KEY).orderBy("hour")
    history_window = store_window.rangeBetween(Window.unboundedPreceding, -1)

    def lag_hours(hours: int, column: str) -> Column:
        return F.max(column).over(store_window.rangeBetween(-hours, -hours))

    power_features = {
        "previous_kw": lag_hours(1, "actual_kw"),
        "previous_cooling_kw": lag_hours(1, "cooling_kw"),
        "previous_closing_kw": lag_hours(1, "closing_kw"),
        "yesterday_kw": lag_hours(HOURS_PER_DAY, "actual_kw"),
        "usual_cooling_kw": F.avg("cooling_kw").over(history_window),
    }
    defrost_features = {
        "defrosted": lag_hours(1, "defrost_share"),
        "still_defrosting": lag_hours(1, "closing_defrost_share"),
        "defrost_due": lag_hours(DEFAULT_DEFROST_INTERVAL_HOURS, "defrost_share")
        - F.avg("defrost_share").over(history_window),
    }
    baseline = F.col("guess_kw")
    scale = F.col("level_kw")
    angle = F.col("hour") % HOURS_PER_DAY * (2 * math.pi / HOURS_PER_DAY)
    features = [
        *((F.col(name) - baseline) / scale for name in power_features),
        *defrost_features,
        *(
            trig_func(angle * harmonic)
            for harmonic in (1, 2)
            for trig_func in (F.sin, F.cos)
        ),
    ]
    return (
        aggregate_hourly_power(readings)
        .withColumns(
            {
                **power_features,
                **defrost_features,
                "usual_kw": F.avg("actual_kw").over(history_window),
            }
        )
        .dropna(subset="previous_kw")
        .withColumn("guess_kw", (F.col("previous_kw") + F.col("usual_kw")) / 2)
        .withColumn(
            "level_kw", F.greatest(baseline, "usual_cooling_kw", F.lit(_MIN_LEVEL_KW))
        )
        .select(
            STORE_KEY,
            hour_start("hour").alias("hour"),
            "actual_kw",
            "previous_kw",
            baseline,
            scale,
            F.array(*map(F.zeroifnull, features)).alias("features"),
            ((F.col("actual_kw") - baseline) / scale).alias("label"),
        )
    )


def forecast(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Train on `train_df` and add `forecast_kw` to `test_df`.

    Falls back to the baseline `guess_kw` if there is no training data.
    """
    if train_df.isEmpty():
        return test_df.withColumn("forecast_kw", F.col("guess_kw"))
    model = fit(LinearRegression(regParam=_REGULARISATION), train_df)
    correction = linear_score(model.coefficients, model.intercept) * F.col("level_kw")
    return test_df.withColumn("forecast_kw", F.col("guess_kw") + correction)


def compute_rmse(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the RMSE of `forecast_kw` and of the naive persistence forecast `previous_kw`."""
    rmse_cols = [
        F.sqrt(F.avg(F.pow(F.col(name) - F.col("actual_kw"), 2))).alias(f"rmse_{name}")
        for name in ("forecast_kw", "previous_kw")
    ]
    return forecasts.agg(*rmse_cols).first().asDict()


def hourly_power_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hold_out_start: datetime = HOLD_OUT_START,
    hold_out_end: datetime = HOLD_OUT_END,
) -> DataFrame:
    """Train on historical data and forecast each store's hourly power in the hold-out period."""
    examples = materialize(build_hourly_examples(InputTables(spark, data_dir).readings))
    train_df = examples.filter(F.col("hour") < timestamp_literal(hold_out_start))
    forecasts = forecast(
        train_df, examples.filter(in_period(hold_out_start, hold_out_end, "hour"))
    )
    record_run(spark, output_dir, compute_rmse(forecasts))
    return forecasts.select(
        STORE_KEY, "hour", "actual_kw", "previous_kw", "forecast_kw"
    )
