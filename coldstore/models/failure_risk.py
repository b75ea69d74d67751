"""Predict the probability of a failure in the next hour for each store and hour."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldstore.defaults import HOLD_OUT_END, HOLD_OUT_START
from coldstore.functions.clock import (
    MINUTES_PER_HOUR,
    in_period,
    hour_number,
    hour_start,
    timestamp_literal,
)
from coldstore.functions.measures import any_alarm, out_of_range, fraction_where
from coldstore.models.linear import fit, linear_score
from coldstore.models.records import record_run
from coldstore.models.symptoms import SYMPTOMS, build_hinge_features, with_symptoms
from coldstore.operators.reuse import materialize
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY

_REGULARISATION = 0.05


def build_hourly_examples(
    readings: DataFrame, stores: DataFrame, failures: DataFrame
) -> DataFrame:
    """Build `features` as of the end of each store-hour, labelled with `failed_next_hour`.

    Features include recency-weighted symptoms and their drift from the store's historical mean.
    """
    history_window = (
        Window.partitionBy(STORE_KEY)
        .orderBy("hour")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    drift_cols = {
        f"{name}_drift": F.col(name) - F.avg(name).over(history_window)
        for name in SYMPTOMS
    }
    hourly_df = (
        with_symptoms(readings)
        .withColumn("progress", (F.minute("timestamp_utc") + 1) / MINUTES_PER_HOUR)
        .withColumn("recency", F.expr("progress * progress * progress"))
        .groupBy(STORE_KEY, hour_number().alias("hour"))
        .agg(
            *(_weighted_average(name, "recency").alias(name) for name in SYMPTOMS),
            F.max("progress").alias("reported_until"),
            F.avg("temp_cabinet").alias("temp_cabinet"),
            fraction_where(any_alarm()).alias("alarm_share"),
        )
        .withColumns(drift_cols)
    )
    pre_failure_hours = failures.select(
        STORE_KEY,
        (hour_number("failed_at") - 1).alias("hour"),
        F.lit(True).alias("fails"),
    ).distinct()
    out_of_range_flag = out_of_range().eqNullSafe(True).cast("double")
    features = F.array(
        *build_hinge_features([*SYMPTOMS, *drift_cols]),
        "reported_until",
        "alarm_share",
        out_of_range_flag,
    )
    return (
        hourly_df.join(stores, STORE_KEY, "left")
        .join(pre_failure_hours, [STORE_KEY, "hour"], "left")
        .select(
            STORE_KEY,
            hour_start("hour").alias("hour"),
            features.alias("features"),
            F.isnotnull("fails").alias("failed_next_hour"),
            F.isnotnull("fails").cast("double").alias("label"),
        )
    )


def train(examples: DataFrame, cutoff: datetime) -> LogisticRegressionModel | None:
    """Train on hours whose label was known by `cutoff`; return None if either class is missing."""
    train_df = examples.filter(
        F.col("hour") <= timestamp_literal(cutoff - timedelta(hours=2))
    )
    if not _has_both_classes(train_df):
        return None
    return fit(LogisticRegression(regParam=_REGULARISATION), train_df)


def score(model: LogisticRegressionModel | None, examples: DataFrame) -> DataFrame:
    """Add `risk`, the probability of a failure in the next hour, or zero if `model` is None."""
    if model is None:
        return examples.withColumn("risk", F.lit(0.0))
    log_odds = linear_score(model.coefficients, model.intercept)
    return examples.withColumn("risk", 1 / (1 + F.exp(-log_odds)))


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC of the `risk` scores, or None if either class is missing."""
    if not _has_both_classes(predictions):
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(predictions)


def _weighted_average(value_col: str, weight_col: str) -> Column:
    return F.expr(
        f"sum({value_col} * {weight_col}) / sum({weight_col}) FILTER (WHERE {value_col} IS NOT NULL)"
    )


def _has_both_classes(examples: DataFrame) -> bool:
    return bool(examples.agg(F.min("label") < F.max("label")).first()[0])


def failure_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hold_out_start: datetime = HOLD_OUT_START,
    hold_out_end: datetime = HOLD_OUT_END,
) -> DataFrame:
    """Train on past failures, save the model, and score each hour of the hold-out period."""
    tables = InputTables(spark, data_dir)
    examples = materialize(
        build_hourly_examples(tables.readings, tables.stores, tables.failures)
    )
    model = train(examples, hold_out_start)
    predictions = score(
        model, examples.filter(in_period(hold_out_start, hold_out_end, "hour"))
    )
    record_run(
        spark, output_dir, {"area_under_roc": area_under_roc(predictions)}, model
    )
    return predictions.select(STORE_KEY, "hour", "risk", "failed_next_hour")
