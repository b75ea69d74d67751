"""Classify failures by kind so that the technician can bring the right parts."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.defaults import HOLD_OUT_START
from coldstore.functions.clock import timestamp_literal
from coldstore.maintenance.failures import FAILURE_KEYS
from coldstore.models.linear import fit, linear_score
from coldstore.models.records import record_run
from coldstore.models.symptoms import SYMPTOMS, build_hinge_features, with_symptoms
from coldstore.operators.joins import join_lookup
from coldstore.operators.look_back import OFFSET_COLUMN, LookbackWindow
from coldstore.operators.reuse import materialize
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY

FEATURE_WINDOW_MINUTES = 60

# Exponential decay: a reading's weight halves with each such interval before the failure.
_HALF_LIFE_SECONDS = 1200

_REGULARISATION = 0.1


def build_failure_features(failures: DataFrame, readings: DataFrame) -> DataFrame:
    """Build `features` from the hour before each failure, dropping failures with no readings."""
    lookback = LookbackWindow(failures, STORE_KEY, "failed_at", FEATURE_WINDOW_MINUTES)
    symptoms_by_timestamp = (
        with_symptoms(lookback.near(readings))
        .groupBy(STORE_KEY, "timestamp_utc")
        .agg(*(F.avg(name).alias(name) for name in SYMPTOMS))
    )
    decay_weight = F.pow(2, F.col(OFFSET_COLUMN) / _HALF_LIFE_SECONDS)
    aggregations = {"last_reading": (F.max, "timestamp_utc")}
    for name in SYMPTOMS:
        aggregations[f"{name}_sum"] = (F.sum, F.col(name) * decay_weight)
        aggregations[f"{name}_weight"] = (
            F.sum,
            F.when(F.isnotnull(name), decay_weight),
        )
    symptoms = (
        lookback.totals(symptoms_by_timestamp, aggregations)
        .dropna(subset="last_reading")
        .withColumns(
            {name: F.try_divide(f"{name}_sum", f"{name}_weight") for name in SYMPTOMS}
        )
    )
    return join_lookup(failures, materialize(symptoms), FAILURE_KEYS).select(
        "failure_id",
        *FAILURE_KEYS,
        "failure_kind",
        F.array(*build_hinge_features(SYMPTOMS)).alias("features"),
    )


def predict_failure_kind(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Train on `train_df` and add `predicted_kind` to `test_df`; null without training labels."""
    train_df = train_df.dropna(subset="failure_kind")
    # Safe to collect: the class names are smaller than the model, which has coefficients per class.
    kinds = sorted(
        row.failure_kind for row in train_df.select("failure_kind").distinct().collect()
    )
    if len(kinds) < 2:
        return test_df.withColumn(
            "predicted_kind", F.lit(kinds[0] if kinds else None).cast("string")
        )

    labelled_df = train_df.withColumn(
        "label", F.array_position(F.lit(kinds), F.col("failure_kind")) - 1
    )
    model = fit(
        LogisticRegression(family="multinomial", regParam=_REGULARISATION), labelled_df
    )
    scores = map(
        linear_score, model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    )
    candidates = [
        F.struct(score.alias("score"), F.lit(kind).alias("kind"))
        for kind, score in zip(kinds, scores)
    ]
    return test_df.withColumn("predicted_kind", F.greatest(*candidates).kind)


def compute_accuracy(predictions: DataFrame) -> float | None:
    """Return the classification accuracy over failures with a reported `failure_kind`."""
    return predictions.agg(F.expr("avg(int(predicted_kind = failure_kind))")).first()[0]


def fault_diagnosis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hold_out_start: datetime = HOLD_OUT_START,
) -> DataFrame:
    """Train on past technician diagnoses and classify failures from `hold_out_start` onward."""
    tables = InputTables(spark, data_dir)
    examples = materialize(build_failure_features(tables.failures, tables.readings))
    is_train = F.col("failed_at") < timestamp_literal(hold_out_start)
    predictions = predict_failure_kind(
        examples.filter(is_train), examples.filter(~is_train)
    )
    record_run(spark, output_dir, {"accuracy": compute_accuracy(predictions)})
    return predictions.select("failure_id", STORE_KEY, "failure_kind", "predicted_kind")
