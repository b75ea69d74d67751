"""Tests for ML jobs: holdout metrics, data leakage and limited training data."""

import json

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from coldstore.models.diagnosis import predict_failure_kind, fault_diagnosis
from coldstore.models.failure_risk import (
    failure_prediction,
    build_hourly_examples,
    score,
)
from coldstore.models.modes import FEATURES, operating_mode_clusters, with_mode
from coldstore.models.power_forecast import hourly_power_forecast
from coldstore.sources.inputs import InputTables
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql
from tests.tables import parse_timestamp, create_df, make_reading, write_inputs

STORE_HOURS_SQL = """
    select
        installation_id,
        date_trunc('hour', timestamp_utc) as hour,
        avg(power_consumption_kw) as kw,
        avg(temp_cabinet) as temp,
        avg(pressure_suction) as avg_pressure_suction,
        count(*) filter (compressor_status) / count(*) as compressor_share,
        count(*) filter (defrost_cycle_active) / count(*) as defrost_share
    from sensor_measurements
    group by all
"""

HOUR_BOUNDARY = parse_timestamp("2024-03-10 03:00")


@pytest.fixture(scope="module")
def other_future_dir(spark, tmp_path_factory):
    """Write the edge-case tables, altering readings from `HOUR_BOUNDARY` on and March failures."""
    tables = generate_edge_case_tables()
    overrides = {
        "power_consumption_kw": 77.0,
        "pressure_suction": 0.5,
        "power_factor": 0.5,
    }
    readings = [
        row | overrides if row["timestamp_utc"] >= HOUR_BOUNDARY else row
        for row in tables["sensor_measurements"]
    ]
    failures = [
        (
            row | {"failure_kind": "other"}
            if row["failed_at"] >= parse_timestamp("2024-03-01")
            else row
        )
        for row in tables["equipment_failures"]
    ]
    failures.append(
        {
            "failure_id": -1,
            "installation_id": "A",
            "failed_at": parse_timestamp("2024-03-01 00:05"),
        }
    )
    tables |= {"sensor_measurements": readings, "equipment_failures": failures}
    return write_inputs(tmp_path_factory.mktemp("other_future"), **tables)


def collect_by_hour(df, column, max_hour):
    return {row[:2]: row[column] for row in df.collect() if row.hour <= max_hour}


def read_quality_report(output_dir):
    (report_path,) = output_dir.glob("*/quality.json")
    return json.loads(report_path.read_text())


def test_failure_risk_meets_auc_threshold_on_holdout_month(spark, data_root, tmp_path):
    inputs = InputTables(spark, str(data_root / "sf0.1"))
    result_df = failure_prediction(spark, inputs.folder, str(tmp_path))
    scored_pdf = result_df.toPandas()
    risks = scored_pdf.risk.to_numpy()
    positive_risks = risks[scored_pdf.failed_next_hour]
    negative_risks = risks[~scored_pdf.failed_next_hour]
    assert scored_pdf.risk.between(0, 1).all() and len(positive_risks) >= 30
    auc = (positive_risks[:, None] > negative_risks).mean()
    assert auc >= 0.75

    (model_path,) = tmp_path.glob("*/model")
    metrics = json.loads(model_path.with_name("quality.json").read_text())
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.001)
    examples_df = build_hourly_examples(
        inputs.readings, inputs.stores, inputs.failures
    ).where("month(hour) = 3")
    rescored_df = score(LogisticRegressionModel.load(str(model_path)), examples_df)
    max_hour = parse_timestamp("2024-04-01")
    assert collect_by_hour(rescored_df, "risk", max_hour) == pytest.approx(
        collect_by_hour(result_df, "risk", max_hour)
    )


def test_failure_risk_is_complete_and_has_no_temporal_leakage(
    spark, awkward_dir, other_future_dir
):
    result_df, perturbed_df = (
        failure_prediction(spark, data_dir)
        for data_dir in (awkward_dir, other_future_dir)
    )
    expected_sql = f"""
        select installation_id, hour, (installation_id, hour + interval 1 hour) in (
            select installation_id, date_trunc('hour', failed_at) from equipment_failures
        ) as failed_next_hour
        from ({STORE_HOURS_SQL})
        where strftime(hour, '%Y-%m') = '2024-03'
    """
    assert_matches_sql(result_df.dropna().drop("risk"), expected_sql, awkward_dir)
    max_hour = parse_timestamp("2024-03-10 02:00")
    assert collect_by_hour(perturbed_df, "risk", max_hour) == pytest.approx(
        collect_by_hour(result_df, "risk", max_hour), abs=1e-9
    )


def test_diagnosis_meets_accuracy_threshold_on_holdout_failures(
    spark, data_root, tmp_path
):
    predictions_pdf = fault_diagnosis(
        spark, str(data_root / "sf0.1"), str(tmp_path)
    ).toPandas()
    predictions_pdf = predictions_pdf.dropna(subset="failure_kind")
    assert len(predictions_pdf) >= 50
    accuracy = (predictions_pdf.predicted_kind == predictions_pdf.failure_kind).mean()
    assert accuracy >= 0.7
    assert read_quality_report(tmp_path) == pytest.approx({"accuracy": accuracy})


def test_diagnosis_learns_every_failure_kind(spark):
    rows = [(f"kind {kind}", np.eye(60)[kind].tolist()) for kind in range(60)]
    examples_df = create_df(
        spark, "failure_kind string, features array<double>", rows
    ).coalesce(1)
    assert all(
        row.predicted_kind == row.failure_kind
        for row in predict_failure_kind(examples_df, examples_df).collect()
    )


def test_diagnosis_is_complete_and_has_no_label_leakage(
    spark, awkward_dir, other_future_dir
):
    result_df, perturbed_df = (
        fault_diagnosis(spark, data_dir) for data_dir in (awkward_dir, other_future_dir)
    )
    expected_sql = """
        select failure_id, f.installation_id, failure_kind
        from equipment_failures as f semi join sensor_measurements as r
            on r.installation_id = f.installation_id
            and timestamp_utc >= failed_at - interval 1 hour and timestamp_utc < failed_at
        where failed_at >= '2024-03-01'
    """
    assert_matches_sql(result_df.drop("predicted_kind"), expected_sql, awkward_dir)
    earlier_failures_df = InputTables(spark, awkward_dir).failures.where(
        f"failed_at <= timestamp_ntz'{HOUR_BOUNDARY}'"
    )
    original_predictions, perturbed_predictions = (
        dict(
            df.join(earlier_failures_df, "failure_id")
            .select("failure_id", "predicted_kind")
            .collect()
        )
        for df in (result_df, perturbed_df)
    )
    assert original_predictions and original_predictions == perturbed_predictions
    assert set(original_predictions.values()) <= {"refrigerant_leak", "compressor_trip"}


def test_forecast_outperforms_naive_baseline(spark, data_root, tmp_path):
    forecast_pdf = hourly_power_forecast(
        spark, str(data_root / "sf0.1"), str(tmp_path)
    ).toPandas()
    errors = (
        forecast_pdf[["forecast_kw", "previous_kw"]]
        .sub(forecast_pdf.actual_kw, axis=0)
        .to_numpy()
    )
    forecast_rmse, naive_rmse = np.sqrt((errors**2).mean(axis=0))
    assert len(forecast_pdf) >= 500 and forecast_rmse <= 0.9 * naive_rmse
    expected_metrics = {
        "rmse_forecast_kw": forecast_rmse,
        "rmse_previous_kw": naive_rmse,
    }
    assert read_quality_report(tmp_path) == pytest.approx(expected_metrics)


def test_forecast_is_complete_and_has_no_temporal_leakage(
    spark, awkward_dir, other_future_dir
):
    result_df, perturbed_df = (
        hourly_power_forecast(spark, data_dir)
        for data_dir in (awkward_dir, other_future_dir)
    )
    expected_sql = f"""
        select a.installation_id, a.hour, a.kw as actual_kw, b.kw as previous_kw
        from ({STORE_HOURS_SQL}) as a join ({STORE_HOURS_SQL}) as b
            on a.installation_id = b.installation_id and a.hour = b.hour + interval 1 hour
        where strftime(a.hour, '%Y-%m') = '2024-03' and a.kw + b.kw is not null
    """
    assert_matches_sql(
        result_df.dropna().drop("forecast_kw"), expected_sql, awkward_dir
    )
    original_forecasts, perturbed_forecasts = (
        collect_by_hour(df, "forecast_kw", HOUR_BOUNDARY)
        for df in (result_df, perturbed_df)
    )
    assert perturbed_forecasts == pytest.approx(original_forecasts)


def test_models_fall_back_without_training_data(spark, tmp_path):
    readings = [
        make_reading("A", parse_timestamp("2024-03-05", 60 * hour)) for hour in range(3)
    ]
    failure = {
        "failure_id": 1,
        "installation_id": "A",
        "failed_at": parse_timestamp("2024-03-05 02:10"),
    }
    data_dir = write_inputs(
        tmp_path, sensor_measurements=readings, equipment_failures=[failure]
    )
    assert [row.risk for row in failure_prediction(spark, data_dir).collect()] == [
        0.0
    ] * 3
    assert fault_diagnosis(spark, data_dir).collect() == [(1, "A", None, None)]
    assert (
        hourly_power_forecast(spark, data_dir).select("forecast_kw").collect()
        == [(6.0,)] * 2
    )


def test_models_handle_minimal_training_data_with_constant_features(spark, tmp_path):
    days = ("2024-02-05", "2024-03-05")
    readings = [
        make_reading("A", parse_timestamp(day, minutes))
        for day in days
        for minutes in (0, 60)
    ]
    failures = [
        {
            "failure_id": i,
            "installation_id": "A",
            "failed_at": parse_timestamp(day, 70),
            "failure_kind": day,
        }
        for i, day in enumerate(days)
    ]
    data_dir = write_inputs(
        tmp_path, sensor_measurements=readings, equipment_failures=failures
    )
    assert [row.risk for row in failure_prediction(spark, data_dir).collect()] == [
        0.5
    ] * 2
    assert fault_diagnosis(spark, data_dir).first().predicted_kind == days[0]
    assert hourly_power_forecast(spark, data_dir).first().forecast_kw == 6.0


def test_operating_mode_clusters_are_compact_and_converged(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result_df = operating_mode_clusters(spark, data_dir)
    expected_sql = f"""
        select
            installation_id, hour, temp - target_operation_temp as temp_offset,
            avg_pressure_suction, compressor_share, defrost_share
        from ({STORE_HOURS_SQL}) join installation_metadata using (installation_id)
        where temp_offset + avg_pressure_suction is not null
    """
    assert_matches_sql(result_df.drop("mode_id"), expected_sql, data_dir)

    hourly_pdf = result_df.toPandas()
    points = hourly_pdf[list(FEATURES)] / hourly_pdf[list(FEATURES)].std()
    centroids = points.groupby(hourly_pdf.mode_id).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(hourly_pdf)), hourly_pdf.mode_id]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= 0.6 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    ("offsets", "modes"),
    [
        ([1.0] * 9, 1),
        ([0.0] * 50 + [1.0, 2.0], 3),
        ([0.0] * 500 + [1.0, 1e2, 1e4, 1e6], 5),
    ],
)
def test_few_distinct_points_form_separate_clusters(spark, offsets, modes):
    schema = ", ".join(f"{name} double" for name in FEATURES)
    features_df = create_df(
        spark, schema, [(offset, 2.5, 1.0, 0.0) for offset in offsets]
    )
    assert len({row.mode_id for row in with_mode(features_df).collect()}) == modes
