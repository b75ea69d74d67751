"""Test constant sensor series, split across files to force Spark to merge partial aggregates."""

from random import Random

import pytest

from coldstore.anomalies.zscores import compute_store_statistics
from coldstore.jobs import JOBS
from coldstore.operators.totals import aggregate_store_hours
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import READINGS
from tests.compare import assert_same_rows
from tests.tables import (
    parse_timestamp,
    append_input_rows,
    make_reading,
    store,
    write_inputs,
)

STORE_NAMES = [f"S{index}" for index in range(100)]


@pytest.fixture
def stuck(spark, tmp_path, configure):
    """Return a function that writes 100 stores with the given sensors held constant per store."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def write_dataset(*stuck_sensors):
        rng, rows = Random(0), []
        noisy_sensors = (
            "temp_cabinet",
            "temp_ambient",
            "pressure_suction",
            "power_consumption_kw",
        )
        for store_id in STORE_NAMES:
            stuck_values = dict.fromkeys(stuck_sensors, round(rng.uniform(1, 30), 1))
            for minute in range(rng.randrange(40, 120)):
                noise = {sensor: rng.uniform(1, 2) for sensor in noisy_sensors}
                rows.append(
                    make_reading(
                        store_id,
                        parse_timestamp("2024-01-31 23:40", minute),
                        **noise | stuck_values,
                    )
                )
        write_inputs(tmp_path, installation_metadata=map(store, STORE_NAMES))
        for file_index in range(3):
            append_input_rows(tmp_path, READINGS, rows[file_index::3])
        return str(tmp_path)

    return write_dataset


def test_stuck_sensor_produces_no_anomalies(spark, stuck):
    data_dir = stuck("temp_cabinet")
    for job_name in ("zscore_anomalies", "first_anomalies", "multivariate_anomalies"):
        assert JOBS[job_name](spark, data_dir).isEmpty()


def test_statistics_match_for_hourly_aggregates_and_raw_readings(spark, stuck):
    inputs = InputTables(spark, stuck("power_consumption_kw"))
    merged_stats = compute_store_statistics(
        aggregate_store_hours(inputs.readings, inputs.stores)
    ).collect()
    assert_same_rows(merged_stats, compute_store_statistics(inputs.readings).collect())
    assert {row.stddev_power for row in merged_stats} == {0}


def test_constant_ambient_temperature_produces_no_regression(spark, stuck):
    assert JOBS["ambient_normalized_power"](spark, stuck("temp_ambient")).isEmpty()


def test_constant_power_produces_zero_slope_and_null_r_squared(spark, stuck):
    fits = JOBS["ambient_normalized_power"](
        spark, stuck("power_consumption_kw")
    ).collect()
    assert [(fit.kw_per_degree, fit.r_squared) for fit in fits] == [(0, None)] * len(
        STORE_NAMES
    )


def test_audit_detects_stuck_sensor_across_midnight(spark, stuck):
    audit_rows = JOBS["sensor_health_audit"](spark, stuck("temp_cabinet")).collect()
    stuck_rows = [row for row in audit_rows if row.status == "stuck"]
    assert [row.sensor for row in stuck_rows] == ["temp_cabinet"] * len(STORE_NAMES)
    assert all(row.longest_run_min == row.valued_minutes for row in stuck_rows)
    assert {row.status for row in audit_rows if row.sensor == "voltage"} == {"dead"}
