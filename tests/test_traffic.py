"""Test the total rows each job reads and writes relative to the size of the stored history."""

from functools import partial

import pytest

from coldstore.jobs import JOBS
from coldstore.sources.tables import READINGS, STAGING
from tests.tables import (
    parse_timestamp,
    append_input_rows,
    make_reading,
    store,
    write_inputs,
)
from tests.traffic import counting_rows

STORES, DAYS, MINUTES = 25, 10, 240
HISTORY_ROW_COUNT = STORES * DAYS * MINUTES


@pytest.fixture(scope="module")
def history():
    return [
        make_reading(
            f"S{store_index}",
            parse_timestamp("2024-03-01", 1440 * day + minute),
            energy_consumption_kwh=float(store_index * minute),
            door_open=minute % 50 == 0,
            alarm_high_temp=minute % 60 == 0,
        )
        for store_index in range(STORES)
        for day in range(DAYS)
        for minute in range(MINUTES)
    ]


@pytest.fixture
def data_dir(spark, tmp_path, history):
    return write_inputs(
        tmp_path / "input",
        installation_metadata=[
            store(f"S{store_index}") for store_index in range(STORES)
        ],
        sensor_measurements=history,
        sensor_measurements_staging=[make_reading("S0", "2024-03-20")],
        sensor_uploads=make_late_readings(),
    )


def make_late_readings():
    return [
        make_reading(f"S{day}", parse_timestamp("2024-03-01 00:30", 1440 * day))
        for day in range(DAYS)
    ]


def measure_job_io(spark, job_name, *args):
    with counting_rows(spark) as metrics:
        JOBS[job_name](spark, *args).collect()
    return metrics


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("analysis_reports_export", 2),
        ("store_drill_through", 2),
        ("rolling_temp_spikes", 1),
        ("door_open_impact", 1),
        ("sensor_health_audit", 1),
    ],
)
def test_readings_scan_count(spark, data_dir, name, scans):
    assert measure_job_io(spark, name, data_dir).read // HISTORY_ROW_COUNT == scans


def test_salted_join_counts_hot_keys_once(spark, data_dir, no_broadcasts):
    assert (
        measure_job_io(spark, "hourly_temp_trend", data_dir).read // HISTORY_ROW_COUNT
        == 2
    )


def test_warehouse_kpi_reports_do_not_scan_bronze(spark, data_dir, warehouse):
    JOBS["warehouse_deploy"](spark, data_dir, str(warehouse.location))
    for job_name in (
        "kpi_baseline",
        "kpi_validation_report",
        "efficiency_ranking",
        "best_practice",
        "improvement_opportunities",
        "vw_benchmarking",
        "energy_intensity_trend",
        "vw_kpis_with_metadata",
        "dashboard_kpi_cards",
        "dashboard_slicer_totals",
        "kpi_publish",
    ):
        assert (
            measure_job_io(spark, job_name, str(warehouse.location)).read
            < HISTORY_ROW_COUNT / 100
        )


def test_append_reads_back_only_appended_rows(spark, data_dir, warehouse):
    JOBS["bronze_table_build"](spark, data_dir, str(warehouse.location))
    assert (
        measure_job_io(
            spark, "sensor_append_load", data_dir, str(warehouse.location)
        ).read
        < 500
    )


@pytest.mark.parametrize(
    ("name", "feed", "most_read"),
    [
        ("stream_hourly_metrics", READINGS, 5 * DAYS),
        ("stream_connection_sessions", READINGS, 5 * DAYS),
        ("stream_critical_alerts", READINGS, HISTORY_ROW_COUNT / 50),
        ("stream_ingest", STAGING, HISTORY_ROW_COUNT / 10),
    ],
)
def test_late_batch_io_is_bounded(
    spark, data_dir, tmp_path, warehouse, name, feed, most_read
):
    run_job = partial(JOBS[name], spark, data_dir, str(warehouse.location))
    run_job()
    append_input_rows(
        tmp_path / "input",
        feed,
        [row | {"alarm_high_temp": True} for row in make_late_readings()],
    )
    with counting_rows(spark) as metrics:
        run_job()
    assert DAYS <= metrics.written <= 5 * DAYS and metrics.read <= most_read
