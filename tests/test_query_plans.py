"""Tests for the physical plan properties that the jobs rely on to scale."""

import io
import re
from contextlib import redirect_stdout
from datetime import date

import pytest

from coldstore.energy.consumption import build_period_report
from coldstore.jobs import JOBS
from coldstore.kpis.monthly import aggregate_store_months
from coldstore.plans.deployment import publish_dashboards
from coldstore.plans.serving import read_dashboards
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import READINGS, STORES


@pytest.fixture
def data(spark, data_root, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    return InputTables(spark, str(data_root / "sf0.001"))


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def find_readings_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and READINGS.name in line
    ]


def test_kpis_use_one_pruned_scan_and_shuffle_only_partial_aggregates(data):
    plan = get_query_plan(aggregate_store_months(data.readings, data.stores))
    (scan,) = find_readings_scans(plan)
    assert "measurement_id" not in scan and "voltage" not in scan
    assert len(re.findall(r"Exchange hashpartitioning.*\n.*partial_", plan)) == 1
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "name",
    [
        "compliance_summary",
        "defrost_summary",
        "alarm_episodes",
        "alarm_flag_audit",
        "temp_excursions",
        "rolling_temp_spikes",
        "temp_gap_fill",
        "meter_reconciliation",
    ],
)
def test_readings_are_scanned_once_without_python_udfs(data, name):
    plan = get_query_plan(JOBS[name](data.spark, data.folder))
    assert len(find_readings_scans(plan)) == 1
    assert "Python" not in plan


def test_daily_quality_scans_overlap_only_on_key_columns(data):
    scans = find_readings_scans(
        get_query_plan(JOBS["daily_data_quality"](data.spark, data.folder))
    )
    first_columns, second_columns = (
        {column for column in READINGS.columns if column in scan} for scan in scans
    )
    assert first_columns & second_columns == {"installation_id", "timestamp_utc"}


def test_running_total_branches_share_one_scan(data):
    result_df = JOBS["running_energy"](data.spark, data.folder)
    result_df.collect()
    final_plan, _, _ = get_query_plan(result_df).partition("== Initial Plan ==")
    assert len(find_readings_scans(final_plan)) == 1


@pytest.mark.parametrize(
    "name", ["efficiency_ranking", "failure_lead_up", "door_open_impact"]
)
def test_comparisons_and_time_ranges_use_equi_joins(data, no_broadcasts, name):
    plan = get_query_plan(JOBS[name](data.spark, data.folder))
    assert "Cartesian" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize(
    "name", ["temp_excursions", "rolling_temp_spikes", "temp_gap_fill"]
)
def test_shuffles_by_store_contain_only_partial_counts(data, no_broadcasts, name):
    plan = get_query_plan(JOBS[name](data.spark, data.folder))
    store_shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(installation_id#\d+, \d+\).*\n(.*)", plan
    )
    assert all("partial_count" in node for node in store_shuffle_inputs)


def test_period_filter_prunes_partitions_and_row_groups(data, warehouse):
    bronze_df = warehouse.table(READINGS).read()
    (scan,) = find_readings_scans(
        get_query_plan(
            build_period_report(bronze_df, date(2024, 2, 1), date(2024, 2, 2))
        )
    )
    assert re.search(r"PartitionFilters: \[[^]]*2024-02-01[^]]*2024-02-02", scan)
    assert re.search(r"PushedFilters: \[[^]]*LessThan\(timestamp_utc", scan)


@pytest.mark.parametrize(
    ("name", "period"),
    [
        ("vw_alarm_analysis", "date"),
        ("temp_compliance", "report_month"),
        ("defrost_efficiency", "report_month"),
        ("daily_energy_per_sqm", "day"),
    ],
)
def test_report_filter_prunes_warehouse_partitions(data, warehouse, name, period):
    warehouse.table(READINGS)
    warehouse.table(STORES)
    report_df = JOBS[name](data.spark, str(warehouse.location))
    (scan,) = find_readings_scans(
        get_query_plan(report_df.filter(report_df[period] == date(2024, 2, 1)))
    )
    assert re.search(r"PartitionFilters: \[[^]]*2024-02-01", scan)


def test_dashboards_prune_bronze_partitions_to_date_range(data, warehouse):
    publish_dashboards(warehouse)
    dashboards_df = read_dashboards(
        data.spark, warehouse.database, date(2024, 2, 1), date(2024, 2, 7)
    )
    scans = find_readings_scans(get_query_plan(dashboards_df))
    assert len(scans) == 2
    assert all(
        re.search(r"PartitionFilters: \[[^]]*2024-02-01[^]]*2024-02-07", scan)
        for scan in scans
    )
