"""Tests that every job with a reference SQL statement returns the same result as that SQL."""

import pytest

from coldstore.jobs import JOBS
from coldstore.statements import has_statement, statement
from tests.compare import assert_matches_sql
from tests.tables import write_inputs

JOBS_WITH_SQL = [name for name in JOBS if has_statement(name)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(JOBS[name](spark, data_dir), statement(name), data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables_without_broadcasts(
    spark, awkward_dir, no_broadcasts, name
):
    assert_matches_sql(JOBS[name](spark, awkward_dir), statement(name), awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "warehouse_deploy",
        "analysis_reports_export",
        "incremental_load",
        "dashboard_kpi_cards",
        "compliance_summary",
        "defrost_summary",
        "dataset_profile",
        "stream_hourly_metrics",
    ],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    data_dir = write_inputs(tmp_path)
    assert_matches_sql(JOBS[name](spark, data_dir), statement(name), data_dir)
