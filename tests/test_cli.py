"""Tests that the CLI exposes every job and forwards its options."""

from datetime import date

import pytest

from coldstore import cli
from coldstore.jobs import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_options_are_passed_as_job_arguments(spark, awkward_dir, tmp_path):
    period_args = ["--first-day", "2024-02-01", "--last-day", "2024-02-01"]
    output_args = ["--output-dir", str(tmp_path), "--save", str(tmp_path / "result")]
    cli.main(["period_report_export", awkward_dir, *period_args, *output_args])
    assert spark.read.parquet(str(tmp_path / "result")).first().day == date(2024, 2, 1)
    assert list(tmp_path.glob("period_2024-02-01_2024-02-01/*.csv"))


def test_results_can_be_sorted(awkward_dir, capsys):
    sort_args = ["--order-by", "readings", "--descending", "--rows", "1"]
    cli.main(["store_reference_audit", awkward_dir, *sort_args])
    assert "STUCK" in capsys.readouterr().out


def test_stream_respects_files_per_batch_option(awkward_dir, tmp_path):
    stream_args = ["--warehouse-dir", str(tmp_path), "--files-per-batch", "2"]
    cli.main(["stream_store_status", awkward_dir, *stream_args])
    assert len(list(tmp_path.glob("_streams/*/commits/[0-9]"))) == 2


def test_sql_command_can_query_tables_and_views(awkward_dir, tmp_path, capsys):
    cli.main(["warehouse_deploy", awkward_dir, "--warehouse-dir", str(tmp_path)])
    counts_match = "(SELECT count(*) FROM vw_benchmarking) = (SELECT count(*) FROM kpi_energy_monthly)"
    cli.main(
        ["sql", str(tmp_path), f"SELECT IF({counts_match}, 'they agree', '') AS answer"]
    )
    assert "they agree" in capsys.readouterr().out
