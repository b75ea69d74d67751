"""Tests that exports round-trip losslessly and are idempotent."""

import csv
import io
import json
from datetime import date

import pytest

from coldstore.jobs import JOBS
from coldstore.plans.exports import export_analyses
from coldstore.sources.csv_files import write_csv
from coldstore.sources.inputs import InputTables
from coldstore.statements import statement
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import parse_timestamp, create_df


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [None, "", " ", " a ", 'say "hi", then\\', "#1", "null", "ñ ⚠️"]
    texts += ["a\nb", "a\r\nb", "a\r"]
    rows = [
        (text, 0.1 + 0.2, parse_timestamp("2024-03-10 02:30:59.999999"), text)
        for text in texts
    ]
    rows.append((None, None, None, None))
    df = create_df(
        spark, "a string, x double, t timestamp_ntz, b string", rows
    ).coalesce(1)
    assert write_csv(df, str(tmp_path), "out").collect() == rows

    (csv_path,) = tmp_path.glob("out/*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert [row["a"] for row in csv.DictReader(csv_file)] == [
            row[0] or "" for row in rows
        ]


def test_export_refuses_to_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path), "out")
    assert (tmp_path / "out" / "notes.txt").exists()


def test_analysis_exports_match_reference_sql_and_are_sorted(
    spark, data_root, awkward_dir, tmp_path
):
    export_analyses(InputTables(spark, str(data_root / "sf0.001")), str(tmp_path))
    exports = export_analyses(InputTables(spark, awkward_dir), str(tmp_path))
    assert len(exports) == 11
    for name, exported_df in exports.items():
        assert_matches_sql(exported_df, statement(name), awkward_dir)

    def read_column(report, column):
        texts = (
            file.read_text("utf-8") for file in sorted(tmp_path.glob(f"{report}/*.csv"))
        )
        return [
            float(row[column])
            for text in texts
            for row in csv.DictReader(io.StringIO(text))
        ]

    ranks = read_column("efficiency_ranking", "efficiency_rank")
    assert len(set(ranks)) > 1 and ranks == sorted(ranks)
    for values in (
        read_column("improvement_opportunities", "improvement_potential"),
        read_column("temp_compliance", "temp_out_of_range_pct"),
    ):
        assert len(set(values)) > 1 and values == sorted(values, reverse=True)


def test_report_date_range_is_inclusive(spark, awkward_dir):
    date_range = {"first_day": date(2024, 1, 31), "last_day": date(2024, 2, 3)}
    report = JOBS["period_report_export"](spark, awkward_dir, **date_range)
    assert {row.day for row in report.collect()} == {
        date(2024, 2, 1),
        *date_range.values(),
    }


def test_kpi_publish_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = JOBS["kpi_publish"](spark, awkward_dir, str(tmp_path)).collect()
    assert_same_rows(
        JOBS["kpi_publish"](spark, awkward_dir, str(tmp_path)).collect(), first_run
    )

    lines = [
        line
        for file in tmp_path.glob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    expected = [
        {**row.asDict(), "report_date": str(row.report_date)} for row in first_run
    ]
    assert sorted(map(json.loads, lines), key=str) == sorted(expected, key=str)


def test_anomaly_report_registers_view_of_first_100_rows(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert JOBS["zscore_anomalies"](spark, data_dir).count() > 100
    assert_matches_sql(
        spark.table("first_anomalies"), statement("first_anomalies"), data_dir
    )


def test_validation_report_logs_kpi_row_count(spark, awkward_dir, caplog):
    with caplog.at_level("INFO", "coldstore"):
        report = JOBS["kpi_validation_report"](spark, awkward_dir)
    assert f"has {report.count()} rows" in caplog.text
