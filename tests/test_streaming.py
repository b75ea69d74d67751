"""Test that streams match batch results regardless of arrival order, batching and crashes."""

import json
from datetime import UTC, date, datetime, timedelta
from functools import partial
from operator import itemgetter

import pytest

from coldstore.defaults import RUN_TIME
from coldstore.jobs import JOBS
from coldstore.plans.staging import REJECTED_DELIVERIES
from coldstore.sources.feeds import GATEWAY_MESSAGES, METER_FRAMES, STORE_REPORTS
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import READING_SUMMARY_COLUMNS, READINGS, STAGING
from coldstore.statements import statement
from coldstore.streaming.benchmark_board import REJECTED_REPORTS, parse_reports
from coldstore.streaming.hourly import HOURLY_TOTALS
from coldstore.streaming.runner import TriggerConfig
from coldstore.streaming.status_board import LATEST_READINGS, start_status
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.stops import run_with_crashes
from tests.tables import (
    parse_timestamp,
    append_input_rows,
    create_df,
    make_reading,
    store,
    write_inputs,
)

TABLES = generate_edge_case_tables()


def run_incrementally_with_crashes(warehouse, input_dir, job_name, *feeds):
    """Run the job on three out-of-order batches, crashing during each write of the first two."""
    feed_names = [feed.name for feed in feeds]
    static_tables = {
        table: rows for table, rows in TABLES.items() if table not in feed_names
    }
    data_dir = write_inputs(input_dir, **static_tables)
    run_job = partial(
        JOBS[job_name], warehouse.spark, data_dir, str(warehouse.location)
    )
    for batch_index in range(3):
        for feed in feeds:
            append_input_rows(input_dir, feed, TABLES[feed.name][batch_index::3])
        result_df = (
            run_with_crashes(run_job, warehouse) if batch_index < 2 else run_job()
        )
    return result_df


@pytest.mark.parametrize(
    ("name", "feeds"),
    [
        ("stream_hourly_metrics", [READINGS]),
        ("stream_month_to_date_kpis", [READINGS]),
        ("stream_store_status", [READINGS]),
        ("stream_temp_watch", [READINGS]),
        ("stream_connection_sessions", [READINGS]),
        ("stream_controller_meter_join", [GATEWAY_MESSAGES, METER_FRAMES]),
    ],
)
def test_stream_matches_sql_across_batches_and_crashes(
    warehouse, tmp_path, name, feeds
):
    result_df = run_incrementally_with_crashes(warehouse, tmp_path, name, *feeds)
    assert_matches_sql(result_df, statement(name), str(tmp_path))


def test_compaction_leaves_one_stored_row_per_hour(spark, awkward_dir, warehouse):
    warehouse_dir = str(warehouse.location)
    trigger = TriggerConfig(files_per_batch=1)
    hour_count = JOBS["stream_hourly_metrics"](
        spark, awkward_dir, warehouse_dir, trigger
    ).count()
    assert warehouse.table(HOURLY_TOTALS).read().count() > hour_count
    compact = partial(
        JOBS["hourly_metrics_compaction"], spark, awkward_dir, warehouse_dir
    )
    compacted_df = run_with_crashes(compact, warehouse)
    assert_matches_sql(compacted_df, statement("stream_hourly_metrics"), awkward_dir)
    assert warehouse.table(HOURLY_TOTALS).read().count() == hour_count


def test_each_critical_hour_is_alerted_once(warehouse, tmp_path):
    alerts = run_incrementally_with_crashes(
        warehouse, tmp_path, "stream_critical_alerts", READINGS
    ).collect()
    critical_hours = fetch_sql_rows(statement("stream_critical_alerts"), str(tmp_path))
    final_counts = {row[:4]: row[4] for row in critical_hours}
    assert_same_rows([alert[:4] for alert in alerts], final_counts)
    assert all(
        16 <= alert.alarms_when_raised <= final_counts[alert[:4]] for alert in alerts
    )
    assert any(alert.alarms_when_raised < final_counts[alert[:4]] for alert in alerts)


def test_ingest_appends_one_valid_record_per_new_id(warehouse, tmp_path):
    def is_valid(row):
        return (
            parse_timestamp("2024-01-01") <= row["timestamp_utc"] <= RUN_TIME
            and -40 <= row.get("temp_cabinet", 99) <= 10
            and row.get("power_consumption_kw", -1) >= 0
            and row.get("data_quality") in ("good", "suspect")
        )

    def to_summary_tuples(rows):
        return {tuple(map(row.get, READING_SUMMARY_COLUMNS)) for row in rows}

    appended_rows = run_incrementally_with_crashes(
        warehouse, tmp_path, "stream_ingest", STAGING
    ).collect()
    valid_rows = to_summary_tuples(filter(is_valid, TABLES[STAGING.name]))
    new_ids = {row[0] for row in valid_rows} - {
        row["measurement_id"] for row in TABLES[READINGS.name]
    }
    assert sorted(row.measurement_id for row in appended_rows) == sorted(new_ids)
    assert set(map(tuple, appended_rows)) <= valid_rows
    assert warehouse.table(READINGS).read().count() == len(TABLES[READINGS.name]) + len(
        new_ids
    )

    rejected_rows = (
        warehouse.table(REJECTED_DELIVERIES)
        .read()
        .select(*READING_SUMMARY_COLUMNS)
        .collect()
    )
    assert (
        set(map(tuple, rejected_rows))
        == to_summary_tuples(TABLES[STAGING.name]) - valid_rows
    )


def test_benchmark_board_keeps_latest_valid_report(warehouse, tmp_path):
    latest_reports, invalid_ids = {}, set()
    for report in sorted(
        TABLES[STORE_REPORTS.name], key=itemgetter("published_at", "report_id")
    ):
        try:
            store_id, day, kpi = json.loads(report["payload"]).values()
            latest_reports[store_id, date.fromisoformat(day).replace(day=1)] = (
                report["report_id"],
                kpi + 0.0,
            )
        except (TypeError, ValueError):
            invalid_ids.add(report["report_id"])
    cabinet_types = {
        row["installation_id"]: row["cabinet_type"]
        for row in TABLES["installation_metadata"]
    }
    expected = []
    for (store_id, month), (report_id, kpi) in latest_reports.items():
        lower_kpi_count = sum(
            m == month and other_kpi < kpi
            for (_, m), (_, other_kpi) in latest_reports.items()
        )
        expected.append(
            (
                store_id,
                month,
                report_id,
                kpi,
                cabinet_types.get(store_id),
                lower_kpi_count + 1,
            )
        )

    board_df = run_incrementally_with_crashes(
        warehouse, tmp_path, "stream_benchmark_board", STORE_REPORTS
    )
    assert_same_rows(board_df.collect(), expected)
    assert {
        row.report_id for row in warehouse.table(REJECTED_REPORTS).read().collect()
    } == invalid_ids


def test_parse_reports_enforces_strict_json_and_types(spark):
    # All payloads are synthetic; the invalid ones are deliberately malformed.
    def make_payload(store_id='"A"', day='"2023-05-09"', kpi="1.5", extra_fields=""):
        fields = f'"installation_id": {store_id}, "report_date": {day}'
        return f'{{{fields}, "kpi_energy_per_sqm_monthly": {kpi}{extra_fields}}}'

    valid = [
        make_payload(),
        f" {make_payload()}\n",
        make_payload(kpi="15e-1"),
        make_payload(extra_fields=', "x": ["}"]'),
    ]
    invalid = [
        *(
            make_payload(store_id=store_id)
            for store_id in ("7", '""', "null", '["A"]', "'A'")
        ),
        *(
            make_payload(day=day)
            for day in ('"2023-5-9"', '"2023-02-29"', '"2023-05-09 "', "20230509")
        ),
        *(
            make_payload(kpi=kpi)
            for kpi in ('"1.5"', "NaN", "true", "[1]", "01", "null")
        ),
        *(
            make_payload() + suffix
            for suffix in ("x", "}", "]", ",1", ', "a": 1', make_payload())
        ),
        make_payload(day='"0000-01-01"'),
        make_payload().replace("report_date", "Report_Date"),
        f"[{make_payload()}]",
        make_payload()[:-1],
        "",
        None,
    ]
    parsed_rows = (
        parse_reports(create_df(spark, "payload string", zip(valid + invalid)))
        .dropna()
        .collect()
    )
    assert parsed_rows == [(payload, "A", date(2023, 5, 1), 1.5) for payload in valid]


def test_late_readings_merge_sessions_and_clear_flagged_windows(
    spark, warehouse, tmp_path
):
    def run_job(job_name):
        return JOBS[job_name](
            spark,
            str(tmp_path),
            str(warehouse.location),
            TriggerConfig(files_per_batch=1),
        )

    warm_readings = [
        make_reading(
            "A", parse_timestamp("2024-01-01 23:55", minutes), temp_cabinet=7.0
        )
        for minutes in (0, 10)
    ]
    write_inputs(
        tmp_path, installation_metadata=[store("A")], sensor_measurements=warm_readings
    )
    assert (
        run_job("stream_connection_sessions").count(),
        run_job("stream_temp_watch").count(),
    ) == (2, 4)

    append_input_rows(tmp_path, READINGS, [make_reading("A", "2031-01-01")])
    append_input_rows(
        tmp_path, READINGS, [make_reading("A", "2024-01-02 00:00", temp_cabinet=3.0)]
    )
    sessions = sorted(run_job("stream_connection_sessions").collect())
    assert [session.readings for session in sessions] == [3, 1]
    (window,) = run_job("stream_temp_watch").collect()
    assert window.window_start == parse_timestamp("2024-01-01 23:30")


def test_stream_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        InputTables(spark, str(tmp_path)).stream(READINGS)


def test_state_partition_count_matches_shuffle_partitions(
    spark, awkward_dir, tmp_path, configure
):
    num_partitions = spark.sparkContext.defaultParallelism + 5
    configure("spark.sql.shuffle.partitions", str(num_partitions))
    JOBS["stream_store_status"](spark, awkward_dir, str(tmp_path))
    assert len(list(tmp_path.glob("_streams/*/state/0/[0-9]*"))) == num_partitions


def test_long_running_stream_reads_warehouse_appends_up_to_current_time(
    spark, warehouse
):
    bronze_table = warehouse.table(READINGS)
    now = datetime.now(UTC).replace(tzinfo=None)
    readings_df = InputTables(spark, str(warehouse.location)).stream(READINGS)
    query = start_status(
        readings_df, warehouse, RUN_TIME, TriggerConfig(every="1 second")
    )
    try:
        rows = [make_reading("A", now), make_reading("A", now + timedelta(hours=1))]
        bronze_table.append(create_df(spark, READINGS, rows))
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.table(LATEST_READINGS).read().first().timestamp_utc == now
