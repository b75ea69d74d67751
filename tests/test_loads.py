"""Tests for batch loads: side effects, crash recovery and idempotency."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from coldstore.defaults import RUN_TIME
from coldstore.gateways.buffers import REJECTED_RECORDS
from coldstore.gateways.csv_exports import (
    IMPORTED_READINGS,
    REJECTED_LINES,
    import_lines,
    read_export_files,
)
from coldstore.gateways.meter_frames import REJECTED_FRAMES
from coldstore.jobs import JOBS
from coldstore.plans.serving import read_dashboards
from coldstore.plans.silver import (
    MINUTE_READINGS,
    REJECTED_READINGS,
    deduplicate_by_minute,
)
from coldstore.plans.staging import REJECTED_DELIVERIES
from coldstore.plans.store_master import REJECTED_ENTRIES
from coldstore.plans.uploads import REJECTED_UPLOADS
from coldstore.sources.feeds import STORE_ENTRIES, UPLOADS, WATERMARKS
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import KPIS, READINGS, STAGING, STORES
from coldstore.statements import statement
from tests.compare import assert_matches_sql, assert_same_rows
from tests.stops import SimulatedCrash, clear_catalog, run_with_crashes, torn_write
from tests.tables import (
    parse_timestamp,
    append_input_rows,
    create_df,
    make_reading,
    store,
    write_inputs,
)


def make_job_runner(warehouse, job_name, data_dir):
    return partial(JOBS[job_name], warehouse.spark, data_dir, str(warehouse.location))


def list_partition_files(warehouse, table_def, partition=""):
    return {
        file
        for file in warehouse.table(table_def).read().inputFiles()
        if partition in file
    }


@pytest.fixture
def two_months(spark, tmp_path):
    """Write January and February inputs for two stores. Only one staged row is new and valid."""
    readings = [
        make_reading(
            store_id,
            parse_timestamp(month, minute),
            energy_consumption_kwh=100.0 * minute,
        )
        for store_id in "AB"
        for month in ("2024-01-05", "2024-02-05")
        for minute in (0, 1)
    ]
    staged_rows = [
        readings[0],
        make_reading("A", "2024-01-06", data_quality="bad"),
        make_reading("A", "2024-02-06", energy_consumption_kwh=300.0),
    ]
    return write_inputs(
        tmp_path / "input",
        installation_metadata=[store("A"), store("B")],
        sensor_measurements=readings,
        sensor_measurements_staging=staged_rows,
        sensor_uploads=[make_reading("B", "2024-03-01", ventilator_state=True)],
    )


@pytest.mark.parametrize(
    ("name", "quarantine", "reasons"),
    [
        ("warehouse_deploy", None, None),
        ("staging_merge", None, None),
        ("incremental_load", None, None),
        ("kpi_month_update", None, None),
        (
            "installation_upsert",
            REJECTED_ENTRIES,
            "installation_id cabinet_type square_meters",
        ),
        ("silver_promotion", REJECTED_READINGS, "timestamp temperature power quality"),
        ("gateway_buffer_split", REJECTED_RECORDS, "record timestamp_utc"),
        ("meter_frame_decode", REJECTED_FRAMES, "bad_length bad_word"),
        ("gateway_csv_import", REJECTED_LINES, "bad_format impossible_time"),
        ("gateway_staging_load", REJECTED_FRAMES, "bad_length bad_word"),
    ],
)
def test_loads_are_idempotent_across_crashes_and_reruns(
    awkward_dir, warehouse, name, quarantine, reasons
):
    def collect_rejected_rows():
        return warehouse.table(quarantine).read().collect() if quarantine else []

    run_job = make_job_runner(warehouse, name, awkward_dir)
    assert_matches_sql(
        run_with_crashes(run_job, warehouse), statement(name), awkward_dir
    )
    rejected_rows = collect_rejected_rows()
    assert {row.rejection_reason for row in rejected_rows} == set(
        (reasons or "").split()
    )

    assert_matches_sql(run_job(), statement(name), awkward_dir)
    assert_same_rows(collect_rejected_rows(), rejected_rows)


def test_refresh_overwrites_only_months_with_new_readings(two_months, warehouse):
    make_job_runner(warehouse, "warehouse_deploy", two_months)()
    january_files, february_files = (
        list_partition_files(warehouse, KPIS, month) for month in ("2024-01", "2024-02")
    )

    refresh = make_job_runner(warehouse, "kpi_scheduled_refresh", two_months)
    refreshed_df = refresh().filter("month(report_month) = 2")
    ratios = dict(
        refreshed_df.select("new_readings", "energy_efficiency_ratio").collect()
    )
    assert ratios == {1: 1.5, 0: 0.5}
    assert list_partition_files(warehouse, KPIS, "2024-01") == january_files
    assert list_partition_files(warehouse, KPIS, "2024-02").isdisjoint(february_files)

    files_before_rerun = list_partition_files(warehouse, KPIS) | list_partition_files(
        warehouse, READINGS
    )
    assert {row.new_readings for row in refresh().collect()} == {0}
    assert (
        list_partition_files(warehouse, KPIS)
        | list_partition_files(warehouse, READINGS)
        == files_before_rerun
    )
    assert warehouse.table(REJECTED_DELIVERIES).read().count() == 1


@pytest.mark.parametrize("write", [2, 3], ids=["during the merge", "after the merge"])
def test_refresh_completes_pending_months_after_crash(awkward_dir, warehouse, write):
    make_job_runner(warehouse, "warehouse_deploy", awkward_dir)()
    refresh = make_job_runner(warehouse, "kpi_scheduled_refresh", awkward_dir)
    with pytest.raises(SimulatedCrash), torn_write(write):
        refresh()
    clear_catalog(warehouse)
    assert_matches_sql(refresh(), statement("kpi_scheduled_refresh"), awkward_dir)


def test_month_update_rewrites_one_partition(two_months, warehouse):
    make_job_runner(warehouse, "kpi_monthly", two_months)()
    assert make_job_runner(warehouse, "kpi_monthly", two_months)().count() == 4
    update = make_job_runner(warehouse, "kpi_month_update", two_months)
    files_before = list_partition_files(warehouse, KPIS)

    update(month=date(2023, 6, 1))
    assert list_partition_files(warehouse, KPIS) == files_before
    update()
    assert list_partition_files(warehouse, KPIS) & files_before == list_partition_files(
        warehouse, KPIS, "2024-01"
    )
    audit_df = (
        warehouse.table(KPIS).read().select("calculated_at", "calculation_source")
    )
    assert audit_df.collect() == [(RUN_TIME, "kpi_monthly")] * 4


def test_incremental_load_advances_watermark_once(awkward_dir, warehouse):
    load = make_job_runner(warehouse, "incremental_load", awkward_dir)
    load()
    new_watermark = load().first().new_watermark
    assert warehouse.table(WATERMARKS).read().filter("run_id > 3").collect() == [
        (4, new_watermark)
    ]


def test_retention_permanently_drops_only_expired_partitions(two_months, warehouse):
    make_job_runner(warehouse, "bronze_table_build", two_months)()
    february_files = list_partition_files(warehouse, READINGS, "2024-02")
    expire = partial(
        make_job_runner(warehouse, "retention_expiry", two_months),
        run_date=date(2026, 2, 4),
    )
    retained_row = (date(2024, 2, 5), 4, 4, False)
    assert sorted(expire().collect()) == [(date(2024, 1, 5), 4, 0, True), retained_row]

    clear_catalog(warehouse)
    assert expire().collect() == [retained_row]
    assert list_partition_files(warehouse, READINGS) == february_files


@pytest.mark.parametrize("same_run", [True, False])
def test_table_streams_and_loads_are_consistent_after_expiry(
    spark, two_months, warehouse, monkeypatch, same_run
):
    make_job_runner(warehouse, "bronze_table_build", two_months)()
    if not same_run:
        monkeypatch.setattr("coldstore.sources.folders._OWN_FOLDERS", set())
    make_job_runner(warehouse, "retention_expiry", two_months)()
    bronze_table = warehouse.table(READINGS)
    assert (bronze_table.location / "partition_day=2024-01-05").exists() != same_run
    hourly_rows = JOBS["stream_hourly_metrics"](
        spark, str(warehouse.location)
    ).collect()
    assert sum(row.readings for row in hourly_rows) == bronze_table.read().count() == 4

    append_input_rows(Path(two_months), UPLOADS, [make_reading("B", "2021-03-01")])
    for job_name in ("staging_merge", "staging_merge", "sensor_append_load"):
        make_job_runner(warehouse, job_name, two_months)()
    assert bronze_table.read().count() == 6
    assert not (bronze_table.location / "partition_day=2024-01-06").exists()
    for quarantine, expected_count in ((REJECTED_DELIVERIES, 2), (REJECTED_UPLOADS, 1)):
        reasons_df = warehouse.table(quarantine).read().select("rejection_reason")
        assert reasons_df.collect() == [("expired",)] * expected_count


def test_silver_drops_day_whose_readings_are_no_longer_accepted(
    spark, warehouse, tmp_path
):
    rows = [make_reading("A", "2024-03-01"), make_reading("A", "2024-04-03")]
    data_dir = write_inputs(tmp_path, sensor_measurements=rows)
    promote = make_job_runner(warehouse, "silver_promotion", data_dir)
    promote(run_time=parse_timestamp("2024-04-05"))
    assert [row.outcome for row in sorted(promote().collect())] == [
        "accepted",
        "timestamp",
    ]


def test_kpis_of_inactive_stores_are_retained_only_for_expired_months(
    two_months, warehouse
):
    for job_name in ("warehouse_deploy", "retention_expiry"):
        make_job_runner(warehouse, job_name, two_months)()
    warehouse.table(STORES).rewrite(
        lambda stores_df: stores_df.withColumn("is_active", F.lit(False))
    )
    kpis_df = make_job_runner(warehouse, "kpi_monthly", str(warehouse.location))()
    assert [row.report_month for row in kpis_df.collect()] == [date(2024, 1, 1)] * 2


def test_refresh_includes_all_stores_after_upsert_crash(spark, warehouse, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        installation_metadata=map(store, "ABCDEFGH"),
        sensor_measurements=[
            make_reading(store_id, "2024-03-01") for store_id in "ABCDEFGH"
        ],
        sensor_measurements_staging=[make_reading("A", "2024-03-02")],
    )
    append_input_rows(
        tmp_path, STORE_ENTRIES, [store("A", entry_id=1, entered_at=RUN_TIME)]
    )
    make_job_runner(warehouse, "warehouse_deploy", data_dir)()
    with pytest.raises(SimulatedCrash, match=STORES.name), torn_write(2):
        make_job_runner(warehouse, "installation_upsert", data_dir)()
    assert (
        make_job_runner(
            clear_catalog(warehouse), "kpi_scheduled_refresh", data_dir
        )().count()
        == 8
    )


def test_later_loads_and_restatements_are_visible_to_reports_and_other_sessions(
    spark, two_months, warehouse
):
    def read_february_dashboards():
        return read_dashboards(
            reader_session, warehouse.database, date(2024, 2, 1), date(2024, 2, 29)
        )

    append_input_rows(
        Path(two_months),
        READINGS,
        [make_reading("B", "2024-02-05", temp_cabinet=-20.0)],
    )
    make_job_runner(warehouse, "warehouse_deploy", two_months)()
    reader_session = spark.newSession()
    assert (
        read_february_dashboards().filter("view_name = 'vw_hourly_metrics'").count()
        == 2
    )
    for job_name in ("staging_merge", "kpi_month_update"):
        make_job_runner(warehouse, job_name, two_months)()
    assert (
        read_february_dashboards().filter("view_name = 'vw_hourly_metrics'").count()
        == 3
    )
    for report_df in (
        read_february_dashboards(),
        JOBS["vw_kpis_with_metadata"](spark, str(warehouse.location)),
    ):
        assert report_df.agg(F.max("energy_efficiency_ratio")).first()[
            0
        ] == pytest.approx(1.2)


@pytest.mark.parametrize("name", ["dashboard_refresh", "kpi_history_reports"])
def test_serving_jobs_are_idempotent(awkward_dir, warehouse, name):
    make_job_runner(warehouse, name, awkward_dir)()
    rerun_df = make_job_runner(clear_catalog(warehouse), name, awkward_dir)()
    assert_matches_sql(rerun_df, statement(name), awkward_dir)


def test_accepted_gateway_readings_are_loaded_into_bronze_once(
    spark, data_root, warehouse
):
    data_dir = str(data_root / "sf0.001")
    make_job_runner(warehouse, "gateway_staging_load", data_dir)()
    staged_df = make_job_runner(warehouse, "gateway_staging_load", data_dir)()
    outcome_counts = dict(staged_df.groupBy("outcome").count().collect())
    inserted_count = (
        warehouse.table(READINGS).read().count()
        - InputTables(spark, data_dir).readings.count()
    )
    assert inserted_count == outcome_counts.pop("accepted") > 0
    outcome_counts.pop("present", 0)
    assert warehouse.table(REJECTED_DELIVERIES).read().count() == sum(
        outcome_counts.values()
    )


def test_ingest_returns_only_rows_it_inserted_from_warehouse_staging(
    spark, two_months, warehouse
):
    make_job_runner(warehouse, "warehouse_deploy", two_months)()
    ingest = make_job_runner(warehouse, "stream_ingest", str(warehouse.location))
    new_reading = make_reading("A", "2024-03-01")
    already_loaded_reading = make_reading("B", "2024-03-01")
    warehouse.table(STAGING).append(create_df(spark, STAGING, [new_reading]))
    ingest()
    for table_def in (READINGS, STAGING):
        warehouse.table(table_def).append(
            create_df(spark, table_def, [already_loaded_reading])
        )
    assert [row.measurement_id for row in ingest().collect()] == [
        new_reading["measurement_id"]
    ]


def test_upload_resumes_after_crash_without_duplicates(spark, awkward_dir, warehouse):
    load = make_job_runner(warehouse, "sensor_append_load", awkward_dir)
    run_with_crashes(load, warehouse)
    assert load().isEmpty()

    inputs = InputTables(spark, awkward_dir)
    bronze_df, rejected_df = (
        warehouse.table(table_def).read() for table_def in (READINGS, REJECTED_UPLOADS)
    )
    assert (
        bronze_df.count() + rejected_df.count()
        == inputs.readings.count() + inputs.read(UPLOADS).count()
    )
    preexisting_df = bronze_df.filter("NOT startswith(measurement_id, 'u')")
    assert set(
        preexisting_df.select("ventilator_state", "condenser_state").collect()
    ) == {(None, None)}


def test_upload_is_appended_even_if_bronze_has_identical_row(spark, tmp_path):
    duplicate = make_reading("A", "2024-03-01", ingestion_timestamp=RUN_TIME)
    data_dir = write_inputs(
        tmp_path, sensor_measurements=[duplicate], sensor_uploads=[duplicate, duplicate]
    )
    appended_rows = JOBS["sensor_append_load"](spark, data_dir).collect()
    assert [row.energy_consumption_kwh for row in appended_rows] == [0.2, 0.2]


def test_compaction_is_idempotent(awkward_dir, warehouse):
    make_job_runner(warehouse, "minute_grain_compaction", awkward_dir)()
    compacted_df = warehouse.table(MINUTE_READINGS).read()
    recompacted_df = deduplicate_by_minute(compacted_df).select(READINGS.columns)
    assert_same_rows(
        recompacted_df.collect(), compacted_df.select(READINGS.columns).collect()
    )


def test_sequential_jobs_share_warehouse_state(spark, two_months, warehouse):
    for job_name in (
        "warehouse_deploy",
        "sensor_append_load",
        "staging_merge",
        "warehouse_deploy",
    ):
        counts_df = make_job_runner(warehouse, job_name, two_months)()
    assert dict(counts_df.collect())[READINGS.name] == 8 + 1 + 2
    assert spark.table(f"{warehouse.database}.vw_benchmarking").count() == 5
    assert (
        JOBS["dataset_profile"](spark, str(warehouse.location)).first().total_rows == 11
    )


def test_deployed_views_match_reference_sql(spark, awkward_dir, warehouse):
    for name, _ in make_job_runner(
        warehouse, "warehouse_deploy", awkward_dir
    )().collect():
        if name.startswith("vw_"):
            view_df = spark.newSession().table(f"{warehouse.database}.{name}")
            result_df = view_df.drop("date") if name == "vw_hourly_metrics" else view_df
            assert_matches_sql(result_df, statement(name), awkward_dir)


def test_overlapping_export_files_are_deduplicated(spark, warehouse, tmp_path):
    # All lines are synthetic, and the last one is intentionally malformed.
    lines = [
        f"A,2024-01-01 00:0{minute}:00,1.5,2,0.9,1,1,0,-3.5,1" for minute in range(3)
    ]
    lines.append("A,20")
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for file_name, file_lines in (("first.csv", lines[:2]), ("second.csv", lines[1:])):
        (export_dir / file_name).write_text(
            "\r\n".join(["installation_id,timestamp_utc", *file_lines])
        )
        import_lines(warehouse, read_export_files(spark, str(export_dir)))
    assert warehouse.table(IMPORTED_READINGS).read().count() == 3
    (rejected_row,) = warehouse.table(REJECTED_LINES).read().collect()
    assert (
        rejected_row.file_name.endswith("second.csv")
        and rejected_row.line_text == "A,20"
    )
