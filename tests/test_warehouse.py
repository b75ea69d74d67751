"""Test table definitions, storage layout, and recovery after a crash or session restart."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from coldstore.plans.deployment import (
    bronze_table_build,
    newest_partitions,
    schema_report,
)
from coldstore.sources import warehouse as warehouse_module
from coldstore.sources.definitions import DAY_PARTITION, Field, TableDefinition
from coldstore.sources.folders import get_checkpoint_folder, create_scratch_folder
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import KPIS, READINGS, STAGING, STORES
from coldstore.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.stops import SimulatedCrash, clear_catalog, torn_write
from tests.tables import append_input_rows, create_df, make_reading, store


def test_append_fills_missing_columns_with_defaults(spark, warehouse):
    stores_table = warehouse.table(STORES)
    partial_schema = "installation_id string, cabinet_type string, square_meters double, country string"
    stores_table.append(create_df(spark, partial_schema, [("A", "meat", 80.0, None)]))
    row = stores_table.read().first()
    assert (row.country, row.city, row.energy_meter_model) == (None, None, "CVM-MINI")
    assert row.is_active and row.created_at is not None


def test_null_in_required_column_fails_entire_write(spark, warehouse):
    bronze_table = warehouse.table(READINGS)
    readings_df = create_df(
        spark,
        READINGS,
        [make_reading("A", "2024-01-01"), make_reading(None, "2024-01-02")],
    )
    with pytest.raises(SparkRuntimeException, match="installation_id must not be null"):
        bronze_table.append(readings_df)
    assert bronze_table.read().count() == 0


def test_catalog_stores_table_properties_and_description(spark, warehouse):
    table_name = warehouse.table(KPIS).name
    assert (
        dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect())["layer"] == "gold"
    )
    assert spark.catalog.getTable(table_name).description == KPIS.description


def test_schema_report_lists_stored_columns(spark, data_root):
    data_dir = data_root / "sf0.001"
    report = schema_report(spark, str(data_dir)).collect()
    bronze_dtypes = [row[1:3] for row in report if row.table_name == READINGS.name]
    assert_same_rows(
        bronze_dtypes, spark.read.parquet(f"{data_dir}/{READINGS.name}.parquet").dtypes
    )
    assert (KPIS.name, "report_month", "date") in [row[:3] for row in report]
    assert (KPIS.name, "alarm_count", "bigint") in [row[:3] for row in report]
    assert len(report) == 46 and all(row.description for row in report)


def test_schema_report_raises_on_missing_column(spark, tmp_path):
    append_input_rows(
        tmp_path, TableDefinition(READINGS.name, "", READINGS.fields[:-1]), []
    )
    with pytest.raises(ValueError, match="source_system"):
        schema_report(spark, str(tmp_path))


@pytest.mark.parametrize("small_write_bytes", [0, 10**9])
def test_bronze_stores_input_partitioned_by_day_and_sorted(
    spark, awkward_dir, tmp_path, monkeypatch, small_write_bytes
):
    monkeypatch.setattr(warehouse_module, "_SMALL_WRITE_BYTES", small_write_bytes)
    warehouse_dir = tmp_path / "ware house's"
    bronze_table_build(spark, awkward_dir, str(warehouse_dir))
    report = bronze_table_build(spark, awkward_dir, str(warehouse_dir)).collect()

    warehouse = Warehouse(spark, str(warehouse_dir))
    stored_df = warehouse.table(READINGS).read().select(READINGS.columns)
    assert_same_rows(
        stored_df.collect(), InputTables(spark, awkward_dir).readings.collect()
    )
    assert spark.table(f"{warehouse.database}.{STAGING.name}").isEmpty()

    daily_counts_sql = "select strftime(timestamp_utc, '%Y%m%d'), count(*) from sensor_measurements group by 1"
    assert_same_rows(
        [row[:2] for row in report], fetch_sql_rows(daily_counts_sql, awkward_dir)
    )
    files = list(Path(warehouse_dir, READINGS.name).glob("*/*.parquet"))
    assert sum(row.size_gb for row in report) == pytest.approx(
        sum(file.stat().st_size for file in files) / 1e9
    )
    for file in files:
        cluster_keys = list(
            zip(*pq.ParquetFile(file).read(READINGS.cluster_by).to_pydict().values())
        )
        assert cluster_keys == sorted(cluster_keys)

    latest_partitions = newest_partitions(
        spark, awkward_dir, str(warehouse_dir)
    ).collect()
    assert latest_partitions == sorted(report, reverse=True)[:10]


def test_schema_and_partition_changes_persist_after_catalog_reset(spark, warehouse):
    bronze_table = warehouse.table(READINGS)
    bronze_table.append(
        create_df(
            spark,
            READINGS,
            [make_reading("A", "2024-01-01"), make_reading("B", "2024-01-02")],
        )
    )
    bronze_table.add_columns([Field("fan speed", "int", "The fan's speed")])
    new_readings_df = create_df(spark, READINGS, [make_reading("C", "2024-01-02")])
    bronze_table.append(new_readings_df.withColumn("fan speed", F.lit(7)))
    assert bronze_table.drop_partitions_before(date(2024, 1, 2)) == [date(2024, 1, 1)]

    reloaded_df = clear_catalog(warehouse).table(READINGS).read()
    assert dict(reloaded_df.select("installation_id", "fan speed").collect()) == {
        "B": None,
        "C": 7,
    }


def test_fill_once_skips_populated_table(spark, warehouse):
    stores_table = warehouse.table(STORES)
    stores_table.append(create_df(spark, STORES, [store("A")]))
    stores_table.fill_once(lambda: create_df(spark, STORES, [store("B")]))
    assert [row.installation_id for row in stores_table.read().collect()] == ["A"]


def test_next_write_recovers_interrupted_rewrite_exactly_once(spark, warehouse):
    stores_table = warehouse.table(STORES)
    stores_table.append(create_df(spark, STORES, map(store, "ABCDEFGH")))
    with pytest.raises(SimulatedCrash), torn_write(1):
        stores_table.rewrite(lambda df: df.withColumn("city", F.lit("Salta")))
    assert spark.table(stores_table.name).count() < stores_table.read().count() == 8

    stores_table = clear_catalog(warehouse).table(STORES)
    for store_id in "YZ":
        stores_table.append(create_df(spark, STORES, [store(store_id)]))
    cities = dict(stores_table.read().select("installation_id", "city").collect())
    assert cities == {**dict.fromkeys("ABCDEFGH", "Salta"), "Y": None, "Z": None}


def test_orphaned_task_output_is_not_committed(spark, warehouse):
    bronze_table = warehouse.table(READINGS)
    readings_df = create_df(spark, READINGS, [make_reading("A", "2024-01-01")])
    orphaned_task_dir = (
        bronze_table.location / "_temporary/0/task_202401010000_0001_m_000000"
    )
    readings_df.write.parquet(str(orphaned_task_dir / f"{DAY_PARTITION}=2024-01-01"))
    bronze_table.append(readings_df)
    assert bronze_table.read().count() == 1


def test_opening_table_discovers_files_committed_before_crash(spark, warehouse):
    bronze_table = warehouse.table(READINGS)
    readings_df = create_df(spark, READINGS, [make_reading("A", "2024-01-01")])
    readings_df.write.parquet(
        str(bronze_table.location / f"{DAY_PARTITION}=2024-01-01")
    )
    assert Warehouse(spark, str(warehouse.location)).table(READINGS).read().count() == 1


def test_completed_rewrite_cleans_up_journal(spark, warehouse, tmp_path):
    stores_table = warehouse.table(STORES)
    stores_table.append(create_df(spark, STORES, [store("A")]))
    stores_table.rewrite(lambda df: df)
    assert not list(tmp_path.glob("warehouse/_journals/*/*"))


def test_scratch_folder_is_under_shared_checkpoint_folder(spark):
    assert create_scratch_folder(spark).startswith(get_checkpoint_folder(spark))
    assert spark.conf.get("spark.checkpoint.dir", "") in get_checkpoint_folder(spark)


def test_cluster_requires_configured_checkpoint_folder():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=mock_context, conf={}))
