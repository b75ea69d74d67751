"""Deploy the warehouse and report on its tables, partitions and schemas."""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.defaults import RUN_TIME
from coldstore.energy.hourly import HOURLY_METRICS_VIEW
from coldstore.kpis.benchmarking import BENCHMARKING_VIEW
from coldstore.kpis.dashboards import KPI_DETAILS_VIEW
from coldstore.kpis.monthly import write_kpis
from coldstore.maintenance.alarms import ALARM_ANALYSIS_VIEW
from coldstore.operators.reuse import materialize
from coldstore.operators.summaries import count_rows_by_name
from coldstore.sources.definitions import DAY_PARTITION
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import CORE_TABLES, KPIS, READINGS, STAGING, STORES
from coldstore.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

LATEST_PARTITION_COUNT = 10

DASHBOARD_VIEWS = (
    HOURLY_METRICS_VIEW,
    KPI_DETAILS_VIEW,
    BENCHMARKING_VIEW,
    ALARM_ANALYSIS_VIEW,
)


def get_or_create_stores(warehouse: Warehouse, inputs: InputTables) -> Table:
    """Return the store master table, seeding it from the input stores on first use."""
    return warehouse.table(STORES).fill_once(lambda: inputs.stores)


def get_or_create_bronze(warehouse: Warehouse, inputs: InputTables) -> Table:
    """Return the bronze table, seeding it from the input readings on first use."""
    return warehouse.table(READINGS).fill_once(lambda: inputs.readings)


def deploy(
    warehouse: Warehouse, inputs: InputTables, run_time: datetime
) -> dict[str, DataFrame]:
    """Create and load the tables, compute the KPIs and publish the views; return all by name.

    Every step is idempotent. Tables already in use keep their rows, so redeploying does not
    undo later loads.
    """
    tables = {
        definition.name: warehouse.table(definition) for definition in CORE_TABLES
    }
    stores = get_or_create_stores(warehouse, inputs).read()
    readings = get_or_create_bronze(warehouse, inputs).read()
    write_kpis(tables[KPIS.name], readings, stores, run_time, "warehouse_deploy")
    return {name: table.read() for name, table in tables.items()} | publish_dashboards(
        warehouse
    )


def publish_dashboards(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Create or replace the four dashboard views in the warehouse's database."""
    definitions = {"stores": STORES, "readings": READINGS, "kpis": KPIS}
    tables = {
        alias: warehouse.table(definition) for alias, definition in definitions.items()
    }
    return {view.name: view.create_in(warehouse, **tables) for view in DASHBOARD_VIEWS}


def get_partition_sizes(table: Table) -> DataFrame:
    """Return each partition's row count and size in GB, without reading any data columns."""
    partition_col = table.definition.partition_column
    file_metadata = table.read().select(
        partition_col, "_metadata.file_name", "_metadata.file_size"
    )
    return (
        file_metadata.groupBy(file_metadata.columns)
        .count()
        .groupBy(
            F.replace(F.col(partition_col).cast("string"), F.lit("-")).alias(
                "partition_id"
            )
        )
        .agg(
            F.sum("count").alias("total_rows"),
            (F.sum("file_size") / 1e9).alias("size_gb"),
        )
    )


def get_latest_partitions(
    partitions: DataFrame, limit: int = LATEST_PARTITION_COUNT
) -> DataFrame:
    """Return the most recent partitions from the output of `get_partition_sizes`, newest first."""
    return partitions.orderBy(F.desc("partition_id")).limit(limit)


def describe_columns(table: Table) -> DataFrame:
    """Return a table's column names, types and descriptions from the catalog."""
    json_schema = "columns array<struct<name: string, type: struct<name: string>, comment: string>>"
    return (
        table.spark.sql(f"DESCRIBE TABLE EXTENDED {table.name} AS JSON")
        .select(F.inline(F.from_json("json_metadata", json_schema).columns))
        .filter(F.col("name") != DAY_PARTITION)
        .select(
            F.lit(table.definition.name).alias("table_name"),
            F.col("name").alias("column_name"),
            F.col("type.name").alias("data_type"),
            F.col("comment").alias("description"),
        )
    )


def warehouse_deploy(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Deploy the warehouse and return the row count of every table and view."""
    objects = deploy(
        Warehouse(spark, warehouse_dir), InputTables(spark, data_dir), run_time
    )
    return count_rows_by_name(objects, "object_name")


def bronze_table_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build bronze, partitioned by day and clustered by store, and return its partition sizes."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.table(STAGING)
    partitions = materialize(
        get_partition_sizes(
            get_or_create_bronze(warehouse, InputTables(spark, data_dir))
        )
    )
    for partition in get_latest_partitions(partitions).collect():
        log.info("partition %s: %d rows, %.6f GB", *partition)
    return partitions


def newest_partitions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the ten latest bronze partitions as a quick data freshness check."""
    bronze = get_or_create_bronze(
        Warehouse(spark, warehouse_dir), InputTables(spark, data_dir)
    )
    return get_latest_partitions(get_partition_sizes(bronze))


def schema_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the input against the bronze schema; return the stored bronze and gold schemas."""
    InputTables(spark, data_dir).check_schema(READINGS)
    warehouse = Warehouse(spark, warehouse_dir)
    reports = (
        describe_columns(warehouse.table(definition)) for definition in (READINGS, KPIS)
    )
    return reduce(DataFrame.unionByName, reports)
