"""Drop bronze partitions that are past their retention period."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.defaults import RETENTION_RUN_DATE
from coldstore.operators.reuse import materialize
from coldstore.plans.deployment import get_or_create_bronze
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import RETENTION_DAYS
from coldstore.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


def drop_expired_partitions(
    table: Table, run_date: date, retention_days: int = RETENTION_DAYS
) -> list[date]:
    """Drop partitions older than `retention_days` without reading any rows; return their dates."""
    dropped_dates = table.drop_partitions_before(
        run_date - timedelta(days=retention_days)
    )
    log.info("dropped %d expired partitions from %s", len(dropped_dates), table.name)
    return dropped_dates


def apply_retention(
    table: Table, run_date: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Drop partitions older than `retention_days` and return daily row counts before and after.

    Retained partitions are read only for their row counts and are never rewritten.
    """

    def count_rows_per_day(count_col: str) -> DataFrame:
        day = F.col(table.definition.partition_column).alias("day")
        return table.read().groupBy(day).agg(F.count("*").alias(count_col))

    counts_before = materialize(count_rows_per_day("rows_before"))
    dropped_dates = drop_expired_partitions(table, run_date, retention_days)
    return (
        counts_before.join(count_rows_per_day("rows_after"), "day", "left")
        .fillna(0, "rows_after")
        .withColumn("expired", F.col("day").isin(dropped_dates))
    )


def retention_expiry(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RETENTION_RUN_DATE,
) -> DataFrame:
    """Enforce the two-year retention policy on bronze and report which partitions expired."""
    return apply_retention(
        get_or_create_bronze(
            Warehouse(spark, warehouse_dir), InputTables(spark, data_dir)
        ),
        run_date,
    )
