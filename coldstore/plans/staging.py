"""Merge staged deliveries into bronze idempotently, ignoring redelivered readings."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.functions.validation import failed_sanity_check, first_failed_check
from coldstore.operators.joins import filter_new_rows
from coldstore.operators.picking import first_per_key, nulls_last
from coldstore.plans.deployment import get_or_create_bronze
from coldstore.sources.definitions import Field
from coldstore.sources.inputs import InputTables
from coldstore.sources.quarantine import (
    define_quarantine_table,
    split_valid_and_rejected,
)
from coldstore.sources.tables import READING_SUMMARY_COLUMNS, READINGS, STAGING
from coldstore.sources.warehouse import Table, Warehouse

REJECTED_DELIVERIES = define_quarantine_table(
    STAGING,
    Field(
        "delivery_id", "string", "The reading's id and its arrival time", required=True
    ),
)


def validate_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, now: Column
) -> DataFrame:
    """Return deliveries that pass the sanity and retention checks; quarantine the rest only once."""
    rejection_reason = F.coalesce(
        failed_sanity_check(now), failed_retention_check(warehouse.table(READINGS))
    )
    return quarantine_and_filter_deliveries(warehouse, deliveries, rejection_reason)


def failed_retention_check(bronze: Table) -> Column:
    """Return `expired` if a reading's day partition was dropped from bronze, otherwise null."""
    return first_failed_check({"expired": bronze.retains()})


def quarantine_and_filter_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, rejection_reason: Column
) -> DataFrame:
    """Return deliveries whose `rejection_reason` is null; quarantine the rest only once."""
    valid, rejected = split_valid_and_rejected(deliveries, rejection_reason)
    delivery_id = F.concat_ws("@", "measurement_id", "ingestion_timestamp")
    warehouse.table(REJECTED_DELIVERIES).insert_new(
        rejected.withColumn("delivery_id", delivery_id), ["delivery_id"]
    )
    return valid


def new_readings(deliveries: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the earliest delivery of each reading that is not yet in bronze.

    A correction may have a different date from the original, so ids are checked in all partitions.
    """
    earliest = first_per_key(
        deliveries, ["measurement_id"], nulls_last("ingestion_timestamp")
    )
    return filter_new_rows(earliest, bronze, ["measurement_id"])


def merge_deliveries(bronze: Table, deliveries: DataFrame) -> None:
    """Append new readings to bronze. A retry after a failure appends only the missing rows."""
    bronze.append(new_readings(deliveries, bronze.read()))


def staging_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge staged deliveries into bronze by id, without sanity checks; return the merged table.

    Deliveries for expired bronze partitions are quarantined.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    bronze = get_or_create_bronze(warehouse, inputs)
    deliveries = inputs.read(STAGING)
    if bronze.first_kept() > date.min:
        deliveries = quarantine_and_filter_deliveries(
            warehouse, deliveries, failed_retention_check(bronze)
        )
    merge_deliveries(bronze, deliveries)
    return bronze.read().select(*READING_SUMMARY_COLUMNS)
