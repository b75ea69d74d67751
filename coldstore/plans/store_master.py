"""Upsert manual form entries into the store master table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.functions.validation import first_null_column
from coldstore.operators.picking import last_per_key
from coldstore.plans.deployment import get_or_create_stores
from coldstore.sources.feeds import STORE_ENTRIES
from coldstore.sources.inputs import InputTables
from coldstore.sources.quarantine import (
    define_quarantine_table,
    log_rejection_counts,
    split_valid_and_rejected,
)
from coldstore.sources.tables import STORE_KEY, STORES
from coldstore.sources.warehouse import Warehouse

REJECTED_ENTRIES = define_quarantine_table(STORE_ENTRIES)


def upsert_store_entries(stores: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the store master data with each store's latest entry upserted.

    A null field keeps the current value for an existing store and uses the column default for a
    new one. Text is not trimmed or normalized.
    """
    latest_entries = last_per_key(entries, [STORE_KEY], ["entered_at", "entry_id"])
    entered_at = F.col("form.entered_at")
    is_new = F.isnull("listed.known")

    def merge_column(name: str) -> Column:
        if name == STORE_KEY:
            return F.col(STORE_KEY)
        existing_value = F.col(f"listed.{name}")
        if name == "created_at":
            return F.when(is_new, entered_at).otherwise(existing_value)
        if name == "updated_at":
            return F.coalesce(entered_at, existing_value)
        fallback = F.when(is_new, F.expr(STORES.default(name))).otherwise(
            existing_value
        )
        return F.coalesce(f"form.{name}", fallback)

    existing_stores = stores.withColumn("known", F.lit(True)).alias("listed")
    merged = existing_stores.join(latest_entries.alias("form"), STORE_KEY, "full")
    return merged.select([merge_column(name).alias(name) for name in STORES.columns])


def apply_entries(warehouse: Warehouse, entries: DataFrame) -> None:
    """Upsert the entries that have all required fields and quarantine the rest."""
    valid, rejected = split_valid_and_rejected(
        entries, first_null_column(STORES.required)
    )
    quarantine = warehouse.table(REJECTED_ENTRIES)
    quarantine.insert_new(rejected, ["entry_id"])
    log_rejection_counts(quarantine)
    warehouse.table(STORES).rewrite(lambda stores: upsert_store_entries(stores, valid))


def installation_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert stores from their form entries and return the full store master table."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    stores = get_or_create_stores(warehouse, inputs)
    apply_entries(warehouse, inputs.read(STORE_ENTRIES))
    return stores.read()
