"""Checks on the store master table and the unenforced foreign key from readings to stores."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.functions.grades import first_match
from coldstore.operators.readings import filter_active_stores
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY


def summarize_by_cabinet_type(stores: DataFrame) -> DataFrame:
    """Aggregate active stores by cabinet type. A misspelled type appears as a separate row."""
    return (
        filter_active_stores(stores)
        .groupBy("cabinet_type")
        .agg(
            F.count("*").alias("num_installations"),
            F.avg("square_meters").alias("avg_square_meters"),
            F.avg("target_operation_temp").alias("avg_target_temp"),
        )
    )


def audit_referential_integrity(readings: DataFrame, stores: DataFrame) -> DataFrame:
    """Return every store ID in either table, with the reason, if any, it is excluded from KPIs.

    For an unknown ID, suggest a master ID that differs only in case and surrounding spaces.
    """
    normalized_id = F.translate(F.trim(STORE_KEY), ascii_lowercase, ascii_uppercase)
    id_lookup = stores.groupBy(normalized_id.alias("tidy_id")).agg(
        F.min(STORE_KEY).alias("likely_id")
    )
    master_stores = stores.select(
        STORE_KEY, F.col("is_active").eqNullSafe(True).alias("counts")
    )
    reading_stats = readings.groupBy(STORE_KEY).agg(
        F.count("*").alias("readings"),
        F.min("timestamp_utc").alias("first_reading_at"),
        F.max("timestamp_utc").alias("last_reading_at"),
    )
    is_unknown = F.isnull("counts")
    status = first_match(
        [
            (is_unknown, "unknown"),
            (~F.col("counts"), "inactive"),
            (F.isnull("readings"), "silent"),
        ],
        "ok",
    )
    return (
        reading_stats.join(master_stores, STORE_KEY, "full")
        .withColumn("tidy_id", normalized_id)
        .join(id_lookup, "tidy_id", "left")
        .select(
            STORE_KEY,
            status.alias("status"),
            F.coalesce("readings", F.lit(0)).alias("readings"),
            "first_reading_at",
            "last_reading_at",
            F.when(is_unknown, F.col("likely_id")).alias("likely_id"),
        )
    )


def cabinet_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the active stores by cabinet type, to validate the master table."""
    return summarize_by_cabinet_type(InputTables(spark, data_dir).stores)


def store_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which readings and stores the KPI join silently drops."""
    inputs = InputTables(spark, data_dir)
    return audit_referential_integrity(inputs.readings, inputs.stores)
