"""Refresh the gold KPI table incrementally."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.defaults import RESTATED_MONTH, RUN_TIME
from coldstore.functions.clock import timestamp_literal, month_of
from coldstore.kpis.monthly import build_gold_kpis, with_efficiency_ratio
from coldstore.operators.readings import report_month
from coldstore.operators.reuse import materialize
from coldstore.plans.deployment import get_or_create_bronze, get_or_create_stores
from coldstore.plans.staging import merge_deliveries, new_readings, validate_deliveries
from coldstore.sources.definitions import DAY_PARTITION
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import KPIS, READINGS, STAGING, STORE_KEY, STORES
from coldstore.sources.warehouse import Table, Warehouse

_STORE_MONTH_KEYS = [STORE_KEY, "report_month"]


def refresh(
    warehouse: Warehouse, deliveries: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge new, valid deliveries into bronze and recompute the KPIs for the affected months.

    Returns the `new_readings` count per store and month. Whole months are recomputed because a
    single late-arriving reading changes the baseline for every store.

    A merged reading can no longer be detected as new, so new readings are journaled first. If a
    run fails before writing the KPIs, the next run replays the journal.
    """
    bronze = warehouse.table(READINGS)
    gold = warehouse.table(KPIS)
    stores = warehouse.table(STORES).read()
    journal = warehouse.journal("kpi_scheduled_refresh")

    def recompute_affected_months(batch: DataFrame) -> DataFrame:
        counts = materialize(
            batch.groupBy(STORE_KEY, report_month(batch)).agg(
                F.count("*").alias("new_readings")
            )
        )
        affected_months = counts.agg(F.collect_set("report_month")).first()[0]
        readings = bronze.read().filter(month_of(DAY_PARTITION).isin(affected_months))
        gold.overwrite(
            build_gold_kpis(readings, stores, run_time, "kpi_scheduled_refresh")
        )
        return counts

    def replay_batch(batch: DataFrame) -> DataFrame:
        merge_deliveries(bronze, batch)
        return recompute_affected_months(batch)

    def load_batch(batch: DataFrame) -> DataFrame:
        bronze.append(batch)
        return recompute_affected_months(batch)

    batch_counts = journal.recover(replay_batch)
    valid_deliveries = validate_deliveries(
        warehouse, deliveries, timestamp_literal(run_time)
    )
    batch_counts.append(
        journal.run(new_readings(valid_deliveries, bronze.read()), load_batch)
    )
    return (
        reduce(DataFrame.unionByName, batch_counts)
        .groupBy(_STORE_MONTH_KEYS)
        .agg(F.sum("new_readings").alias("new_readings"))
    )


def restate_month(gold: Table, month: date) -> None:
    """Rewrite one month's partition with the efficiency ratio as COP / the month's mean COP."""
    is_target_month = F.col("report_month") == month
    gold.rewrite(
        lambda kpis: with_efficiency_ratio(
            kpis.filter(is_target_month), "cop_estimated"
        )
    )


def _get_or_create_gold(
    warehouse: Warehouse, inputs: InputTables, run_time: datetime
) -> Table:
    return warehouse.table(KPIS).fill_once(
        lambda: build_gold_kpis(inputs.readings, inputs.stores, run_time, "kpi_monthly")
    )


def kpi_scheduled_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the scheduled staging-to-gold refresh; return all KPIs with their new reading counts."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    get_or_create_stores(warehouse, inputs)
    get_or_create_bronze(warehouse, inputs)
    gold = _get_or_create_gold(warehouse, inputs, run_time)
    new_reading_counts = refresh(warehouse, inputs.read(STAGING), run_time)
    return (
        gold.read()
        .join(new_reading_counts, _STORE_MONTH_KEYS, "left")
        .select(
            *_STORE_MONTH_KEYS,
            "total_energy_kwh",
            "energy_per_sqm",
            "avg_power_kw",
            "compressor_runtime_hours",
            "cop_estimated",
            "energy_efficiency_ratio",
            "alarm_count",
            F.coalesce("new_readings", F.lit(0)).alias("new_readings"),
        )
    )


def kpi_month_update(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    month: date = RESTATED_MONTH,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Restate one month of stored KPIs in place and return the table with that month flagged."""
    gold = _get_or_create_gold(
        Warehouse(spark, warehouse_dir), InputTables(spark, data_dir), run_time
    )
    restate_month(gold, month)
    return gold.read().select(
        *_STORE_MONTH_KEYS,
        "energy_per_sqm",
        "cop_estimated",
        "energy_efficiency_ratio",
        (F.col("report_month") == month).alias("updated"),
    )
