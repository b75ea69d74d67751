"""Monthly energy KPIs per active store: the gold table and its validation reports."""

import logging
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.defaults import RUN_TIME
from coldstore.functions import grades
from coldstore.functions.clock import timestamp_literal
from coldstore.functions.measures import (
    DEFROST_CYCLE_MINUTES,
    nearest_integer,
    nominal_compressor_cycles,
    per_square_meter,
)
from coldstore.operators.joins import join_lookup
from coldstore.operators.readings import filter_active_stores, report_month
from coldstore.operators.reuse import materialize
from coldstore.operators.totals import Totals
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import KPIS, STORE_KEY
from coldstore.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


def join_active_stores(readings: DataFrame, stores: DataFrame) -> DataFrame:
    """Keep readings from active stores and add each store's target temperature and floor area."""
    store_attributes = filter_active_stores(stores).select(
        STORE_KEY, "target_operation_temp", "square_meters"
    )
    return join_lookup(readings, store_attributes, [STORE_KEY])


def aggregate_store_months(readings: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute the KPIs that depend on a single store-month, in one pass with map-side aggregation.

    Readings are not filtered by quality; quality only affects `data_completeness_pct`.
    """
    totals = Totals.over(readings)
    runtime = totals.hours("running")
    energy = totals.metered_energy()
    defrost_cycles = totals.count("defrosting") / DEFROST_CYCLE_MINUTES
    return (
        join_active_stores(readings, stores)
        .groupBy(STORE_KEY, report_month(readings), "square_meters")
        .agg(
            per_square_meter(energy).alias("energy_per_sqm"),
            energy.alias("total_energy_kwh"),
            totals.mean("power").alias("avg_power_kw"),
            totals.max("power").alias("peak_power_kw"),
            totals.min("power").alias("min_power_kw"),
            runtime.alias("compressor_runtime_hours"),
            nominal_compressor_cycles(runtime).alias("compressor_cycles"),
            nearest_integer(defrost_cycles).alias("defrost_cycles_count"),
            totals.mean("temp").alias("avg_temp_cabinet"),
            totals.hours("out_of_range").alias("temp_deviation_hours"),
            totals.estimated_cop().alias("cop_estimated"),
            totals.percent("good").alias("data_completeness_pct"),
            totals.count("alarm").alias("alarm_count"),
            F.max("timestamp_utc").alias("last_reading_at"),
        )
        .drop("square_meters")
    )


def compute_monthly_baselines(
    kpis: DataFrame, measure: str = "energy_per_sqm"
) -> DataFrame:
    """Compute each month's `baseline`, the unweighted mean of `measure` across stores."""
    return kpis.groupBy("report_month").agg(F.avg(measure).alias("baseline"))


def with_efficiency_ratio(
    kpis: DataFrame, measure: str = "energy_per_sqm"
) -> DataFrame:
    """Set `energy_efficiency_ratio` to `measure` divided by its monthly baseline."""
    # Safe to broadcast: one row per calendar month, regardless of the number of stores.
    baselines = F.broadcast(compute_monthly_baselines(kpis, measure))
    return (
        kpis.join(baselines, "report_month")
        .withColumn("energy_efficiency_ratio", F.try_divide(measure, "baseline"))
        .drop("baseline")
    )


def compute_monthly_kpis(readings: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute all KPIs per active store and month in a single scan of the readings."""
    kpis = with_efficiency_ratio(materialize(aggregate_store_months(readings, stores)))
    kpis = kpis.withColumn("kpi_id", _kpi_id())
    return kpis.select([name for name in KPIS.columns if name in kpis.columns])


def load_or_compute_kpis(
    inputs: InputTables, with_ratio: bool = False, hours: DataFrame | None = None
) -> DataFrame:
    """Load the KPIs stored in the input directory, or compute them if there are none.

    Stored KPIs include restatements and months whose readings have expired, and avoid scanning the
    readings. Computed KPIs use `hours` (the output of `aggregate_store_hours`) if given, and
    include `energy_efficiency_ratio` only if `with_ratio` is set.
    """
    if inputs.has(KPIS):
        return inputs.read(KPIS)
    kpis = materialize(
        aggregate_store_months(
            inputs.readings if hours is None else hours, inputs.stores
        )
    )
    return with_efficiency_ratio(kpis) if with_ratio else kpis


def build_gold_kpis(
    readings: DataFrame, stores: DataFrame, run_time: datetime, job_name: str
) -> DataFrame:
    """Compute the monthly KPIs and add the gold table's audit columns for run time and job name."""
    audit_columns = {
        "calculated_at": timestamp_literal(run_time),
        "calculation_source": F.lit(job_name),
    }
    return compute_monthly_kpis(readings, stores).withColumns(audit_columns)


def write_kpis(
    gold_table: Table,
    readings: DataFrame,
    stores: DataFrame,
    run_time: datetime,
    job_name: str,
) -> None:
    """Overwrite the KPIs for every month that has readings, preserving other months as history."""
    existing_months = gold_table.partitions()
    kpis = build_gold_kpis(readings, stores, run_time, job_name)
    gold_table.overwrite(kpis)
    # If all of a month's stores are now inactive, nothing overwrites its old rows, so delete them.
    if existing_months and (
        untouched_months := set(existing_months) - _collect_months(kpis)
    ):
        month = F.col("report_month")
        if stale_months := _collect_months(
            readings.select(report_month(readings)).filter(month.isin(untouched_months))
        ):
            gold_table.rewrite(
                lambda df: df.filter(~month.isin(stale_months)), whole=True
            )


def classify_kpis(kpis: DataFrame) -> DataFrame:
    """Round the main KPIs for display and classify each store-month against its baseline."""
    return kpis.select(
        STORE_KEY,
        "report_month",
        F.round("energy_per_sqm", 2).alias("kwh_per_sqm"),
        F.round("total_energy_kwh", 2).alias("total_kwh"),
        F.round("compressor_runtime_hours", 1).alias("runtime_hours"),
        "alarm_count",
        F.round("energy_efficiency_ratio", 3).alias("efficiency_ratio"),
        grades.performance("energy_efficiency_ratio").alias("performance"),
    )


def _collect_months(df: DataFrame) -> set[date]:
    return set(df.agg(F.collect_set("report_month")).first()[0])


def _kpi_id() -> Column:
    """Build a deterministic surrogate key, so that task retries and reruns produce the same id."""
    return F.sha2(F.concat_ws("|", STORE_KEY, "report_month"), 256)


def kpi_monthly(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Compute each active store's monthly KPIs, write the gold table and read it back."""
    inputs = InputTables(spark, data_dir)
    gold_table = Warehouse(spark, warehouse_dir).table(KPIS)
    write_kpis(gold_table, inputs.readings, inputs.stores, run_time, "kpi_monthly")
    return (
        gold_table.read()
        .select(KPIS.columns)
        .drop("calculated_at", "calculation_source")
    )


def kpi_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's mean kWh per square metre, the baseline for comparing stores."""
    baselines = compute_monthly_baselines(
        load_or_compute_kpis(InputTables(spark, data_dir))
    )
    return baselines.withColumnRenamed("baseline", "baseline_energy_per_sqm")


def kpi_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs with their performance class and log the row count."""
    kpis = load_or_compute_kpis(InputTables(spark, data_dir), with_ratio=True)
    log.info("%s has %d rows", KPIS.name, kpis.count())
    return classify_kpis(kpis)
