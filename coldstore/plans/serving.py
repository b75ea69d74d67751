"""Serve dashboards and reports from a warehouse that has been updated since deployment."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.defaults import (
    DASHBOARD_FIRST_DAY,
    REPORT_LAST_DAY,
    RESTATED_MONTH,
    RETENTION_RUN_DATE,
    RUN_TIME,
)
from coldstore.kpis.benchmarking import rank_store_months, estimate_potential_savings
from coldstore.kpis.monthly import classify_kpis
from coldstore.plans.deployment import DASHBOARD_VIEWS, deploy, publish_dashboards
from coldstore.plans.exports import export_report
from coldstore.plans.gold import restate_month
from coldstore.plans.retention import drop_expired_partitions
from coldstore.plans.staging import staging_merge
from coldstore.sources.csv_files import with_position
from coldstore.sources.folders import create_scratch_folder
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import KPIS, READINGS, STORE_KEY, STORES
from coldstore.sources.warehouse import Warehouse

_DASHBOARD_COLUMNS = (
    "city",
    "avg_temp_cabinet",
    "energy_delta_kwh",
    "alarm_count",
    "total_alarms",
    "alarm_severity",
    "energy_per_sqm",
    "energy_efficiency_ratio",
    "efficiency_rank",
)

# Maps each KPI report to its (energy per square metre, verdict) column names.
_REPORT_SUMMARY_COLUMNS = {
    "kpi_validation_report": ("kwh_per_sqm", "performance"),
    "efficiency_ranking": ("kwh_per_sqm_month", "performance_category"),
    "improvement_opportunities": ("current_kwh_per_sqm", "recommendation"),
}


def read_dashboards(
    spark: SparkSession, database: str, first_day: date, last_day: date
) -> DataFrame:
    """Union the four dashboard views, keeping rows whose hour or month starts in the date range.

    Views are resolved by name, so this works from any session. The hourly views scan only the
    matching bronze partitions, and the monthly views read only the stored KPIs.
    """

    def read_view(view_name: str) -> DataFrame:
        # Refresh the cached file listings to pick up data written by other sessions.
        spark.catalog.refreshTable(f"{database}.{view_name}")
        df = spark.table(f"{database}.{view_name}")
        date_col, period_col = (
            ("date", "hour") if "hour" in df.columns else ("month", "month")
        )
        return df.filter(F.col(date_col).between(first_day, last_day)).select(
            F.lit(view_name).alias("view_name"),
            STORE_KEY,
            F.col(period_col).cast("timestamp_ntz").alias("period_start"),
            *(name for name in _DASHBOARD_COLUMNS if name in df.columns),
        )

    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    combined = reduce(union, (read_view(view.name) for view in DASHBOARD_VIEWS))
    return combined.select("view_name", STORE_KEY, "period_start", *_DASHBOARD_COLUMNS)


def export_kpi_history(warehouse: Warehouse, output_dir: str) -> dict[str, DataFrame]:
    """Export the three KPI reports from the KPI and store tables, and read them back."""
    kpis = warehouse.table(KPIS).read()
    stores = warehouse.table(STORES).read()
    reports = {
        "kpi_validation_report": classify_kpis(kpis),
        "efficiency_ranking": rank_store_months(kpis, stores),
        "improvement_opportunities": estimate_potential_savings(kpis, stores),
    }
    return {name: export_report(name, df, output_dir) for name, df in reports.items()}


def _ensure_deployed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Return the warehouse, deploying it first if needed. Existing KPIs are not recomputed."""
    warehouse = Warehouse(spark, warehouse_dir)
    if any(warehouse.table(definition).is_new() for definition in (STORES, KPIS)):
        deploy(warehouse, InputTables(spark, data_dir), RUN_TIME)
    elif not all(
        spark.catalog.tableExists(view.name_in(warehouse)) for view in DASHBOARD_VIEWS
    ):
        publish_dashboards(warehouse)
    return warehouse


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = DASHBOARD_FIRST_DAY,
    last_day: date = REPORT_LAST_DAY,
    month: date = RESTATED_MONTH,
) -> DataFrame:
    """Merge the staged readings, restate a month, and read the dashboards from another session."""
    warehouse = _ensure_deployed(spark, data_dir, warehouse_dir)
    staging_merge(spark, data_dir, str(warehouse.location))
    restate_month(warehouse.table(KPIS), month)
    reader_session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    reader_session.conf.set(conf_key, spark.conf.get(conf_key))
    return read_dashboards(reader_session, warehouse.database, first_day, last_day)


def kpi_history_reports(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
    month: date = RESTATED_MONTH,
    run_date: date = RETENTION_RUN_DATE,
) -> DataFrame:
    """Restate a month, drop expired readings, then export the KPI reports and return their rows."""
    warehouse = _ensure_deployed(spark, data_dir, warehouse_dir)
    restate_month(warehouse.table(KPIS), month)
    drop_expired_partitions(warehouse.table(READINGS), run_date)
    exports = export_kpi_history(warehouse, output_dir or create_scratch_folder(spark))
    summaries = (
        with_position(exports[name]).select(
            F.lit(name).alias("report"),
            STORE_KEY,
            "report_month",
            "position",
            F.col(energy_col).alias("kwh_per_sqm"),
            F.col(verdict_col).alias("verdict"),
        )
        for name, (energy_col, verdict_col) in _REPORT_SUMMARY_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, summaries)
