"""Export results as human-readable CSV reports and as JSON messages for head office."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.anomalies.zscores import detect_zscore_anomalies
from coldstore.defaults import REPORT_FIRST_DAY, REPORT_LAST_DAY
from coldstore.defrost import reports as defrost
from coldstore.energy.consumption import build_period_report
from coldstore.energy.hourly import compute_hourly_profile
from coldstore.kpis.benchmarking import rank_store_months, estimate_potential_savings
from coldstore.kpis.monthly import load_or_compute_kpis
from coldstore.operators.reuse import materialize, materialize_large
from coldstore.operators.summaries import count_rows_by_name
from coldstore.operators.totals import aggregate_store_hours
from coldstore.sources.csv_files import write_csv
from coldstore.sources.folders import (
    Location,
    create_isolated_writer,
    create_scratch_folder,
)
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY
from coldstore.temperature import compliance

# Run reports concurrently so that one report's small final stages do not leave the cluster idle.
MAX_CONCURRENT_REPORTS = 4

KPI_MESSAGE_SCHEMA = (
    "installation_id string, report_date date, kpi_energy_per_sqm_monthly double"
)

# Sort columns for each exported report; a leading minus means descending order.
REPORT_SORT_KEYS = {
    "kpi_validation_report": ("report_month", STORE_KEY),
    "efficiency_ranking": ("efficiency_rank", STORE_KEY, "report_month"),
    "improvement_opportunities": ("-improvement_potential", STORE_KEY, "report_month"),
    "hourly_patterns": (STORE_KEY, "hour_of_day"),
    "defrost_events_daily": (STORE_KEY, "date"),
    "zscore_anomalies": (STORE_KEY, "timestamp_utc"),
    "temp_compliance": ("-temp_out_of_range_pct", STORE_KEY, "report_month"),
    "hourly_temp_trend": (STORE_KEY, "hour_of_day"),
    "defrost_efficiency": ("-defrost_efficiency_ratio", STORE_KEY, "report_month"),
    "defrost_energy_impact": (STORE_KEY, "date"),
}


def export_report(name: str, df: DataFrame, output_dir: str) -> DataFrame:
    """Write a report as CSV to its own subfolder, sorted if it has sort keys, and read it back."""
    if sort_keys := REPORT_SORT_KEYS.get(name):
        # A global sort samples its input first, so materialize it to avoid computing it twice.
        sort_cols = [
            F.desc(key[1:]) if key.startswith("-") else F.asc(key) for key in sort_keys
        ]
        df = materialize(df).orderBy(sort_cols)
    return write_csv(df, output_dir, name)


def export_analyses(inputs: InputTables, output_dir: str) -> dict[str, DataFrame]:
    """Export the standard analyses and read them back, keyed by report name.

    The readings are scanned twice: once for the hourly store aggregates and once for anomalies.
    """
    readings, stores = inputs.readings, inputs.stores
    store_hours = materialize_large(aggregate_store_hours(readings, stores))
    kpis = load_or_compute_kpis(inputs, with_ratio=True, hours=store_hours)
    report_builders: dict[str, Callable[[], DataFrame]] = {
        "efficiency_ranking": lambda: rank_store_months(kpis, stores),
        "improvement_opportunities": lambda: estimate_potential_savings(kpis, stores),
        "hourly_patterns": lambda: compute_hourly_profile(store_hours, stores),
        "defrost_events_daily": lambda: defrost.summarize_daily_defrosts(
            store_hours, stores
        ),
        "zscore_anomalies": lambda: detect_zscore_anomalies(readings, store_hours),
        "temp_compliance": lambda: compliance.compute_monthly_compliance(
            store_hours, stores
        ),
        "hourly_temp_trend": lambda: compliance.compute_compliance_by_hour(
            store_hours, stores
        ),
        "compliance_summary": lambda: compliance.compute_overall_compliance(
            store_hours, stores
        ),
        "defrost_efficiency": lambda: defrost.compute_monthly_efficiency(
            store_hours, stores
        ),
        "defrost_energy_impact": lambda: defrost.compute_daily_energy_share(
            store_hours
        ),
        "defrost_summary": lambda: defrost.summarize_overall_efficiency(store_hours),
    }

    def build_and_export(name: str) -> DataFrame:
        return export_report(name, report_builders[name](), output_dir)

    with ThreadPoolExecutor(MAX_CONCURRENT_REPORTS) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(readings.sparkSession)(build_and_export), name
            )
            for name in report_builders
        }
    return {name: future.result() for name, future in futures.items()}


def publish_kpis(kpis: DataFrame, output_dir: str) -> DataFrame:
    """Append a JSON message for each unpublished store-month and return all published messages.

    Published values are never updated, so callers should exclude months that may still change.
    """
    spark = kpis.sparkSession
    Location(spark, output_dir).make_folder()

    def read_published() -> DataFrame:
        return spark.read.schema(KPI_MESSAGE_SCHEMA).json(output_dir, mode="FAILFAST")

    messages = kpis.dropna(subset="energy_per_sqm").select(
        STORE_KEY,
        F.col("report_month").alias("report_date"),
        F.col("energy_per_sqm").alias("kpi_energy_per_sqm_monthly"),
    )
    unpublished = messages.join(read_published(), [STORE_KEY, "report_date"], "anti")
    create_isolated_writer(unpublished).json(output_dir, mode="append")
    return read_published()


def analysis_reports_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the eleven standard analyses as CSV and return the row count of each."""
    exports = export_analyses(
        InputTables(spark, data_dir), output_dir or create_scratch_folder(spark)
    )
    return count_rows_by_name(exports, "report")


def period_report_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = REPORT_FIRST_DAY,
    last_day: date = REPORT_LAST_DAY,
) -> DataFrame:
    """Export each store's daily consumption and compressor time for a period, and read it back."""
    report = build_period_report(
        InputTables(spark, data_dir).readings, first_day, last_day
    )
    return write_csv(
        report,
        output_dir or create_scratch_folder(spark),
        f"period_{first_day}_{last_day}",
    )


def kpi_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each store's monthly headline KPI as a message, and read the messages back."""
    return publish_kpis(
        load_or_compute_kpis(InputTables(spark, data_dir)),
        output_dir or create_scratch_folder(spark),
    )
