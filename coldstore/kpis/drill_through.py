"""Denormalised dataset for the dashboard's drill-through page, with one row per store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.anomalies.zscores import detect_zscore_anomalies
from coldstore.energy.hourly import compute_hourly_profile
from coldstore.functions.clock import hour_start
from coldstore.functions.grades import CRITICAL_ALARMS_ABOVE, primary_alarm_type_sql
from coldstore.functions.measures import ALARM_TYPES
from coldstore.kpis.benchmarking import benchmark_within_month
from coldstore.kpis.monthly import load_or_compute_kpis
from coldstore.operators.reuse import materialize
from coldstore.operators.totals import aggregate_store_hours
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY

_STORE_DETAIL_COLUMNS = (
    "cabinet_type",
    "city",
    "square_meters",
    "target_operation_temp",
    "is_active",
)


def build_store_pages(
    readings: DataFrame, store_hours: DataFrame, stores: DataFrame, kpis: DataFrame
) -> DataFrame:
    """Build one row per store in `stores`, so that loading a store's page is a single lookup.

    The two array columns hold one element per month and per hour of day. Alarms and anomalies are
    unbounded, so they are summarised. A store without KPIs or readings gets nulls and zero counts.
    Only anomaly detection needs raw readings; the rest derives from `aggregate_store_hours`.
    """
    pages = stores.select(STORE_KEY, *_STORE_DETAIL_COLUMNS)
    for section in (
        _summarize_benchmarks(benchmark_within_month(kpis, stores)),
        _collect_hourly_profile(compute_hourly_profile(store_hours, stores)),
        _summarize_alarms(store_hours),
        _summarize_anomalies(detect_zscore_anomalies(readings, store_hours)),
    ):
        pages = pages.join(section, STORE_KEY, "left")
    return pages.fillna(
        0, ["alarm_readings", "critical_alarm_hours", "anomalous_readings"]
    )


def _summarize_benchmarks(benchmarks: DataFrame) -> DataFrame:
    return benchmarks.groupBy(STORE_KEY).agg(
        F.max("month").alias("latest_month"),
        F.max_by("energy_per_sqm", "month").alias("latest_energy_per_sqm"),
        F.max_by("efficiency_rank", "month").alias("latest_rank"),
        F.max_by("performance_status", "month").alias("latest_status"),
        _collect_sorted(
            "month",
            "efficiency_rank",
            "energy_per_sqm",
            "total_energy_kwh",
            "compressor_runtime_hours",
            "cop_estimated",
            "alarm_count",
            "potential_savings_usd",
        ).alias("monthly_kpis"),
    )


def _collect_hourly_profile(hourly_profile: DataFrame) -> DataFrame:
    profile_array = _collect_sorted(
        "hour_of_day",
        "avg_power_kw",
        "avg_temp_cabinet",
        "alarm_rate_pct",
        "consumption_pattern",
    )
    return hourly_profile.groupBy(STORE_KEY).agg(profile_array.alias("hourly_profile"))


def _summarize_alarms(store_hours: DataFrame) -> DataFrame:
    alarm_count = F.col("count_alarm")
    counts_by_type = (f"sum(count_alarm_{alarm_type})" for alarm_type in ALARM_TYPES)
    return (
        store_hours.filter(alarm_count > 0)
        .groupBy(STORE_KEY)
        .agg(
            F.sum(alarm_count).alias("alarm_readings"),
            F.count_if(alarm_count > CRITICAL_ALARMS_ABOVE).alias(
                "critical_alarm_hours"
            ),
            F.expr(primary_alarm_type_sql(*counts_by_type)).alias("primary_alarm_type"),
            hour_start(F.max("hour")).alias("last_alarm_hour"),
        )
    )


def _summarize_anomalies(anomalies: DataFrame) -> DataFrame:
    return anomalies.groupBy(STORE_KEY).agg(
        F.count("*").alias("anomalous_readings"),
        F.max(F.greatest(F.abs("power_zscore"), F.abs("temp_zscore"))).alias(
            "worst_zscore"
        ),
        F.max("timestamp_utc").alias("last_anomaly_at"),
    )


def _collect_sorted(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*columns)))


def store_drill_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per store with its KPIs, rank, hourly profile, alarms and anomalies."""
    inputs = InputTables(spark, data_dir)
    store_hours = materialize(aggregate_store_hours(inputs.readings, inputs.stores))
    return build_store_pages(
        inputs.readings,
        store_hours,
        inputs.stores,
        load_or_compute_kpis(inputs, hours=store_hours),
    )
