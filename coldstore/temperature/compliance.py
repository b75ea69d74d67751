"""Temperature compliance metrics: time out of tolerance by month, by hour of day and overall.

Readings with a null temperature or a null store target are never out of range but still count
toward the observed time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.functions import grades
from coldstore.functions.clock import hour_of_day
from coldstore.functions.measures import READINGS_PER_HOUR, nearest_integer
from coldstore.operators.readings import (
    filter_active_stores,
    report_month,
    with_target_temp,
)
from coldstore.operators.summaries import summarize_metrics, mean_in_units
from coldstore.operators.totals import Totals
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY


def compute_monthly_compliance(readings: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute time out of range and product risk per active store and month."""
    totals = Totals.over(readings)
    monthly_stats = (
        with_target_temp(readings, filter_active_stores(stores))
        .groupBy(STORE_KEY, report_month(readings))
        .agg(
            totals.percent("out_of_range").alias("percent_out"),
            totals.hours("out_of_range").alias("hours_out"),
            totals.mean("temp").alias("mean_temp"),
            totals.mean("temp_distance").alias("mean_distance"),
            totals.deviation("temp").alias("variability"),
        )
    )
    risk = F.printf(
        grades.product_risk("percent_out"), nearest_integer(F.col("hours_out"))
    )
    return monthly_stats.join(stores, STORE_KEY).select(
        STORE_KEY,
        "cabinet_type",
        "city",
        "report_month",
        F.round("percent_out", 2).alias("temp_out_of_range_pct"),
        grades.compliance_status("percent_out").alias("compliance_status"),
        F.round("hours_out", 1).alias("hours_out_of_range"),
        F.round("mean_temp", 2).alias("avg_temp_actual"),
        "target_operation_temp",
        F.round("mean_distance", 2).alias("avg_deviation_celsius"),
        F.round("variability", 2).alias("temp_variability"),
        risk.alias("impact_assessment"),
    )


def compute_compliance_by_hour(readings: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute deviation from target and percent out of range per known store and hour of day."""
    totals = Totals.over(readings)
    target_temp = F.col("target_operation_temp")
    mean_temp = totals.mean("temp")
    out_of_range_pct = totals.percent("out_of_range")
    return (
        with_target_temp(readings, stores)
        .groupBy(STORE_KEY, hour_of_day().alias("hour_of_day"), target_temp)
        .agg(
            F.round(mean_temp, 2).alias("avg_temp_cabinet"),
            target_temp.alias("target_temp"),
            F.round(mean_temp - target_temp, 2).alias("deviation"),
            F.round(out_of_range_pct, 2).alias("out_of_range_pct"),
            grades.hour_status(out_of_range_pct).alias("hour_status"),
        )
        .drop("target_operation_temp")
    )


def compute_overall_compliance(readings: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute four summary metrics for active stores over the full period of the readings."""
    totals = Totals.over(readings)
    store_stats = (
        with_target_temp(readings, filter_active_stores(stores))
        .groupBy(STORE_KEY)
        .agg(
            totals.count("out_of_range").alias("readings_out"),
            totals.percent("out_of_range").alias("percent_out"),
        )
    )
    is_compliant = F.col("percent_out") < grades.COMPLIANT_BELOW_PCT
    needs_attention = F.col("percent_out") > grades.NEEDS_ATTENTION_ABOVE_PCT
    mean_hours = mean_in_units("readings_out", READINGS_PER_HOUR)
    # The keys are the labels shown in the executive summary.
    metrics = {
        "Total instalaciones analizadas": F.count("*"),
        "Instalaciones con compliance <5%": F.count_if(is_compliant),
        "Instalaciones que requieren atención (>10%)": F.count_if(needs_attention),
        "Promedio de horas fuera de rango (mensual)": mean_hours,
    }
    return summarize_metrics(store_stats, metrics)


def temp_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time out of range and product risk per store and month."""
    inputs = InputTables(spark, data_dir)
    return compute_monthly_compliance(inputs.readings, inputs.stores)


def hourly_temp_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's deviation from its target temperature by hour of day."""
    inputs = InputTables(spark, data_dir)
    return compute_compliance_by_hour(inputs.readings, inputs.stores)


def compliance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive summary of temperature compliance."""
    inputs = InputTables(spark, data_dir)
    return compute_overall_compliance(inputs.readings, inputs.stores)
