"""Defrost reports that count flagged readings and assume cycles of the nominal length."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.functions import grades
from coldstore.functions.measures import DEFROST_CYCLE_MINUTES
from coldstore.operators.readings import filter_active_stores, reading_day, report_month
from coldstore.operators.summaries import summarize_metrics, mean_in_units
from coldstore.operators.totals import Totals
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY


def aggregate_defrost_metrics(readings: DataFrame, *period_cols: Column) -> DataFrame:
    """Aggregate defrost metrics per store and period. Spark prunes those a report does not use.

    A reading whose defrost flag is null counts neither as defrosting nor as normal operation.
    """
    totals = Totals.over(readings)
    return (
        readings.groupBy(STORE_KEY, *period_cols)
        .agg(
            totals.count("defrosting").alias("defrost_readings"),
            totals.hours("defrosting").alias("defrost_hours"),
            totals.hours("running").alias("runtime_hours"),
            (totals.count("defrosting") / DEFROST_CYCLE_MINUTES).alias("cycles"),
            totals.mean("defrost_power").alias("defrost_power"),
            totals.mean("normal_power").alias("normal_power"),
            totals.mean("defrost_temp").alias("defrost_temp"),
            totals.metered_energy().alias("energy"),
        )
        .withColumn("extra_power", F.col("defrost_power") - F.col("normal_power"))
        .withColumn("time_ratio", F.try_divide("defrost_hours", "runtime_hours"))
    )


def summarize_daily_defrosts(readings: DataFrame, stores: DataFrame) -> DataFrame:
    """Summarize daily cycle counts and defrost versus normal power for each store in `stores`."""
    daily_metrics = aggregate_defrost_metrics(
        readings, reading_day(readings).alias("date")
    )
    return daily_metrics.join(stores, STORE_KEY).select(
        STORE_KEY,
        "cabinet_type",
        "date",
        F.round("cycles", 2).alias("defrost_count"),
        F.round("defrost_power", 2).alias("power_during_defrost_kw"),
        F.round("normal_power", 2).alias("power_normal_kw"),
        F.round("extra_power", 2).alias("power_increase_kw"),
        F.round("defrost_temp", 2).alias("temp_during_defrost"),
        grades.daily_defrost_frequency("cycles").alias("defrost_evaluation"),
    )


def compute_monthly_efficiency(readings: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute the ratio of defrost time to compressor runtime per active store and month.

    The monthly cycle count is graded against weekly thresholds, and cycles are assumed to have the
    nominal duration. See `coldstore.defrost.cycles` for measured cycles.
    """
    nominal_duration = F.lit(float(DEFROST_CYCLE_MINUTES))
    monthly_metrics = aggregate_defrost_metrics(readings, report_month(readings))
    return monthly_metrics.join(filter_active_stores(stores), STORE_KEY).select(
        STORE_KEY,
        "cabinet_type",
        "city",
        "report_month",
        F.round("time_ratio", 3).alias("defrost_efficiency_ratio"),
        grades.defrost_efficiency("time_ratio").alias("efficiency_status"),
        F.round("defrost_hours", 2).alias("total_defrost_hours"),
        F.round("runtime_hours", 1).alias("compressor_runtime_hours"),
        F.col("cycles").alias("defrost_cycles_count"),
        nominal_duration.alias("avg_defrost_duration_min"),
        F.round("defrost_power", 2).alias("avg_power_defrost_kw"),
        F.round("normal_power", 2).alias("avg_power_normal_kw"),
        F.round("extra_power", 2).alias("power_increase_during_defrost_kw"),
        grades.weekly_defrost_frequency("cycles").alias("cycle_frequency_assessment"),
        grades.defrost_duration(nominal_duration).alias("cycle_duration_assessment"),
    )


def compute_daily_energy_share(readings: DataFrame) -> DataFrame:
    """Compute defrost energy as a percentage of each store's daily metered energy."""
    defrost_energy = F.col("defrost_power") * F.col("defrost_hours")
    defrost_pct = F.try_divide(defrost_energy, "energy") * 100
    return aggregate_defrost_metrics(
        readings, reading_day(readings).alias("date")
    ).select(
        STORE_KEY,
        "date",
        F.round("energy", 2).alias("total_energy_kwh"),
        F.round(defrost_energy, 2).alias("defrost_energy_kwh"),
        F.round(defrost_pct, 2).alias("defrost_energy_pct"),
        F.round("defrost_hours", 2).alias("defrost_hours"),
        grades.defrost_energy_impact(defrost_pct).alias("energy_impact_assessment"),
    )


def summarize_overall_efficiency(readings: DataFrame) -> DataFrame:
    """Return four summary metrics across all reporting stores and the full date range."""
    is_efficient = F.col("time_ratio") < grades.EFFICIENT_DEFROST_BELOW
    is_inefficient = F.col("time_ratio") > grades.WASTEFUL_DEFROST_ABOVE
    mean_cycles = mean_in_units("defrost_readings", DEFROST_CYCLE_MINUTES)
    # The keys are the labels shown in the executive summary.
    metrics = {
        "Total instalaciones analizadas": F.count("*"),
        "Instalaciones con eficiencia excelente (<0.1)": F.count_if(is_efficient),
        "Instalaciones ineficientes (>0.2)": F.count_if(is_inefficient),
        "Promedio de ciclos de defrost por semana": mean_cycles,
    }
    return summarize_metrics(aggregate_defrost_metrics(readings), metrics)


def defrost_events_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate defrost cycles and their power draw per store and day."""
    inputs = InputTables(spark, data_dir)
    return summarize_daily_defrosts(inputs.readings, inputs.stores)


def defrost_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each store's monthly defrost time against its compressor runtime."""
    inputs = InputTables(spark, data_dir)
    return compute_monthly_efficiency(inputs.readings, inputs.stores)


def defrost_energy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate what share of each store's daily energy goes into defrosting."""
    return compute_daily_energy_share(InputTables(spark, data_dir).readings)


def defrost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the executive summary of defrost efficiency."""
    return summarize_overall_efficiency(InputTables(spark, data_dir).readings)
