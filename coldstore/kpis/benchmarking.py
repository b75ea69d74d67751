"""Store benchmarking by energy per square metre: rankings, best practice and savings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldstore.functions import grades
from coldstore.functions.measures import USD_PER_KWH
from coldstore.kpis.monthly import load_or_compute_kpis
from coldstore.operators.cumulative import magnitude_block_sql, with_rank
from coldstore.operators.joins import join_lookup
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY
from coldstore.sources.views import View, create_temp_view

HOURS_PER_WEEK = 168

_PEER_CATEGORY_SQL = grades.peer_category_sql(
    "efficiency_rank", "energy_per_sqm", "mean", "deviation"
)

# Rank each month in blocks of similar values to avoid sorting all its stores in a single task.
# When all values are equal, floating-point error can push the mean outside [min, max] and the
# standard deviation slightly above 0, so both are clamped.
BENCHMARKING_VIEW = View(
    "vw_benchmarking",
    "Each store's rank in its month, its distance from the average and its gap to the best",
    f"""
    WITH blocked AS (
        SELECT *, {magnitude_block_sql("energy_per_sqm")} AS block FROM {{kpis}}
    ), blocks AS (
        SELECT
            report_month,
            block,
            sum(count(*)) OVER (PARTITION BY report_month ORDER BY block) - count(*) AS ahead
        FROM blocked
        GROUP BY report_month, block
    ), ranked AS (
        SELECT
            k.*,
            ahead + rank() OVER (PARTITION BY k.report_month, k.block ORDER BY energy_per_sqm)
                AS efficiency_rank
        FROM blocked k JOIN blocks b ON k.report_month = b.report_month AND k.block <=> b.block
    ), months AS (
        SELECT
            report_month,
            least(greatest(avg(energy_per_sqm), min(energy_per_sqm)), max(energy_per_sqm)) AS mean,
            min(energy_per_sqm) AS best,
            stddev(energy_per_sqm) * int(max(energy_per_sqm) > min(energy_per_sqm)) AS deviation
        FROM blocked
        GROUP BY report_month
    )
    SELECT
        installation_id,
        report_month AS month,
        energy_per_sqm,
        total_energy_kwh,
        compressor_runtime_hours,
        cop_estimated,
        alarm_count,
        city,
        cabinet_type,
        square_meters AS floor_area_sqm,
        efficiency_rank,
        round(mean, 2) AS market_avg_energy_per_sqm,
        round(best, 2) AS best_performer_energy_per_sqm,
        round(try_divide(energy_per_sqm - mean, mean) * 100, 1) AS variance_from_avg_pct,
        round((energy_per_sqm - best) * square_meters, 2) AS potential_savings_kwh,
        round((energy_per_sqm - best) * square_meters * {USD_PER_KWH}, 2) AS potential_savings_usd,
        {_PEER_CATEGORY_SQL} AS performance_status,
        round(try_divide(energy_per_sqm - mean, deviation), 2) AS z_score
    FROM ranked JOIN months USING (report_month) LEFT JOIN {{stores}} USING (installation_id)
    """,
)


def rank_store_months(kpis: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank store-months globally and compare each with the best performer.

    `uptime_percentage` divides monthly runtime by the hours in one week, so it can exceed 100.
    """
    best_intensity = kpis.agg(F.min("energy_per_sqm")).scalar()
    ranked = with_rank(kpis, "energy_per_sqm", "efficiency_rank", spread_by=STORE_KEY)
    return ranked.join(stores, STORE_KEY).select(
        STORE_KEY,
        "report_month",
        "cabinet_type",
        "city",
        F.round("energy_per_sqm", 2).alias("kwh_per_sqm_month"),
        "efficiency_rank",
        F.round(F.try_divide("energy_per_sqm", best_intensity), 2).alias(
            "ratio_vs_best"
        ),
        F.round("compressor_runtime_hours", 1).alias("runtime_hours"),
        "compressor_cycles",
        F.round(F.col("compressor_runtime_hours") * 100 / HOURS_PER_WEEK, 1).alias(
            "uptime_percentage"
        ),
        "alarm_count",
        F.round("temp_deviation_hours", 1).alias("hours_out_of_range"),
        F.round("data_completeness_pct", 1).alias("data_quality_pct"),
        grades.performance_category("energy_efficiency_ratio").alias(
            "performance_category"
        ),
        F.round("avg_power_kw", 2).alias("avg_power_kw"),
        F.round("cop_estimated", 2).alias("cop_estimated"),
    )


def get_best_intensity_by_type(kpis: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each cabinet type's lowest energy per square metre across all stores and months."""
    return (
        kpis.join(stores, STORE_KEY)
        .groupBy("cabinet_type")
        .agg(F.min("energy_per_sqm").alias("best_energy_per_sqm"))
    )


def estimate_potential_savings(kpis: DataFrame, stores: DataFrame) -> DataFrame:
    """Estimate savings per store-month against its cabinet type's best, with a recommendation."""
    excess = F.col("energy_per_sqm") - F.col("best_energy_per_sqm")
    best_by_type = get_best_intensity_by_type(kpis, stores)
    return (
        join_lookup(kpis.join(stores, STORE_KEY), best_by_type, ["cabinet_type"])
        .filter(excess > 0)
        .select(
            STORE_KEY,
            "report_month",
            "cabinet_type",
            F.round("energy_per_sqm", 2).alias("current_kwh_per_sqm"),
            F.round("best_energy_per_sqm", 2).alias("best_practice_kwh_per_sqm"),
            F.round(excess, 2).alias("improvement_potential"),
            F.round(excess * F.col("square_meters"), 2).alias("monthly_savings_kwh"),
            grades.recommendation().alias("recommendation"),
        )
    )


def benchmark_within_month(kpis: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank stores within each month and compare them with the average and the best performer."""
    return BENCHMARKING_VIEW.over(kpis=kpis, stores=stores)


def compare_month_over_month(kpis: DataFrame) -> DataFrame:
    """Compare each store's energy intensity and rank with the previous calendar month."""
    intensities = kpis.select(STORE_KEY, "report_month", "energy_per_sqm").dropna()
    store_window = Window.partitionBy(STORE_KEY).orderBy("report_month")
    is_consecutive = F.lag("report_month").over(store_window) == F.add_months(
        "report_month", -1
    )
    previous_intensity = F.when(
        is_consecutive, F.lag("energy_per_sqm").over(store_window)
    )
    previous_rank = F.when(is_consecutive, F.lag("month_rank").over(store_window))
    ranked = with_rank(
        intensities,
        "energy_per_sqm",
        "month_rank",
        ["report_month"],
        spread_by=STORE_KEY,
    )
    return ranked.withColumns(
        {
            "previous_energy_per_sqm": previous_intensity,
            "change_pct": F.try_divide(
                (F.col("energy_per_sqm") - previous_intensity) * 100, previous_intensity
            ),
            "places_gained": previous_rank - F.col("month_rank"),
        }
    )


def efficiency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank store-months globally by energy per square metre."""
    inputs = InputTables(spark, data_dir)
    return rank_store_months(
        load_or_compute_kpis(inputs, with_ratio=True), inputs.stores
    )


def best_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cabinet type's lowest energy per square metre as a target for other stores."""
    inputs = InputTables(spark, data_dir)
    return get_best_intensity_by_type(load_or_compute_kpis(inputs), inputs.stores)


def improvement_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate savings per store-month against its cabinet type's best, with a recommendation."""
    inputs = InputTables(spark, data_dir)
    return estimate_potential_savings(load_or_compute_kpis(inputs), inputs.stores)


def vw_benchmarking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the dashboard view that ranks stores within each month."""
    inputs = InputTables(spark, data_dir)
    return create_temp_view(
        "vw_benchmarking",
        benchmark_within_month(load_or_compute_kpis(inputs), inputs.stores),
    )


def energy_intensity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each store's energy intensity and rank month over month."""
    return compare_month_over_month(load_or_compute_kpis(InputTables(spark, data_dir)))
