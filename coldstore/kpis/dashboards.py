"""Datasets for the KPI dashboard: the detail view, summary cards and slicer totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.functions import grades
from coldstore.functions.measures import USD_PER_KWH
from coldstore.kpis.monthly import load_or_compute_kpis
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY
from coldstore.sources.views import View, create_temp_view

# The dashboard map geocodes every city within this country.
MAP_COUNTRY = "Argentina"

_SLICERS = {"by_city": "city", "by_type": "cabinet_type", "by_month": "report_month"}

# The master table has no refrigerant or compressor columns, so both dashboard fields show the
# controller model.
KPI_DETAILS_VIEW = View(
    "vw_kpis_with_metadata",
    "The monthly KPIs with each store's place, equipment, efficiency category and estimated cost",
    f"""
    SELECT
        installation_id,
        report_month AS month,
        total_energy_kwh,
        energy_per_sqm,
        avg_power_kw,
        peak_power_kw,
        compressor_runtime_hours,
        compressor_cycles,
        defrost_cycles_count,
        alarm_count,
        temp_deviation_hours,
        cop_estimated,
        energy_efficiency_ratio,
        city,
        '{MAP_COUNTRY}' AS country,
        city || ', {MAP_COUNTRY}' AS location_full,
        cabinet_type,
        square_meters AS floor_area_sqm,
        target_operation_temp,
        controller_model AS refrigerant_type,
        controller_model AS compressor_model,
        installation_date,
        round(energy_per_sqm, 2) AS energy_intensity,
        {grades.efficiency_category.sql("energy_per_sqm")} AS efficiency_category,
        round(total_energy_kwh * {USD_PER_KWH}, 2) AS estimated_cost_usd
    FROM {{kpis}} LEFT JOIN {{stores}} USING (installation_id)
    """,
)


def with_store_details(kpis: DataFrame, stores: DataFrame) -> DataFrame:
    """Enrich the KPIs with store location, equipment, efficiency category and estimated cost."""
    return KPI_DETAILS_VIEW.over(kpis=kpis, stores=stores)


def build_summary_cards(kpis: DataFrame) -> DataFrame:
    """Aggregate consumption, cost, intensity and COP by month, plus an overall `all` row."""
    month = F.col("report_month").cast("string").substr(1, len("yyyy-MM"))
    avg_cop = F.avg("cop_estimated")
    aggregates = [
        *_consumption_aggregates(),
        avg_cop.alias("avg_cop"),
        grades.cop_band(avg_cop).alias("cop_band"),
    ]
    overall = kpis.agg(F.lit("all").alias("period"), *aggregates)
    return kpis.groupBy(month.alias("period")).agg(*aggregates).unionByName(overall)


def compute_slicer_totals(kpis: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute totals for every slicer combination of city, cabinet type and month.

    The `by_` flags distinguish a rolled-up dimension from a null value, e.g. the total over all
    cities from the total for stores with no city.
    """
    grouping_flags = [
        (F.grouping(column) == 0).alias(flag) for flag, column in _SLICERS.items()
    ]
    totals = (
        kpis.join(stores, STORE_KEY)
        .cube(*_SLICERS.values())
        .agg(
            *grouping_flags,
            *_consumption_aggregates(),
            F.sum("alarm_count").alias("alarm_count"),
        )
    )
    return totals.select(*_SLICERS, *totals.drop(*_SLICERS).columns)


def _consumption_aggregates() -> list[Column]:
    total_energy = F.sum("total_energy_kwh")
    return [
        F.count_distinct(STORE_KEY).alias("stores"),
        total_energy.alias("total_energy_kwh"),
        (total_energy * USD_PER_KWH).alias("estimated_cost_usd"),
        F.avg("energy_per_sqm").alias("energy_intensity"),
    ]


def vw_kpis_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the dashboard view of monthly KPIs with store details."""
    inputs = InputTables(spark, data_dir)
    kpis = load_or_compute_kpis(inputs, with_ratio=True)
    return create_temp_view(
        "vw_kpis_with_metadata", with_store_details(kpis, inputs.stores)
    )


def dashboard_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset for the dashboard's cards, COP gauge and intensity line chart."""
    return build_summary_cards(load_or_compute_kpis(InputTables(spark, data_dir)))


def dashboard_slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset for the dashboard's city map, bar charts and slicers."""
    inputs = InputTables(spark, data_dir)
    return compute_slicer_totals(load_or_compute_kpis(inputs), inputs.stores)
