"""Coefficient of performance (COP) from refrigeration cycle temperatures and pressures.

No flow meter is needed. Evaporator heat and compressor work per kilogram of refrigerant are both
enthalpy differences that can be derived from the sensors, so the mass flow cancels out of their
ratio. The refrigerant is assumed to leave the condenser as saturated liquid (no subcooling).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.energy.refrigerants import normalize_name, with_saturation
from coldstore.functions import grades
from coldstore.functions.clock import (
    MINUTES_PER_HOUR,
    hour_number,
    hour_start,
    month_of,
)
from coldstore.functions.measures import mean_where
from coldstore.functions.minute_masks import minute_mask
from coldstore.functions.validation import USABLE_QUALITIES, first_failed_check
from coldstore.operators.readings import filter_active_stores
from coldstore.sources.feeds import PLANTS, REFRIGERANT_SHEETS
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY

# Fraction of the electrical input that reaches the refrigerant; the rest is casing heat loss.
INPUT_TO_REFRIGERANT = 0.93

ZERO_CELSIUS_K = 273.15

# The absolute pressure, in bar, at which each kind of sensor reads zero.
PRESSURE_OFFSETS_BAR = {"ABSOLUTE": 0.0, "GAUGE": 1.01325}

_PRESSURES = ("pressure_suction", "pressure_discharge")
_CYCLE_SENSORS = ("temp_suction", "temp_discharge", *_PRESSURES, "power_consumption_kw")


def cooling_hours(readings: DataFrame) -> DataFrame:
    """Count cooling `minutes` and average the plausible sensor readings per store and hour."""
    is_plausible = F.col("data_quality").isin(*USABLE_QUALITIES) & F.expr(
        "power_consumption_kw > 0 AND pressure_discharge > pressure_suction"
        " AND temp_discharge > temp_suction"
    )
    return (
        readings.filter("compressor_status AND defrost_cycle_active IS NOT TRUE")
        .groupBy(STORE_KEY, hour_number().alias("hour"))
        .agg(
            F.bit_count(minute_mask()).alias("minutes"),
            *(
                mean_where(sensor, is_plausible).alias(sensor)
                for sensor in _CYCLE_SENSORS
            ),
        )
    )


def compute_monthly_cop(
    readings: DataFrame, stores: DataFrame, plants: DataFrame, data_sheets: DataFrame
) -> DataFrame:
    """Compute COP (heat removed / electrical energy) per active store and month with cooling.

    `unrated_hours` is the portion of `cooling_hours` with no valid COP, and `unrated_reason` is the
    most frequent cause. Energy and COP columns cover rated hours only and are null if there are none.
    """
    hours = F.col("minutes") / MINUTES_PER_HOUR
    is_rated = F.isnull("obstacle")
    energy = F.when(is_rated, F.col("power_consumption_kw") * hours)
    heat_removed = F.sum(energy * F.col("cop"))
    monthly_metrics = (
        _with_cycle_cop(_with_plant(cooling_hours(readings), plants), data_sheets)
        .groupBy(
            STORE_KEY, month_of(hour_start("hour")).alias("report_month"), "refrigerant"
        )
        .agg(
            F.sum(hours).alias("cooling_hours"),
            F.sum(F.when(is_rated, 0).otherwise(hours)).alias("unrated_hours"),
            F.mode("obstacle", deterministic=True).alias("unrated_reason"),
            F.sum(energy).alias("electrical_kwh"),
            heat_removed.alias("heat_removed_kwh"),
            (heat_removed / F.sum(energy)).alias("cop_measured"),
            (F.sum(energy * F.col("carnot")) / F.sum(energy)).alias("carnot_cop"),
        )
        .withColumn("cop_band", grades.cop_band("cop_measured"))
    )
    active_metrics = monthly_metrics.join(filter_active_stores(stores), STORE_KEY)
    return active_metrics.select(
        STORE_KEY, "report_month", "cabinet_type", *monthly_metrics.columns[2:]
    )


def _with_plant(hourly_metrics: DataFrame, plants: DataFrame) -> DataFrame:
    """Join each plant's `refrigerant` and add the `zero` offset to make the pressures absolute."""
    basis = normalize_name("pressure_basis")
    offset = F.coalesce(
        *(F.when(basis == name, bar) for name, bar in PRESSURE_OFFSETS_BAR.items())
    )
    plant_lookup = plants.select(
        STORE_KEY,
        normalize_name("refrigerant").alias("refrigerant"),
        offset.alias("zero"),
    )
    absolute_pressures = {name: F.col(name) + F.col("zero") for name in _PRESSURES}
    return hourly_metrics.join(plant_lookup, STORE_KEY, "left").withColumns(
        absolute_pressures
    )


def _with_cycle_cop(hourly_metrics: DataFrame, data_sheets: DataFrame) -> DataFrame:
    """Add each hour's `cop`, `carnot` limit and first failed validation check (`obstacle`)."""
    evaporator = F.col("evaporating")
    condenser = F.col("condensing")
    suction_superheat = F.greatest(
        F.col("temp_suction") - evaporator.saturation_temp, F.lit(0)
    )
    suction_enthalpy = (
        evaporator.vapour_enthalpy + suction_superheat * evaporator.vapour_heat_capacity
    )
    discharge_superheat = F.col("temp_discharge") - condenser.saturation_temp
    discharge_enthalpy = (
        condenser.vapour_enthalpy + discharge_superheat * condenser.vapour_heat_capacity
    )
    heat = suction_enthalpy - condenser.liquid_enthalpy
    work = discharge_enthalpy - suction_enthalpy
    temp_lift = condenser.saturation_temp - evaporator.saturation_temp
    checks = {
        "unknown_plant": F.isnotnull("refrigerant") & F.isnotnull("zero"),
        "implausible_readings": F.isnotnull("pressure_suction"),
        "not_on_data_sheet": temp_lift.isNotNull(),
        "impossible_cycle": (F.col("cop") > 0) & (F.col("cop") < F.col("carnot")),
    }
    with_evaporating = with_saturation(
        hourly_metrics, data_sheets, "pressure_suction", "evaporating"
    )
    return (
        with_saturation(
            with_evaporating, data_sheets, "pressure_discharge", "condensing"
        )
        .withColumn("cop", F.try_divide(heat, work) * INPUT_TO_REFRIGERANT)
        .withColumn(
            "carnot",
            F.try_divide(evaporator.saturation_temp + ZERO_CELSIUS_K, temp_lift),
        )
        .withColumn("obstacle", first_failed_check(checks))
    )


def measured_cop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate each store's monthly COP from cycle measurements, not the KPI table's proxy."""
    inputs = InputTables(spark, data_dir)
    return compute_monthly_cop(
        inputs.readings,
        inputs.stores,
        inputs.read(PLANTS),
        inputs.read(REFRIGERANT_SHEETS),
    )
