"""Normalize store power consumption for ambient temperature so that stores are comparable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.functions.measures import per_square_meter, has_multiple_values
from coldstore.operators.readings import filter_active_stores
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY

REFERENCE_AMBIENT_C = 20


def regress_power_on_ambient(readings: DataFrame, stores: DataFrame) -> DataFrame:
    """Fit a least-squares regression of cooling power on ambient temperature per active store.

    The fit is an aggregation, so it takes one scan and never loads a whole store into one task.
    Stores with constant ambient temperature are dropped; `r_squared` is null if power is constant.
    """
    power = F.col("power_consumption_kw")
    ambient = F.col("temp_ambient")
    slope = F.when(
        has_multiple_values(ambient),
        F.regr_slope(power, ambient) * has_multiple_values(power).cast("int"),
    )
    r_squared = F.try_divide(slope * F.covar_pop(power, ambient), F.var_pop(power))
    regressions = (
        readings.filter("compressor_status AND NOT defrost_cycle_active")
        .filter((power >= 0) & ambient.isNotNull())
        .groupBy(STORE_KEY)
        .agg(
            F.count("*").alias("readings"),
            slope.alias("kw_per_degree"),
            (F.avg(power) + slope * (REFERENCE_AMBIENT_C - F.avg(ambient))).alias(
                "power_at_20c_kw"
            ),
            F.when(has_multiple_values(power), r_squared).alias("r_squared"),
        )
        .dropna(subset="kw_per_degree")
    )
    return regressions.join(filter_active_stores(stores), STORE_KEY).select(
        *regressions.columns,
        per_square_meter(F.col("power_at_20c_kw") * 1000).alias("watts_per_sqm")
    )


def ambient_normalized_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each store's power on ambient temperature and normalize it to 20 degrees Celsius."""
    tables = InputTables(spark, data_dir)
    return regress_power_on_ambient(tables.readings, tables.stores)
