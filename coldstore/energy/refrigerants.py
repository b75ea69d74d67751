"""Thermodynamic properties of a refrigerant, interpolated from its data sheet."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROPERTIES = (
    "saturation_temp",
    "liquid_enthalpy",
    "vapour_enthalpy",
    "vapour_heat_capacity",
)


def normalize_name(col_name: str) -> Column:
    """Trim and uppercase a manually entered name, returning null if it is blank."""
    return F.nullif(F.upper(F.trim(col_name)), F.lit(""))


def with_saturation(
    df: DataFrame, data_sheets: DataFrame, pressure_col: str, output_col: str
) -> DataFrame:
    """Add the saturation properties of each row's `refrigerant` as the struct `output_col`.

    `pressure_col` must hold absolute pressures. Values are interpolated linearly in log pressure.
    They are null if the refrigerant has no data sheet or the pressure is outside the sheet's range.
    """
    pressure_window = Window.partitionBy("sheet").orderBy("low.pressure_bar")
    segments = (
        data_sheets.filter(F.col("pressure_bar") > 0)
        .groupBy(normalize_name("refrigerant").alias("sheet"), "pressure_bar")
        .agg(F.min(F.struct("pressure_bar", *PROPERTIES)).alias("low"))
        .select(
            "sheet",
            "low",
            F.lead("low").over(pressure_window).alias("high"),
            F.lead("low", 2).over(pressure_window).isNull().alias("is_last"),
        )
    )
    pressure = F.col(pressure_col)
    low = F.col("low")
    high = F.col("high")
    within_upper_bound = (pressure < high.pressure_bar) | (
        F.col("is_last") & (pressure == high.pressure_bar)
    )
    join_condition = (
        (F.col("refrigerant") == F.col("sheet"))
        & (pressure >= low.pressure_bar)
        & within_upper_bound
    )
    fraction = F.log(pressure / low.pressure_bar) / F.log(
        high.pressure_bar / low.pressure_bar
    )
    interpolated = (
        (low[prop] + (high[prop] - low[prop]) * fraction).alias(prop)
        for prop in PROPERTIES
    )
    return df.join(segments, join_condition, "left").select(
        *df.columns, F.struct(*interpolated).alias(output_col)
    )
