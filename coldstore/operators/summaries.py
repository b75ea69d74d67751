"""Executive summaries: labelled metrics computed in a single pass over the data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summarize_metrics(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Return one (`metric`, `value`) row of strings per aggregate, even if the input is empty."""
    metric_structs = [
        F.struct(F.lit(label).alias("metric"), agg_expr.cast("string").alias("value"))
        for label, agg_expr in metrics.items()
    ]
    return df.agg(F.array(*metric_structs).alias("lines")).select(F.inline("lines"))


def mean_in_units(count_col: str, unit_size: int) -> Column:
    """Return an aggregate for the mean of `count_col / unit_size`, rounded half up to one decimal.

    Counts are summed as integers and divided once, so accumulated float error cannot affect ties.
    """
    return F.try_divide(F.sum(count_col), F.count(count_col) * unit_size).cast(
        "decimal(20, 1)"
    )


def count_rows_by_name(dataframes: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return the `row_count` of each DataFrame, with its name in `name_col`."""
    counts = (
        df.agg(F.lit(name).alias(name_col), F.count("*").alias("row_count"))
        for name, df in dataframes.items()
    )
    return reduce(DataFrame.unionByName, counts)
