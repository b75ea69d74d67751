"""Deduplicate a DataFrame by selecting the first or last row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregations: Column
) -> DataFrame:
    """Return the first row per key by `order` (nulls first), plus any per-key `aggregations`.

    This uses an aggregation instead of a window, so each task shuffles at most one row per key.
    """
    return _select_row_per_key(F.min_by, df, keys, order, aggregations)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by `order`. Streaming state holds only that row."""
    return _select_row_per_key(F.max_by, df, keys, order, {})


def nulls_last(column: str) -> list[Column]:
    """Return sort expressions that order `column` with nulls last."""
    return [F.isnull(column), F.col(column)]


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregations: dict[str, Column],
) -> DataFrame:
    non_key_struct = F.struct(*(name for name in df.columns if name not in keys))
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(non_key_struct, F.struct(*order)).alias("_row"),
        *(agg_expr.alias(name) for name, agg_expr in aggregations.items()),
    )
    return aggregated_df.select(*keys, "_row.*", *aggregations)
