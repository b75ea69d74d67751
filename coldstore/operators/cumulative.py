"""Running totals, ranks and exact medians that never sort a whole group in one task.

All three split each group into ordered blocks. A prefix sum over the block totals gives each block
a starting offset, so the blocks can be processed in parallel. The input is read more than once, so
it should be a stored table, a materialized DataFrame or a single aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Log-scale bucketing: each block has a relative width of 0.27%.
_BLOCKS_PER_DOUBLING = 256

# No positive double is smaller than 2 ** -1075.
_MIN_EXPONENT = -1075

_MIN_BLOCK_ID = -(2**63)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    amount: str,
    name: str,
) -> DataFrame:
    """Add `name`, the running total of `amount` per key; null until the first non-null amount.

    `order_col` must be unique within a key, and keys must be non-null. The integer `block` must be
    non-decreasing in `order_col`, with nulls first.
    """
    # A non-nullable block also stops Spark from filtering the two branches differently,
    # which would prevent them from reusing one scan.
    bucketed_df = df.withColumn("_block", F.coalesce(block, F.lit(_MIN_BLOCK_ID)))
    offsets = _compute_block_offsets(bucketed_df, keys, amount).drop("_inside")
    return _apply_block_offsets(bucketed_df, offsets, keys, order_col, amount, name)


def with_rank(
    df: DataFrame,
    value_col: str,
    name: str,
    keys: Sequence[str] = (),
    *,
    spread_by: str,
) -> DataFrame:
    """Add `name`, the ascending rank of `value_col` within each group, as in SQL `RANK`.

    Ties share a rank and nulls sort first. Values are counted before sorting, and the join back to
    `df` is salted with the hash of the `spread_by` column, so very frequent values do not cause
    skew.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_partitions))
    )
    value_counts = salted_df.groupBy(*keys, value_col).agg(
        F.count("*").alias("_ties"), F.collect_set("_salt").alias("_salts")
    )
    rank = (F.col("_through") - F.col("_ties") + 1).alias(name)
    totals = with_running_total(
        value_counts, keys, value_col, magnitude_block(value_col), "_ties", "_through"
    )
    ranks = totals.select(
        *keys, value_col, rank, F.explode_outer("_salts").alias("_salt")
    )
    ranked_df = salted_df.join(ranks, [*keys, value_col, "_salt"], "left")
    return ranked_df.select(*df.columns, F.coalesce(name, F.lit(1)).alias(name))


def exact_median(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    name: str,
) -> DataFrame:
    """Compute the exact median per key from non-null values and their counts.

    Only the one or two blocks that contain a middle position are sorted. Spark's built-in `median`
    holds all of a key's distinct values in the memory of one task.
    """

    def contains_median(start: Column, end: Column) -> Column:
        return (start * 2 <= F.col("_size")) & (end * 2 >= F.col("_size"))

    bucketed_df = value_counts.withColumn("_block", magnitude_block(value_col))
    offset = F.coalesce("_before", F.lit(0))
    median_blocks = (
        _compute_block_offsets(bucketed_df, keys, count_col)
        .withColumn("_size", F.sum("_inside").over(Window.partitionBy(*keys)))
        .filter(contains_median(offset, offset + F.col("_inside")))
    )
    return (
        _apply_block_offsets(
            bucketed_df, median_blocks, keys, value_col, count_col, "_through"
        )
        .filter(
            contains_median(F.col("_through") - F.col(count_col), F.col("_through"))
        )
        .groupBy(*keys)
        .agg(((F.min(value_col) + F.max(value_col)) / 2).alias(name))
    )


def magnitude_block(value_col: str) -> Column:
    """Return an order-preserving, log-scale block ID that works for any range of values."""
    return F.expr(magnitude_block_sql(value_col))


def magnitude_block_sql(value_col: str) -> str:
    """Return the `magnitude_block` expression as a SQL string."""
    log_bucket = f"floor((log2(abs(`{value_col}`)) - ({_MIN_EXPONENT})) * {_BLOCKS_PER_DOUBLING})"
    return f"CASE WHEN `{value_col}` = 0 THEN 0 WHEN `{value_col}` < 0 THEN -{log_bucket} ELSE {log_bucket} END"


def _compute_block_offsets(
    bucketed_df: DataFrame, keys: Sequence[str], amount: str
) -> DataFrame:
    """Sum `amount` within each block (`_inside`) and over all preceding blocks (`_before`)."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals = bucketed_df.groupBy(*keys, "_block").agg(
        F.sum(amount).alias("_inside")
    )
    return block_totals.withColumn("_before", F.sum("_inside").over(preceding_window))


def _apply_block_offsets(
    bucketed_df: DataFrame,
    offsets: DataFrame,
    keys: Sequence[str],
    order_col: str,
    amount: str,
    name: str,
) -> DataFrame:
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_col)
    running_total = F.sum(amount).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed_df.join(offsets, [*keys, "_block"])
        .withColumn(name, running_total)
        .withColumn(name, F.coalesce(F.col("_before") + F.col(name), "_before", name))
        .drop("_block", "_before")
    )
