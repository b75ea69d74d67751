"""Interpolated modified Kneser-Ney estimation for byte n-grams, using joins of count tables.

Each n-gram is packed into an integer `key`, with its bytes in order in the low bits and its model
id above MODEL_SHIFT. A context has at most 256 continuations and a suffix at most 256 extensions,
so no grouping or join key can cause skew.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldstore.llm.storage import materialize_parquet

MODEL_SHIFT = 56
ALPHABET_SIZE = 256

# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def estimate_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """For each `key` in `counts`, estimate the `probability` of its last byte given its context.

    `counts` has one row per n-gram of length `order`. To score an n-gram unseen in the training
    text, include it with a `count` of 0.
    """
    if not 1 <= order <= MODEL_SHIFT // 8:
        raise ValueError(f"the order must be from 1 to {MODEL_SHIFT // 8}, not {order}")
    terms = materialize_parquet(
        _compute_interpolation_terms(
            materialize_parquet(_compute_continuation_counts(counts, order))
        )
    )
    unigram_prob = F.col("own") + F.col("backoff") / ALPHABET_SIZE
    model = terms.filter(F.col("order") == 1).select(
        "key", unigram_prob.alias("probability")
    )
    interpolated_prob = (F.col("own") + F.col("backoff") * F.col("shorter")).alias(
        "probability"
    )
    for n in range(2, order + 1):
        level = terms.filter(F.col("order") == n).withColumn("suffix", _suffix(n - 1))
        model = level.join(model.toDF("suffix", "shorter"), "suffix").select(
            "key", interpolated_prob
        )
    return model


def discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate Chen and Goodman's three discounts from how many n-grams occur 1 to 4 times."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimates = tuple(
        count
        - (count + 1) * ratio * counts_of_counts[count] / counts_of_counts[count - 1]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _suffix(num_bytes: int) -> Column:
    return F.col("key").bitwiseAND((-1 << MODEL_SHIFT) | ((1 << 8 * num_bytes) - 1))


def _compute_continuation_counts(counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams, each counted by its number of distinct preceding bytes."""
    levels = [counts.select("key", "count", F.lit(order).alias("order"))]
    for n in range(order - 1, 0, -1):
        continuation_count = F.count_if(F.col("count") > 0).alias("count")
        level = levels[-1].groupBy(_suffix(n).alias("key")).agg(continuation_count)
        levels.append(level.withColumn("order", F.lit(n)))
    return reduce(DataFrame.unionByName, levels)


def _compute_interpolation_terms(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (`own`) and its context's `backoff` weight."""
    count = F.col("count")
    model_order_key = F.shiftright("key", MODEL_SHIFT) * 8 + F.col("order")
    count_histograms = counts.groupBy(model_order_key).agg(
        *(F.count_if(count == freq) for freq in (1, 2, 3, 4))
    )
    discount_by_count = F.lit([0.0] * 4)
    for group_key, *counts_of_counts in count_histograms.collect():
        group_discounts = F.lit([0.0, *discounts(counts_of_counts)])
        discount_by_count = F.when(
            model_order_key == group_key, group_discounts
        ).otherwise(discount_by_count)
    context_window = Window.partitionBy("order", F.shiftright("key", 8))
    context_total = F.sum(count).over(context_window)
    discount = F.col("discount")
    return counts.withColumn(
        "discount", discount_by_count[F.least(count, F.lit(3)).cast("int")]
    ).select(
        "order",
        "key",
        F.coalesce(F.try_divide(count - discount, context_total), F.lit(0.0)).alias(
            "own"
        ),
        F.coalesce(
            F.try_divide(F.sum(discount).over(context_window), context_total),
            F.lit(1.0),
        ).alias("backoff"),
    )
