"""Joins for row-level data with skewed join keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle
and, by default, nothing downstream relies on the join's partitioning. Joining readings to their own
aggregate, or grouping them by store afterwards, breaks those conditions, so skew is handled
explicitly here. DataFrames already aggregated to a few rows per key use a plain `join`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldstore.operators.reuse import materialize
from coldstore.operators.salts import with_deterministic_salt
from coldstore.operators.sizes import fits_broadcast

# Skew cannot be measured in advance on a stream, so every key gets this many salt buckets.
STREAM_SALT_BUCKETS = 32

# Approximate maximum number of rows per side in one tile of a many-to-many join.
TILE_ROWS = 2000


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key; `how` is inner, left or left_semi.

    The lookup is broadcast if it is small enough, which avoids shuffling `df`. Otherwise the join
    is salted. The lookup may be read more than once, so materialize it if it is expensive to
    compute.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting each skewed key of `df` in proportion to its row count."""
    keys, sides = list(keys), (with_deterministic_salt(df, "_salt"), lookup_df)
    if df.isStreaming:
        left, right = (
            side.withColumn("_salts", F.lit(STREAM_SALT_BUCKETS)) for side in sides
        )
    else:
        skewed_keys = F.broadcast(materialize(find_skewed_keys(df, keys)))
        left, right = (side.join(skewed_keys, keys, "left") for side in sides)
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = left.withColumn("_salt", F.col("_salt") % num_salts).drop("_salts")
    replicated_df = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_salts")
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join two DataFrames of distinct rows whose keys may be skewed on either or both sides.

    A skewed key's rows are hashed into buckets, and each pair of buckets is joined as a separate
    tile. All other rows are shuffled once, as in a plain join. The join keys are read twice.
    """
    keys, sides = list(keys), {"_down": left, "_across": right}
    tagged_keys = (
        df.select(*keys, F.lit(axis).alias("_axis")) for axis, df in sides.items()
    )
    bucket_counts = (
        F.ceil(F.count_if(F.col("_axis") == axis) / tile_rows).alias(axis)
        for axis in sides
    )
    grid_sizes = DataFrame.union(*tagged_keys).groupBy(keys).agg(*bucket_counts)
    skewed_keys = materialize(grid_sizes.filter(F.col("_down") * F.col("_across") > 1))

    def assign_tiles(own_axis: str, other_axis: str) -> DataFrame:
        bucket = F.pmod(
            F.xxhash64(*sides[own_axis].columns), F.coalesce(own_axis, F.lit(1))
        )
        other_buckets = F.sequence(F.lit(0), F.coalesce(other_axis, F.lit(1)) - 1)
        sized_df = join_lookup(sides[own_axis], skewed_keys, keys, "left")
        return sized_df.withColumn(own_axis, bucket).withColumn(
            other_axis, F.explode(other_buckets)
        )

    return (
        assign_tiles("_down", "_across")
        .join(assign_tiles("_across", "_down"), [*keys, *sides])
        .drop(*sides)
    )


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that exceed half a shuffle partition, with their salt bucket count (`_salts`).

    Row fractions sum to one, so there are fewer such keys than twice the number of partitions.
    """
    total_buckets = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = materialize(df.groupBy(*keys).agg(F.count("*").alias("_rows")))
    fraction = F.col("_rows") / key_counts.agg(F.sum("_rows")).scalar()
    return key_counts.select(
        *keys, F.ceil(fraction * total_buckets).cast("int").alias("_salts")
    ).filter(F.col("_salts") > 1)


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is not in `existing_df`, which may be much larger.

    If the incoming keys can be broadcast, they filter `existing_df` during the scan, so the large
    side is never shuffled. Either way, existing keys are deduplicated before the anti join to
    avoid skew.
    """
    keys = list(keys)
    incoming_keys = df.select(keys).distinct()
    existing_keys = existing_df.select(keys)
    if fits_broadcast(incoming_keys):
        existing_keys = existing_keys.join(
            F.broadcast(incoming_keys), keys, "left_semi"
        )
    return df.join(existing_keys.distinct(), keys, "left_anti")
