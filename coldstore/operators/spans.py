"""Merge time intervals into contiguous runs (gaps and islands).

A span is a row with a `start` and an `end`. Spans are first merged within each day, then only the
boundary spans are merged across days. Each window partition therefore holds one day of one key,
or up to three rows per day for that key, never the key's full history.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldstore.functions.clock import MINUTES_PER_DAY, MINUTES_PER_HOUR, hour_number
from coldstore.functions.minute_masks import (
    minute_mask,
    mask_to_minutes,
    run_ends,
    run_starts,
)

# Maps a column name to the aggregate function applied when spans are merged, such as `F.sum`.
Aggregations = Mapping[str, Callable[[str], Column]]


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: int | timedelta,
    aggregations: Aggregations,
) -> DataFrame:
    """Merge spans per key when one starts at most `max_gap` after an earlier one ends.

    Each key is sorted in a single task, so `keys` must include a bounded period such as the day.
    """
    window = Window.partitionBy(*keys).orderBy("start")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_breaks", F.col("start") > max_previous_end + max_gap)
        .withColumn("_run", F.count_if("_breaks").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()),
        )
        .drop("_run")
    )


def merge_spans_across_days(
    daily_spans: DataFrame,
    keys: Sequence[str],
    max_gap: int | timedelta,
    aggregations: Aggregations,
) -> DataFrame:
    """Merge spans across day boundaries. The input must already be merged within each `day`.

    Adds `previous_start`, `previous_end` and `next_start` from the adjacent runs.
    """
    day_window = Window.partitionBy(*keys, "day").orderBy("start")
    # A day's first span may continue an earlier run, so the second's predecessor is not final yet.
    is_previous_final = F.row_number().over(day_window) > 2
    with_neighbours = daily_spans.withColumns(
        {
            "previous_start": F.when(
                is_previous_final, F.lag("start").over(day_window)
            ),
            "previous_end": F.when(is_previous_final, F.lag("end").over(day_window)),
            "next_start": F.lead("start").over(day_window),
        }
    )
    is_interior = F.col("previous_start").isNotNull() & F.col("next_start").isNotNull()
    with_partition_key = with_neighbours.withColumn(
        "_lane", F.when(is_interior, F.col("day"))
    )

    merge_window = Window.partitionBy(*keys, "_lane").orderBy("start")
    neighbour_exprs = {
        "previous_start": F.lag("start").over(merge_window),
        "previous_end": F.lag("end").over(merge_window),
        "next_start": F.lead("start").over(merge_window),
    }
    all_aggregations = {**aggregations, **dict.fromkeys(neighbour_exprs, F.max)}
    return (
        merge_spans(with_partition_key, [*keys, "_lane"], max_gap, all_aggregations)
        .withColumns(
            {name: F.coalesce(name, expr) for name, expr in neighbour_exprs.items()}
        )
        .drop("_lane")
    )


def find_minute_runs(
    minutes: DataFrame, keys: Sequence[str], aggregations: Aggregations
) -> DataFrame:
    """Find runs of consecutive `minute` values per key; see `merge_spans_across_days` for columns."""
    spans = minutes.withColumns({"start": F.col("minute"), "end": F.col("minute")})
    return _merge_consecutive_spans(spans, keys, aggregations)


def find_coverage_runs(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each key's runs of consecutive minutes with a reading, expressed as minute numbers.

    Much cheaper than `find_minute_runs` when no aggregations are needed, as it shuffles hourly rows.
    """
    hourly_masks = readings.groupBy(*keys, hour_number().alias("hour")).agg(
        minute_mask().alias("mask")
    )
    run_bounds = F.arrays_zip(
        mask_to_minutes(run_starts(F.col("mask"))).alias("start"),
        mask_to_minutes(run_ends(F.col("mask"))).alias("end"),
    )
    spans = hourly_masks.select(*keys, "hour", F.inline(run_bounds)).withColumns(
        {
            bound: F.col("hour") * MINUTES_PER_HOUR + F.col(bound)
            for bound in ("start", "end")
        }
    )
    return _merge_consecutive_spans(spans, keys, {})


def run_length() -> Column:
    """Return the length of a run in minutes."""
    return F.col("end") - F.col("start") + 1


def _merge_consecutive_spans(
    spans: DataFrame, keys: Sequence[str], aggregations: Aggregations
) -> DataFrame:
    with_day = spans.withColumn("day", F.floor(F.col("start") / MINUTES_PER_DAY))
    return merge_spans_across_days(
        merge_spans(with_day, [*keys, "day"], 1, aggregations), keys, 1, aggregations
    )
