"""Aggregate over a fixed lookback window before each event, without a range join.

Time is bucketed into slots of the window's length, so every window is a suffix of one slot plus a
prefix of the next. Running aggregates are computed in both directions from each slot boundary, and
each event combines one value from either side. This takes one sort however much windows overlap.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldstore.functions.clock import seconds_between, slot_number, slot_start
from coldstore.operators.joins import join_lookup

# Signed seconds from the slot boundary within a window to a row; usable for time weighting.
OFFSET_COLUMN = "offset_seconds"


@dataclass(frozen=True)
class LookbackWindow:
    """A start-inclusive window of `minutes` before the `time` of each event, per `key`."""

    events: DataFrame
    key: str
    time: str
    minutes: int

    def near(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `timestamp_utc` is in a slot that overlaps a lookback window."""
        slot = slot_number(self.minutes, self.time)
        window_slots = self.events.select(
            self.key, F.explode(F.array(slot - 1, slot)).alias("_slot")
        )
        bucketed_df = df.withColumn("_slot", slot_number(self.minutes))
        return join_lookup(
            bucketed_df, window_slots.distinct(), window_slots.columns, "left_semi"
        ).drop("_slot")

    def totals(
        self, df: DataFrame, aggregations: Mapping[str, tuple[Callable, Column | str]]
    ) -> DataFrame:
        """Aggregate `df` over the lookback window of each distinct event.

        `aggregations` maps output names to (`F.sum`, `F.min` or `F.max`, value) pairs. `df` should
        be pre-aggregated to one row per key and `timestamp_utc`. An empty window yields nulls.
        """
        is_before = F.col("_before")
        is_event = F.isnotnull(self.time)
        offset = F.col(OFFSET_COLUMN)
        events = self.events.select(self.key, self.time).distinct()
        combined_df = self._on_both_sides(df, "timestamp_utc").unionByName(
            self._on_both_sides(events, self.time), allowMissingColumns=True
        )
        # Break ties so that the window includes rows at its start and excludes rows at its end.
        boundary_window = Window.partitionBy(self.key, "_slot", "_before").orderBy(
            F.abs(offset), is_event == is_before
        )
        # An event takes its suffix aggregate from the previous slot.
        slot = F.col("_slot") - (is_event & is_before).cast("int")
        running_aggs = [
            agg_func(value).over(boundary_window).alias(name)
            for name, (agg_func, value) in aggregations.items()
        ]
        return (
            combined_df.withColumn("_slot", slot)
            .select(*events.columns, *running_aggs)
            .filter(is_event)
            .groupBy(events.columns)
            .agg(
                *(
                    agg_func(name).alias(name)
                    for name, (agg_func, _) in aggregations.items()
                )
            )
        )

    def _on_both_sides(self, df: DataFrame, time_col: str) -> DataFrame:
        """Emit each row twice, with its offset from the slot start and the slot end (`_before`)."""
        seconds_into_slot = seconds_between("_slot_start", time_col)
        return (
            df.withColumn("_slot", slot_number(self.minutes, time_col))
            .withColumn("_slot_start", slot_start(self.minutes, "_slot"))
            .withColumn("_before", F.explode(F.lit([False, True])))
            .withColumn(
                OFFSET_COLUMN,
                seconds_into_slot - F.col("_before").cast("int") * 60 * self.minutes,
            )
        )
