"""A moving average over a fixed number of rows, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rolling_mean(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[Column],
    value: str,
    preceding: int,
    name: str,
    keep: Column,
) -> DataFrame:
    """Add `name`, the mean of `value` over the current and `preceding` rows, and filter by `keep`.

    Rows that tie in `order` must be interchangeable. `blocks` partition that order from fine to
    coarse, such as by minute and then by day; each level must nest within the next.

    Only the leading rows of a block have an incomplete window frame. They are carried to the next
    level along with the trailing rows, which the following block needs. All other rows are final,
    so a task handles at most one finest-level block, or the boundary rows within a coarser one.
    """
    state = df.withColumns({name: F.lit(None).cast("double"), "_open": F.lit(True)})
    # Finalized rows matching `keep` pass through, partitioned by finest-level block (`_lane`).
    state = state.withColumn("_lane", F.lit(None).cast("long"))
    for block in [*blocks, F.lit(0)]:
        block_window = Window.partitionBy(*keys, "_block", "_lane").orderBy(
            *order, F.desc("_open")
        )
        rolling_mean = F.avg(value).over(block_window.rowsBetween(-preceding, 0))
        state = state.withColumn("_block", block).withColumns(
            {
                name: F.when(F.col("_open"), rolling_mean).otherwise(F.col(name)),
                "_near_start": F.row_number().over(block_window) <= preceding,
                "_near_end": F.lead("_open", preceding).over(block_window).isNull(),
            }
        )
        is_boundary_row = F.col("_lane").isNull() & (
            F.col("_near_start") | F.col("_near_end")
        )
        state = state.filter(is_boundary_row | keep).withColumns(
            {
                "_open": F.col("_open") & F.col("_near_start"),
                "_lane": F.when(~is_boundary_row, F.xxhash64(blocks[0])),
            }
        )
    return state.filter(keep).select(*df.columns, name)
