"""Count compressor starts, which cause more motor wear than continuous running."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldstore.functions import minute_masks as masks
from coldstore.functions.clock import (
    MINUTES_PER_HOUR,
    hour_number,
    hour_start,
    month_of,
)
from coldstore.functions.measures import nominal_compressor_cycles
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY


def count_monthly_starts(readings: DataFrame) -> DataFrame:
    """Count off-to-on transitions per store and month, alongside the estimate used by the KPIs.

    A minute is on if any of its readings is on. Minutes with unknown state are skipped, regardless
    of gap length. Starts within an hour are computed from its two minute bitmasks. Only each hour's
    final state is carried forward, so the window processes at most 8,784 rows per store and year.
    """
    on, off = F.col("on"), F.col("off")
    hourly_masks = (
        readings.dropna(subset="compressor_status")
        .groupBy(STORE_KEY, hour_number().alias("hour"))
        .agg(
            masks.minute_mask().alias("known"),
            masks.minute_mask(F.col("compressor_status")).alias("on"),
        )
        .withColumn("off", masks.mask_difference(F.col("known"), on))
    )
    # The bitmasks are disjoint, so the larger one contains the latest minute.
    was_off = F.lag(off > on).over(Window.partitionBy(STORE_KEY).orderBy("hour"))
    initially_on = masks.first_minute(on) == masks.first_minute(F.col("known"))
    starts = F.bit_count(masks.switches(off, on)) + F.when(
        was_off & initially_on, 1
    ).otherwise(0)

    on_minutes = F.sum(F.bit_count(on))
    off_minutes = F.sum(F.bit_count(off))
    return (
        hourly_masks.withColumn("starts", starts)
        .groupBy(STORE_KEY, month_of(hour_start("hour")).alias("report_month"))
        .agg(
            on_minutes.alias("on_minutes"),
            off_minutes.alias("off_minutes"),
            F.sum("starts").alias("starts"),
            nominal_compressor_cycles(on_minutes / MINUTES_PER_HOUR).alias(
                "estimated_cycles"
            ),
            (on_minutes * 100 / (on_minutes + off_minutes)).alias("uptime_pct"),
        )
    )


def compressor_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report actual compressor starts alongside the monthly KPI estimate."""
    return count_monthly_starts(InputTables(spark, data_dir).readings)
