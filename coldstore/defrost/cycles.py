"""Defrost cycle detection and cabinet temperature recovery times."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldstore.functions import grades
from coldstore.functions import minute_masks as masks
from coldstore.functions.clock import (
    MINUTES_PER_HOUR,
    hour_number,
    minute_number,
    minute_start,
)
from coldstore.functions.measures import out_of_range
from coldstore.operators.readings import with_target_temp
from coldstore.operators.spans import find_minute_runs, run_length
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY

MAX_RECOVERY_MINUTES = 120


def detect_defrost_cycles(readings: DataFrame) -> DataFrame:
    """Return one row per run of consecutive minutes in which a store reported defrosting."""
    defrost_minutes = (
        readings.filter("defrost_cycle_active")
        .groupBy(STORE_KEY, minute_number().alias("minute"))
        .agg(F.max("temp_cabinet").alias("peak_temp_cabinet"))
    )
    return find_minute_runs(
        defrost_minutes, [STORE_KEY], {"peak_temp_cabinet": F.max}
    ).select(
        STORE_KEY,
        minute_start("start").alias("started_at"),
        run_length().alias("duration_min"),
        (F.col("start") - F.col("previous_start")).alias("minutes_since_previous"),
        "peak_temp_cabinet",
        grades.defrost_duration(run_length()).alias("cycle_duration_assessment"),
    )


def compute_recovery_times(readings: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute the time from each cycle's last minute to the next in-range, non-defrosting minute.

    The recovery is null if there is no such minute within two hours. Readings are first aggregated
    into two minute bitmasks per hour, so the window processes at most 8,784 rows per store per year.
    """
    defrost_mask = F.col("defrosting")
    recovered_mask = F.col("settled")
    hour_start_minute = F.col("hour") * MINUTES_PER_HOUR
    last_minute = F.col("last_minute")
    hourly_masks = (
        with_target_temp(readings, stores.dropna(subset="target_operation_temp"))
        .groupBy(STORE_KEY, hour_number().alias("hour"))
        .agg(
            masks.minute_mask(F.col("defrost_cycle_active")).alias("defrosting"),
            masks.minute_mask(~out_of_range()).alias("in_range"),
        )
        .withColumn("settled", masks.mask_difference(F.col("in_range"), defrost_mask))
    )
    # A preceding frame in descending order takes one pass; an unbounded following frame is quadratic.
    later_hours_window = (
        Window.partitionBy(STORE_KEY)
        .orderBy(F.desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_defrost = hour_start_minute + last_minute
    cycle_ends = (
        hourly_masks.withColumns(
            {
                f"next_{state}": F.min(
                    hour_start_minute + masks.first_minute(mask)
                ).over(later_hours_window)
                for state, mask in (
                    ("defrosting", defrost_mask),
                    ("settled", recovered_mask),
                )
            }
        )
        .filter(defrost_mask != 0)
        .withColumn(
            "last_minute",
            F.explode(masks.mask_to_minutes(masks.run_ends(defrost_mask))),
        )
        .filter(~F.col("next_defrosting").eqNullSafe(last_defrost + 1))
    )
    same_hour_recovery = hour_start_minute + masks.first_minute(
        masks.after(recovered_mask, last_minute)
    )
    elapsed_minutes = F.coalesce(same_hour_recovery, "next_settled") - last_defrost
    recovery_minutes = F.when(elapsed_minutes <= MAX_RECOVERY_MINUTES, elapsed_minutes)
    return cycle_ends.select(
        STORE_KEY,
        minute_start(last_defrost).alias("last_defrost_at"),
        minute_start(last_defrost + recovery_minutes).alias("recovered_at"),
        recovery_minutes.alias("recovery_min"),
    )


def defrost_cycles_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect actual defrost cycles and grade their measured duration."""
    return detect_defrost_cycles(InputTables(spark, data_dir).readings)


def defrost_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each cabinet takes to get back into range after a defrost cycle."""
    inputs = InputTables(spark, data_dir)
    return compute_recovery_times(inputs.readings, inputs.stores)
