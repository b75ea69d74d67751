"""Energy consumption from integrated power, reconciled against the cumulative meter."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldstore.functions.clock import day_of, hour_number, minute_number
from coldstore.functions.measures import (
    READINGS_PER_HOUR,
    hours_where,
    integrated_energy,
    per_square_meter,
)
from coldstore.operators.cumulative import with_running_total
from coldstore.operators.readings import reading_day, filter_date_range
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY


def compute_daily_intensity(readings: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute daily energy, in total and per square metre, for each store in `stores`.

    Missing minutes contribute no energy.
    """
    daily_energy = readings.groupBy(STORE_KEY, reading_day(readings).alias("day")).agg(
        integrated_energy().alias("daily_kwh")
    )
    return daily_energy.join(stores, STORE_KEY).select(
        *daily_energy.columns, per_square_meter("daily_kwh").alias("energy_per_sqm")
    )


def build_period_report(
    readings: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Report each store's daily energy and compressor time over an inclusive date range."""
    return (
        filter_date_range(readings, first_day, last_day)
        .groupBy(STORE_KEY, reading_day(readings).alias("day"))
        .agg(
            F.count("*").alias("readings"),
            integrated_energy().alias("energy_kwh"),
            hours_where("compressor_status").alias("hours_on"),
            hours_where(~F.col("compressor_status")).alias("hours_off"),
            hours_where("defrost_cycle_active").alias("defrost_hours"),
        )
    )


def accumulate_energy(readings: DataFrame, power_agg: Column) -> DataFrame:
    """Return `power_kw` and the inclusive running total `cumulative_kwh` per store and timestamp.

    `power_agg` aggregates readings that share a timestamp, and each timestamp represents one
    minute. The running total is null until the first non-null power value.
    """
    power_by_timestamp = readings.groupBy(STORE_KEY, "timestamp_utc").agg(
        power_agg.alias("power_kw")
    )
    running_totals = with_running_total(
        power_by_timestamp,
        [STORE_KEY],
        "timestamp_utc",
        block=hour_number(),
        amount="power_kw",
        name="kw_sum",
    )
    return running_totals.select(
        *power_by_timestamp.columns,
        (F.col("kw_sum") / READINGS_PER_HOUR).alias("cumulative_kwh")
    )


def rebuild_energy_counter(readings: DataFrame) -> DataFrame:
    """Build a cumulative energy counter for each store that starts at zero and never resets."""
    return accumulate_energy(readings, F.avg("power_consumption_kw")).fillna(
        0.0, "cumulative_kwh"
    )


def reconcile_meter(readings: DataFrame) -> DataFrame:
    """Compute each store's daily energy three ways: meter deltas, meter range and integrated power.

    Deltas are computed within each day first. The delta across the day boundary is added afterwards
    from the daily aggregates, which avoids sorting all of a store's minutes in one partition.
    """
    minute_readings = readings.groupBy(
        STORE_KEY, day_of().alias("day"), minute_number().alias("minute")
    ).agg(
        F.max("energy_consumption_kwh").alias("meter"),
        F.avg("power_consumption_kw").alias("power_consumption_kw"),
    )
    meter = F.col("meter")
    previous = F.col("previous")
    metered_minute = F.when(meter.isNotNull(), F.col("minute"))
    daily_metrics = (
        minute_readings.withColumn(
            "previous", _previous_non_null("meter", [STORE_KEY, "day"], "minute")
        )
        .groupBy(STORE_KEY, "day")
        .agg(
            F.sum(_meter_delta(previous, meter)).alias("steps"),
            F.count_if(meter < previous).alias("restarts"),
            F.min_by(meter, metered_minute).alias("opening"),
            F.max_by(meter, metered_minute).alias("closing"),
            (F.max(meter) - F.min(meter)).alias("meter_range_kwh"),
            integrated_energy().alias("power_kwh"),
        )
        .withColumn("previous", _previous_non_null("closing", [STORE_KEY], "day"))
    )
    opening_delta = _meter_delta(previous, F.col("opening"))
    has_opening_reset = (F.col("opening") < previous).eqNullSafe(True)
    return daily_metrics.select(
        STORE_KEY,
        "day",
        F.coalesce(opening_delta + F.col("steps"), opening_delta, "steps").alias(
            "meter_steps_kwh"
        ),
        (F.col("restarts") + has_opening_reset.cast("long")).alias("restarts"),
        "meter_range_kwh",
        "power_kwh",
    )


def _meter_delta(previous: Column, current: Column) -> Column:
    """Return the increase in the meter value, treating a decrease as a counter reset to zero."""
    return F.when(current < previous, current).otherwise(current - previous)


def _previous_non_null(
    value_col: str, partition_cols: list[str], order_col: str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last(value_col, ignorenulls=True).over(window)


def daily_energy_per_sqm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrate power into daily energy per store, and normalize it by floor area."""
    inputs = InputTables(spark, data_dir)
    return compute_daily_intensity(inputs.readings, inputs.stores)


def running_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each store's cumulative energy counter from power, unaffected by meter resets."""
    return rebuild_energy_counter(InputTables(spark, data_dir).readings)


def meter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile metered with integrated daily energy, and report meter resets."""
    return reconcile_meter(InputTables(spark, data_dir).readings)
