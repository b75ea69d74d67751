"""Transformations on the readings table that are shared across jobs."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldstore.functions.clock import day_of, timestamp_literal, month_of
from coldstore.operators.joins import join_lookup
from coldstore.sources.definitions import DAY_PARTITION
from coldstore.sources.tables import STORE_KEY


def filter_active_stores(stores: DataFrame) -> DataFrame:
    """Return the active stores included in KPIs. A null `is_active` counts as inactive."""
    return stores.filter("is_active")


def with_target_temp(
    readings: DataFrame, stores: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the store's `target_operation_temp` to each reading; a left join keeps unknown stores."""
    return join_lookup(
        readings, stores.select(STORE_KEY, "target_operation_temp"), [STORE_KEY], how
    )


def reading_day(readings: DataFrame) -> Column:
    """Return each reading's UTC date, using the partition column if present.

    This enables partition pruning when a report grouped by it is filtered by day or month.
    """
    return F.col(DAY_PARTITION) if DAY_PARTITION in readings.columns else day_of()


def with_partition_day(readings: DataFrame) -> DataFrame:
    """Add the day partition column to match the warehouse table schema."""
    return readings.withColumn(DAY_PARTITION, reading_day(readings))


def report_month(readings: DataFrame) -> Column:
    """Return the first day of each reading's month as `report_month`."""
    return month_of(reading_day(readings)).alias("report_month")


def filter_date_range(
    readings: DataFrame, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Filter readings to an inclusive range of UTC dates, open-ended if `end_date` is None.

    The filter is pushed down to the Parquet scan and prunes partitions of a warehouse table.
    """
    filtered_df = readings.filter(
        F.col("timestamp_utc")
        >= timestamp_literal(datetime.combine(start_date, time.min))
    )
    if end_date is not None:
        end_exclusive = datetime.combine(end_date + timedelta(days=1), time.min)
        filtered_df = filtered_df.filter(
            F.col("timestamp_utc") < timestamp_literal(end_exclusive)
        )
    if DAY_PARTITION in readings.columns:
        filtered_df = filtered_df.filter(
            F.col(DAY_PARTITION).between(start_date, end_date or date.max)
        )
    return filtered_df


def unpivot_measures(
    readings: DataFrame, id_cols: Sequence[str], measure_cols: Sequence[str]
) -> DataFrame:
    """Unpivot the given sensor columns into (`measure`, `value`) rows, dropping null values."""
    # Unlike `unpivot`, `stack` keeps the file row index available to a salted join.
    stack_args = [arg for name in measure_cols for arg in (F.lit(name), F.col(name))]
    stack_expr = F.stack(F.lit(len(measure_cols)), *stack_args).alias(
        "measure", "value"
    )
    return readings.select(*id_cols, stack_expr).dropna(subset="value")
