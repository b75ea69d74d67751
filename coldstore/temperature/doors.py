"""Impact of cabinet door openings on temperature and power consumption."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldstore.functions.clock import hour_number
from coldstore.functions.grades import first_match
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY

RECOVERY_MINUTES = 10

_MEAN_COLUMNS = {
    "avg_temp_cabinet": "temp_cabinet",
    "avg_power_kw": "power_consumption_kw",
}


def aggregate_door_phases(readings: DataFrame) -> DataFrame:
    """Aggregate readings by store, timestamp and `door_phase`.

    The phase is `open`, `after` (the 10-minute recovery period) or `closed`. The window is
    partitioned by store and hour. An opening near the end of an hour is replicated into the next
    partition without being counted twice, so the readings are scanned once with no self-join.
    """
    timestamp = F.col("timestamp_utc")
    is_open = F.col("is_open")
    timestamp_totals = readings.groupBy(
        STORE_KEY, timestamp, F.expr("door_open IS TRUE").alias("is_open")
    ).agg(
        F.count("*").alias("readings"),
        *(F.sum(sensor).alias(f"sum_{sensor}") for sensor in _MEAN_COLUMNS.values()),
        *(
            F.count(sensor).alias(f"count_{sensor}")
            for sensor in _MEAN_COLUMNS.values()
        ),
    )
    recovery_end = F.when(is_open, timestamp + timedelta(minutes=RECOVERY_MINUTES))
    hours = F.sequence(
        hour_number(), F.coalesce(hour_number("felt_until"), hour_number())
    )
    is_recovering = (
        F.max("felt_until").over(
            Window.partitionBy(STORE_KEY, "hour").orderBy(timestamp)
        )
        >= timestamp
    )
    return (
        timestamp_totals.withColumn("felt_until", recovery_end)
        .withColumn("hour", F.explode(hours))
        .withColumn(
            "door_phase",
            first_match([(is_open, "open"), (is_recovering, "after")], "closed"),
        )
        .filter(F.col("hour") == hour_number())
    )


def compute_door_impact(readings: DataFrame) -> DataFrame:
    """Compute mean temperature, mean power and extra power vs. `closed` per store and phase."""
    baseline_power = F.when(F.col("door_phase") == "closed", F.col("avg_power_kw"))
    store_window = Window.partitionBy(STORE_KEY)
    return (
        aggregate_door_phases(readings)
        .groupBy(STORE_KEY, "door_phase")
        .agg(
            F.sum("readings").alias("readings"),
            *(
                F.try_divide(F.sum(f"sum_{sensor}"), F.sum(f"count_{sensor}")).alias(
                    name
                )
                for name, sensor in _MEAN_COLUMNS.items()
            ),
        )
        .withColumn(
            "extra_power_kw",
            F.col("avg_power_kw") - F.max(baseline_power).over(store_window),
        )
    )


def door_open_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare operation during and just after door openings with the closed-door baseline."""
    return compute_door_impact(InputTables(spark, data_dir).readings)
