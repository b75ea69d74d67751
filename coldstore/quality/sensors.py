"""Detect stuck and dead sensors, which go unnoticed in anomaly reports and distort the KPIs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldstore.functions.clock import MINUTES_PER_DAY, minute_number, minute_start
from coldstore.functions.grades import first_match
from coldstore.operators.spans import merge_spans
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import READINGS, STORE_KEY

SENSOR_COLUMNS = [column.name for column in READINGS.fields if column.type == "double"]

STUCK_MINUTES = 30

_COUNT_AGGREGATIONS = {"valued_minutes": F.sum, "blank_minutes": F.sum}


def compute_sensor_health(
    readings: DataFrame, stuck_minutes: int = STUCK_MINUTES
) -> DataFrame:
    """Count non-null and null minutes and find the longest constant run per store and sensor.

    A run is a sequence of consecutive minutes with one distinct value; ties go to the earliest
    run. Runs are computed per day. Only a day's first, last and longest runs can affect the
    result, so just three rows per store, day and sensor are merged across day boundaries.
    """
    runs = merge_spans(
        _summarize_daily_runs(readings),
        [STORE_KEY, "sensor", "value"],
        1,
        _COUNT_AGGREGATIONS,
    )
    run_length = F.col("end") - F.col("start") + 1
    sort_key = F.struct((-run_length).alias("longest_first"), "start", "value")
    longest_run = F.min(F.when(F.isnotnull("value"), sort_key))
    status_rules = [
        (F.col("valued_minutes") == 0, "dead"),
        (F.col("longest_run_min") >= stuck_minutes, "stuck"),
    ]
    return (
        runs.groupBy(STORE_KEY, "sensor")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_AGGREGATIONS),
            F.zeroifnull(-longest_run.longest_first).alias("longest_run_min"),
            minute_start(longest_run.start).alias("run_started_at"),
            longest_run.value.alias("run_value"),
        )
        .withColumn("status", first_match(status_rules, "ok"))
    )


def _summarize_daily_runs(readings: DataFrame) -> DataFrame:
    """Return the first, last and longest run per store, day and sensor.

    The daily counts are set only on the first of the three rows to avoid double counting.
    """
    minute = F.col("minute")

    def summarize_sensor(sensor: str) -> Column:
        start = F.col(f"start_{sensor}")
        non_null_minutes = F.count_if(f"valued_{sensor}")
        run = F.struct(
            start.alias("start"), minute.alias("end"), F.col(sensor).alias("value")
        )
        first_key = F.struct(start, -minute)
        last_key = -minute
        longest_key = F.struct(start - minute, start)
        runs = [
            F.min_by(run, F.when(F.isnotnull(sensor), key))
            for key in (first_key, last_key, longest_key)
        ]
        return F.struct(
            F.lit(sensor).alias("sensor"),
            non_null_minutes.alias("valued_minutes"),
            (F.count("*") - non_null_minutes).alias("blank_minutes"),
            F.array(*runs).alias("runs"),
        )

    return (
        _with_run_starts(_aggregate_sensor_minutes(readings))
        .groupBy(STORE_KEY, "day")
        .agg(F.array(*map(summarize_sensor, SENSOR_COLUMNS)).alias("sensors"))
        .select(STORE_KEY, F.inline("sensors"))
        .select("*", F.posexplode("runs").alias("place", "run"))
        .select(
            STORE_KEY,
            "sensor",
            "run.*",
            *(
                F.when(F.col("place") == 0, F.col(name)).alias(name)
                for name in _COUNT_AGGREGATIONS
            ),
        )
    )


def _aggregate_sensor_minutes(readings: DataFrame) -> DataFrame:
    """Return each sensor's value (null if it varied) and a has-value flag per store and minute."""
    return readings.groupBy(STORE_KEY, minute_number().alias("minute")).agg(
        *(
            F.when(F.min(name) == F.max(name), F.min(name)).alias(name)
            for name in SENSOR_COLUMNS
        ),
        *(F.min(name).isNotNull().alias(f"valued_{name}") for name in SENSOR_COLUMNS),
    )


def _with_run_starts(sensor_minutes: DataFrame) -> DataFrame:
    """Add `day` and, for each sensor, the start minute of its current run within that day."""
    minute = F.col("minute")
    day_window = Window.partitionBy(STORE_KEY, "day").orderBy("minute")
    is_consecutive = F.lag(minute).over(day_window) == minute - 1

    def find_run_start(sensor: str) -> Column:
        is_same_run = is_consecutive & (F.lag(sensor).over(day_window) == F.col(sensor))
        return F.max(F.when(~is_same_run.eqNullSafe(True), minute)).over(day_window)

    with_day = sensor_minutes.withColumn("day", F.floor(minute / MINUTES_PER_DAY))
    return with_day.withColumns(
        {f"start_{sensor}": find_run_start(sensor) for sensor in SENSOR_COLUMNS}
    )


def sensor_health_audit(
    spark: SparkSession, data_dir: str, stuck_minutes: int = STUCK_MINUTES
) -> DataFrame:
    """Find each store's stuck and dead sensors."""
    return compute_sensor_health(InputTables(spark, data_dir).readings, stuck_minutes)
