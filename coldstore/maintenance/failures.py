"""Pre-failure sensor summaries and reliability metrics by controller model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.functions.clock import MINUTES_PER_HOUR, hour_number, seconds_between
from coldstore.functions.measures import any_alarm
from coldstore.functions.minute_masks import minute_mask
from coldstore.operators.joins import join_lookup
from coldstore.operators.look_back import LookbackWindow
from coldstore.operators.reuse import materialize
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY

PRE_FAILURE_MINUTES = 120

# Reports with the same store and timestamp refer to the same failure.
FAILURE_KEYS = [STORE_KEY, "failed_at"]


def summarize_pre_failure_readings(
    failures: DataFrame, readings: DataFrame
) -> DataFrame:
    """Aggregate deduplicated sensor readings over the two hours before each reported failure."""
    min_max_aggs = {
        "min_pressure_suction": (F.min, "pressure_suction"),
        "max_pressure_discharge": (F.max, "pressure_discharge"),
        "max_temp_discharge": (F.max, "temp_discharge"),
    }
    lookback = LookbackWindow(failures, STORE_KEY, "failed_at", PRE_FAILURE_MINUTES)
    timestamp_stats = (
        lookback.near(readings)
        .dropDuplicates([STORE_KEY, "timestamp_utc", "measurement_id"])
        .groupBy(STORE_KEY, "timestamp_utc")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(any_alarm()).alias("alarms"),
            F.sum("power_consumption_kw").alias("power_sum"),
            F.count("power_consumption_kw").alias("power_count"),
            *(
                agg_func(sensor).alias(sensor)
                for agg_func, sensor in min_max_aggs.values()
            ),
        )
    )
    window_aggs = {
        **{
            name: (F.sum, name)
            for name in ("readings", "alarms", "power_sum", "power_count")
        },
        "first_alarm": (F.min, F.when(F.col("alarms") > 0, F.col("timestamp_utc"))),
        **min_max_aggs,
    }
    pre_failure_stats = materialize(lookback.totals(timestamp_stats, window_aggs))
    return join_lookup(failures, pre_failure_stats, FAILURE_KEYS).select(
        "failure_id",
        *FAILURE_KEYS,
        F.zeroifnull("readings").alias("readings"),
        F.zeroifnull("alarms").alias("alarm_readings"),
        (seconds_between("first_alarm", "failed_at") / 60).alias("warning_lead_min"),
        *min_max_aggs,
        F.try_divide("power_sum", "power_count").alias("avg_power_kw"),
    )


def compute_reliability_metrics(
    readings: DataFrame, stores: DataFrame, failures: DataFrame
) -> DataFrame:
    """Compute monitored time, alarm time, failures and mean repair time per controller model."""
    monitoring_stats = (
        readings.groupBy(STORE_KEY, hour_number())
        .agg(
            minute_mask().alias("monitored"), minute_mask(any_alarm()).alias("alarming")
        )
        .groupBy(STORE_KEY)
        .agg(
            F.sum(F.bit_count("monitored")).alias("monitored_minutes"),
            F.sum(F.bit_count("alarming")).alias("alarm_minutes"),
        )
    )
    repair_seconds = seconds_between("failed_at", "repaired_at")
    failure_stats = (
        failures.groupBy(FAILURE_KEYS)
        .agg(
            F.min(F.when(repair_seconds >= 0, repair_seconds / 60)).alias(
                "repair_minutes"
            )
        )
        .groupBy(STORE_KEY)
        .agg(
            F.count("*").alias("breakdowns"),
            F.count("repair_minutes").alias("repairs"),
            F.sum("repair_minutes").alias("repair_minutes"),
        )
    )
    monitored_hours = F.sum("monitored_minutes") / MINUTES_PER_HOUR
    return (
        stores.select(STORE_KEY, "controller_model")
        .join(monitoring_stats, STORE_KEY, "left")
        .join(failure_stats, STORE_KEY, "left")
        .fillna(0)
        .groupBy("controller_model")
        .agg(
            F.count("*").alias("stores"),
            monitored_hours.alias("monitored_hours"),
            (F.sum("alarm_minutes") / MINUTES_PER_HOUR).alias("alarm_hours"),
            F.sum("breakdowns").alias("failures"),
            F.try_divide(monitored_hours, F.sum("breakdowns")).alias(
                "hours_per_failure"
            ),
            F.try_divide(F.sum("repair_minutes"), F.sum("repairs")).alias(
                "mean_repair_min"
            ),
        )
    )


def failure_lead_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sensor readings and alarms in the two hours before each reported failure."""
    tables = InputTables(spark, data_dir)
    return summarize_pre_failure_readings(tables.failures, tables.readings)


def equipment_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare controller models by monitored time, alarm time, failures and repair time."""
    tables = InputTables(spark, data_dir)
    return compute_reliability_metrics(tables.readings, tables.stores, tables.failures)
