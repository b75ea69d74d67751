"""Aggregate alarm flags by hour, episode and weekday shift, and audit them against their rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.functions import grades
from coldstore.functions.clock import (
    day_of,
    hour_number,
    hour_of_day,
    hour_start,
    minute_start,
)
from coldstore.functions.measures import (
    ALARM_TYPES,
    ANY_ALARM,
    READINGS_PER_HOUR,
    alarm_rules,
    any_alarm,
)
from coldstore.operators.readings import with_partition_day, with_target_temp
from coldstore.operators.spans import find_coverage_runs, run_length
from coldstore.sources.definitions import DAY_PARTITION
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY
from coldstore.sources.views import View, create_temp_view

_PRIMARY_ALARM_TYPE_SQL = grades.primary_alarm_type_sql(
    *(f"alarm_{alarm}_count" for alarm in ALARM_TYPES)
)

ALARM_ANALYSIS_VIEW = View(
    "vw_alarm_analysis",
    "Every store-hour with an alarm; filter on date to read only those days",
    f"""
    WITH hours AS (
        SELECT
            installation_id,
            {DAY_PARTITION} AS date,
            bigint(hour(timestamp_utc)) AS hour_of_day,
            count_if(alarm_high_temp) AS alarm_high_temp_count,
            count_if(alarm_low_pressure) AS alarm_low_pressure_count,
            count_if(alarm_high_pressure) AS alarm_high_pressure_count,
            count_if({ANY_ALARM}) AS total_alarms,
            avg(temp_cabinet) FILTER (WHERE alarm_high_temp) AS alarm_temp,
            avg(pressure_suction) FILTER (WHERE alarm_low_pressure) AS alarm_pressure,
            avg(power_consumption_kw) AS power,
            count_if(compressor_status) / count(*) AS uptime,
            count_if(defrost_cycle_active) AS defrost_minutes
        FROM {{readings}}
        GROUP BY ALL
    )
    SELECT
        installation_id,
        timestampadd(HOUR, hour_of_day, CAST(date AS TIMESTAMP_NTZ)) AS hour,
        date,
        hour_of_day,
        {grades.day_name_sql("date")} AS day_name,
        city,
        cabinet_type,
        alarm_high_temp_count,
        alarm_low_pressure_count,
        alarm_high_pressure_count,
        total_alarms,
        round(total_alarms / {READINGS_PER_HOUR}, 2) AS alarm_hours,
        {grades.alarm_severity.sql("total_alarms")} AS alarm_severity,
        {_PRIMARY_ALARM_TYPE_SQL} AS primary_alarm_type,
        round(alarm_temp, 2) AS temp_during_alarm,
        round(alarm_pressure, 2) AS pressure_during_alarm,
        round(power, 2) AS avg_power_kw,
        round(uptime * 100, 1) AS compressor_uptime_pct,
        defrost_minutes,
        {grades.shift.sql("hour_of_day")} AS shift
    FROM hours LEFT JOIN {{stores}} USING (installation_id)
    WHERE total_alarms > 0
    """,
)


def summarize_hourly_alarms(readings: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the severity, primary type, shift and operating metrics per store-hour with alarms."""
    return ALARM_ANALYSIS_VIEW.over(
        readings=with_partition_day(readings), stores=stores
    )


def find_alarm_episodes(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive alarm minutes per store and type, and the gap before each run."""
    active_types = F.array(
        *(F.when(F.col(f"alarm_{alarm}"), alarm) for alarm in ALARM_TYPES)
    )
    alarms = (
        readings.filter(any_alarm())
        .withColumn("alarm_type", F.explode(active_types))
        .dropna(subset="alarm_type")
    )
    return find_coverage_runs(alarms, [STORE_KEY, "alarm_type"]).select(
        STORE_KEY,
        "alarm_type",
        minute_start("start").alias("started_at"),
        minute_start("end").alias("ended_at"),
        run_length().alias("duration_min"),
        (F.col("start") - F.col("previous_end") - 1).alias("quiet_min"),
    )


def compute_alarm_rates_by_shift(readings: DataFrame, stores: DataFrame) -> DataFrame:
    """Return alarm rates and the store with the most alarms per cabinet type, weekday and shift.

    Only stores listed in `stores` are included.
    """
    alarms, hour = F.col("alarms"), hour_start("hour")
    store_shifts = (
        readings.groupBy(STORE_KEY, hour_number().alias("hour"))
        .agg(F.count("*").alias("readings"), F.count_if(any_alarm()).alias("alarms"))
        .groupBy(
            STORE_KEY,
            F.dayofweek(day_of(hour)).cast("long").alias("day_of_week"),
            grades.shift(hour_of_day(hour)).alias("shift"),
        )
        .agg(
            F.sum("readings").alias("readings"),
            F.sum(alarms).alias("alarms"),
            F.count_if(alarms > grades.CRITICAL_ALARMS_ABOVE).alias("critical_hours"),
        )
    )
    worst_store = F.min(
        F.when(alarms > 0, F.struct((-alarms).alias("most_first"), STORE_KEY))
    )
    return (
        store_shifts.join(stores, STORE_KEY)
        .groupBy("cabinet_type", "day_of_week", "shift")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum(alarms).alias("alarm_readings"),
            (F.sum(alarms) * 100 / F.sum("readings")).alias("alarm_rate_pct"),
            F.count_if(alarms > 0).alias("stores_affected"),
            F.sum("critical_hours").alias("critical_hours"),
            worst_store[STORE_KEY].alias("worst_store"),
        )
    )


def audit_alarm_flags(readings: DataFrame, stores: DataFrame) -> DataFrame:
    """Return a confusion matrix of stored flags against alarm rules per store and alarm type."""
    confusion_matrices = [
        _build_confusion_matrix(alarm, rule, F.col(f"alarm_{alarm}"))
        for alarm, rule in alarm_rules().items()
    ]
    return (
        with_target_temp(readings, stores, "left")
        .groupBy(STORE_KEY)
        .agg(F.array(*confusion_matrices).alias("audits"))
        .select(STORE_KEY, F.inline("audits"))
    )


def _build_confusion_matrix(alarm_type: str, rule: Column, flag: Column) -> Column:
    return F.struct(
        F.lit(alarm_type).alias("alarm_type"),
        F.count_if(rule & flag).alias("confirmed"),
        F.count_if(rule & ~flag).alias("missed"),
        F.count_if(~rule & flag).alias("spurious"),
        F.count_if(~rule & ~flag).alias("quiet"),
        F.count_if(rule.isNull() | flag.isNull()).alias("undecided"),
    )


def vw_alarm_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the dashboard view of every store-hour with alarms."""
    tables = InputTables(spark, data_dir)
    return create_temp_view(
        "vw_alarm_analysis", summarize_hourly_alarms(tables.readings, tables.stores)
    )


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alarm flags into episodes with a start, duration and gap since the previous episode."""
    return find_alarm_episodes(InputTables(spark, data_dir).readings)


def alarm_shift_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alarm rates by cabinet type, weekday and shift."""
    tables = InputTables(spark, data_dir)
    return compute_alarm_rates_by_shift(tables.readings, tables.stores)


def alarm_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate the three alarm rules and count mismatches with the stored flags."""
    tables = InputTables(spark, data_dir)
    return audit_alarm_flags(tables.readings, tables.stores)
