"""Hourly aggregates and hour-of-day profiles of the readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldstore.functions import grades
from coldstore.functions.clock import hour_of_day
from coldstore.functions.measures import ANY_ALARM, temp_offset
from coldstore.operators.readings import with_partition_day
from coldstore.operators.totals import Totals
from coldstore.sources.definitions import DAY_PARTITION
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY
from coldstore.sources.views import View, create_temp_view

# The hours of the day that the dashboard plots.
DASHBOARD_HOURS = (0, 6, 12, 18)

# `total_energy_kwh` sums cumulative meter values and is kept for the dashboards that depend on it.
# The energy consumed in the hour is `energy_delta_kwh`.
HOURLY_METRICS_VIEW = View(
    "vw_hourly_metrics",
    "Means and counts of each store for every sixth hour; filter on date to read only those days",
    f"""
    SELECT
        installation_id,
        timestampadd(HOUR, hour(timestamp_utc), CAST({DAY_PARTITION} AS TIMESTAMP_NTZ)) AS hour,
        avg(temp_cabinet) AS avg_temp_cabinet,
        avg(temp_evaporator) AS avg_temp_evaporator,
        avg(temp_suction) AS avg_temp_suction,
        avg(temp_discharge) AS avg_temp_discharge,
        avg(temp_ambient) AS avg_temp_ambient,
        avg(pressure_suction) AS avg_pressure_suction,
        avg(pressure_discharge) AS avg_pressure_discharge,
        avg(power_consumption_kw) AS avg_power_kw,
        sum(energy_consumption_kwh) AS total_energy_kwh,
        max(energy_consumption_kwh) - min(energy_consumption_kwh) AS energy_delta_kwh,
        count_if(compressor_status) / count(*) AS compressor_utilization,
        count_if(defrost_cycle_active) AS defrost_minutes,
        count_if({ANY_ALARM}) AS alarm_count,
        {DAY_PARTITION} AS date
    FROM {{readings}}
    WHERE hour(timestamp_utc) IN {DASHBOARD_HOURS}
    GROUP BY installation_id, {DAY_PARTITION}, hour(timestamp_utc)
    """,
)


def compute_dashboard_metrics(readings: DataFrame) -> DataFrame:
    """Compute hourly metrics for every sixth hour, the only hours the dashboard plots."""
    return HOURLY_METRICS_VIEW.over(readings=with_partition_day(readings)).drop("date")


def compute_hourly_profile(readings: DataFrame, stores: DataFrame) -> DataFrame:
    """Profile each store in `stores` by hour of day, flagging peaks and temperature deviations."""
    totals = Totals.over(readings)
    store_window = Window.partitionBy(STORE_KEY)
    profile = (
        readings.groupBy(STORE_KEY, hour_of_day().alias("hour_of_day"))
        .agg(
            totals.mean("power").alias("power"),
            totals.mean("temp").alias("temp_cabinet"),
            totals.mean("ambient").alias("temp_ambient"),
            totals.percent("alarm").alias("alarm_rate"),
        )
        .withColumn("usual_power", F.avg("power").over(store_window))
    )
    return profile.join(stores, STORE_KEY).select(
        STORE_KEY,
        "cabinet_type",
        "hour_of_day",
        F.round("power", 2).alias("avg_power_kw"),
        F.round("temp_cabinet", 2).alias("avg_temp_cabinet"),
        F.round("temp_ambient", 2).alias("avg_temp_ambient"),
        F.round("alarm_rate", 2).alias("alarm_rate_pct"),
        grades.consumption_pattern(profile.power, profile.usual_power).alias(
            "consumption_pattern"
        ),
        grades.temp_status(F.abs(temp_offset())).alias("temp_status"),
    )


def vw_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard view of hourly metrics for every sixth hour."""
    return create_temp_view(
        "vw_hourly_metrics",
        compute_dashboard_metrics(InputTables(spark, data_dir).readings),
    )


def hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each store by hour of day, marking consumption peaks and thermal deviations."""
    inputs = InputTables(spark, data_dir)
    return compute_hourly_profile(inputs.readings, inputs.stores)
