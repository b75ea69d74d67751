"""Core refrigeration plant metrics, as row predicates and aggregate expressions.

Each reading represents one minute, so durations are derived from row counts. Flags are nullable,
and only true values are counted.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

READINGS_PER_HOUR = 60

# Operating assumptions behind the KPIs.
TEMP_TOLERANCE_C = 2
ROOM_TEMP_C = 20
DEFROST_CYCLE_MINUTES = 20
COMPRESSOR_CYCLE_HOURS = 2
USD_PER_KWH = 0.15

# Alarm thresholds: deviation from the target temperature, and the normal suction pressure range.
ALARM_TEMP_OFFSET_C = 5
ALARM_LOW_PRESSURE_BAR = 1.5
ALARM_HIGH_PRESSURE_BAR = 4.5

# Each alarm type has a flag column named `alarm_<type>`.
ALARM_TYPES = ("high_temp", "low_pressure", "high_pressure")
ANY_ALARM = " OR ".join(f"alarm_{alarm}" for alarm in ALARM_TYPES)

# Connection states in which a gateway may lose readings.
DEGRADED_CONNECTIONS = ("offline", "intermittent")


def temp_offset() -> Column:
    """Return the cabinet temperature minus its target."""
    return F.col("temp_cabinet") - F.col("target_operation_temp")


def out_of_range() -> Column:
    """Return whether cabinet temperature is out of tolerance; null if it or the target is null."""
    return F.abs(temp_offset()) > TEMP_TOLERANCE_C


def any_alarm() -> Column:
    """Return whether a reading has at least one alarm flag set."""
    return F.expr(ANY_ALARM)


def alarm_rules() -> dict[str, Column]:
    """Return the trigger condition for each alarm type.

    The temperature alarm also fires for a cabinet that is too cold, and both pressure alarms
    use suction pressure.
    """
    return {
        "high_temp": F.abs(temp_offset()) > ALARM_TEMP_OFFSET_C,
        "low_pressure": F.col("pressure_suction") < ALARM_LOW_PRESSURE_BAR,
        "high_pressure": F.col("pressure_suction") > ALARM_HIGH_PRESSURE_BAR,
    }


def degraded_connection() -> Column:
    """Return whether the gateway reported an offline or intermittent connection for a reading."""
    return F.col("gateway_connection_status").isin(*DEGRADED_CONNECTIONS)


def hours_where(condition: Column | str) -> Column:
    """Return an aggregate for the number of hours in which a condition is true."""
    return F.count_if(condition) / READINGS_PER_HOUR


def fraction_where(condition: Column | str) -> Column:
    """Return an aggregate for the fraction of all readings that match a condition."""
    return F.count_if(condition) / F.count("*")


def mean_where(column: str, condition: Column) -> Column:
    """Return an aggregate for the mean of a column over readings that match a condition."""
    return F.avg(F.when(condition, F.col(column)))


def has_multiple_values(column: Column | str) -> Column:
    """Return an aggregate that checks whether a column has at least two distinct values."""
    return F.max(column) > F.min(column)


def deviation(column: Column | str) -> Column:
    """Return an aggregate for the sample standard deviation; exactly 0 for a stuck sensor.

    When Spark merges partial moments, constant values can yield a standard deviation near 1e-16,
    and dividing by that would turn floating-point error into false anomalies.
    """
    return F.stddev(column) * has_multiple_values(column).cast("int")


def integrated_energy() -> Column:
    """Return an aggregate for kWh, integrating power over the minutes that have a reading."""
    return F.sum("power_consumption_kw") / READINGS_PER_HOUR


def nominal_compressor_cycles(runtime_hours: Column) -> Column:
    """Convert compressor runtime to a rounded count of nominal-length cycles."""
    return nearest_integer(runtime_hours / COMPRESSOR_CYCLE_HOURS)


def per_square_meter(value: Column | str) -> Column:
    """Normalize a value by the store's floor area; null if the area is zero."""
    return F.try_divide(value, "square_meters")


def nearest_integer(value: Column) -> Column:
    """Round to the nearest integer, with ties rounded away from zero."""
    return F.round(value).cast("long")
