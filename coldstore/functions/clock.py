"""Date and time arithmetic on timezone-naive UTC timestamps.

`date_trunc` and `unix_timestamp` convert a `timestamp_ntz` through the session time zone, which
shifts readings that fall into a daylight-saving gap. These helpers index minutes and hours from a
fixed epoch instead: results are the same in every session, and integers make cheap keys.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 1440

# The current UTC timestamp as a SQL expression.
UTC_NOW = "convert_timezone('UTC', localtimestamp())"

# The epoch is early enough that even a reset device clock gives a positive index.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def timestamp_literal(value: datetime) -> Column:
    """Convert a naive UTC datetime to a `timestamp_ntz` literal."""
    if value.tzinfo is not None:
        raise ValueError(f"expected a naive UTC datetime, got {value!r}")
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def in_period(
    start: datetime, end: datetime, time_col: str = "timestamp_utc"
) -> Column:
    """Return whether a timestamp is in the half-open interval [start, end)."""
    return (F.col(time_col) >= timestamp_literal(start)) & (
        F.col(time_col) < timestamp_literal(end)
    )


def slot_number(slot_minutes: int, time_col: str = "timestamp_utc") -> Column:
    """Bucket a timestamp into slots of `slot_minutes` minutes and return its slot index."""
    return F.expr(f"CAST(`{time_col}` - {_ORIGIN} AS BIGINT) DIV {60 * slot_minutes}")


def slot_start(slot_minutes: int, index: Column | str) -> Column:
    """Return the start timestamp for a slot index."""
    index = F.col(index) if isinstance(index, str) else index
    return F.expr(_ORIGIN) + F.expr(f"INTERVAL '{slot_minutes}' MINUTE") * index


def minute_number(time_col: str = "timestamp_utc") -> Column:
    """Return a timestamp's minute index; consecutive minutes differ by one."""
    return slot_number(1, time_col)


def minute_start(index: Column | str) -> Column:
    """Return the start timestamp for a minute index."""
    return slot_start(1, index)


def hour_number(time_col: str = "timestamp_utc") -> Column:
    """Return a timestamp's hour index; consecutive hours differ by one."""
    return slot_number(MINUTES_PER_HOUR, time_col)


def hour_start(index: Column | str) -> Column:
    """Return the start timestamp for an hour index."""
    return slot_start(MINUTES_PER_HOUR, index)


def hour_of_day(time_col: Column | str = "timestamp_utc") -> Column:
    """Return the hour of the day, 0 to 23."""
    return F.hour(time_col).cast("long")


def day_of(time_col: Column | str = "timestamp_utc") -> Column:
    """Return the UTC date of a timestamp."""
    return F.to_date(time_col)


def month_of(time_col: Column | str = "timestamp_utc") -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(day_of(time_col), "month")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return fractional seconds from `start_col` to `end_col`; negative if the end is earlier."""
    return (F.col(end_col) - F.col(start_col)).cast("decimal(18, 6)").cast("double")
