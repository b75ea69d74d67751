"""Validation checks for incoming rows. A check that evaluates to null counts as failed."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldstore.defaults import COLLECTION_START
from coldstore.functions.clock import timestamp_literal

# The valid range of a working cabinet probe, and the accepted quality flags from best to worst.
PLAUSIBLE_CABINET_TEMP_C = (-40, 10)
USABLE_QUALITIES = ("good", "suspect")


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check a row fails, or null if all pass."""
    return F.coalesce(
        *(F.when(~passed.eqNullSafe(True), name) for name, passed in checks.items())
    )


def first_null_column(columns: Iterable[str]) -> Column:
    """Return the name of the first null column in `columns`, or null if all are populated."""
    return first_failed_check({name: F.col(name).isNotNull() for name in columns})


def plausible_cabinet_temp() -> Column:
    """Return whether cabinet temperature is in the valid range, ruling out probe error values."""
    return F.col("temp_cabinet").between(*PLAUSIBLE_CABINET_TEMP_C)


def failed_value_check(now: Column) -> Column:
    """Return the first failed range check (timestamp, temperature, power), or null if all pass."""
    return first_failed_check(
        {
            "timestamp": F.col("timestamp_utc").between(
                timestamp_literal(COLLECTION_START), now
            ),
            "temperature": plausible_cabinet_temp(),
            "power": F.col("power_consumption_kw") >= 0,
        }
    )


def failed_sanity_check(now: Column) -> Column:
    """Return the first failed range or quality check, or null for a valid reading."""
    is_usable = F.col("data_quality").isin(*USABLE_QUALITIES)
    return F.coalesce(
        failed_value_check(now), first_failed_check({"quality": is_usable})
    )
