"""Bitmasks that store a set of minutes within one clock hour in the low 60 bits of an integer.

Aggregating readings into a mask per store and hour deduplicates them before the shuffle and
shuffles one sixtieth as many rows as grouping by minute.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldstore.functions.clock import MINUTES_PER_HOUR, minute_number

_FULL_HOUR_MASK = (1 << MINUTES_PER_HOUR) - 1


def minute_mask(condition: Column | None = None) -> Column:
    """Aggregate one clock hour into a mask of minutes with a reading that matches the condition."""
    bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        (minute_number() % MINUTES_PER_HOUR).cast("int"),
    )
    return F.bit_or(bit if condition is None else F.when(condition, bit).otherwise(0))


def mask_difference(mask: Column, other: Column) -> Column:
    """Return a mask of the minutes set in `mask` but not in `other`."""
    return mask.bitwiseAND(F.bitwise_not(other))


def after(mask: Column, minute: Column) -> Column:
    """Clear all bits of `mask` up to and including `minute`."""
    return mask.bitwiseAND(
        F.call_function("shiftleft", F.lit(_FULL_HOUR_MASK), minute + 1)
    )


def first_minute(mask: Column) -> Column:
    """Return the earliest minute set in a mask (0 to 59), or null if the mask is empty."""
    return F.when(mask != 0, F.bit_count(mask.bitwiseAND(-mask) - 1))


def mask_to_minutes(mask: Column) -> Column:
    """Convert a mask to an ascending array of minutes."""
    all_minutes = F.sequence(F.lit(0), F.lit(MINUTES_PER_HOUR - 1))
    return F.filter(all_minutes, lambda minute: F.bit_get(mask, minute) == 1)


def run_starts(mask: Column) -> Column:
    """Return a mask of the first minute in each run of consecutive minutes."""
    return mask_difference(mask, F.shiftleft(mask, 1))


def run_ends(mask: Column) -> Column:
    """Return a mask of the last minute in each run of consecutive minutes."""
    return mask_difference(mask, F.shiftright(mask, 1))


def switches(from_mask: Column, to_mask: Column) -> Column:
    """Return a mask of the state transitions from `from_mask` to `to_mask`.

    A transition is a minute in `to_mask` whose nearest earlier minute in either mask is in
    `from_mask`. The masks must not overlap. Adding one just after each `from_mask` bit propagates
    a carry through the bits unset in both masks, stopping at the next bit set in either.
    """
    gap_mask = mask_difference(F.lit(_FULL_HOUR_MASK), from_mask.bitwiseOR(to_mask))
    return (F.shiftleft(from_mask, 1) + gap_mask).bitwiseAND(to_mask)
