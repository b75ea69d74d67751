"""Three-phase electrical quantities."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

PHASE_CURRENTS = ("current_phase_a", "current_phase_b", "current_phase_c")

# Supply values assumed when current has to be derived from power alone.
NOMINAL_VOLTAGE = 220.0
NOMINAL_POWER_FACTOR = 0.88


def clipped_power() -> Column:
    """Clip negative power readings, which are sensor errors, to zero. Nulls are preserved."""
    power = F.col("power_consumption_kw")
    return F.when(power < 0, 0.0).otherwise(power)


def current_per_phase(
    power_kw: Column,
    voltage: Column | float = NOMINAL_VOLTAGE,
    power_factor: Column | float = NOMINAL_POWER_FACTOR,
) -> Column:
    """Return the per-phase share (one third) of a balanced load's current, in amperes."""
    total_current = F.try_divide(
        power_kw * 1000, F.lit(math.sqrt(3)) * voltage * power_factor
    )
    return total_current / len(PHASE_CURRENTS)


def mean_current() -> Column:
    """Return the mean of the three phase currents, or null if any is missing."""
    return F.expr(" + ".join(PHASE_CURRENTS)) / len(PHASE_CURRENTS)


def imbalance_pct() -> Column:
    """Return the maximum phase deviation as a percentage of mean current; null with no current."""
    mean = mean_current()
    max_deviation = F.greatest(
        F.greatest(*PHASE_CURRENTS) - mean, mean - F.least(*PHASE_CURRENTS)
    )
    return F.when(mean > 0, F.try_divide(max_deviation * 100, mean))
