"""Aggregations shared by the standard reports, over raw readings or hourly store aggregates.

A report built with `Totals` returns the same results for raw readings and for
`aggregate_store_hours(readings, stores)`, so multiple reports can share one scan of the readings.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldstore.functions.clock import hour_number
from coldstore.functions.measures import (
    READINGS_PER_HOUR,
    ROOM_TEMP_C,
    any_alarm,
    deviation,
    out_of_range,
    temp_offset,
)
from coldstore.operators.readings import with_target_temp
from coldstore.sources.tables import STORE_KEY

_POWER = "power_consumption_kw"
_TEMP = "temp_cabinet"
_METER = "energy_consumption_kwh"

_COUNT_CONDITIONS: dict[str, Callable[[], Column]] = {
    "readings": lambda: F.lit(True),
    "running": lambda: F.col("compressor_status"),
    "defrosting": lambda: F.col("defrost_cycle_active"),
    "good": lambda: F.col("data_quality") == "good",
    "out_of_range": out_of_range,
    "alarm": any_alarm,
    "alarm_high_temp": lambda: F.col("alarm_high_temp"),
    "alarm_low_pressure": lambda: F.col("alarm_low_pressure"),
    "alarm_high_pressure": lambda: F.col("alarm_high_pressure"),
}

_MEAN_MEASURES: dict[str, Callable[[], Column]] = {
    "power": lambda: F.col(_POWER),
    "temp": lambda: F.col(_TEMP),
    "ambient": lambda: F.col("temp_ambient"),
    "temp_distance": lambda: F.abs(temp_offset()),
    "defrost_power": lambda: F.when(F.col("defrost_cycle_active"), F.col(_POWER)),
    "normal_power": lambda: F.when(~F.col("defrost_cycle_active"), F.col(_POWER)),
    "defrost_temp": lambda: F.when(F.col("defrost_cycle_active"), F.col(_TEMP)),
}

_MIN_MAX_MEASURES = {"power": _POWER, "temp": _TEMP, "meter": _METER}
_VARIANCE_MEASURES = ("power", "temp")


def aggregate_store_hours(readings: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate readings to one row per store and hour, timestamped with its latest reading."""
    store_hours = (
        with_target_temp(readings, stores, "left")
        .groupBy(STORE_KEY, hour_number().alias("hour"))
        .agg(
            F.max("timestamp_utc").alias("timestamp_utc"),
            *(
                F.count_if(condition()).alias(f"count_{name}")
                for name, condition in _COUNT_CONDITIONS.items()
            ),
            *(
                F.count(measure()).alias(f"count_{name}")
                for name, measure in _MEAN_MEASURES.items()
            ),
            *(
                F.sum(measure()).alias(f"sum_{name}")
                for name, measure in _MEAN_MEASURES.items()
            ),
            *(
                F.min(column).alias(f"min_{name}")
                for name, column in _MIN_MAX_MEASURES.items()
            ),
            *(
                F.max(column).alias(f"max_{name}")
                for name, column in _MIN_MAX_MEASURES.items()
            ),
            *(
                F.var_pop(_MIN_MAX_MEASURES[name]).alias(f"variance_{name}")
                for name in _VARIANCE_MEASURES
            ),
        )
    )
    # Centre on an approximate store mean to keep the sum of squares numerically stable.
    means = {
        name: F.try_divide(f"sum_{name}", f"count_{name}")
        for name in _VARIANCE_MEASURES
    }
    store_window = Window.partitionBy(STORE_KEY)
    return store_hours.withColumns(
        {
            f"shift_{name}": mean - F.avg(mean).over(store_window)
            for name, mean in means.items()
        }
    )


@dataclass(frozen=True)
class Totals:
    """Builds aggregate expressions by name. Each group must belong to a single store."""

    hourly: bool

    @classmethod
    def over(cls, df: DataFrame) -> "Totals":
        """Create a `Totals` for raw readings or the output of `aggregate_store_hours`."""
        return cls(hourly="count_readings" in df.columns)

    def count(self, condition: str) -> Column:
        """Count the readings that match a condition."""
        return (
            F.sum(f"count_{condition}")
            if self.hourly
            else F.count_if(_COUNT_CONDITIONS[condition]())
        )

    def hours(self, condition: str) -> Column:
        """Return the number of hours for which a condition was true."""
        return self.count(condition) / READINGS_PER_HOUR

    def percent(self, condition: str) -> Column:
        """Return the percentage of readings that match a condition."""
        return self.count(condition) * 100 / self.count("readings")

    def mean(self, measure: str) -> Column:
        """Return the mean of a measure."""
        if self.hourly:
            return F.try_divide(F.sum(f"sum_{measure}"), F.sum(f"count_{measure}"))
        return F.avg(_MEAN_MEASURES[measure]())

    def min(self, measure: str) -> Column:
        """Return the minimum of a measure."""
        return F.min(f"min_{measure}" if self.hourly else _MIN_MAX_MEASURES[measure])

    def max(self, measure: str) -> Column:
        """Return the maximum of a measure."""
        return F.max(f"max_{measure}" if self.hourly else _MIN_MAX_MEASURES[measure])

    def metered_energy(self) -> Column:
        """Return kWh as the cumulative meter's max minus min. A meter reset inflates the result."""
        return self.max("meter") - self.min("meter")

    def deviation(self, measure: str) -> Column:
        """Return the sample standard deviation of a measure; exactly 0 if it is constant."""
        if not self.hourly:
            return deviation(_MIN_MAX_MEASURES[measure])
        weight = F.col(f"count_{measure}")
        shift = F.col(f"shift_{measure}")
        shifted_sum_sq = F.sum(weight * (F.col(f"variance_{measure}") + shift * shift))
        centred_sum_sq = shifted_sum_sq - F.try_divide(
            F.sum(weight * shift) ** 2, F.sum(weight)
        )
        sum_sq = F.when(
            self.max(measure) > self.min(measure), F.abs(centred_sum_sq)
        ).otherwise(0)
        return F.sqrt(sum_sq / F.when(F.sum(weight) > 1, F.sum(weight) - 1))

    def estimated_cop(self) -> Column:
        """Return degrees below room temperature per kW drawn, as a proxy for the COP."""
        mean_power = self.mean("power")
        return F.when(
            mean_power > 0, F.try_divide(ROOM_TEMP_C - self.mean("temp"), mean_power)
        )
