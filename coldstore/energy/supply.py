"""Three-phase current imbalance, an early indicator of motor and wiring faults."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.functions.electrical import (
    clipped_power,
    current_per_phase,
    imbalance_pct,
    mean_current,
)
from coldstore.operators.readings import reading_day
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY


def compute_daily_imbalance(readings: DataFrame) -> DataFrame:
    """Compute daily phase imbalance and current per store from readings with positive current."""
    voltage = F.col("voltage")
    power_factor = F.col("power_factor")
    expected_current = F.when(
        (voltage > 0) & (power_factor > 0),
        current_per_phase(clipped_power(), voltage, power_factor),
    )
    return (
        readings.filter(mean_current() > 0)
        .groupBy(STORE_KEY, reading_day(readings).alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.avg(imbalance_pct()).alias("avg_imbalance_pct"),
            F.max(imbalance_pct()).alias("max_imbalance_pct"),
            F.avg(mean_current()).alias("avg_current_a"),
            F.avg(expected_current).alias("expected_current_a"),
        )
    )


def phase_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect current imbalance per store and day, and compare current with power."""
    return compute_daily_imbalance(InputTables(spark, data_dir).readings)
