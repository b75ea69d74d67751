"""Monthly scorecard of active stores against the five main KPI targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstore.functions.grades import COMPLIANT_BELOW_PCT, EFFICIENT_DEFROST_BELOW
from coldstore.functions.measures import out_of_range, per_square_meter
from coldstore.operators.readings import (
    filter_active_stores,
    report_month,
    with_target_temp,
)
from coldstore.operators.totals import Totals
from coldstore.sources.inputs import InputTables
from coldstore.sources.tables import STORE_KEY

# Targets not already defined as grade thresholds. Only two cabinet types have an energy target.
TARGET_KWH_PER_SQM = {"fruit": 30, "frozen": 40}
TARGET_UPTIME_PCT_RANGE = (90, 95)
TARGET_COP = 2.5


def score_targets(readings: DataFrame, stores: DataFrame) -> DataFrame:
    """Flag which targets each store-month met. A flag is null if there is insufficient data."""
    totals = Totals.over(readings)
    has_temp_data = F.count(out_of_range()) > 0
    store_months = (
        with_target_temp(readings, filter_active_stores(stores))
        .groupBy(STORE_KEY, report_month(readings))
        .agg(
            totals.metered_energy().alias("energy"),
            F.when(has_temp_data, totals.percent("out_of_range")).alias(
                "out_of_range_pct"
            ),
            totals.count("defrosting").alias("defrosting"),
            totals.count("running").alias("running"),
            totals.percent("running").alias("uptime_pct"),
            totals.estimated_cop().alias("cop"),
        )
    )
    energy_limit = F.coalesce(
        *(
            F.when(F.col("cabinet_type") == cabinet_type, limit)
            for cabinet_type, limit in TARGET_KWH_PER_SQM.items()
        )
    )
    target_checks = {
        "energy_ok": per_square_meter("energy") < energy_limit,
        "temp_ok": F.col("out_of_range_pct") < COMPLIANT_BELOW_PCT,
        "defrost_ok": F.try_divide("defrosting", "running") < EFFICIENT_DEFROST_BELOW,
        "uptime_ok": F.col("uptime_pct").between(*TARGET_UPTIME_PCT_RANGE),
        "cop_ok": F.col("cop") > TARGET_COP,
    }
    return store_months.join(stores, STORE_KEY).select(
        STORE_KEY,
        "report_month",
        *(is_met.alias(name) for name, is_met in target_checks.items()),
        sum(
            is_met.eqNullSafe(True).cast("long") for is_met in target_checks.values()
        ).alias("targets_met"),
    )


def kpi_target_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every active store and month on energy, temperature, defrost, uptime and COP."""
    inputs = InputTables(spark, data_dir)
    return score_targets(inputs.readings, inputs.stores)
