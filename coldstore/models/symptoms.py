"""Refrigeration fault symptoms used as features by the failure models.

A leak lowers suction pressure and raises superheat. A blocked condenser raises discharge pressure
and temperature beyond what ambient temperature explains. A failing motor causes phase imbalance
and lowers the power factor.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldstore.functions.electrical import imbalance_pct

# (center, scale) per symptom: its typical healthy value and the size of a noticeable change. These
# only standardize the features; the models learn the effect of a change.
SYMPTOMS = {
    "pressure_suction": (2.5, 0.2),
    "pressure_discharge": (13.5, 0.8),
    "temp_discharge": (75.0, 4.0),
    "temp_ambient": (20.0, 5.0),
    "superheat": (8.0, 1.0),
    "imbalance": (3.0, 3.0),
    "power_factor": (0.88, 0.03),
}

# Clip scaled values to this magnitude to limit the impact of sensor error values.
_MAX_SCALED_MAGNITUDE = 5


def with_symptoms(readings: DataFrame) -> DataFrame:
    """Set each symptom column to its standardized, clipped value, or null when not cooling."""
    derived_cols = {
        "superheat": F.expr("temp_suction - temp_evaporator"),
        "imbalance": imbalance_pct(),
    }
    scaled_cols = {
        name: F.expr(
            f"IF(compressor_status AND defrost_cycle_active IS NOT TRUE AND {name} IS NOT NULL, "
            f"greatest(-{_MAX_SCALED_MAGNITUDE}, least({_MAX_SCALED_MAGNITUDE}, ({name} - {center}) / {scale})), NULL)"
        )
        for name, (center, scale) in SYMPTOMS.items()
    }
    return readings.withColumns(derived_cols).withColumns(scaled_cols)


def build_hinge_features(columns: Iterable[str]) -> list[Column]:
    """Return each column with its hinge terms above 1 and below -1, treating nulls as 0 (normal).

    The hinges let a linear model ignore normal variation and respond to large deviations.
    """
    templates = ("coalesce({}, 0)", "greatest({} - 1, 0)", "greatest(-{} - 1, 0)")
    return [
        F.expr(template.format(column)) for column in columns for template in templates
    ]
