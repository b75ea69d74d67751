"""Fitting linear models with MLlib, and applying them as plain column arithmetic.

Arithmetic stays inside generated code. `model.transform` would instead send the model to every
task together with its training summary, which refers to the session and cannot always be sent.
"""

from collections.abc import Iterable

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit(estimator: Estimator, examples: DataFrame) -> Model:
    """Fit a model to examples that have a `label` and an array of `features`."""
    return estimator.fit(
        examples.select("label", array_to_vector("features").alias("features"))
    )


def linear_score(weights: Iterable[float], intercept: float) -> Column:
    """The intercept plus the weighted sum of the `features` array."""
    terms = (f"features[{place}] * {weight}D" for place, weight in enumerate(weights))
    return F.expr(" + ".join(terms)) + float(intercept)
