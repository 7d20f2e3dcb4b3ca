"""MLlib regressions over column expressions. A fitted model is again an expression, so scoring stays in the plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, count, count_if, exp, lit


def fit_linear_regression(
    training: DataFrame, features: Sequence[Column], label: Column, ridge: float
) -> Column:
    """The least-squares prediction of ``label``, fitted in one pass; 0 if ``training`` is empty."""
    examples = _assemble_training_data(training, features, label)
    if examples.isEmpty():
        return lit(0.0)
    model = LinearRegression(solver="normal", regParam=ridge).fit(examples)
    return _weighted_sum(features, model.coefficients, model.intercept)


def fit_logistic_regression(
    training: DataFrame, features: Sequence[Column], outcome: Column, ridge: float
) -> Column:
    """The probability of ``outcome`` by logistic regression, or its smoothed share if training lacks either outcome."""
    total, positive = training.agg(count("*"), count_if(outcome)).first()
    if positive in (0, total):
        return lit((positive + 1) / (total + 2))
    model = LogisticRegression(regParam=ridge, tol=1e-4).fit(
        _assemble_training_data(training, features, outcome)
    )
    return 1 / (1 + exp(-_weighted_sum(features, model.coefficients, model.intercept)))


def _assemble_training_data(
    training: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(array(*map(_to_numeric_feature, features)))
    return training.select(
        vector.alias("features"), label.cast("double").alias("label")
    )


def _weighted_sum(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    return sum(
        (
            _to_numeric_feature(feature) * float(weight)
            for feature, weight in zip(features, weights)
        ),
        lit(intercept),
    )


def _to_numeric_feature(feature: Column) -> Column:
    """Conditions count as 1 or 0, and an unknown value as 0."""
    return coalesce(feature.cast("double"), lit(0.0))
