"""Linear models trained with MLlib and scored with native column expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, exp, least, lit, log

from orderlake.session import cached

# A small ridge penalty keeps weights finite with collinear features or perfectly separable classes.
_REG_PARAM = 1e-3
_MAX_EXPONENT = 50.0


@dataclass(frozen=True)
class LinearModel:
    """An intercept and weights keyed by feature column name."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def exponential(self) -> Column:
        """Return the exponential of the linear predictor, capped to stay finite."""
        terms = (weight * col(name) for name, weight in self.weights.items())
        return exp(least(sum(terms, lit(self.intercept)), lit(_MAX_EXPONENT)))

    def probability(self) -> Column:
        return 1 - 1 / (1 + self.exponential())


def fit_logistic_regression(
    df: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit a logistic regression, falling back to a smoothed base rate if a class is missing."""
    with cached(_assemble_training_data(df, features, label)) as training_df:
        positives, negatives = training_df.agg(
            *(count_if(col("label") == n) for n in (1, 0))
        ).first()
        if not (positives and negatives):
            return LinearModel(math.log((positives + 1) / (negatives + 1)))
        model = LogisticRegression(regParam=_REG_PARAM, tol=1e-4).fit(training_df)
    return LinearModel(
        model.intercept, _weights_by_feature(features, model.coefficients)
    )


def fit_log_normal_regression(
    df: DataFrame, features: Sequence[str], amount: Column
) -> LinearModel:
    """Fit a log-normal model to positive amounts; its ``exponential`` gives the expected amount."""
    training_df = _assemble_training_data(df.filter(amount > 0), features, log(amount))
    if training_df.isEmpty():
        return LinearModel()
    model = LinearRegression(regParam=_REG_PARAM, solver="normal").fit(training_df)
    intercept = model.intercept + model.summary.meanSquaredError / 2
    return LinearModel(intercept, _weights_by_feature(features, model.coefficients))


def _assemble_training_data(
    df: DataFrame, features: Sequence[str], label: Column
) -> DataFrame:
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(df)
    return assembled.select("features", label.cast("double").alias("label"))


def _weights_by_feature(
    features: Sequence[str], weights: Sequence[float]
) -> dict[str, float]:
    return {name: float(weight) for name, weight in zip(features, weights, strict=True)}
