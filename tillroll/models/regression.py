"""Logistic regression whose fitted model is a plain column expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RIDGE = 1e-3


def steady(value: float) -> float:
    """Round to 7 significant digits to remove floating-point noise from distributed sums."""
    return float(f"{value:.7g}")


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model for a binary outcome."""

    intercept: float
    weights: Sequence[float]

    @classmethod
    def fit(
        cls, df: DataFrame, label: Column, features: Sequence[Column]
    ) -> LogisticModel:
        """Fit with light L2 regularisation. Each iteration runs one distributed aggregation."""
        vector = array_to_vector(F.array(*features).cast("array<double>"))
        train_df = df.select(
            label.cast("double").alias("label"), vector.alias("features")
        )
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=RIDGE, tol=1e-4
        )
        train_df.persist()
        try:
            model = estimator.fit(train_df)
        finally:
            train_df.unpersist()
        weights = [round(float(coef), 6) for coef in model.coefficients]
        return cls(round(model.intercept, 6), weights)

    def probability(self, features: Sequence[Column]) -> Column:
        """Return the predicted probability. Features must be in the same order as in ``fit``."""
        terms = (
            feature * weight
            for feature, weight in zip(features, self.weights, strict=True)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
