"""Shared classifier utilities: the holdout split, label preparation and an optimiser."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 20% holdout split; false for a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False)
    )


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``(doc_id, label)`` using ``label_col``, excluding held-out documents."""
    return labels.filter(~held_out()).select("doc_id", F.col(label_col).alias("label"))


def keep_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 label per id, dropping other values and ids with conflicting labels."""
    label = F.col("label").cast("int")
    return (
        labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .drop("highest")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    n_weights: int,
    n_steps: int = 300,
    learning_rate: float = 0.05,
) -> np.ndarray:
    """Optimise zero-initialised weights using Adam with linear learning rate decay."""
    weights, first_moment, second_moment = np.zeros((3, n_weights))
    for step in range(1, n_steps + 1):
        gradient = gradient_fn(weights)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - learning_rate * (1 - step / (n_steps + 1)) * direction
    return weights
