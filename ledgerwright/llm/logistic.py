"""Sparse logistic regression for training samples that fit in the memory of a single process."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Feature(NamedTuple):
    """A sparse feature column: its row indices (``rows``), their ``values`` and the L1 penalty on its weight."""

    rows: np.ndarray
    values: np.ndarray
    l1: float = 0.0
    nonnegative: bool = False


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: Sequence[Feature],
    targets: np.ndarray,
    train_mask: np.ndarray,
    l2: float,
    epochs: int = 60,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an elastic-net model on the rows in ``train_mask`` by coordinate descent.

    Returns the weights and the predicted probabilities for all rows.
    """
    weights = np.zeros(len(features))
    logits = np.zeros(len(targets))
    targets = np.where(train_mask, targets, 0.0)
    for epoch in range(epochs):
        active = range(len(features)) if epoch % 10 == 0 else np.flatnonzero(weights)
        for j in active:
            rows, values, l1, nonnegative = features[j]
            probs = sigmoid(logits[rows])
            train_values = values * train_mask[rows]
            gradient = train_values @ (probs - targets[rows]) + l2 * weights[j]
            hessian = (train_values * values) @ (probs * (1 - probs)) + l2
            rho = hessian * weights[j] - gradient
            new_weight = (
                max(rho - l1, 0.0) + (0.0 if nonnegative else min(rho + l1, 0.0))
            ) / hessian
            step = min(max(new_weight - weights[j], -1.0), 1.0)
            weights[j] += step
            logits[rows] += step * values
    return weights, sigmoid(logits)
