"""Turning a few raw measurements of a text into a probability."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LogisticCalibration:
    """A logistic curve over standardised measurements."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def __call__(self, measures: np.ndarray) -> np.ndarray:
        # Summed column by column: a matrix product rounds differently from batch to batch.
        z = np.full(len(measures), self.weights[0])
        for column, weight in zip(((measures - self.mean) / self.scale).T, self.weights[1:]):
            z += column * weight
        return 1.0 / (1.0 + np.exp(-np.clip(z, -40, 40)))


def fit_logistic(measures: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 40) -> LogisticCalibration:
    """Fit by Newton's method with an L2 penalty on all weights but the intercept.

    With labels of one kind only (or none) the result is the share of ones,
    smoothed by half a row of each kind.
    """
    x, y = np.asarray(measures, float), np.asarray(labels, float)
    width = x.shape[1] if x.ndim == 2 else 1
    weights = np.zeros(width + 1)
    if len(y) == 0 or y.min() == y.max():
        share = (y.sum() + 0.5) / (len(y) + 1.0)
        weights[0] = np.log(share / (1 - share))
        return LogisticCalibration(np.zeros(width), np.ones(width), weights)
    mean, scale = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack([np.ones(len(y)), (x - mean) / scale])
    ridge = penalty * np.eye(width + 1)
    ridge[0, 0] = 1e-6
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-np.clip(z @ weights, -40, 40)))
        hessian = (z * (p * (1 - p))[:, None]).T @ z + ridge
        step = np.linalg.solve(hessian, z.T @ (y - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return LogisticCalibration(mean, scale, weights)
