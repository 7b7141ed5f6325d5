"""Logistic regression on a small table of numbers, fitted by Newton's method."""

from __future__ import annotations

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights for the columns of ``x`` and, last, the intercept.

    ``ridge`` pulls the weights of standardised columns towards zero, so columns
    that separate the classes completely get finite weights. Without rows of
    both classes all weights are zero and the intercept gives the smoothed share.
    """
    share = (float(y.sum()) + 0.5) / (len(y) + 1)
    weights = np.zeros(x.shape[1] + 1)
    weights[-1] = np.log(share / (1 - share))
    if len(y) == 0 or y.min() == y.max():
        return weights
    mean, scale = x.mean(0), x.std(0)
    scale[scale == 0] = 1
    z = np.column_stack([(x - mean) / scale, np.ones(len(y))])
    penalty = np.diag([ridge] * x.shape[1] + [1e-6])
    for _ in range(steps):
        p = sigmoid(z @ weights)
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + penalty, z.T @ (y - p) - penalty @ weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    slopes = weights[:-1] / scale
    return np.append(slopes, weights[-1] - slopes @ mean)
