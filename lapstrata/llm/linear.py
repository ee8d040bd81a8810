"""Linear support vector machine (SVM) training and sigmoid calibration (Platt scaling)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The indices and values of a vector's nonzero entries.
SparseFeatures = tuple[np.ndarray, np.ndarray]

MAX_EPOCHS = 30
TOLERANCE = 0.05
NEWTON_STEPS = 50


def fit_svm(
    examples: Sequence[SparseFeatures],
    labels: np.ndarray,
    num_features: int,
    cost: float,
) -> np.ndarray:
    """Fit weights that minimize the squared hinge loss using dual coordinate descent.

    See Hsieh, Chang, Lin, Keerthi and Sundararajan, ICML 2008. Labels are +1 or -1, and both
    classes have the same total weight.
    """
    weights = np.zeros(num_features)
    duals = np.zeros(len(labels))
    class_fractions = np.where(labels > 0, np.mean(labels > 0), np.mean(labels < 0))
    ridges = class_fractions / cost
    hessian_diag = ridges + [values @ values for _, values in examples]
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(labels)):
            indices, values = examples[row]
            gradient = (
                labels[row] * (weights[indices] @ values) - 1 + ridges[row] * duals[row]
            )
            if step := max(-gradient / hessian_diag[row], -duals[row]):
                duals[row] += step
                weights[indices] += step * labels[row] * values
                max_violation = max(max_violation, abs(step) * hessian_diag[row])
        if max_violation < TOLERANCE:
            break
    return weights


def fit_sigmoid(scores: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map scores to log-odds (Platt, 1999).

    Targets are smoothed away from 0 and 1 to keep the fit finite for separable scores.
    """
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([scores, np.ones(len(scores))])

    def loss(params: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, inputs @ params) - targets * (inputs @ params))

    params = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(inputs @ params)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
        params = min((params + step / 2**halvings for halvings in range(6)), key=loss)
        if np.abs(step).max() < 1e-6:
            break
    return float(params[0]), float(params[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
