"""Sparse logistic regression on probabilistic labels, for a bounded sample of examples."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

L1_PENALTY = 5.0
L2_PENALTY = 0.02
MAX_ITERATIONS = 100


class SparseFeatures(NamedTuple):
    """A sparse examples-by-features matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_logistic(
    features: SparseFeatures,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Fit weights that minimize cross-entropy with an elastic net penalty centered on ``initial_weights``.

    Examples are weighted by ``sample_weights``. Feature 0 is the intercept and has no L1 penalty. Each
    coordinate descent pass updates the active set and adds the few features with the steepest gradients.
    """
    sort_order = np.argsort(features.column, kind="stable")
    row, column, value = (array[sort_order] for array in features)
    offsets = np.searchsorted(column, np.arange(len(initial_weights) + 1))
    feature_norms = np.sqrt(
        np.bincount(column, value**2 * sample_weights[row], len(initial_weights))
    ).clip(min=1e-9)
    delta = np.zeros(len(initial_weights))
    margins = np.bincount(row, value * initial_weights[column], len(targets)).astype(
        np.float64
    )
    for _ in range(MAX_ITERATIONS):
        gradients = np.bincount(
            column,
            value * (sample_weights * (sigmoid(margins) - targets))[row],
            len(initial_weights),
        )
        kkt_violations = np.where(
            delta == 0, (np.abs(gradients) - L1_PENALTY) / feature_norms, 0
        )
        new_features = [
            feature
            for feature in np.argsort(-kkt_violations, kind="stable")[:8]
            if kkt_violations[feature] > 0
        ]
        previous_delta = delta.copy()
        for feature in [0, *new_features, *np.flatnonzero(delta)]:
            rows = row[offsets[feature] : offsets[feature + 1]]
            values = value[offsets[feature] : offsets[feature + 1]]
            predicted = sigmoid(margins[rows])
            weighted = values * sample_weights[rows]
            gradient = weighted @ (predicted - targets[rows])
            hessian = weighted @ (values * predicted * (1 - predicted))
            step = _newton_step(
                delta[feature], L1_PENALTY if feature else 0.0, gradient, hessian
            )
            # Limit the step: the quadratic approximation of the loss only holds for small margin changes.
            step /= max(1.0, np.abs(step * values).max(initial=0))
            delta[feature] += step
            margins[rows] += step * values
        if np.abs(delta - previous_delta).max() < 1e-3:
            break
    return initial_weights + delta


def _newton_step(weight: float, l1: float, gradient: float, hessian: float) -> float:
    hessian += L2_PENALTY
    newton_weight = weight - (gradient + L2_PENALTY * weight) / hessian
    return np.sign(newton_weight) * max(abs(newton_weight) - l1 / hessian, 0.0) - weight
