"""Sparse logistic regression for a bounded training sample."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7


class LinearModel(NamedTuple):
    bias: float
    weights: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        active = np.flatnonzero(self.weights)
        return sigmoid(self.bias + features[:, active] @ self.weights[active])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, lasso: float, ridge: float = 0.0
) -> LinearModel:
    """Fit a model that minimizes the total log loss plus `lasso * |w| + ridge * w**2 / 2`.

    Uses proximal Newton steps, each solved by coordinate descent on an active set: the nonzero
    weights and those with the largest KKT violations (Friedman, Hastie and Tibshirani, 2010).
    A pseudo-count of 0.5 per class, with all-zero features, keeps the bias finite when a class is
    missing. With no training examples, the model predicts 0.5.
    """
    design_matrix, targets, counts = _deduplicate_examples(features, labels)
    is_penalized = np.arange(design_matrix.shape[1]) > 0
    l1 = lasso * is_penalized
    l2 = ridge * is_penalized

    def compute_loss(logits: np.ndarray, weights: np.ndarray) -> float:
        log_loss = counts @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + l1 @ np.abs(weights) + l2 @ weights**2 / 2

    weights, logits = np.zeros(design_matrix.shape[1]), np.zeros(len(design_matrix))
    while True:
        predicted = sigmoid(logits)
        gradient = (counts * (predicted - targets)).astype(
            np.float32
        ) @ design_matrix + l2 * weights
        priority = np.where(
            (weights != 0) | ~is_penalized, np.inf, np.abs(gradient) - l1
        )
        active = np.argsort(-priority, kind="stable")[
            : 2 * np.count_nonzero(weights) + 32
        ]
        active = active[priority[active] > 0]
        active_features = design_matrix[:, active].astype(np.float64)
        hessian = (
            active_features.T
            * (counts * predicted * (1 - predicted) + 1e-9)
            @ active_features
        )
        step = np.zeros_like(weights)
        step[active] = _coordinate_descent(
            hessian + np.diag(l2[active]), gradient[active], weights[active], l1[active]
        )
        logit_step = active_features @ step[active]
        loss = compute_loss(logits, weights)
        while (
            improvement := loss - compute_loss(logits + logit_step, weights + step)
        ) < 0:
            step, logit_step = step / 2, logit_step / 2
        weights, logits = weights + step, logits + logit_step
        if improvement <= _TOLERANCE * counts.sum():
            return LinearModel(float(weights[0]), weights[1:])


def _deduplicate_examples(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct rows with a leading intercept column, their positive rates and counts.

    The last row is a pseudo-example with all-zero features and a target of 0.5.
    """
    seen: dict[bytes, int] = {}
    first_indices = [
        seen.setdefault(row.tobytes(), index) for index, row in enumerate(features)
    ]
    unique_indices, inverse = np.unique(
        np.array(first_indices, dtype=np.int64), return_inverse=True
    )
    counts = np.append(np.bincount(inverse), 1.0)
    design_matrix = np.zeros((len(counts), features.shape[1] + 1), dtype=np.float32)
    design_matrix[:, 0], design_matrix[:-1, 1:] = 1, features[unique_indices]
    return design_matrix, np.append(np.bincount(inverse, labels), 0.5) / counts, counts


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    l1: np.ndarray,
    sweeps: int = 8,
) -> np.ndarray:
    """Return a step that approximately minimizes a quadratic plus `l1 * |initial_weights + step|`."""
    weights = initial_weights.tolist()
    current_gradient = gradient.copy()
    for _ in range(sweeps):
        for index, (curvature, penalty) in enumerate(
            zip(hessian.diagonal().tolist(), l1.tolist())
        ):
            linear_term = curvature * weights[index] - current_gradient.item(index)
            new_weight = (
                max(linear_term - penalty, 0.0) + min(linear_term + penalty, 0.0)
            ) / curvature
            if new_weight != weights[index]:
                current_gradient += hessian[index] * (new_weight - weights[index])
                weights[index] = new_weight
    return np.array(weights) - initial_weights
