"""Logistic regression for high-dimensional sparse features."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from tallyhouse.llm.arrays import lengths_to_bounds
from tallyhouse.llm.logistic import LinearModel, sigmoid

_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SparseMatrix:
    """A CSR matrix. Row `i` is stored in `columns` and `values` at `bounds[i]:bounds[i + 1]`."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of(cls, matrix: np.ndarray | SparseMatrix) -> SparseMatrix:
        if isinstance(matrix, cls):
            return matrix
        rows, columns = np.nonzero(matrix)
        return cls.of_entries(rows, columns, matrix[rows, columns], *matrix.shape)

    @classmethod
    def of_entries(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        height: int,
        width: int,
    ) -> SparseMatrix:
        # Downcast the row indices, since small integer dtypes sort in linear time.
        order = np.argsort(rows.astype(np.min_scalar_type(height)), kind="stable")
        bounds = lengths_to_bounds(np.bincount(rows, minlength=height))
        return cls(
            bounds, columns[order], values[order].astype(np.float32, copy=False), width
        )

    @property
    def height(self) -> int:
        return len(self.bounds) - 1

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        products = vector[self.columns]
        products *= self.values
        sums = np.zeros(self.height)
        nonempty_rows = np.flatnonzero(np.diff(self.bounds))
        sums[nonempty_rows] = np.add.reduceat(products, self.bounds[nonempty_rows])
        return sums

    def sum_of_rows(self, weights: np.ndarray) -> np.ndarray:
        products = np.repeat(weights, np.diff(self.bounds))
        products *= self.values
        return np.bincount(self.columns, products, self.width)

    def transposed(self) -> SparseMatrix:
        rows = np.repeat(np.arange(self.height), np.diff(self.bounds))
        return self.of_entries(self.columns, rows, self.values, self.width, self.height)

    def take_rows(self, row_mask: np.ndarray) -> SparseMatrix:
        lengths = np.diff(self.bounds)
        bounds = lengths_to_bounds(lengths[row_mask])
        entry_mask = np.repeat(row_mask, lengths)
        return SparseMatrix(
            bounds, self.columns[entry_mask], self.values[entry_mask], self.width
        )

    def with_column(self, values: np.ndarray | float) -> SparseMatrix:
        return SparseMatrix(
            self.bounds + np.arange(self.height + 1),
            np.insert(self.columns, self.bounds[1:], self.width),
            np.insert(self.values, self.bounds[1:], values),
            self.width + 1,
        )


def fit_sparse_logistic(
    features: SparseMatrix, labels: np.ndarray, lasso: float, ridge: float
) -> LinearModel:
    """Minimise the same loss as `fit_logistic` without a dense matrix. `ridge` must be positive.

    Takes Newton steps on an active set (nonzero weights plus those with the largest
    pseudo-gradients) until the pseudo-gradient is near zero for all weights. A weight that would
    change sign is clipped to zero (orthant projection; Andrew and Gao, 2007).
    """
    # Add a smoothing row that counts as half a sample of each class, and a column for the bias.
    padded = replace(features, bounds=np.append(features.bounds, features.bounds[-1]))
    features_t = padded.with_column(1.0).transposed()
    targets = np.append(labels, 0.5)
    is_penalised = np.arange(features_t.height) < features.width
    l1 = lasso * is_penalised
    l2 = ridge * is_penalised

    def compute_loss(margins: np.ndarray, weights: np.ndarray) -> float:
        log_loss = np.sum(np.logaddexp(0, margins) - targets * margins)
        return log_loss + np.sum(l1 * np.abs(weights) + l2 * weights**2 / 2)

    weights, margins = np.zeros(features_t.height), np.zeros(len(targets))
    weights[-1] = margins[:] = np.log(targets.sum() / (1 - targets).sum())
    while True:
        probs = sigmoid(margins)
        gradient = features_t @ (probs - targets) + l2 * weights
        pseudo_grad = gradient + np.where(
            weights != 0, l1 * np.sign(weights), -gradient.clip(-l1, l1)
        )
        # With L2 regularisation, the pseudo-gradient norm bounds the optimality gap.
        if np.sum(pseudo_grad**2) / (2 * ridge) <= _TOLERANCE * len(targets):
            break
        priority = np.where((weights != 0) | ~is_penalised, np.inf, np.abs(pseudo_grad))
        active = priority > 0
        active[
            np.argsort(-priority, kind="stable")[2 * np.count_nonzero(weights) + 32 :]
        ] = False
        active_features = features_t.take_rows(active)
        curvature = probs * (1 - probs) + 1e-9
        step = np.zeros_like(weights)
        step[active] = _newton_step(
            active_features, curvature, l2[active], pseudo_grad[active]
        )
        orthant = np.where(weights != 0, weights, -pseudo_grad) * is_penalised
        prev_loss = compute_loss(margins, weights)
        while True:
            new_weights = np.where((weights + step) * orthant < 0, 0, weights + step)
            new_margins = margins + active_features.sum_of_rows(
                (new_weights - weights)[active]
            )
            if (improvement := prev_loss - compute_loss(new_margins, new_weights)) >= 0:
                break
            step /= 2
        weights, margins = new_weights, new_margins
        if improvement == 0:
            break
    return LinearModel(float(weights[-1]), weights[:-1])


def _newton_step(
    features_t: SparseMatrix,
    curvature: np.ndarray,
    l2: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Compute an approximate Newton step with preconditioned conjugate gradients.

    The preconditioner uses a small fraction of the Hessian diagonal (after Hsia, Chiang and Lin,
    2018).
    """
    preconditioner = (
        replace(features_t, values=features_t.values**2) @ curvature / 100 + l2
    )
    step = np.zeros_like(gradient)
    residual = -gradient
    direction = residual / preconditioner
    sq_norm = initial_sq_norm = np.sum(residual**2 / preconditioner)
    while sq_norm > initial_sq_norm / 10:
        hessian_product = (
            features_t @ (curvature * features_t.sum_of_rows(direction))
            + l2 * direction
        )
        step_size = sq_norm / np.sum(direction * hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        sq_norm, prev_sq_norm = np.sum(residual**2 / preconditioner), sq_norm
        direction = residual / preconditioner + sq_norm / prev_sq_norm * direction
    return step
