"""Logistic regression on a bounded set of sparse examples."""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np

from namebridge.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10
_CONVERGENCE_TOLERANCE = 1e-6
# Weak regularization keeps the intercept finite when all examples have the same label.
_INTERCEPT_PENALTY = 1e-2


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix with ``height`` rows in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def with_column(self, column: int, values: np.ndarray) -> SparseMatrix:
        """Return a copy with one additional entry per row in ``column``."""
        return SparseMatrix(
            np.append(self.rows, np.arange(self.height, dtype=self.rows.dtype)),
            np.append(self.columns, np.full(self.height, column, self.columns.dtype)),
            np.append(self.values, values),
            self.height,
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's weighted sum (logit). The last weight is the intercept."""
        return (
            np.bincount(self.rows, self.values * weights[self.columns], self.height)
            + weights[-1]
        )

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's predicted probability under the fitted ``weights``."""
        return _sigmoid(self.margins(weights))


def fit(
    features: SparseMatrix, num_features: int, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit ``num_features`` weights and an intercept with L-BFGS, minimizing log loss plus an L2 ``penalty``.

    Labels are 0, 1, or NaN to exclude a row. If no rows are labelled, the model always predicts 0.5.
    """
    has_label = ~np.isnan(labels)
    targets = np.nan_to_num(labels)
    active_cols, columns = np.unique(features.columns, return_inverse=True)
    compact = SparseMatrix(features.rows, columns, features.values, features.height)
    penalties = np.append(np.full(len(active_cols), penalty), _INTERCEPT_PENALTY)

    def compute_loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = compact.margins(weights)
        errors = has_label * (_sigmoid(margins) - targets)
        grad = np.append(
            np.bincount(
                columns, compact.values * errors[compact.rows], len(active_cols)
            ),
            errors.sum(),
        )
        loss = np.sum(has_label * (np.logaddexp(0, margins) - targets * margins))
        return loss + np.sum(penalties * weights**2) / 2, grad + penalties * weights

    weights, history = np.zeros(len(active_cols) + 1), deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, grad = compute_loss_and_grad(weights)
    for _ in range(_MAX_ITERATIONS):
        step = _lbfgs_direction(grad, history)
        while (trial := compute_loss_and_grad(weights + step))[0] > loss + 1e-4 * _dot(
            grad, step
        ):
            step /= 2
        history.append((step, trial[1] - grad))
        improvement, weights, (loss, grad) = loss - trial[0], weights + step, trial
        if improvement <= _CONVERGENCE_TOLERANCE * loss:
            break
    full_weights = np.zeros(num_features + 1)
    full_weights[np.append(active_cols, num_features).astype(np.int64)] = weights
    return full_weights


def _lbfgs_direction(grad: np.ndarray, history: deque) -> np.ndarray:
    """Compute the search direction by L-BFGS two-loop recursion over recent (step, gradient difference) pairs."""
    if not history:
        return -grad / max(_dot(grad, grad) ** 0.5, 1)
    direction, alphas = -grad, []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = direction + step * (
            alpha - _dot(grad_diff, direction) / _dot(step, grad_diff)
        )
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose thread synchronization overhead dominates on a busy machine."""
    return np.einsum("i,i", left, right)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
