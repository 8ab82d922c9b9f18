"""Logistic regression on a bounded training set, dense or sparse."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Intercept scaling: design matrices use this value instead of 1 so that regularization barely affects the intercept.
INTERCEPT = 10.0

MAX_NEWTON_STEPS = 50
MAX_SOLVER_STEPS = 100
TOLERANCE = 1e-7
# A Newton step need not be exact, since the next one corrects it.
SOLVER_TOLERANCE = 1e-4


class SparseRows:
    """A sparse matrix in coordinate (COO) format that supports left and right multiplication by a vector."""

    __array_ufunc__ = None

    def __init__(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        shape: tuple[int, int],
    ):
        self.rows = rows
        self.columns = columns
        self.values = values
        self.shape = shape

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def only_columns(self, column_mask: np.ndarray) -> SparseRows:
        """Return a matrix of the same shape, with columns zeroed where ``column_mask`` is false."""
        entry_mask = column_mask[self.columns]
        return SparseRows(
            self.rows[entry_mask],
            self.columns[entry_mask],
            self.values[entry_mask],
            self.shape,
        )

    def beside(self, dense: np.ndarray) -> SparseRows:
        """Return this matrix horizontally stacked with ``dense``."""
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        return SparseRows(
            np.concatenate([self.rows, rows]),
            np.concatenate([self.columns, columns + self.shape[1]]),
            np.concatenate([self.values, dense.ravel()]),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    design: np.ndarray | SparseRows,
    targets: np.ndarray,
    weights: np.ndarray | float = 1.0,
    penalty: float = 1.0,
) -> np.ndarray:
    """Return the coefficients that minimize weighted log loss plus an L2 penalty. Targets may be probabilities."""

    def compute_loss(coef: np.ndarray) -> float:
        log_odds = design @ coef
        return (
            np.sum(weights * (np.logaddexp(0, log_odds) - targets * log_odds))
            + penalty / 2 * coef @ coef
        )

    coefficients = np.zeros(design.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probabilities = sigmoid(design @ coefficients)
        current_loss = compute_loss(coefficients)
        gradient = (
            weights * (probabilities - targets)
        ) @ design + penalty * coefficients
        curvature = weights * probabilities * (1 - probabilities)
        step = _solve_conjugate_gradient(
            lambda vector: (curvature * (design @ vector)) @ design + penalty * vector,
            gradient,
        )
        if step @ gradient <= TOLERANCE * (1 + current_loss):
            break
        while compute_loss(coefficients - step) > current_loss:
            step /= 2
        coefficients -= step
    return coefficients


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = rhs`` with the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(MAX_SOLVER_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= SOLVER_TOLERANCE * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
