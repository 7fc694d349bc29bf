"""Cumulative-link ordinal regression on a sparse matrix that fits in memory.

See McCullagh, "Regression Models for Ordinal Data" (1980). Given a weight vector w and increasing thresholds t, the
probability that row x has a level above k is sigmoid(w . x - t[k]).
"""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 1000
_CONVERGENCE_TOLERANCE = 1e-7
_MIN_THRESHOLD_GAP = 1e-3


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with its non-zero entries in three equal-length arrays."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a column vector."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a column vector."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )


@dataclass(frozen=True)
class OrdinalLoss:
    """Negative log likelihood with an elastic net penalty of `lasso * sum(w) + ridge * sum(w ** 2) / 2`.

    A parameter vector holds the weights, the first threshold and the gaps between consecutive thresholds. `levels`
    must be contiguous from 0, with at least two distinct values.
    """

    features: SparseMatrix
    levels: np.ndarray
    lasso: float
    ridge: float

    def split(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unpack a parameter vector into weights and thresholds."""
        n_features = self.features.shape[1]
        return params[:n_features], np.cumsum(params[n_features:])

    def at(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Evaluate the loss and its gradient at `params`."""
        weights, thresholds = self.split(params)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = self.features.times(weights)
        lower = cutpoints[self.levels]
        upper = cutpoints[self.levels + 1]
        # Factor sigmoid(s - lower) - sigmoid(s - upper) into these three terms for numerical stability in the tails.
        log_above = -np.logaddexp(0, lower - scores)
        log_below = -np.logaddexp(0, scores - upper)
        gap_factor = -np.expm1(lower - upper)
        grad_lower = 1 / gap_factor - np.exp(log_above)
        grad_upper = np.exp(log_below) - 1 / gap_factor
        grad_thresholds = (
            np.bincount(self.levels, grad_lower)[1:]
            + np.bincount(self.levels, grad_upper)[:-1]
        )
        grad_weights = (
            self.features.transposed_times(-grad_lower - grad_upper)
            + self.lasso
            + self.ridge * weights
        )
        penalty = self.lasso * weights.sum() + self.ridge * np.square(weights).sum() / 2
        loss = penalty - (log_above + log_below + np.log(gap_factor)).sum()
        return loss, np.concatenate(
            [grad_weights, np.cumsum(grad_thresholds[::-1])[::-1]]
        )


def fit_ordinal(loss: OrdinalLoss) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and increasing thresholds using accelerated projected gradient descent."""
    n_samples, n_features = loss.features.shape
    cdf = np.cumsum(np.bincount(loss.levels))[:-1] / n_samples
    gaps = np.diff(np.log(cdf / (1 - cdf)), prepend=0)
    lower_bounds = np.concatenate(
        [np.zeros(n_features), [-np.inf], np.full(len(gaps) - 1, _MIN_THRESHOLD_GAP)]
    )
    squared_norms = np.bincount(
        loss.features.columns, loss.features.values**2, n_features
    )
    curvature = np.concatenate(
        [squared_norms + loss.ridge + 1, np.full(len(gaps), n_samples)]
    )

    params = lookahead = np.maximum(
        np.concatenate([np.zeros(n_features), gaps]), lower_bounds
    )
    best_loss = loss.at(params)[0]
    step = 1.0
    momentum_steps = 0
    for _ in range(_MAX_ITERATIONS):
        value, grad = loss.at(lookahead)
        while True:
            delta = (
                np.maximum(lookahead - step * grad / curvature, lower_bounds)
                - lookahead
            )
            new_loss = loss.at(lookahead + delta)[0]
            if (
                new_loss
                <= value
                + (delta * (grad + delta * curvature / (2 * step))).sum()
                + _CONVERGENCE_TOLERANCE
            ):
                break
            step /= 2
        if not momentum_steps and best_loss - new_loss <= _CONVERGENCE_TOLERANCE * (
            1 + best_loss
        ):
            break
        if best_loss - new_loss <= _CONVERGENCE_TOLERANCE * (1 + best_loss):
            lookahead, momentum_steps = params, 0
            continue
        prev = params
        params = lookahead + delta
        best_loss = new_loss
        momentum_steps = momentum_steps + 1
        step = step * 1.1
        lookahead = np.maximum(
            params + (params - prev) * (momentum_steps - 1) / (momentum_steps + 2),
            lower_bounds,
        )
    return loss.split(params)
