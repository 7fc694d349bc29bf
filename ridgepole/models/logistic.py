"""Multinomial logistic regression using Newton's method.

Each iteration is one Spark pass that aggregates the loss, gradient and Hessian. With few features, it converges
to the exact minimiser in a handful of passes, whereas a first-order method needs several times as many.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    element_at,
    exp,
    expr,
    lit,
    when,
)

from ridgepole.errors import EmptyInputError
from ridgepole.frames import collect_bounded, create_local_df
from ridgepole.functions.numeric import finite_sql
from ridgepole.functions.sql import double_literal, quoted
from ridgepole.models.summaries import (
    Moments,
    Totals,
    compute_moments_by_group,
    merge_moments,
    sum_over_batches,
)
from ridgepole.operators.artifacts import INTERCEPT
from ridgepole.operators.columns import drop_incomplete
from ridgepole.schemas import DOUBLE, INT, TEXT, make_schema

log = logging.getLogger(__name__)

MAX_ITERATIONS = 1000

# Bounds memory: every task holds a square Hessian with one row per coefficient.
MAX_COEFFICIENTS = 512

# Convergence is quadratic near the minimum, so little error remains once a step changes no score by more than this.
STEP_TOLERANCE = 3e-4

# A relative loss increase below this tolerance is treated as no change.
LOSS_TOLERANCE = 1e-12

# Fraction of the total scatter added to the within-class scatter for the LDA initialisation.
SCATTER_SHRINKAGE = 0.02

Label = int | float | str


@dataclass(frozen=True)
class LogisticModel:
    """A multinomial classifier with one coefficient row per class: the intercept, then one weight per feature."""

    features: list[str]
    classes: list[Label]
    coefficients: list[list[float]]
    converged: bool

    def most_probable_class(self) -> Column:
        """Return the predicted class, breaking ties by lowest label; null unless all features are finite."""
        best_position = array_position(self._scores(), array_max(self._scores())).cast(
            "int"
        )
        return when(
            expr(finite_sql(*self.features)),
            element_at(lit(self.classes), best_position),
        )

    def highest_probability(self) -> Column:
        """Return the probability of the predicted class; null unless all features are finite."""
        max_score = array_max(self._scores())
        exp_sum = aggregate(
            self._scores(), lit(0.0), lambda acc, score: acc + exp(score - max_score)
        )
        return when(expr(finite_sql(*self.features)), 1 / exp_sum)

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients as a DataFrame with one row per class and term."""
        rows = [
            (label, term, value)
            for label, weights in zip(self.classes, self.coefficients, strict=True)
            for term, value in zip([INTERCEPT, *self.features], weights, strict=True)
        ]
        label_type = {int: INT, float: DOUBLE, str: TEXT}[type(self.classes[0])]
        return create_local_df(
            spark,
            rows,
            make_schema(class_label=label_type, term=TEXT, coefficient=DOUBLE),
        )

    def _scores(self) -> Column:
        values = ["1", *map(quoted, self.features)]
        scores_sql = ", ".join(
            " + ".join(
                f"{double_literal(weight)} * {value}"
                for weight, value in zip(weights, values, strict=True)
            )
            for weights in self.coefficients
        )
        return expr(f"array({scores_sql})")


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: float = 1.0,
    max_passes: int = MAX_ITERATIONS,
) -> LogisticModel:
    """Fit a classifier by minimising the total log loss plus `penalty` times half the sum of squared weights.

    Features are not scaled, and the unpenalised intercepts sum to zero. Labels may be numbers or strings, and are
    compared exactly. Rows with a missing label or a null or non-finite feature are dropped. If the fit does not
    converge within `max_passes`, a warning is logged and the model is returned with `converged=False`.
    """
    label_col = col(quoted(label))
    feature_cols = [col(quoted(name)) for name in features]
    numeric_cols = features if df.schema[label].dataType == TEXT else [label, *features]
    samples = (
        drop_incomplete(df, numeric_cols)
        .filter(label_col.isNotNull())
        .select(label_col, *feature_cols)
        .persist()
    )
    try:
        max_classes = MAX_COEFFICIENTS // (1 + len(features))
        classes = sorted(
            row[0]
            for row in collect_bounded(
                samples.select(label_col).distinct(), "classes", max_classes
            )
        )
        if len(classes) < 2:
            raise EmptyInputError(
                f"A classifier needs two classes, but the rows have {len(classes)}"
            )
        indexed_df = samples.select(
            array_position(lit(classes), label_col).alias(label), *feature_cols
        )
        by_class = dict(
            sorted(compute_moments_by_group(indexed_df, features, label_col).items())
        )
        coefficients, converged = _minimize_loss(
            indexed_df, by_class, penalty, max_passes
        )
    finally:
        samples.unpersist()
    if not converged:
        log.warning("The logistic fit has not converged after %d passes", max_passes)
    return LogisticModel(list(features), classes, coefficients.tolist(), converged)


class _SolverState(NamedTuple):
    coefficients: np.ndarray
    converged: bool


def _minimize_loss(
    samples: DataFrame, by_class: Mapping[int, Moments], penalty: float, max_passes: int
) -> _SolverState:
    """Run the solver for at most `max_passes` and return the coefficients and convergence status.

    Initialising from LDA halves the number of passes when classes overlap. With well-separated classes it can
    overshoot onto a plateau. A step that increases the loss signals this, and the solver restarts from the class priors.
    """
    newton = partial(_newton_iterations, samples, by_class, penalty)
    moments = list(by_class.values())
    states = chain(
        newton(_lda_coefficients(moments), persistent=False),
        newton(_class_prior_coefficients(moments), persistent=True),
    )
    return next(
        state
        for n_passes, state in enumerate(states, start=1)
        if state.converged or n_passes >= max_passes
    )


def _newton_iterations(
    samples: DataFrame,
    by_class: Mapping[int, Moments],
    penalty: float,
    start: np.ndarray,
    persistent: bool,
) -> Iterator[_SolverState]:
    """Yield the solver state after each pass. When the loss increases, halve the step if `persistent`, else stop."""
    pooled = merge_moments(by_class.values())
    max_abs_inputs = np.array([1.0, *np.maximum(-pooled.low, pooled.high)])
    penalties = np.full_like(start, penalty)
    penalties[:, 0] = 0.0
    best = start
    best_loss = np.inf
    step = np.zeros_like(start)
    improved = True
    while improved or persistent:
        candidate = best + step
        sums = _loss_and_derivatives(samples, list(by_class), candidate)
        loss = sums["loss"] + (penalties * candidate**2).sum() / 2
        if improved := loss <= best_loss + LOSS_TOLERANCE * (1 + best_loss):
            best, best_loss = candidate, loss
            step = _newton_step(
                sums["gradient"] + penalties * best,
                sums["curvature"] + np.diag(penalties.ravel()),
            )
        else:
            step = step / 2
        converged = bool(
            improved and np.all(np.abs(step) @ max_abs_inputs <= STEP_TOLERANCE)
        )
        yield _SolverState(best + step if converged else best, converged)


def _newton_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    # Softmax is invariant to a common shift across classes. Damping that direction keeps the coefficients
    # summing to zero, and slight damping in all other directions keeps the system non-singular on a plateau.
    n_classes = len(gradient)
    damping = 1 + hessian.diagonal().reshape(gradient.shape).mean(axis=0)
    damped_hessian = hessian + np.kron(1 + 1e-15 * np.eye(n_classes), np.diag(damping))
    return -np.linalg.solve(damped_hessian, gradient.ravel()).reshape(gradient.shape)


def _class_prior_coefficients(class_moments: Sequence[Moments]) -> np.ndarray:
    """Return intercept-only coefficients that predict the class priors."""
    coefficients = np.zeros((len(class_moments), 1 + len(class_moments[0].mean)))
    coefficients[:, 0] = np.log([moments.count for moments in class_moments])
    return coefficients - coefficients.mean(axis=0)


def _lda_coefficients(class_moments: Sequence[Moments]) -> np.ndarray:
    """Approximate the logistic coefficients from the moments alone, using linear discriminant analysis (LDA).

    A small fraction of the total scatter is added to avoid extreme weights for well-separated classes.
    """
    pooled = merge_moments(class_moments)
    covariance = (
        sum(moments.scatter for moments in class_moments)
        + SCATTER_SHRINKAGE * pooled.scatter
    ) / pooled.count
    mean_diffs = (
        np.array([moments.mean - pooled.mean for moments in class_moments])
        * pooled.varies
    )
    weights = mean_diffs @ np.linalg.pinv(covariance, hermitian=True)
    intercepts = np.log([moments.count for moments in class_moments]) - (
        weights * (mean_diffs / 2 + pooled.mean)
    ).sum(axis=1)
    coefficients = np.column_stack([intercepts, weights])
    return coefficients - coefficients.mean(axis=0)


def _loss_and_derivatives(
    samples: DataFrame, classes: list[int], coefficients: np.ndarray
) -> Totals:
    """Compute the unpenalised loss, gradient and Hessian at `coefficients`, summed over all samples."""

    def aggregate_batch(batch: np.ndarray) -> Totals:
        one_hot = np.equal.outer(classes, batch[0])
        inputs = np.vstack([np.ones(batch.shape[1]), batch[1:]])
        scores = coefficients @ inputs
        scores -= scores.max(axis=0)
        exp_scores = np.exp(scores)
        probabilities = exp_scores / exp_scores.sum(axis=0)
        weighted = (probabilities[:, None, :] * inputs).reshape(coefficients.size, -1)
        block_diag_mask = np.kron(
            np.eye(len(classes)), np.ones((len(inputs), len(inputs)))
        )
        return {
            "loss": np.log(exp_scores.sum(axis=0)).sum() - scores[one_hot].sum(),
            "gradient": (probabilities - one_hot) @ inputs.T,
            "curvature": block_diag_mask * np.tile(weighted @ inputs.T, len(classes))
            - weighted @ weighted.T,
        }

    return sum_over_batches(samples, samples.columns, aggregate_batch)
