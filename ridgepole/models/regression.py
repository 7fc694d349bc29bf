"""Ordinary least squares and ridge regression.

Moments are sufficient statistics for a linear fit. Spark aggregates them in one pass, and the normal equations,
one per feature, are solved from them. The solvers expect moments of the features followed by the target.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ridgepole.errors import EmptyInputError
from ridgepole.frames import create_local_df
from ridgepole.functions.numeric import finite_or_null_sql, finite_sql
from ridgepole.functions.sql import double_literal, quoted
from ridgepole.models.linear import LinearModel, Term
from ridgepole.models.summaries import (
    Moments,
    compute_moments_by_group,
    compute_moments,
    merge_moments,
)
from ridgepole.operators.columns import drop_incomplete
from ridgepole.schemas import DOUBLE, LONG, TEXT, make_schema

# A feature is collinear if the preceding features leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-11


def training_moments(df: DataFrame, features: Sequence[str], target: str) -> Moments:
    """Compute the moments of the complete rows, raising `EmptyInputError` if there are none."""
    columns = [*features, target]
    return _require_moments(
        compute_moments(drop_incomplete(df, columns), columns), target
    )


def training_moments_per_target(
    df: DataFrame, features: Sequence[str], targets: Sequence[str]
) -> dict[str, Moments]:
    """Compute the moments of each target's complete rows, in a single pass for all targets."""
    if len(targets) == 1:
        return {targets[0]: training_moments(df, features, targets[0])}
    # Group rows by a bitmask of their finite targets, then merge the groups that have each target's bit set.
    mask_sql = " + ".join(
        f"if({finite_sql(name)}, {1 << i}, 0)" for i, name in enumerate(targets)
    )
    filled_df = drop_incomplete(df, features).withColumns(
        {
            "_has": expr(mask_sql),
            **{
                name: expr(f"zeroifnull({finite_or_null_sql(name)})")
                for name in targets
            },
        }
    )
    groups = compute_moments_by_group(filled_df, [*features, *targets], col("_has"))
    moments_by_target = {}
    for i, target in enumerate(targets):
        merged = _require_moments(
            merge_moments(moments for mask, moments in groups.items() if mask >> i & 1),
            target,
        )
        moments_by_target[target] = merged.select(
            [*range(len(features)), len(features) + i]
        )
    return moments_by_target


def solve_ridge(
    moments: Moments,
    features: Sequence[str],
    target: str,
    alpha: float = 1.0,
    sample: bool = False,
) -> LinearModel:
    """Fit ridge on z-scores, minimising the sum of squared errors plus `alpha` times the sum of squared weights.

    The intercept is not penalised. Set `sample` to scale by the sample rather than the population standard deviation.
    """
    if not alpha >= 0:
        raise ValueError(f"The penalty must not be negative, but is {alpha}")
    std = moments.spread(sample)[:-1]
    gram, rhs = _normal_equations(moments, std)
    # Discard numerically zero eigenvalues so that duplicate features get equal weights, even when the
    # row count is so large that the penalty is lost to rounding error.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    nonzero = eigenvalues > eigenvalues.max() * len(features) * np.finfo(float).eps * 16
    weights = eigenvectors[:, nonzero] @ (
        eigenvectors[:, nonzero].T @ rhs / (eigenvalues[nonzero] + alpha)
    )
    weights[~moments.varies[:-1]] = 0.0
    terms = map(
        Term, features, moments.mean[:-1].tolist(), std.tolist(), weights.tolist()
    )
    return LinearModel(target, float(moments.mean[-1]), tuple(terms))


def solve_mean_loss_ridge(
    moments: Moments, features: Sequence[str], target: str, penalty: float = 1.0
) -> LinearModel:
    """Fit ridge against the *mean* squared error, with `penalty` divided by the target's standard deviation.

    Unlike in `solve_ridge`, the regularisation does not weaken as the row count grows.
    """
    alpha = moments.count * penalty / moments.spread()[-1]
    return solve_ridge(moments, features, target, alpha, sample=True)


def solve_least_squares(
    moments: Moments, features: Sequence[str], target: str
) -> LinearModel:
    """Fit ordinary least squares, with weights in the original feature units.

    A feature that is a linear combination of the intercept and preceding features is dropped, so the first of
    several collinear features absorbs their combined effect.
    """
    norm = moments.spread()[:-1] * np.sqrt(moments.count)
    correlation, rhs = _normal_equations(moments, norm)
    independent = _independent_columns(correlation, moments.count - 1)
    slopes = (
        np.linalg.solve(correlation[np.ix_(independent, independent)], rhs[independent])
        / norm[independent]
    )
    slope_by_index = dict(zip(independent, slopes.tolist(), strict=True))
    terms = tuple(
        Term(name, 0.0, 1.0, slope_by_index.get(i)) for i, name in enumerate(features)
    )
    return LinearModel(
        target, float(moments.mean[-1] - slopes @ moments.mean[independent]), terms
    )


def summed_squared_error(
    model: LinearModel, moments: Moments, features: Sequence[str]
) -> float:
    """Compute a model's sum of squared errors on its target's scale from the moments alone."""
    intercept, slopes = model.unscaled()
    residual_weights = np.array([*(slopes.get(name, 0.0) for name in features), -1.0])
    bias = intercept + residual_weights @ moments.mean
    return float(
        max(residual_weights @ moments.scatter @ residual_weights, 0.0)
        + moments.count * bias**2
    )


def standardize(
    df: DataFrame, features: Sequence[str], moments: Moments, sample: bool = False
) -> DataFrame:
    """Add `z_<feature>` z-score columns using the training moments; each is null where its input is not finite."""
    scaling_params = zip(features, moments.mean, moments.spread(sample))
    return df.selectExpr(
        "*",
        *(
            f"({finite_or_null_sql(name)} - {double_literal(mean)}) / {double_literal(std)} "
            f"AS {quoted('z_' + name)}"
            for name, mean, std in scaling_params
        ),
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations over the complete rows; null if either column is constant."""
    columns = sorted(columns)
    moments = compute_moments(drop_incomplete(df, columns), columns)

    def compute_correlation(i: int, j: int) -> float | None:
        if moments is None or not (moments.varies[i] and moments.varies[j]):
            return None
        norms = np.sqrt(np.diag(moments.scatter))
        return float(np.clip(moments.scatter[i, j] / norms[i] / norms[j], -1, 1))

    count = moments.count if moments else 0
    return create_local_df(
        df.sparkSession,
        [
            (columns[a], columns[b], count, compute_correlation(a, b))
            for a, b in combinations(range(len(columns)), 2)
        ],
        make_schema(column_a=TEXT, column_b=TEXT, n_rows=LONG, correlation=DOUBLE),
    )


def _require_moments(moments: Moments | None, target: str) -> Moments:
    if moments is None:
        raise EmptyInputError(f"No training row has all features and {target}")
    return moments


def _normal_equations(
    moments: Moments, scale: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix and right-hand side for features divided by `scale`; exactly zero for constant columns."""
    scatter = moments.scatter * np.outer(moments.varies, moments.varies)
    return scatter[:-1, :-1] / np.outer(scale, scale), scatter[:-1, -1] / scale


def _independent_columns(correlation: np.ndarray, max_rank: int) -> list[int]:
    """Return the indices of up to `max_rank` linearly independent columns, selected greedily in column order."""
    residual = correlation.copy()
    independent: list[int] = []
    for i in range(len(residual)):
        pivot = residual[i, i]
        if pivot > COLLINEARITY_TOLERANCE and len(independent) < max_rank:
            independent.append(i)
            residual -= np.outer(residual[:, i], residual[i]) / pivot
    return independent
