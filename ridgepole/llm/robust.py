"""Robust Mahalanobis distances per group, from minimum-covariance-determinant estimates, in SQL expressions only.

See Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator" (1999). From the
medians on, each concentration step takes the mean and covariance of the rows nearest to the present estimate, which
lowers the determinant. All groups advance together, and their estimates stay in tables.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    log,
    sqrt,
)

from ridgepole.functions.sql import double_literal
from ridgepole.sources.scratch import Scratch

BROADCAST_GROUPS = 50_000
MOST_STEPS = 20
# A step that lowers no group's log determinant by more than this is the last.
SETTLED = 0.02
# Rows are ranked by distance in bins this fine, so that tasks can sum them up before the shuffle.
_BINS_PER_LOG_UNIT = 32


def chi_square_quantile(probability: float, degrees: int) -> float:
    """The Wilson-Hilferty approximation of a chi-square quantile."""
    spread = 2 / (9 * degrees)
    return degrees * (1 - spread + NormalDist().inv_cdf(probability) * spread**0.5) ** 3


def consistency_factor(support: float, degrees: int) -> float:
    """What scales the covariance of the central `support` of normal data up to that of all of it."""
    spread = 2 / (9 * (degrees + 2))
    score = (
        (chi_square_quantile(support, degrees) / (degrees + 2)) ** (1 / 3) - 1 + spread
    ) / spread**0.5
    return support / NormalDist().cdf(score)


class RobustEstimates:
    """The centre and covariance of the most concentrated part of each group, fitted on construction.

    Args:
        rows: A never-null `group`, and the finite coordinates `x0`, `x1`, ...
        floors: Per coordinate, a positive deviation whose square is added to its variance. It keeps the covariance
            invertible when a coordinate is constant or a group is tiny.
        support: The share of each group, rounded up, that its estimate rests on. Rows that tie at that border
            take equal parts of the remaining weight.

    Attributes:
        table: One row per group: `rows`, the centre `m0`, ..., the inverse covariance `p0_0`, `p0_1`, ... and the
            covariance's `log_determinant`.
    """

    def __init__(
        self,
        rows: DataFrame,
        floors: Sequence[float],
        scratch: Scratch,
        support: float = 0.75,
    ):
        if not 0.5 <= support < 1 or min(floors) <= 0:
            raise ValueError(
                "The support must be from 0.5 to below 1, and every floor positive"
            )
        self._floors = [double_literal(floor**2) for floor in floors]
        self._support = support
        self._axes = range(len(floors))
        self._cells = list(combinations_with_replacement(self._axes, 2))
        rows = rows.select("group", *(f"x{i}" for i in self._axes))
        self.table = scratch.pin(self._inverted(self._quartile_estimate(rows)))
        self._few_groups = self.table.count() <= BROADCAST_GROUPS
        for step in range(MOST_STEPS):
            self.table = scratch.pin(self._inverted(self._concentrated(rows)))
            if (
                step
                and self.table.filter(
                    col("previous") - col("log_determinant") > SETTLED
                ).isEmpty()
            ):
                break

    def with_distance(self, rows: DataFrame) -> DataFrame:
        """Add each row's Mahalanobis `distance` from its group's centre, or null if the group has no estimate."""
        return self._joined(rows).select(
            *rows.columns, sqrt(self._squared_distance()).alias("distance")
        )

    def _joined(self, rows: DataFrame) -> DataFrame:
        # Beyond the bound both sides are shuffled, and adaptive execution splits the large groups.
        return rows.join(
            broadcast(self.table) if self._few_groups else self.table, "group", "left"
        )

    def _squared_distance(self) -> Column:
        terms = [
            f"{1 + (i != j)} * p{i}_{j} * (x{i} - m{i}) * (x{j} - m{j})"
            for i, j in self._cells
        ]
        return F.abs(expr(" + ".join(terms)))

    def _quartile_estimate(self, rows: DataFrame) -> DataFrame:
        """Medians, and variances from the quartiles. Rounding to a grid bounds the values that a group must hold."""
        grids = [f"sqrt({floor}) / 8" for floor in self._floors]
        quartiles = rows.groupBy("group").agg(
            count("*").alias("rows"),
            *(
                expr(
                    f"percentile(rint(x{i} / ({grid})) * {grid}, array(0.25, 0.5, 0.75)) AS q{i}"
                )
                for i, grid in enumerate(grids)
            ),
        )
        normal_range = double_literal(2 * NormalDist().inv_cdf(0.75))
        variances = [
            f"pow((q{i}[2] - q{i}[0]) / {normal_range}, 2) + {self._floors[i]}"
            for i in self._axes
        ]
        return quartiles.selectExpr(
            "group",
            "rows",
            *(f"q{i}[1] AS m{i}" for i in self._axes),
            *(
                f"{variances[i] if i == j else '0e0'} AS p{i}_{j}"
                for i, j in self._cells
            ),
        )

    def _concentrated(self, rows: DataFrame) -> DataFrame:
        """One concentration step, in a single pass over the rows."""
        moments = {f"m{i}": f"x{i}" for i in self._axes} | {
            f"p{i}_{j}": f"x{i} * x{j}" for i, j in self._cells
        }
        ring = F.floor(log(self._squared_distance() + 1e-3) * _BINS_PER_LOG_UNIT).alias(
            "ring"
        )
        rings = (
            self._joined(rows)
            .groupBy("group", "rows", col("log_determinant").alias("previous"), ring)
            .agg(
                count("*").alias("size"),
                *(expr(f"sum({term}) AS {name}") for name, term in moments.items()),
            )
        )
        wanted = ceil(col("rows") * self._support)
        nearer = F.sum("size").over(Window.partitionBy("group").orderBy("ring")) - col(
            "size"
        )
        weight = greatest(lit(0), least("size", wanted - nearer)) / col("size") / wanted
        means = (
            rings.withColumn("weight", weight)
            .groupBy("group", "rows", "previous")
            .agg(*(expr(f"sum(weight * {name}) AS {name}") for name in moments))
        )
        factor = double_literal(consistency_factor(self._support, len(self._axes)))
        return means.withColumns(
            {
                f"p{i}_{j}": expr(
                    f"{factor} * (p{i}_{j} - m{i} * m{j}) + {self._floors[i] if i == j else 0}"
                )
                for i, j in self._cells
            }
        )

    def _inverted(self, estimates: DataFrame) -> DataFrame:
        """Invert the covariance in the `p` columns: sweeping every pivot of a symmetric matrix negates its inverse."""

        def cell(i: int, j: int) -> str:
            return f"p{min(i, j)}_{max(i, j)}"

        def swept(i: int, j: int, k: int) -> str:
            if k not in (i, j):
                return f"{cell(i, j)} - {cell(i, k)} * {cell(k, j)} / {cell(k, k)}"
            return f"{-1 if i == j else cell(i, j)} / {cell(k, k)}"

        matrix = [cell(i, j) for i, j in self._cells]
        others = [name for name in estimates.columns if name not in matrix]
        estimates = estimates.withColumn("log_determinant", lit(0.0))
        for k in self._axes:
            estimates = estimates.selectExpr(
                *others,
                f"log_determinant + ln({cell(k, k)}) AS log_determinant",
                *(f"{swept(i, j, k)} AS {cell(i, j)}" for i, j in self._cells),
            )
        return estimates.selectExpr(
            *others, "log_determinant", *(f"-{name} AS {name}" for name in matrix)
        )
