"""Linear models, and scoring with them as plain SQL expressions."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import ArrayType

from ridgepole.frames import create_local_df
from ridgepole.functions.numeric import finite_or_null_sql, finite_sql
from ridgepole.functions.sql import double_literal, quoted
from ridgepole.functions.targets import price_sql, require_target
from ridgepole.schemas import DOUBLE, INT, LOG_PRICE, TEXT, make_schema


@dataclass(frozen=True)
class Term:
    """One feature's part in a model: `weight * (value - center) / spread`. A dropped feature has no weight."""

    feature: str
    center: float
    spread: float
    weight: float | None

    @property
    def slope(self) -> float:
        """What one unit of the feature adds to the output."""
        return self.weight / self.spread


@dataclass(frozen=True)
class LinearModel:
    """A scaler and its weights in one. The output is on the scale of `target`."""

    target: str
    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def from_record(cls, saved: Mapping[str, Any]) -> Self:
        """The model in a table row or JSON document with `target_col`, `intercept` and `terms`."""
        terms = (
            Term(term["feature"], term["center"], term["spread"], term["weight"])
            for term in saved["terms"]
            if term is not None
        )
        return cls(saved["target_col"], saved["intercept"], tuple(terms))

    @property
    def features(self) -> list[str]:
        """The features that the model was given, dropped ones included."""
        return [term.feature for term in self.terms]

    @property
    def weighted_terms(self) -> list[Term]:
        """The terms that take part in the output."""
        return [term for term in self.terms if term.weight is not None]

    def unscaled(self) -> tuple[float, dict[str, float]]:
        """The same model as an intercept and a coefficient for each unscaled feature that it uses."""
        slopes: dict[str, float] = {}
        for term in self.weighted_terms:
            slopes[term.feature] = slopes.get(term.feature, 0.0) + term.slope
        return (
            self.intercept
            - sum(term.slope * term.center for term in self.weighted_terms),
            slopes,
        )

    def output_sql(self) -> str:
        """The output for a row with the features as columns; null unless those that it uses are finite."""
        parts = [double_literal(self.intercept)]
        for term in self.weighted_terms:
            value = quoted(term.feature)
            centred = (
                f"({value} - {double_literal(term.center)})" if term.center else value
            )
            parts.append(f"{double_literal(term.slope)} * {centred}")
        usable = finite_sql(*(term.feature for term in self.weighted_terms))
        return f"CASE WHEN {usable} THEN {' + '.join(parts)} END"


def predict(rows: DataFrame, model: LinearModel) -> DataFrame:
    """Add `predicted_medv` and, for a log model, its raw output as `y_pred_log1p`. No row is dropped."""
    price = require_target(model.target).to_price_sql.format("_output")
    log_output = "_output" if model.target == LOG_PRICE else "CAST(NULL AS DOUBLE)"
    scored = rows.withColumn("_output", expr(model.output_sql()))
    return scored.withColumns(
        {"y_pred_log1p": expr(log_output), "predicted_medv": expr(price)}
    ).drop("_output")


def predict_with_each(
    rows: DataFrame,
    choice: Column,
    models: Mapping[int, LinearModel],
    complete: bool = False,
) -> DataFrame:
    """Add the `output` and `predicted_medv` of the model that `choice` picks; null where it picks none.

    The coefficients, one row per model, are broadcast, so that many models cost one pass and no shuffle.
    Pass `complete` if all features are known to be finite; that saves checking them.
    """
    unscaled = {number: model.unscaled() for number, model in models.items()}
    features = sorted({name for _, slopes in unscaled.values() for name in slopes})
    unused = 0.0 if complete else None
    coefficients = [
        (
            number,
            models[number].target,
            intercept,
            [slopes.get(name, unused) for name in features],
        )
        for number, (intercept, slopes) in unscaled.items()
    ]
    layout = make_schema(
        _choice=INT,
        _target=TEXT,
        _intercept=DOUBLE,
        _slopes=ArrayType(DOUBLE, not complete),
    )
    parts = ["_intercept"]
    for place, name in enumerate(features):
        product = f"_slopes[{place}] * {quoted(name)}"
        parts.append(product if complete else f"nvl2(_slopes[{place}], {product}, 0D)")

    lookup = broadcast(create_local_df(rows.sparkSession, coefficients, layout))
    summed = rows.join(lookup, choice == col("_choice"), "left").withColumn(
        "output", expr(" + ".join(parts))
    )
    # A feature that is NaN or infinite makes the sum so, too.
    scored = (
        summed
        if complete
        else summed.withColumn("output", expr(finite_or_null_sql("output")))
    )
    return scored.withColumn(
        "predicted_medv", expr(price_sql("output", "_target"))
    ).drop(*layout.names)
