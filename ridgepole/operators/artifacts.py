"""Validation, lookup and formula export for the linear model artifacts table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from ridgepole.functions.sql import text_literal
from ridgepole.schemas import FEATURES

INTERCEPT = "(intercept)"

# A null weight marks a feature that was dropped during fitting, so its term is ignored.
_WEIGHTED_TERMS_SQL = "filter(terms, term -> term.weight IS NOT NULL)"
_UNSCALED_INTERCEPT_SQL = f"""intercept
    - aggregate({_WEIGHTED_TERMS_SQL}, 0D, (total, term) -> total + term.weight * term.center / term.spread)"""


def is_valid_model() -> Column:
    """Return a predicate for scorable models: at least one weight, known features, finite values, positive spreads."""
    known_features = ", ".join(map(text_literal, FEATURES))
    return expr(f"""(abs(intercept) < double('inf')
             AND array_size({_WEIGHTED_TERMS_SQL}) > 0
             AND forall({_WEIGHTED_TERMS_SQL}, term -> term.feature IN ({known_features})
                 AND abs(term.weight) < double('inf') AND abs(term.center) < double('inf')
                 AND term.spread > 0 AND term.spread < double('inf'))) IS TRUE""")


def with_weights(runs_df: DataFrame, artifacts_df: DataFrame) -> DataFrame:
    """Left join `intercept` and `terms` on `model_path`; both are null if the model is missing or invalid."""
    return runs_df.join(
        artifacts_df.filter(is_valid_model()).select(
            "model_path", "intercept", "terms"
        ),
        "model_path",
        "left",
    )


def get_latest_artifact(
    artifacts_df: DataFrame, model_name: str, target: str
) -> DataFrame:
    """Return the latest artifact for a model name and target, if any, with its validity flag in `sound`."""
    matching_df = artifacts_df.filter(
        (col("model_name") == model_name) & (col("target_col") == target)
    )
    return (
        matching_df.withColumn("sound", is_valid_model())
        .orderBy(desc("saved_at"), "model_path")
        .limit(1)
    )


def unscaled_coefficients(artifacts_df: DataFrame) -> DataFrame:
    """Return each valid model's intercept and coefficients in the original feature units, one row per term."""
    indexed_terms_sql = "transform(terms, (term, place) -> struct(place + 1, term.feature, term.weight, term.spread))"
    slopes_sql = f"""transform(filter({indexed_terms_sql}, term -> term.weight IS NOT NULL), term -> named_struct(
        'term_no', term.col1, 'term', term.feature, 'coefficient', term.weight / term.spread))"""
    intercept_sql = f"named_struct('term_no', 0, 'term', {text_literal(INTERCEPT)}, 'coefficient', {_UNSCALED_INTERCEPT_SQL})"
    return artifacts_df.filter(is_valid_model()).selectExpr(
        "model_path", f"inline(concat(array({intercept_sql}), {slopes_sql}))"
    )


def unscaled_formulas(artifacts_df: DataFrame) -> DataFrame:
    """Render each valid model as a full-precision SQL `expression` over the unscaled `features`."""
    products_sql = f"transform({_WEIGHTED_TERMS_SQL}, term -> printf('%.17e * %s', term.weight / term.spread, term.feature))"
    return artifacts_df.filter(is_valid_model()).selectExpr(
        "model_path",
        f"{_WEIGHTED_TERMS_SQL}.feature AS features",
        f"concat_ws(' + ', printf('%.17e', {_UNSCALED_INTERCEPT_SQL}), {products_sql}) AS expression",
    )
