"""Regression and classification metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
)

from ridgepole.functions.targets import TARGETS, price_sql
from ridgepole.operators.columns import drop_incomplete
from ridgepole.schemas import RUN_COLUMNS

RUN_COLUMN_NAMES = tuple(RUN_COLUMNS.names)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

_SCORES = ("precision_score", "recall_score", "f1_score")


def error_aggregates(
    error_sql: str = "error", suffix: str = ""
) -> tuple[Column, Column]:
    """Build `mae` and `rmse` aggregates. RMSE is clamped so that rounding cannot put it below MAE."""
    mae = f"avg(abs({error_sql}))"
    rmse = f"greatest(sqrt(avg(({error_sql}) * ({error_sql}))), {mae})"
    return expr(f"{mae} AS mae{suffix}"), expr(f"{rmse} AS rmse{suffix}")


def regression_metrics(
    predictions: DataFrame, by: Sequence[str] = RUN_COLUMN_NAMES
) -> DataFrame:
    """Compute regression metrics per group on the target's scale, using rows with finite `y_true` and `y_pred`.

    `r2` is the coefficient of determination. For constant `y_true`, it is 1 for a perfect fit and 0 otherwise.
    `squared_correlation` ignores bias and scale, and is null if either column is constant.
    """
    label_varies = "min(y_true) < max(y_true)"
    prediction_varies = "min(y_pred) < max(y_pred)"
    r2 = f"""CASE WHEN {label_varies} THEN 1 - try_divide(avg(error * error), var_pop(y_true))
                  WHEN max(abs(error)) = 0 THEN 1D ELSE 0D END"""
    squared_correlation = f"""CASE WHEN {label_varies} AND {prediction_varies}
        THEN try_divide(pow(covar_pop(y_true, y_pred), 2), var_pop(y_true) * var_pop(y_pred)) END"""
    valid_rows = drop_incomplete(predictions, ["y_true", "y_pred"]).withColumn(
        "error", expr("y_pred - y_true")
    )
    return valid_rows.groupBy(*by).agg(
        count("*").alias("n_valid"),
        *error_aggregates(),
        expr(r2).alias("r2"),
        expr(squared_correlation).alias("squared_correlation"),
    )


def price_errors(predictions: DataFrame) -> DataFrame:
    """Return valid prediction log rows with their `error` in price units, regardless of the target's scale.

    A row is valid if its target is supported and both `y_true` and `y_pred` are finite.
    """
    valid_rows = drop_incomplete(
        predictions.filter(col("target_col").isin(*TARGETS)), ["y_true", "y_pred"]
    )
    return valid_rows.withColumn(
        "error", expr(f"{price_sql('y_pred')} - {price_sql('y_true')}")
    )


def price_metrics(predictions: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Compute `n_valid`, `mae_medv` and `rmse_medv` per group, so log-price and price models are comparable."""
    return (
        price_errors(predictions)
        .groupBy(*by)
        .agg(count("*").alias("n_valid"), *error_aggregates(suffix="_medv"))
    )


def unsupported_runs(predictions: DataFrame) -> DataFrame:
    """Return the ID and target of each run whose target cannot be converted to price units."""
    return (
        predictions.filter(~col("target_col").isin(*TARGETS))
        .select("run_id", "target_col")
        .distinct()
    )


def error_quantiles(predictions: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the exact maximum of the absolute price error per run."""
    quantiles = (
        price_errors(predictions)
        .groupBy("run_id")
        .agg(
            count("*").alias("n_valid"),
            percentile_approx(
                F.abs("error"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
            ).alias("at"),
            F.max(F.abs("error")).alias("max_error"),
        )
    )
    return quantiles.selectExpr(
        "run_id", "n_valid", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99", "max_error"
    )


def accuracy(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the fraction of labelled rows that were predicted correctly, per group."""
    return df.groupBy(*by).agg(
        avg((col(label_col) == col(prediction_col)).cast("double")).alias("accuracy")
    )


def classification_report(
    df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus `macro avg`, `weighted avg` and `accuracy` rows.

    Rows with a missing label or prediction are ignored, and 0/0 is treated as 0.
    """
    pairs = df.select(
        col(label_col).alias("truth"), col(prediction_col).alias("guess")
    ).dropna()
    confusion_matrix = pairs.groupBy("truth", "guess").count()
    # Each cell of the confusion matrix counts once for its true class and once for its predicted class.
    class_counts = confusion_matrix.selectExpr(
        """stack(2, string(truth), count, 0L, if(truth = guess, count, 0L),
                    string(guess), 0L, count, 0L) AS (label, support, guessed, correct)"""
    )
    class_metrics = class_counts.groupBy("label").agg(
        expr("zeroifnull(try_divide(sum(correct), sum(guessed))) AS precision_score"),
        expr("zeroifnull(try_divide(sum(correct), sum(support))) AS recall_score"),
        expr("2 * sum(correct) / (sum(guessed) + sum(support)) AS f1_score"),
        F.sum("support").alias("support"),
    )
    summary_formulas = {
        "macro avg": "avg({score})",
        "weighted avg": "sum({score} * support) / sum(support)",
        "accuracy": "sum(recall_score * support) / sum(support)",
    }
    summary_structs = [
        struct(
            lit(label).alias("label"),
            *(expr(formula.format(score=score)).alias(score) for score in _SCORES),
            F.sum("support").alias("support"),
        )
        for label, formula in summary_formulas.items()
    ]
    summary_metrics = class_metrics.agg(array(*summary_structs).alias("lines")).select(
        inline("lines")
    )
    return class_metrics.unionByName(summary_metrics.filter("support > 0"))
