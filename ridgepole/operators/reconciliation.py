"""Key-level reconciliation between data layers.

All joins use the full composite key, which avoids skew when one day or house has many rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    explode,
    expr,
    floor,
    lit,
    sequence,
    struct,
    when,
)

from ridgepole.functions.dates import date_in
from ridgepole.functions.numeric import all_finite
from ridgepole.operators.columns import drop_incomplete
from ridgepole.operators.coverage import distinct_days
from ridgepole.operators.keys import last_per_key
from ridgepole.operators.metrics import error_aggregates
from ridgepole.operators.numbering import STORED_STAMPS
from ridgepole.schemas import DAY, KEY, PRICE, VALUES

TRAILING_DAYS = 7
PRICE_BAND = 5.0


def reconcile_feed(feed: DataFrame, raw: DataFrame) -> DataFrame:
    """Compare the latest deliveries to `raw`, counting stored-only, feed-only, equal and differing keys per day."""
    latest_deliveries = last_per_key(feed).select(*KEY, struct(*VALUES).alias("sent"))
    joined = latest_deliveries.join(_stored_values_struct(raw), list(KEY), "full")
    return joined.groupBy(DAY).agg(
        expr("count_if(sent IS NULL) AS stored_only"),
        expr("count_if(stored IS NULL) AS feed_only"),
        expr("count_if(sent = stored) AS equal_keys"),
        expr("count_if(sent != stored) AS differing_keys"),
    )


def find_repairs(feed: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the latest deliveries that are missing from `raw` (`reason` is `late`) or differ from it (`corrected`).

    Corrected rows include the ID and load time of the row they replace as `stored_id` and `stored_at`.
    """
    joined = last_per_key(feed).join(_stored_values_struct(raw), list(KEY), "left")
    reason = when(col("stored").isNull(), "late").when(
        col("stored") != struct(*VALUES), "corrected"
    )
    return (
        joined.withColumn("reason", reason).filter("reason IS NOT NULL").drop("stored")
    )


def scoring_coverage(raw: DataFrame, gold: DataFrame) -> DataFrame:
    """Count unscored raw rows, orphaned predictions and null or non-finite predictions per day."""
    loaded = raw.select(*KEY, lit(True).alias("loaded"))
    scored = gold.select(*KEY, all_finite("predicted_medv").alias("has_value"))
    counts = (
        loaded.join(scored, list(KEY), "full")
        .groupBy(DAY)
        .agg(
            count("loaded").alias("raw_rows"),
            count("has_value").alias("gold_rows"),
            expr("count_if(has_value IS NULL) AS unscored_rows"),
            expr("count_if(loaded IS NULL) AS orphan_rows"),
            expr("count_if(NOT has_value) AS empty_predictions"),
        )
    )
    status = "CASE WHEN gold_rows = 0 THEN 'unscored' WHEN unscored_rows = 0 THEN 'complete' ELSE 'incomplete' END"
    return counts.withColumn("status", expr(status))


def observed_errors(gold: DataFrame, raw: DataFrame) -> DataFrame:
    """Join published predictions to observed prices and add `error`, keeping only rows where both are finite."""
    prices = drop_incomplete(raw.select(*KEY, PRICE), [PRICE])
    joined = drop_incomplete(gold, ["predicted_medv"]).join(prices, list(KEY))
    return joined.withColumn("error", col("predicted_medv") - col(PRICE))


def error_sums(errors: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows and sum signed, absolute and squared errors per group. Unlike means, sums are additive across days."""
    return errors.groupBy(*by).agg(
        count("*").alias("n_rows"),
        F.sum("error").alias("error_sum"),
        expr("sum(abs(error)) AS absolute_sum"),
        expr("sum(error * error) AS squared_sum"),
    )


def production_error(gold: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute the daily MAE, RMSE and bias of published predictions, plus the trailing 7-day RMSE."""
    daily_sums = error_sums(observed_errors(gold, raw), [DAY])
    # Replicate each day's sums into every trailing window that includes it. Age 0 is the window ending on that day.
    exploded = daily_sums.withColumn(
        "age", explode(sequence(lit(0), lit(TRAILING_DAYS - 1)))
    )
    rolling_metrics = exploded.groupBy(date_add(DAY, "age").alias(DAY)).agg(
        expr("max(n_rows) FILTER (WHERE age = 0) AS n_rows"),
        expr("max(absolute_sum / n_rows) FILTER (WHERE age = 0) AS mae"),
        expr("max(sqrt(squared_sum / n_rows)) FILTER (WHERE age = 0) AS rmse"),
        expr("max(error_sum / n_rows) FILTER (WHERE age = 0) AS bias"),
        expr("sum(n_rows) AS n_rows_7d"),
        expr("sqrt(sum(squared_sum) / sum(n_rows)) AS rmse_7d"),
    )
    return rolling_metrics.filter("n_rows IS NOT NULL")


def error_by_price_band(
    gold: DataFrame, raw: DataFrame, band_width: float = PRICE_BAND
) -> DataFrame:
    """Compute error and bias per champion and predicted price band. An overall mean hides bias at the extremes."""
    band_start = floor(col("predicted_medv") / band_width) * float(band_width)
    return (
        observed_errors(gold, raw)
        .groupBy("champion_run_id", band_start.alias("band_start"))
        .agg(
            count("*").alias("n_rows"), *error_aggregates(), avg("error").alias("bias")
        )
    )


def rescoring_impact(gold: DataFrame, rescored: DataFrame) -> DataFrame:
    """Report how much rescoring would change each day's published predictions, with the RMSE before and after.

    A key is included only if its observed price and both predictions are finite.
    """
    published = gold.selectExpr(*KEY, "predicted_medv AS published")
    new_predictions = rescored.filter(date_in(distinct_days(gold))).selectExpr(
        *KEY, PRICE, "predicted_medv AS rescored"
    )
    joined = drop_incomplete(
        published.join(new_predictions, list(KEY)), [PRICE, "published", "rescored"]
    )
    return joined.groupBy(DAY).agg(
        count("*").alias("n_rows"),
        expr("avg(rescored - published) AS mean_change"),
        expr("max(abs(rescored - published)) AS largest_change"),
        expr(f"sqrt(avg(pow(published - {PRICE}, 2))) AS rmse_published"),
        expr(f"sqrt(avg(pow(rescored - {PRICE}, 2))) AS rmse_rescored"),
    )


def _stored_values_struct(raw: DataFrame) -> DataFrame:
    """Pack stored values into a struct for null-safe comparison: null equals null, NaN equals NaN, and the two differ."""
    return raw.selectExpr(
        *KEY, *STORED_STAMPS, f"struct({', '.join(VALUES)}) AS stored"
    )
