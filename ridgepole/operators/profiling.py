"""Training data profiling: missing values, distributions, drift and leakage."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    posexplode,
    trunc,
    try_divide,
    var_pop,
    zeroifnull,
)

from ridgepole.functions.numeric import all_finite, finite_or_null_sql, finite_sql
from ridgepole.functions.sql import quoted, text_literal
from ridgepole.operators.keys import has_null_key
from ridgepole.operators.windows import WEEK_DAYS, WeeklySchedule
from ridgepole.schemas import DAY, HOUSE, PRICE, VALUES

# Log2 of the number of HyperLogLog registers, giving a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# A KLL sketch of this size has a rank error below 0.07% with 99% confidence.
QUANTILE_SKETCH_SIZE = 4096


def feed_quality(feed: DataFrame) -> DataFrame:
    """Compute the row count (including duplicates), invalid row counts and mean price per arrival date.

    Rows with a null `received_at` form their own group. Supports both batch and streaming DataFrames.
    """
    return feed.groupBy(col("received_at").cast("date").alias("received_on")).agg(
        count("*").alias("n_rows"),
        count_if(has_null_key()).alias("null_key_rows"),
        count_if(~all_finite(*VALUES)).alias("incomplete_rows"),
        expr(f"avg({finite_or_null_sql(PRICE)}) AS mean_medv"),
    )


def incomplete_rows_by_month(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null and non-finite values per month and column, and each month's total rows dropped from training."""

    def invalid_counts_sql(name: str) -> str:
        is_null = f"{quoted(name)} IS NULL"
        is_non_finite = f"NOT {finite_sql(name)}"
        return f"count_if({is_null}) AS null_rows, count_if({is_non_finite}) AS non_finite_rows"

    monthly_counts = df.groupBy(_month_start()).agg(
        count("*").alias("month_rows"),
        count_if(~all_finite(*columns)).alias("dropped_rows"),
        _aggregate_per_column(columns, invalid_counts_sql),
    )
    report = monthly_counts.select("*", inline("per_column"))
    return report.select(
        "month_start",
        "column_name",
        "month_rows",
        "null_rows",
        "non_finite_rows",
        "dropped_rows",
    )


def distributions_by_month(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, min, max and approximate p01, p50 and p99 of finite values per month and column."""

    def profile_sql(name: str) -> str:
        column = quoted(name)
        sketch = f"kll_sketch_agg_double({column}, {QUANTILE_SKETCH_SIZE})"
        return f"count({column}) AS n_values, min({column}) AS low, max({column}) AS high, {sketch} AS sketch"

    monthly_stats = (
        _finite_values(df, columns)
        .groupBy(_month_start())
        .agg(_aggregate_per_column(columns, profile_sql))
    )
    profiles = monthly_stats.select("month_start", inline("per_column")).filter(
        "n_values > 0"
    )
    quantiles = expr(
        "kll_sketch_get_quantile_double(sketch, array(0.01D, 0.5D, 0.99D))"
    )
    return profiles.withColumn("at", quantiles).selectExpr(
        "month_start",
        "column_name",
        "n_values",
        "low AS min_value",
        "at[0] AS p01",
        "at[1] AS p50",
        "at[2] AS p99",
        "high AS max_value",
    )


def feature_drift(
    df: DataFrame, features: Sequence[str], schedule: WeeklySchedule
) -> DataFrame:
    """Compute each feature's training-to-validation mean shift per retraining, in training standard deviations."""
    features_sql = ", ".join(map(quoted, features))
    values = _finite_values(df.filter(schedule.span.holds()), features)
    unpivoted = values.withColumn("slice", schedule.slice_number()).selectExpr(
        "slice", f"posexplode(array({features_sql})) AS (place, value)"
    )
    slice_stats = unpivoted.groupBy("slice", "place").agg(
        count("value").alias("n"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    feature_slices = schedule.window_slices(df.sparkSession).select(
        "*", posexplode(lit(list(features))).alias("place", "feature")
    )
    over_clause = "OVER (PARTITION BY anchor_day, feature)"
    train_count = "if(role = 'train', n, NULL)"
    with_train_mean = feature_slices.join(
        slice_stats, ["slice", "place"], "left"
    ).selectExpr(
        "*",
        f"try_divide(sum({train_count} * mean) {over_clause}, sum({train_count}) {over_clause}) AS center",
    )
    train_filter = "FILTER (WHERE role = 'train')"
    valid_filter = "FILTER (WHERE role = 'valid')"
    # A window's total variance is the within-slice variance plus the between-slice variance.
    total_variance = f"try_divide(sum(n * (variance + pow(mean - center, 2))) {train_filter}, sum(n) {train_filter})"
    window_stats = with_train_mean.groupBy("anchor_day", "feature").agg(
        expr(f"zeroifnull(sum(n) {train_filter}) AS n_train"),
        expr(f"zeroifnull(sum(n) {valid_filter}) AS n_valid"),
        F.max("center").alias("train_mean"),
        expr(
            f"if(min(low) {train_filter} = max(high) {train_filter}, 1D, sqrt({total_variance})) AS train_spread"
        ),
        expr(
            f"try_divide(sum(n * mean) {valid_filter}, sum(n) {valid_filter}) AS valid_mean"
        ),
    )
    return window_stats.withColumn(
        "mean_shift", expr("try_divide(valid_mean - train_mean, train_spread)")
    )


def houses_per_window(df: DataFrame, schedule: WeeklySchedule) -> DataFrame:
    """Compute the row count and approximate distinct house count for each training window."""
    slice_stats = (
        df.filter(schedule.span.holds())
        .groupBy(schedule.slice_number().alias("slice"))
        .agg(
            count("*").alias("n"),
            hll_sketch_agg(HOUSE, HLL_LG_CONFIG_K).alias("houses"),
        )
    )
    train_slices = schedule.window_slices(df.sparkSession).filter("role = 'train'")
    return (
        train_slices.join(slice_stats, "slice", "left")
        .groupBy("anchor_day")
        .agg(
            zeroifnull(F.sum("n")).alias("window_rows"),
            hll_sketch_estimate(hll_union_agg("houses", True)).alias("approx_houses"),
        )
    )


def validation_leakage(df: DataFrame, schedule: WeeklySchedule) -> DataFrame:
    """Measure how much of each validation week comes from houses that also appear in its training window.

    Training ends where validation starts, so it is enough to check whether a house's last row before that week
    falls in the training window. The data is first aggregated to one row per house and week.
    """
    weekly_stats = (
        df.filter(schedule.span.holds())
        .groupBy(HOUSE, schedule.next_anchor().alias("anchor_day"))
        .agg(count("*").alias("n"), F.max(DAY).alias("last_day"))
    )
    last_seen_day = lag("last_day").over(
        Window.partitionBy(HOUSE).orderBy("anchor_day")
    )
    seen_in_training = (
        datediff("anchor_day", last_seen_day) <= WEEK_DAYS + schedule.train_days
    )
    counts = (
        weekly_stats.withColumn("seen", seen_in_training)
        .groupBy("anchor_day")
        .agg(
            F.sum("n").alias("valid_rows"),
            count("*").alias("valid_houses"),
            expr("sum(n) FILTER (WHERE seen) AS seen_rows"),
            count_if("seen").alias("seen_houses"),
        )
    )
    report = (
        schedule.anchor_days(df.sparkSession)
        .join(counts, "anchor_day", "left")
        .fillna(0)
    )
    return report.withColumn("seen_share", try_divide("seen_rows", "valid_rows"))


def _month_start() -> Column:
    return trunc(DAY, "month").alias("month_start")


def _finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        DAY, *(f"{finite_or_null_sql(name)} AS {quoted(name)}" for name in columns)
    )


def _aggregate_per_column(
    columns: Sequence[str], build_agg_sql: Callable[[str], str]
) -> Column:
    """Build one struct of aggregates per column. Unpivoting after aggregation keeps the shuffle small."""
    structs = (
        f"struct({text_literal(name)} AS column_name, {build_agg_sql(name)})"
        for name in columns
    )
    return expr(f"array({', '.join(structs)}) AS per_column")
