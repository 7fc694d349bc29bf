"""Date coverage checks for daily tables. Each table is first aggregated to one row per day."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    lit,
    max_by,
    row_number,
    when,
    zeroifnull,
)

from ridgepole.frames import collect_bounded, union_all
from ridgepole.functions.dates import DateRange, scoring_due_time
from ridgepole.schemas import DAY, HOUSE

PREVIEW_ROWS = 10


def date_spine(spark: SparkSession, period: DateRange) -> DataFrame:
    """Generate one row for each day in the period."""
    offsets = spark.range(len(period.days()), numPartitions=1)
    return offsets.select(date_add(lit(period.start), col("id").cast("int")).alias(DAY))


def rows_per_day(df: DataFrame) -> DataFrame:
    """Count rows by day as `rows_per_day`, ignoring rows with a null date."""
    return (
        df.filter(col(DAY).isNotNull())
        .groupBy(DAY)
        .agg(count("*").alias("rows_per_day"))
    )


def count_by_day(df: DataFrame) -> dict[date, int]:
    """Collect the row count for each day with data, in date order."""
    return dict(sorted(collect_bounded(rows_per_day(df), "days")))


def distinct_days(df: DataFrame) -> list[date]:
    """Return the distinct dates in ascending order."""
    return list(count_by_day(df))


def missing_dates(df: DataFrame, period: DateRange) -> DataFrame:
    """Return the dates in the period that have no rows, numbered in date order."""
    missing = date_spine(df.sparkSession, period).join(
        rows_per_day(df.filter(period.holds())), DAY, "left_anti"
    )
    return missing.withColumn("missing_no", row_number().over(Window.orderBy(DAY)))


def unprocessed_dates(
    upstream: DataFrame, downstream: DataFrame, period: DateRange
) -> DataFrame:
    """Return the dates in the period that exist upstream but not downstream, with their `upstream_rows` count."""
    upstream_counts = rows_per_day(upstream.filter(period.holds()))
    downstream_counts = rows_per_day(downstream.filter(period.holds()))
    return upstream_counts.join(downstream_counts, DAY, "left_anti").withColumnRenamed(
        "rows_per_day", "upstream_rows"
    )


def latest_days(tables: Mapping[str, DataFrame], num_days: int = 5) -> DataFrame:
    """Return row counts for the latest `num_days` dates in each table. `recency` is 1 for the latest date."""
    counts = union_all(
        rows_per_day(df).withColumn("table_name", lit(name))
        for name, df in tables.items()
    )
    recency = row_number().over(Window.partitionBy("table_name").orderBy(desc(DAY)))
    ranked = counts.select("table_name", DAY, recency.alias("recency"), "rows_per_day")
    return ranked.filter(col("recency") <= num_days)


def high_water_marks(tables: Mapping[str, DataFrame], period: DateRange) -> DataFrame:
    """Return each table's latest date (the period start if it has none) and its row and date counts in the period."""
    aggregates = (
        coalesce(F.max(DAY), lit(period.start)).alias("high_water_mark"),
        zeroifnull(max_by("rows_per_day", DAY)).alias("rows_on_mark"),
        zeroifnull(F.sum(when(period.holds(), col("rows_per_day")))).alias(
            "rows_in_range"
        ),
        count_if(period.holds()).alias("dates_in_range"),
    )
    return union_all(
        rows_per_day(df).agg(lit(name).alias("table_name"), *aggregates)
        for name, df in tables.items()
    )


def load_latency(raw: DataFrame) -> DataFrame:
    """Report per day how many rows missed the nightly scoring deadline and how many days later the last row loaded."""
    return raw.groupBy(DAY).agg(
        count("*").alias("n_rows"),
        count_if(col("created_at") > scoring_due_time()).alias("late_rows"),
        count_if(col("created_at").isNull()).alias("untimed_rows"),
        datediff(F.max("created_at").cast("date"), DAY).alias("days_to_last_row"),
    )


def take_latest_days(df: DataFrame, min_rows: int) -> DataFrame:
    """Keep the fewest latest days that total at least `min_rows` rows. Finding them reads only the date column."""
    total_rows = 0
    for day, row_count in reversed(count_by_day(df).items()):
        total_rows += row_count
        if total_rows >= min_rows:
            return df.filter(col(DAY) >= day)
    return df


def preview_latest_rows(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `num_rows` rows ordered by day descending, then house, with a `preview_rank` column."""
    order_by = (desc(DAY), asc(HOUSE))
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(num_rows).select(rank.alias("preview_rank"), "*")
