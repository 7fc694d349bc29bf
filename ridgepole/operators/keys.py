"""Key constraint checks and deduplication.

These operators use aggregations, so each task partially aggregates duplicate keys before the shuffle and
skewed keys cost no more than any others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct, when

from ridgepole.functions.sql import quoted
from ridgepole.schemas import DELIVERY, KEY


def has_null_key(key_columns: Sequence[str] = KEY) -> Column:
    """Return a condition that is true if any key column is null."""
    return expr(" OR ".join(f"{quoted(name)} IS NULL" for name in key_columns))


def first_per_key(
    df: DataFrame, key_columns: Sequence[str] = KEY, order_by: str = DELIVERY
) -> DataFrame:
    """Keep the row with the lowest `order_by` value per non-null key. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, key_columns, order_by, "min_by")


def last_per_key(
    df: DataFrame, key_columns: Sequence[str] = KEY, order_by: str = DELIVERY
) -> DataFrame:
    """Keep the row with the highest `order_by` value per non-null key. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, key_columns, order_by, "max_by")


def min_row_per_key(df: DataFrame, key_columns: Sequence[str] = KEY) -> DataFrame:
    """Keep the lexicographically smallest row per key, which is deterministic without an ordering column."""
    return (
        df.groupBy(*key_columns)
        .agg(F.min(struct("*")).alias("least"))
        .select("least.*")
    )


def key_violations(df: DataFrame, key_columns: Sequence[str] = KEY) -> DataFrame:
    """Return the delivered keys that contain a null (`null_key`) or occur more than once (`duplicate`)."""
    key_counts = df.groupBy(*key_columns).agg(
        count("*").alias("row_count"),
        count_distinct(DELIVERY).alias("deliveries"),
        F.min(DELIVERY).alias("first_delivery_id"),
    )
    violation = when(has_null_key(key_columns), "null_key").when(
        col("row_count") > 1, "duplicate"
    )
    report = key_counts.select(
        *key_columns,
        violation.alias("violation"),
        "row_count",
        "deliveries",
        "first_delivery_id",
    )
    return report.filter(col("violation").isNotNull())


def _deduplicate_by_key(
    df: DataFrame, key_columns: Sequence[str], order_by: str, agg_func: str
) -> DataFrame:
    # Aggregating each column separately, rather than as one struct, lets Spark use a hash aggregate instead of sorting.
    value_columns = [quoted(name) for name in df.columns if name not in key_columns]
    aggregates = [
        expr(f"{agg_func}({name}, {quoted(order_by)}) AS {name}")
        for name in value_columns
    ]
    return df.filter(~has_null_key(key_columns)).groupBy(*key_columns).agg(*aggregates)
