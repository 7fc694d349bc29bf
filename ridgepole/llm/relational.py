"""DataFrame and Column helpers shared by several operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    transform,
)

from ridgepole.sources.scratch import Scratch


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often the body and its lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with the DataFrame's existing columns."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_rank(
    df: DataFrame,
    group: str,
    order_by: Sequence[str | Column],
    rank_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Add a contiguous, zero-based row number within each group, scaling to arbitrarily large groups.

    A window function would sort each group in a single task. Instead, rows are numbered within similarly sized range
    partitions, then offset by the group's row count in earlier partitions. Rows that tie on `order_by` get distinct
    ranks in arbitrary order and are also spread across tasks. A null group is treated like any other group.
    """
    with_ids = scratch.pin(df.withColumn("_serial", monotonically_increasing_id()))
    sort_keys = [group, *order_by, "_serial"]
    partitioned = with_ids.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    chunk_key = struct(col(group).alias("owner"), spark_partition_id().alias("range"))
    numbered = scratch.pin(
        partitioned.withColumns(
            {"_piece": chunk_key, "_serial": monotonically_increasing_id()}
        )
    )
    chunks = numbered.groupBy("_piece").agg(
        count("*").alias("size"), F.min("_serial").alias("first")
    )
    running_total = F.sum("size").over(
        Window.partitionBy("_piece.owner").orderBy("_piece.range")
    )
    offsets = scratch.pin(
        chunks.select(
            "_piece", (running_total - col("size") - col("first")).alias("_shift")
        )
    )
    return numbered.join(offsets, "_piece").select(
        *df.columns, expr("_serial + _shift").alias(rank_col)
    )
