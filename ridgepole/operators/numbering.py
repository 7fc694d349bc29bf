"""Gapless row numbers and surrogate IDs, generated without a single-partition sort."""

from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from ridgepole.frames import collect_bounded, create_local_df
from ridgepole.functions.dates import timestamp_lit, utc_now
from ridgepole.schemas import INT, LONG, make_schema
from ridgepole.sources.scratch import Scratch

# Audit columns that are preserved when a raw row is updated.
STORED_STAMPS = ("id AS stored_id", "created_at AS stored_at")

# Limits the offsets held on the driver, one per shuffle partition.
_MOST_RANGES = 2_000_000


def with_position(
    rows: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    scratch: Scratch,
    even_rows: bool = False,
) -> DataFrame:
    """Add a zero-based row index as column `name`, ordered by `order_by`.

    Range partitions are sorted and numbered in parallel, then offset by the row count of preceding partitions. The
    numbered rows are materialized because Spark resamples the range boundaries each time it executes the plan.

    Spark coalesces partitions that compress well, such as those full of duplicates. Set `even_rows` to prevent
    this when expensive per-row processing follows.
    """
    partition_args = (
        [int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))]
        if even_rows
        else []
    )
    partitioned = rows.repartitionByRange(
        *partition_args, *order_by
    ).sortWithinPartitions(*order_by)
    numbered = scratch.pin(
        partitioned.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = numbered.groupBy("_range").agg(
        count("*").alias("size"), F.min("_serial").alias("first")
    )
    partitions = sorted(collect_bounded(partition_stats, "sorted ranges", _MOST_RANGES))
    start_indices = accumulate((partition.size for partition in partitions), initial=0)
    offsets = create_local_df(
        rows.sparkSession,
        [
            (partition["_range"], start - partition.first)
            for partition, start in zip(partitions, start_indices)
        ],
        make_schema(_range=INT, _shift=LONG),
    )
    indexed = numbered.join(broadcast(offsets), "_range").withColumn(
        name, expr("_serial + _shift")
    )
    return indexed.drop("_range", "_serial", "_shift")


def with_audit_columns(
    rows: DataFrame,
    order_by: Sequence[str | Column],
    last_id: int | None,
    scratch: Scratch,
    load_time: datetime | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Add a sequential `id` starting after `last_id`, plus a `load_id` and `created_at` shared by all rows."""
    return with_position(rows, order_by, "id", scratch).withColumns(
        {
            "id": col("id") + (last_id or 0) + 1,
            "load_id": lit(load_id or str(uuid4())),
            "created_at": timestamp_lit(load_time or utc_now()),
        }
    )
