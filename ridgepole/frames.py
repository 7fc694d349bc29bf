"""Helpers for moving small metadata, never table data, between DataFrames and the driver."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridgepole.errors import TooManyRowsError

# Date, class, run and model counts stay far below this limit; results collected within it are safe to broadcast.
METADATA_ROWS = 100_000


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from tuples via Arrow, so reading it does not require a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_bounded(
    df: DataFrame, description: str, bound: int = METADATA_ROWS
) -> list[Row]:
    """Collect a small DataFrame, raising `TooManyRowsError` rather than truncating if it exceeds `bound` rows."""
    rows = df.limit(bound + 1).collect()
    if len(rows) > bound:
        raise TooManyRowsError(f"Expected at most {bound} {description}")
    return rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
