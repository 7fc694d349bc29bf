"""Summary statistics computed with NumPy on the executors and merged across batches and partitions."""

import pickle
import sys
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame

from ridgepole.functions.sql import quoted

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Partial aggregates are merged into at most this many buckets before collection, regardless of the task count.
MERGE_BUCKETS = 64
MAX_PARTIAL_TOTALS = 2048

Totals = dict[Hashable, Any]


def sum_over_batches(
    df: DataFrame,
    columns: Sequence[str],
    aggregate_batch: Callable[[np.ndarray], Totals],
) -> Totals:
    """Apply `aggregate_batch` to each Arrow batch and sum the results by key, in a single pass.

    The columns must be numeric and non-null. `aggregate_batch` receives an array of shape (n_columns, n_rows) and
    must return values that support `+`, with at most `MAX_PARTIAL_TOTALS` distinct keys across all batches.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        arrays = (
            batch[0].flatten().to_numpy().reshape(-1, len(columns))
            for batch in batches
            if batch.num_rows
        )
        yield _serialize_totals(
            _merge_totals(
                aggregate_batch(np.ascontiguousarray(array.T)) for array in arrays
            )
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _serialize_totals(
            _merge_totals(
                pickle.loads(blob.as_py())
                for batch in batches
                for blob in batch["totals"]
            )
        )

    # Spark converts one array column to Arrow more than twice as fast as the same values in separate columns.
    vectors_df = df.selectExpr(
        f"array({', '.join(f'double({quoted(name)})' for name in columns)}) AS vector"
    )
    schema = "lane INT, totals BINARY"
    buckets_df = (
        vectors_df.mapInArrow(aggregate_partition, schema)
        .repartition("lane")
        .mapInArrow(merge_partials, schema)
    )
    return _merge_totals(pickle.loads(row.totals) for row in buckets_df.collect())


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for a linear fit: count, means, min/max and scatter matrix (centred cross products).

    Each partial aggregate is centred on its own mean and merged pairwise (Chan, Golub and LeVeque, 1979), which
    avoids precision loss for columns far from zero.
    """

    count: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Compute the moments of an array of shape (n_columns, n_rows)."""
        mean = values.mean(axis=1)
        centered = values - mean[:, None]
        return cls(
            values.shape[1],
            mean,
            centered @ centered.T,
            values.min(axis=1),
            values.max(axis=1),
        )

    def __add__(self, other: Self) -> Self:
        count = self.count + other.count
        delta = other.mean - self.mean
        return type(self)(
            count,
            self.mean + delta * (other.count / count),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.count * other.count / count),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of non-constant columns. Uses min/max because the variance is subject to rounding error."""
        return self.low < self.high

    def select(self, places: Sequence[int]) -> Self:
        """Return the moments of the columns at the given indices."""
        idx = list(places)
        return type(self)(
            self.count,
            self.mean[idx],
            self.scatter[np.ix_(idx, idx)],
            self.low[idx],
            self.high[idx],
        )

    def spread(self, sample: bool = False) -> np.ndarray:
        """Return each column's population or sample standard deviation, or 1 for a constant column."""
        std = np.sqrt(np.diag(self.scatter) / max(self.count - sample, 1))
        return np.where(self.varies & (std > 0), std, 1.0)


def compute_moments_by_group(
    df: DataFrame, columns: Sequence[str], group_key: Column
) -> dict[int, Moments]:
    """Compute the moments of finite columns, grouped by a low-cardinality integer `group_key`.

    Input rows are not shuffled, so skew across groups does not matter.
    """

    def aggregate_batch(batch: np.ndarray) -> Totals:
        order = np.argsort(batch[0], kind="stable")
        keys, offsets = np.unique(batch[0, order], return_index=True)
        groups = (
            np.split(batch[1:, order], offsets[1:], axis=1)
            if len(keys) > 1
            else [batch[1:]]
        )
        return {
            int(key): Moments.of(values)
            for key, values in zip(keys, groups, strict=True)
        }

    return sum_over_batches(
        df.withColumn("_group", group_key), ["_group", *columns], aggregate_batch
    )


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute the moments of finite columns over all rows, or return None if `df` is empty."""
    return sum_over_batches(df, columns, lambda batch: {"all": Moments.of(batch)}).get(
        "all"
    )


def merge_moments(partials: Iterable[Moments]) -> Moments | None:
    """Merge partial moments, or return None if there are none."""
    return _merge_totals({"all": partial} for partial in partials).get("all")


def _merge_totals(partials: Iterable[Totals]) -> Totals:
    totals: Totals = {}
    for partial in partials:
        for key, value in partial.items():
            totals[key] = totals[key] + value if key in totals else value
        if len(totals) > MAX_PARTIAL_TOTALS:
            raise ValueError(f"Expected at most {MAX_PARTIAL_TOTALS} groups")
    return totals


def _serialize_totals(totals: Totals) -> pa.RecordBatch:
    bucket = TaskContext.get().partitionId() % MERGE_BUCKETS
    return pa.record_batch(
        {"lane": pa.array([bucket], pa.int32()), "totals": [cloudpickle.dumps(totals)]}
    )
