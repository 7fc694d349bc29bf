"""Batch packing: bucket sequences by length to minimize padding, then batch each bucket under a token budget."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ridgepole.frames import collect_bounded
from ridgepole.llm.relational import with_rank
from ridgepole.sources.scratch import Scratch


@dataclass(frozen=True)
class BatchShape:
    """Settings for length bucketing and batching.

    Attributes:
        max_length: Longer documents are split into sequences of this length plus a remainder. No tokens are dropped.
        buckets: Maximum number of distinct padded lengths.
        token_budget: Maximum number of tokens per batch, including padding.
        seed: Seed for the order in which a bucket's sequences are assigned to batches.
    """

    max_length: int = 2048
    buckets: int = 16
    token_budget: int = 65_536
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.max_length <= self.token_budget or self.buckets < 1:
            raise ValueError(
                "There must be a bucket, and the token budget must hold the longest sequence"
            )


def optimal_boundaries(histogram: Mapping[int, int], max_buckets: int) -> list[int]:
    """Return up to `max_buckets` ascending padded lengths that minimize padding for a sequence length histogram.

    Uses dynamic programming over the distinct lengths: the optimal k buckets up to a length consist of the optimal
    k - 1 buckets up to a shorter length plus one final bucket. Ties are broken by the lower boundary.
    """
    lengths = np.array([0, *sorted(histogram)], np.int64)
    cumulative_counts = np.cumsum(
        [histogram.get(length, 0) for length in lengths.tolist()]
    )
    costs = lengths * cumulative_counts
    backpointers = []
    for _ in range(min(max_buckets, len(histogram)) - 1):
        prev_costs, splits = costs.copy(), np.zeros(len(lengths), int)
        for end in range(1, len(lengths)):
            candidate_costs = prev_costs[:end] + lengths[end] * (
                cumulative_counts[end] - cumulative_counts[:end]
            )
            splits[end] = candidate_costs.argmin()
            costs[end] = candidate_costs[splits[end]]
        backpointers.append(splits)
    bucket_ends = accumulate(
        reversed(backpointers), lambda end, splits: splits[end], initial=len(histogram)
    )
    return sorted(int(lengths[end]) for end in bucket_ends if end)


def plan_batches(
    docs: DataFrame,
    scratch: Scratch,
    shape: BatchShape = BatchShape(),
    key: str = "doc_id",
    length: str = "n_tokens",
) -> DataFrame:
    """Plan batches from document token counts alone, returning one row per sequence.

    The output columns are the key; `token_start` and `n_tokens`, the sequence's span within its document; `bucket` and
    `padded_length`; and `batch_id` and `batch_row`, both contiguous from 0. Only a bucket's last batch can be partial.
    Documents with a null or non-positive length produce no sequences. All other rows are packed, including those with
    null or duplicate keys. Other input columns are ignored.
    """
    doc_lengths = scratch.pin(
        docs.select(col(key).alias("key"), col(length).cast("long").alias("length"))
    )
    starts = F.sequence(lit(0), col("length") - 1, lit(shape.max_length))
    sequences = doc_lengths.filter("length > 0").select(
        "key", "length", explode(starts).alias("token_start")
    )
    n_tokens = least(col("length") - col("token_start"), lit(shape.max_length)).cast(
        "int"
    )
    planned = _assign_batches(
        sequences.select("key", "token_start", n_tokens.alias("n_tokens")),
        shape,
        scratch,
    )
    return planned.withColumnRenamed("key", key)


def pack_batches(
    docs: DataFrame,
    pad_token: int,
    scratch: Scratch,
    shape: BatchShape = BatchShape(),
    key: str = "doc_id",
    tokens: str = "tokens",
) -> DataFrame:
    """Pack token ids into training batches laid out as in `plan_batches`, returning one row per batch.

    Each row has `batch_id`, `padded_length` and its ordered `sequences`, each with the key, `token_start`, `n_tokens`
    and the padded `input_ids`. Row size is bounded by the token budget.
    """

    def slice_chunk(start: Column) -> Column:
        ids = F.slice(tokens, start + 1, shape.max_length)
        return struct(start.cast("long").alias("token_start"), ids.alias("ids"))

    starts = when(
        F.size(tokens) > 0,
        F.sequence(lit(0), F.size(tokens) - 1, lit(shape.max_length)),
    )
    chunks = docs.select(col(key).alias("key"), inline(transform(starts, slice_chunk)))
    planned = _assign_batches(
        scratch.pin(chunks.withColumn("n_tokens", F.size("ids"))), shape, scratch
    )
    padded = concat(
        "ids", array_repeat(lit(pad_token), col("padded_length") - col("n_tokens"))
    )
    sequence = struct(
        col("key").alias(key), "token_start", "n_tokens", padded.alias("input_ids")
    )
    sorted_rows = sort_array(
        collect_list(struct("batch_row", sequence.alias("sequence")))
    )
    return planned.groupBy("batch_id", "padded_length").agg(
        sorted_rows["sequence"].alias("sequences")
    )


def _assign_batches(
    sequences: DataFrame, shape: BatchShape, scratch: Scratch
) -> DataFrame:
    length_counts = collect_bounded(
        sequences.groupBy("n_tokens").count(), "sequence lengths", shape.max_length
    )
    histogram = dict(map(tuple, length_counts))
    boundaries = optimal_boundaries(histogram, shape.buckets) or [shape.max_length]
    batch_counts = [
        -(
            -sum(count for size, count in histogram.items() if low < size <= high)
            // (shape.token_budget // high)
        )
        for low, high in pairwise([0, *boundaries])
    ]
    bucket = F.size(
        F.filter(lit(boundaries), lambda boundary: boundary < col("n_tokens"))
    )
    order_by = [
        xxhash64(lit(shape.seed), "key", "token_start"),
        "key",
        "token_start",
        "n_tokens",
    ]
    ranked = with_rank(
        sequences.withColumn("bucket", bucket), "bucket", order_by, "rank", scratch
    )
    padded = ranked.withColumn("padded_length", lit(boundaries)[col("bucket")])
    offset = lit(list(accumulate(batch_counts, initial=0)))[col("bucket")]
    capacity = f"({shape.token_budget} DIV padded_length)"
    batch_cols = {
        "batch_id": offset + expr(f"rank DIV {capacity}"),
        "batch_row": expr(f"int(rank % {capacity})"),
    }
    return padded.withColumns(batch_cols).drop("rank")
