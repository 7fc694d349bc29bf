"""Hamming distance search over 64-bit fingerprints using the pigeonring principle.

See Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search" (2018). Arrange the m segments of
a fingerprint in a ring. If two fingerprints differ in at most d bits, there is a starting segment from which the first
l segments differ in at most l * d / m bits, for every l. Pairs with such a chain are the candidates, so there are no
false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from ridgepole.sources.scratch import Scratch

BITS = 64


@dataclass(frozen=True)
class RingConfig:
    """Fingerprint search settings. Only `max_distance` affects which pairs match; the rest affect performance.

    The defaults give each fingerprint 24 bucket keys of 32 bits, which keeps buckets small up to tens of billions of
    fingerprints. More segments or a longer chain give more and wider keys.

    Attributes:
        max_distance: Maximum Hamming distance between matching fingerprints.
        segments: Number of segments in the ring.
        chain_length: Number of consecutive segments that must stay within their budgets.
        block_size: Larger buckets are split into blocks of about this size, and a task compares two blocks at a time.
    """

    max_distance: int = 3
    segments: int = 8
    chain_length: int = 5
    block_size: int = 512

    def __post_init__(self):
        if not 0 <= self.max_distance < self.segments <= BITS:
            raise ValueError(
                f"A ring needs more segments than differing bits, and at most {BITS}"
            )
        if not 1 <= self.chain_length <= self.segments or self.block_size < 1:
            raise ValueError(
                "A chain must fit in the ring, and a block must hold a fingerprint"
            )

    def budgets(self) -> list[int]:
        """Return the number of differing bits allowed in the first 1, 2, ... segments of a chain."""
        return [
            length * self.max_distance // self.segments
            for length in range(1, self.chain_length + 1)
        ]

    def chain(self, start: int) -> list[int]:
        """Return the bit masks of the segments in the chain that begins at `start`."""
        boundaries = [
            BITS * index // self.segments for index in range(self.segments + 1)
        ]
        masks = [(1 << end) - (1 << begin) for begin, end in pairwise(boundaries)]
        return [
            masks[(start + offset) % self.segments]
            for offset in range(self.chain_length)
        ]

    def probes(self) -> list[tuple[int, int]]:
        """Return (start, bit mask) probes. A pair with a chain within budget matches on one of that start's masks."""
        budgets = self.budgets()
        mismatch_patterns = [
            pattern
            for pattern in combinations(range(self.chain_length), budgets[-1])
            if all(
                n_mismatches < budgets[index]
                for n_mismatches, index in enumerate(pattern)
            )
        ]
        return [
            (
                start,
                sum(
                    mask
                    for index, mask in enumerate(self.chain(start))
                    if index not in pattern
                ),
            )
            for start in range(self.segments)
            for pattern in mismatch_patterns
        ]


def find_spanning_edges(
    fingerprints: DataFrame, ring: RingConfig, scratch: Scratch
) -> DataFrame:
    """Return (`left`, `right`) edges that span the connected components of matching fingerprints.

    The `fingerprint` column must hold distinct longs. Each task reduces its matches to a spanning forest, so the
    number of edges for a dense group is linear rather than quadratic in its size.
    """
    tiles = _build_tiles(fingerprints, ring, scratch)
    return tiles.mapInArrow(
        partial(_find_tile_edges, ring=ring), "left bigint, right bigint"
    )


def _build_tiles(
    fingerprints: DataFrame, ring: RingConfig, scratch: Scratch
) -> DataFrame:
    """Return one row per pair of blocks in a bucket. A block paired with itself has no `others`."""
    fingerprint = col("fingerprint")
    bucket_keys = [
        struct(
            lit(probe).alias("probe"),
            fingerprint.bitwiseAND(int(np.uint64(mask).view(np.int64))).alias("bits"),
        )
        for probe, (_, mask) in enumerate(ring.probes())
    ]
    entries = fingerprints.select(fingerprint, inline(array(*bucket_keys)))
    candidate_buckets = scratch.pin(
        entries.groupBy("probe", "bits").count().filter("count > 1")
    )
    n_blocks = ceil(col("count") / ring.block_size)
    block = pmod(xxhash64(fingerprint), n_blocks)
    paired = entries.join(candidate_buckets, ["probe", "bits"]).select(
        "probe",
        "bits",
        fingerprint,
        block.alias("block"),
        explode(sequence(lit(0), n_blocks - 1)).alias("partner"),
    )
    tiles = paired.groupBy(
        "probe", "bits", least("block", "partner"), greatest("block", "partner")
    ).agg(
        collect_list(when(expr("block <= partner"), fingerprint)).alias("members"),
        collect_list(when(expr("block > partner"), fingerprint)).alias("others"),
    )
    return tiles.select(
        "probe",
        concat("members", "others").alias("values"),
        size("members").alias("members"),
    )


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], ring: RingConfig
) -> Iterator[pa.RecordBatch]:
    prefix_masks = np.array(
        [list(accumulate(ring.chain(start))) for start, _ in ring.probes()], np.uint64
    )
    for batch in batches:
        tile_sizes = batch["values"].value_lengths().to_numpy()
        fingerprints = batch["values"].flatten().to_numpy()
        probes = np.repeat(batch["probe"].to_numpy(), tile_sizes)
        nodes, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in _iter_candidate_pairs(
            tile_sizes, batch["members"].to_numpy()
        ):
            diff_bits = (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
            candidates = within_budgets(
                diff_bits, prefix_masks[probes[left]], ring.budgets()
            )
            matches = candidates[
                np.bitwise_count(diff_bits[candidates]) <= ring.max_distance
            ]
            roots = _merge_components(
                roots, node_ids[left[matches]], node_ids[right[matches]]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"left": nodes[non_roots], "right": nodes[roots[non_roots]]}
        )


def within_budgets(
    diff_bits: np.ndarray, prefix_masks: np.ndarray, budgets: list[int]
) -> np.ndarray:
    """Return the indices of candidates whose differing bits are within budget for every prefix mask of their chain."""
    candidates = np.arange(len(diff_bits))
    for index, budget in enumerate(budgets):
        candidates = candidates[
            np.bitwise_count(diff_bits[candidates] & prefix_masks[candidates, index])
            <= budget
        ]
    return candidates


def _iter_candidate_pairs(
    tile_sizes: np.ndarray, member_counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs to compare, one partner per member at a time, to keep memory linear in the batch size."""
    tile_ends = np.repeat(np.cumsum(tile_sizes), tile_sizes)
    second_block_starts = tile_ends - np.repeat(tile_sizes - member_counts, tile_sizes)
    left = np.flatnonzero(np.arange(len(tile_ends)) < second_block_starts)
    right = np.where(
        second_block_starts[left] == tile_ends[left],
        left + 1,
        second_block_starts[left],
    )
    while (in_bounds := right < tile_ends[left]).any():
        left, right = left[in_bounds], right[in_bounds]
        yield left, right
        right = right + 1


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of the given node pairs (union-find) and return each node's root."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
