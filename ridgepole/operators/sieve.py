"""Prefilter the large side of a join with a Bloom filter to avoid shuffling rows that cannot match.

The other side's join keys are aggregated into a split block Bloom filter: a table of blocks, in which each key sets
one bit in every word of one block. Only that table is broadcast, and its size is bounded regardless of the key count.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, shiftrightunsigned, xxhash64

from ridgepole.functions.sql import quoted

# Sized for a false positive rate of about 1%.
WORDS_PER_BLOCK = 6
KEYS_PER_BLOCK = 40
# Caps the filter at 32 MB. Additional keys raise the false positive rate but never cause false negatives.
MOST_BLOCKS = 500_000


class PrefilterResult(NamedTuple):
    """A disjoint split of all input rows: `candidates` may match a join key, and `others` definitely do not."""

    candidates: DataFrame
    others: DataFrame


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], key_count: int
) -> PrefilterResult:
    """Split `rows`, without shuffling them, by whether their join key `on` may be present in `keys`.

    Only the candidates need the exact join. `key_count` only sizes the filter, so an estimate is sufficient.
    """
    num_blocks = min(key_count // KEYS_PER_BLOCK + 1, MOST_BLOCKS)
    # Cast both sides to the same types, because equal numbers of different types hash differently.
    key_hash = xxhash64(
        *(col(quoted(name)).try_cast(rows.schema[name].dataType) for name in on)
    )
    # Six bits of the hash select the bit in each word, and the remaining bits select the block.
    block = shiftrightunsigned("_hash", 6 * WORDS_PER_BLOCK) % num_blocks
    masks = {
        f"_word{n}": f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
        for n in range(WORDS_PER_BLOCK)
    }

    word_aggs = (expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items())
    bloom = (
        keys.select(key_hash.alias("_hash"))
        .groupBy(block.alias("_block"))
        .agg(*word_aggs)
    )
    probed = (
        rows.withColumn("_hash", key_hash)
        .withColumn("_block", block)
        .join(broadcast(bloom), "_block", "left")
    )
    all_bits_set = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in masks.items()
    )
    might_match = expr(f"coalesce({all_bits_set}, false)")
    columns = [quoted(name) for name in rows.columns]
    return PrefilterResult(
        probed.filter(might_match).select(*columns),
        probed.filter(~might_match).select(*columns),
    )
