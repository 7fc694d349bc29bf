"""Near-duplicate detection: cluster documents by the Hamming distance between their SimHash fingerprints."""

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, to_json, xxhash64

from ridgepole.llm.components import connected_components
from ridgepole.llm.pigeonring import BITS, RingConfig, find_spanning_edges
from ridgepole.llm.relational import unique_column_name
from ridgepole.llm.texts import map_texts
from ridgepole.sources.scratch import Scratch

SHINGLE_WORDS = 3
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a long. A bit is set if over half of the shingles' XXH64 hashes have it set.

    The text is split on ASCII whitespace and only A to Z are lowercased. Repeated shingles count each time. A text
    shorter than `shingle_words` words is a single shingle. A null text, or one without words, has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs a word")
    return map_texts(
        text, lambda: partial(_fingerprint, shingle_words=shingle_words), "bigint"
    )


def near_duplicate_groups(
    docs: DataFrame,
    scratch: Scratch,
    ring: RingConfig = RingConfig(),
    shingle_words: int = SHINGLE_WORDS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, `fingerprint` and `component_id`, the minimum key in its connected component.

    Fingerprints are deduplicated before the similarity search, so exact duplicates add no search cost. Texts without
    words form one group. Duplicate rows are preserved. Rows with a null key are grouped as usual, and `component_id`
    is null only if every key in the group is null. Other input columns are ignored.
    """
    fingerprints = scratch.pin(
        docs.select(
            col(key).alias("member"), simhash(text, shingle_words).alias("fingerprint")
        )
    )
    grouped = fingerprints.join(
        _find_representatives(fingerprints, ring, scratch), "fingerprint"
    )
    return grouped.select(
        col("member").alias(key), "fingerprint", col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    scratch: Scratch,
    ring: RingConfig = RingConfig(),
    shingle_words: int = SHINGLE_WORDS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row with the minimum key from each `near_duplicate_groups` group, preserving all columns."""
    row_id_col = unique_column_name(docs, "row")
    row_id = struct(
        isnull(key).alias("keyless"),
        col(key).alias("key"),
        xxhash64(text).alias("content"),
    )
    fingerprints = scratch.pin(
        docs.select(
            row_id.alias("member"), simhash(text, shingle_words).alias("fingerprint")
        )
    )
    representatives = scratch.pin(
        _find_representatives(fingerprints, ring, scratch)
        .select(to_json("leader").alias(row_id_col))
        .distinct()
    )
    # Duplicate rows are dropped map-side and the join reuses the partitioning, so texts are shuffled only once.
    return (
        docs.withColumn(row_id_col, to_json(row_id))
        .dropDuplicates([row_id_col])
        .join(representatives, row_id_col)
        .drop(row_id_col)
    )


def _find_representatives(
    fingerprints: DataFrame, ring: RingConfig, scratch: Scratch
) -> DataFrame:
    """Map each distinct `fingerprint` to its `leader`, the minimum `member` in its connected component."""
    with Scratch(fingerprints.sparkSession) as local_scratch:
        distinct = local_scratch.pin(
            fingerprints.groupBy("fingerprint").agg(F.min("member").alias("member"))
        )
        components = connected_components(
            find_spanning_edges(distinct, ring, local_scratch), local_scratch
        )
        assigned = distinct.join(components, col("fingerprint") == col("node"), "left")
        assigned = local_scratch.pin(
            assigned.select("fingerprint", "member", "component")
        )
        connected = assigned.filter("component IS NOT NULL")
        singletons = assigned.filter("component IS NULL")
        representatives = local_scratch.pin(
            connected.groupBy("component").agg(F.min("member").alias("leader"))
        )
        resolved = connected.join(representatives, "component").select(
            "fingerprint", "leader"
        )
        return scratch.pin(
            resolved.unionByName(
                singletons.select("fingerprint", col("member").alias("leader"))
            )
        )


def _fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        word_slices = (
            words[start + offset : start + offset + _SHINGLE_BATCH_SIZE]
            for offset in range(width)
        )
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest,
                map(b" ".join, zip(*word_slices)),
                repeat(HASH_SEED),
            ),
            ">u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )
