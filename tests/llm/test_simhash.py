"""Tests for SimHash fingerprints, pigeonring search and near-duplicate grouping."""

import random
import re
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
import xxhash

from ridgepole.llm.pigeonring import RingConfig, find_spanning_edges, within_budgets
from ridgepole.llm.queries import simhash_groups
from ridgepole.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from tests.llm.samples import (
    make_documents_df,
    get_physical_plan,
    generate_text,
    with_extra_columns,
)
from tests.llm.test_relational import reference_connected_components


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = Counter(
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    )
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    bit_counts = np.array(list(shingles.values()), np.uint64) @ (
        hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1
    )
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > shingles.total())


def find_pairs_within_distance(fingerprints, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one TWO",
        "É\xa0é\x0bx\x1cy z",
        "a b c a b c a b c",
        generate_text(1),
        generate_text(2, 70_000),
    ]
    actual = (
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", simhash("text"))
        .collect()
    )
    assert [fingerprint % 2**64 for _, fingerprint in sorted(actual)] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(
    "ring",
    [
        RingConfig(),
        RingConfig(3, 4, 2),
        RingConfig(3, 6, 5),
        RingConfig(3, 7, 7),
        RingConfig(2, 5, 4),
        RingConfig(0, 1, 1),
    ],
)
def test_probes_and_chain_filter_have_no_false_negatives(ring):
    flipped_bits = (
        bits
        for count in range(ring.max_distance + 1)
        for bits in combinations(range(64), count)
    )
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in flipped_bits], np.uint64
    )
    is_matched = np.zeros(len(differences), bool)
    for start, mask in ring.probes():
        prefix_masks = np.tile(
            np.array(list(accumulate(ring.chain(start))), np.uint64),
            (len(differences), 1),
        )
        candidate_indices = within_budgets(differences, prefix_masks, ring.budgets())
        is_matched[
            candidate_indices[differences[candidate_indices] & np.uint64(mask) == 0]
        ] = True
    assert is_matched.all()


def test_chain_filter_prunes_most_bucket_collisions():
    ring = RingConfig()
    start, mask = ring.probes()[0]
    differences = np.random.default_rng(0).integers(
        0, 2**64, 10_000, np.uint64
    ) & ~np.uint64(mask)
    prefix_masks = np.tile(
        np.array(list(accumulate(ring.chain(start))), np.uint64), (len(differences), 1)
    )
    assert len(within_budgets(differences, prefix_masks, ring.budgets())) < 500


@pytest.mark.parametrize(
    "ring",
    [RingConfig(), RingConfig(block_size=7), RingConfig(3, 4, 3)],
    ids=["default", "blocks", "coarse"],
)
def test_spanning_edges_yield_same_components_as_brute_force(spark, scratch, ring):
    rng, fingerprints = random.Random(3), set()
    for center, cluster_size, num_variable_bits in [
        (0, 300, 24),
        *((rng.getrandbits(64), 12, 64) for _ in range(25)),
    ]:
        variable_bits = rng.sample(range(64), num_variable_bits)
        for _ in range(cluster_size):
            fingerprint = center ^ sum(
                1 << bit for bit in rng.sample(variable_bits, rng.randrange(6))
            )
            fingerprints.add(fingerprint - (fingerprint >> 63 << 64))
    edges_df = find_spanning_edges(
        spark.createDataFrame(
            [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
        ),
        ring,
        scratch,
    )
    assert reference_connected_components(
        list(map(tuple, edges_df.collect()))
    ) == reference_connected_components(find_pairs_within_distance(fingerprints))


def test_query_matches_brute_force(spark, medium_dir):
    texts = (
        spark.read.parquet(f"{medium_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts}
    component_ids = reference_connected_components(
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ]
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids.get(doc_id, doc_id))
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert sorted(map(tuple, simhash_groups(spark, medium_dir).collect())) == sorted(
        expected
    )


def test_groups_and_deduplicates_edge_case_rows(spark, scratch):
    long_text = generate_text(1, 5000)
    rows = [
        (5, long_text),
        (5, long_text),
        (6, long_text + " more"),
        (None, long_text),
        (7, None),
        (8, ""),
    ]
    rows += [(None, generate_text(2)), (5, generate_text(3))]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows), "row", "fingerprint", "component_id", "member"
    )
    groups_df = near_duplicate_groups(docs_df, scratch).select("doc_id", "component_id")
    assert Counter(map(tuple, groups_df.collect())) == Counter(
        [(5, 5), (5, 5), (6, 5), (None, 5), (7, 7), (8, 7), (None, None), (5, 5)]
    )
    deduplicated_df = drop_near_duplicates(docs_df, scratch)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (row.doc_id, row.text, row.row) for row in deduplicated_df.collect()
    ) == Counter(
        [
            (5, long_text, "mine"),
            (7, None, "mine"),
            (None, generate_text(2), "mine"),
            (5, generate_text(3), "mine"),
        ]
    )


def test_texts_are_shuffled_once_with_broadcast_joins_disabled(spark, scratch):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = get_physical_plan(
            drop_near_duplicates(
                make_documents_df(spark, [(1, "a"), (2, "a")]), scratch
            )
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange") == 2 and "SortMergeJoin" in plan


def test_empty_input_returns_no_groups(spark, scratch):
    assert near_duplicate_groups(make_documents_df(spark, []), scratch).isEmpty()
