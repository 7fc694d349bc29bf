"""Tests for weighted hash tree sharding: key distribution, key movement, slot assignment and output files."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from ridgepole.llm.queries import hash_tree_shards
from ridgepole.llm.sharding import ShardTree, assign_shards, write_shards
from tests.llm.samples import make_documents_df, with_extra_columns

TREE = ShardTree.regular(2, 2, 4)
NUM_KEYS = 40_000


def count_key_moves(spark, old_tree, new_tree):
    """Count the keys that move between two trees, grouped by (old, new) placement."""
    placements_df = spark.range(NUM_KEYS).select(
        old_tree.place("id").alias("old"), new_tree.place("id").alias("new")
    )
    return {
        (old, new): count
        for old, new, count in placements_df.groupBy("old", "new").count().collect()
        if old != new
    }


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_key_distribution_is_proportional_to_shard_weights(spark):
    weights = {
        (0, 0, 0): 1.0,
        (0, 0, 1): 3.0,
        (0, 1, 2): 0.0,
        (0, 2, 3): 2.0,
        (1, 0, 4): 4.0,
    }
    counts = dict(
        spark.range(NUM_KEYS)
        .groupBy(ShardTree.of_shards(weights).place("id"))
        .count()
        .collect()
    )
    assert {
        tuple(placement): count / NUM_KEYS for placement, count in counts.items()
    } == pytest.approx(
        {placement: weight / 10 for placement, weight in weights.items() if weight},
        abs=0.01,
    )


@pytest.mark.parametrize(
    ("place", "share"),
    [((2, 4, 16), 1 / 17), ((1, 4, 16), 1 / 18), ((0, 1, 16), 1 / 20)],
)
def test_adding_shard_moves_keys_only_to_new_shard(spark, place, share):
    moves = count_key_moves(spark, TREE, TREE.with_shard(*place))
    assert {new for _, new in moves} == {place}
    assert sum(moves.values()) / NUM_KEYS == pytest.approx(share, abs=0.004)


def test_key_movement_is_limited_to_reweighted_subtrees(spark):
    intra_rack_moves = count_key_moves(
        spark, TREE, ShardTree({**TREE.weights, (0, 1, 4): 0.0, (0, 1, 5): 2.0})
    )
    assert {placement.rack for move in intra_rack_moves for placement in move} == {1}
    assert all(old.shard == 4 or new.shard == 5 for old, new in intra_rack_moves)
    rebalance_moves = count_key_moves(
        spark, TREE, TREE.with_shard(0, 1, 16).rebalanced()
    )
    assert all(
        new.region == 0 and (old.region == 1 or new.rack == 1)
        for old, new in rebalance_moves
    )


def test_edge_case_rows_get_contiguous_slots_and_preserve_columns(
    spark, scratch, uncoalesced
):
    rows = [
        *((n, "x") for n in range(300)),
        *[(7, None)] * 200,
        *[(None, "")] * 50,
        (-1, "y" * 1_000_000),
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows),
        "shard",
        "SLOT",
        "row",
        "key",
        "place",
        "_serial",
    )
    assigned_rows = assign_shards(docs_df, TREE, scratch).collect()
    assert Counter((row.doc_id, row.text, row.key) for row in assigned_rows) == Counter(
        (*row, "mine") for row in rows
    )
    assert len({(row.doc_id, row.shard) for row in assigned_rows}) == 302
    assert_contiguous_slots(assigned_rows)
    assert assign_shards(make_documents_df(spark, []), TREE, scratch).isEmpty()


def test_written_shards_match_shard_assignments(spark, scratch, tmp_path):
    docs_df = spark.range(500).select(col("id").cast("int").alias("doc_id"))
    write_shards(docs_df, TREE, str(tmp_path / "shards"))
    string_key_rows = assign_shards(
        docs_df.withColumn("doc_id", col("doc_id").cast("string")), TREE, scratch
    ).collect()
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted(written_rows) == sorted(
        (int(row.doc_id), *row[1:4]) for row in string_key_rows
    )


def test_skewed_key_is_written_by_multiple_tasks(spark, tmp_path, uncoalesced):
    skewed_df = spark.range(0, 4000, 1, 8).selectExpr(
        "IF(id % 4 = 0, id, NULL) AS doc_id", "id AS salt"
    )
    write_shards(skewed_df, TREE, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(row.salt for row in written_df.collect()) == list(range(4000))
    files = (
        written_df.filter("doc_id IS NULL")
        .groupBy("shard", "_metadata.file_name")
        .count()
        .collect()
    )
    assert (
        len({file.shard for file in files}) == 1
        and max(file["count"] for file in files) < 1500
    )


@pytest.mark.parametrize(
    "shards",
    [{}, {(0, 0, 0): 0.0}, {(0, 0, 0): -1.0}, {(0, 0, 0): 1.0, (0, 1, 0): 1.0}],
)
def test_rejects_invalid_trees(shards):
    with pytest.raises(ValueError):
        ShardTree.of_shards(shards)


def test_manifest_lists_every_document(spark, medium_dir):
    manifest = hash_tree_shards(spark, medium_dir).collect()
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    expected = [
        (row.doc_id, len(row.text.encode()) + 1, zlib.crc32(row.text.encode()))
        for row in docs
    ]
    assert sorted(row[:3] for row in manifest) == sorted(expected)
    assert {row.shard for row in manifest} == set(range(16))
    assert {row.grown_shard for row in manifest if row.grown_shard != row.shard} == {16}
    assert_contiguous_slots(manifest)
