"""Tests for per-group ranking, connected components and the Python UDF wrapper."""

import random
from collections import defaultdict

from pyspark.sql.functions import col

from ridgepole.llm.components import connected_components
from ridgepole.llm.relational import unique_column_name, with_rank
from ridgepole.llm.texts import normalized_words, map_texts


def reference_connected_components(edges):
    """Map each node to the smallest node in its connected component using naive label propagation."""
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_ranks_are_contiguous_per_group_with_ties_and_nulls(
    spark, scratch, uncoalesced
):
    rows = (
        [("hot", 7)] * 300
        + [("hot", n) for n in range(200)]
        + [(None, n % 3) for n in range(30)]
        + [("one", None)]
    )
    ranked_df = with_rank(
        spark.createDataFrame(rows, "g string, v int"), "g", ["v"], "rank", scratch
    )
    values_by_group = defaultdict(list)
    for group, value, rank in sorted(ranked_df.collect(), key=lambda row: row["rank"]):
        assert rank == len(values_by_group[group])
        values_by_group[group].append(value)
    assert values_by_group == {
        group: sorted(v for g, v in rows if g == group)
        for group in ("hot", None, "one")
    }


def test_components_match_reference_on_chain_star_and_random_graphs(spark, scratch):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((250, n) for n in range(200, 300) if n != 250)]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(120)]
    degenerate_edges = [edges[0], (5000, 5000), (None, 6000), (None, None)]
    actual = connected_components(
        spark.createDataFrame(edges + degenerate_edges, "left long, right long"),
        scratch,
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        reference_connected_components(edges).items()
    )


def test_empty_input_returns_no_components(spark, scratch):
    assert connected_components(
        spark.createDataFrame([], "left string, right string"), scratch
    ).isEmpty()


def test_map_texts_converts_nulls_and_invalid_utf8_to_strings(spark):
    texts_df = spark.sql(
        "SELECT * FROM VALUES (NULL), (''), (string(x'61ff62')) AS t(text)"
    )
    actual = texts_df.select(
        map_texts(col("text"), lambda: str.upper, "string")
    ).collect()
    assert [row[0] for row in actual] == ["", "", "A�B"]


def test_normalized_words_ignores_case_unicode_form_and_punctuation():
    assert normalized_words("STRAßE, ﬁn_de café 漢字") == [
        "strasse",
        "fin",
        "de",
        "café",
        "漢",
        "字",
    ]


def test_unique_column_name_avoids_case_insensitive_collisions(spark):
    assert (
        unique_column_name(spark.createDataFrame([], "ROW int, row_ int"), "row")
        == "row__"
    )
