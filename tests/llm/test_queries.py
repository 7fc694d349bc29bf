"""Tests for every text query on empty tables and tables with nulls in all columns, duplicates and column name collisions."""

import pytest

from ridgepole.llm import queries
from tests.llm.samples import write_edge_case_tables

QUERIES = (
    queries.toxicity_severity,
    queries.benchmark_leaks,
    queries.length_bucket_batches,
    queries.quality_outliers,
    queries.hash_tree_shards,
    queries.simhash_groups,
    queries.page_main_texts,
)


@pytest.fixture(scope="module", params=[0, 6], ids=["empty", "odd"])
def tables(request, spark, small_dir, tmp_path_factory):
    return (
        write_edge_case_tables(
            spark, small_dir, tmp_path_factory.mktemp("texts"), request.param
        ),
        request.param,
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_preserves_row_count(spark, tables, query):
    input_dir, expected_count = tables
    assert len(query(spark, input_dir).collect()) == expected_count
