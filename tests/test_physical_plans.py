"""Test the physical plan properties that the jobs need to scale to large data."""

import re

import pytest

from ridgepole.functions.dates import DateRange
from ridgepole.operators import numbering
from ridgepole.operators.extracts import data_lines, typed_values
from ridgepole.operators.numbering import with_position
from ridgepole.plans import ingest
from ridgepole.queries import (
    lifecycle,
    loading,
    monitoring,
    preparation,
    scoring,
    training,
)
from ridgepole.schemas import EXTRACTS, FEED, HOUSE, VALUE_COLUMNS, VALUES
from ridgepole.sources.layout import GOLD, RAW
from ridgepole.sources.scratch import Scratch
from ridgepole.sources.table import Table
from tests.builders import day, make_feed_row, make_df, make_house_row, append_rows

# The JVM interprets larger methods instead of JIT-compiling them, which is many times slower.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames passed to Table's write methods, keyed by method name."""
    captured_dfs = {"_insert": [], "_rewrite": []}

    def install_spy(method_name, original):
        def spy(table, df, *args, **kwargs):
            captured_dfs[method_name].append(df)
            return original(table, df, *args, **kwargs)

        monkeypatch.setattr(Table, method_name, spy)

    for method_name in captured_dfs:
        install_spy(method_name, getattr(Table, method_name))
    return captured_dfs


def get_max_method_size(df, plan_of):
    df.collect()
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))))


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        preparation.design_matrix,
        preparation.standardize,
        preparation.stratified_split,
        scoring.batch_predict,
        scoring.point_in_time_scoring,
        scoring.ridge_scoring_view,
        lifecycle.lookup_run,
        monitoring.preview_top_k,
    ],
)
def test_row_wise_queries_avoid_shuffles_python_udfs_and_cross_joins(
    spark, small_dir, query, plan_of
):
    plan = plan_of(query(spark, small_dir))
    assert count_shuffles(plan) == 0 and not re.search(
        "Python|Arrow|NestedLoop|Cartesian", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        scoring.batch_predict,
        scoring.point_in_time_scoring,
        training.rolling_backtest,
        training.lifecycle_replay,
        training.house_cross_validation,
        preparation.standardize,
        monitoring.feature_drift,
        monitoring.incomplete_row_report,
        monitoring.feed_reconciliation,
    ],
)
def test_codegen_methods_stay_within_jit_limit(spark, small_dir, query, plan_of):
    assert get_max_method_size(query(spark, small_dir), plan_of) < MAX_JIT_METHOD_BYTES


def test_large_file_is_parsed_in_parallel_within_jit_limit(spark, plan_of):
    body = "\n".join([",".join(VALUES), *[",".join("1" * len(VALUES))] * 4000])
    lines_df = data_lines(
        make_df(spark, EXTRACTS, {"file_id": 1, "body": body}), VALUES
    )
    numbered_df = with_position(
        lines_df, ["line_no"], HOUSE, Scratch(spark), even_rows=True
    )
    houses_df = typed_values(
        numbered_df.filter("NOT ragged"), VALUE_COLUMNS, carry=[HOUSE]
    )
    assert len(houses_df.inputFiles()) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert get_max_method_size(houses_df, plan_of) < MAX_JIT_METHOD_BYTES


@pytest.mark.parametrize(
    "query", [loading.key_violations, monitoring.feed_reconciliation]
)
def test_duplicate_keys_are_partially_aggregated_before_shuffle(
    spark, small_dir, query, plan_of
):
    plan = plan_of(query(spark, small_dir))
    assert re.search(r"partial_(max_by|min)\(", plan) and "Window" not in plan


def test_raw_to_bronze_load_does_not_shuffle(warehouse, written, plan_of):
    append_rows(warehouse, RAW, make_house_row(1, 1), make_house_row(2, 1))
    ingest.backfill_features(warehouse, DateRange(day(1), day(2)))
    ingest.sync_bronze(warehouse, DateRange(day(1), day(2)))
    assert [count_shuffles(plan_of(df)) for df in written["_insert"][1:]] == [0, 0]


def test_small_upsert_shuffles_only_source_rows(spark, warehouse, written, plan_of):
    append_rows(warehouse, GOLD, make_house_row(1, 1), make_house_row(1, 2))
    warehouse.table(GOLD).upsert(
        make_df(spark, GOLD.schema, make_house_row(1, 2, predicted_medv=5.0))
    )
    (merge_plan,) = map(plan_of, written["_rewrite"])
    assert (
        count_shuffles(merge_plan) == 1 and "BroadcastHashJoin LeftAnti" in merge_plan
    )


def test_merge_sorts_only_new_keys_and_joins_values_once(
    spark, warehouse, written, plan_of, monkeypatch
):
    numbered_rows = []

    def with_position_spy(df, *args):
        numbered_rows.extend(map(tuple, df.collect()))
        return with_position(df, *args)

    monkeypatch.setattr(numbering, "with_position", with_position_spy)
    append_rows(warehouse, RAW, make_house_row(1, 1, id=1), make_house_row(1, 2, id=2))
    ingest.upsert_deliveries(
        warehouse, make_df(spark, FEED, make_feed_row(7, 1, 1), make_feed_row(8, 1, 3))
    )
    assert numbered_rows == [(day(1), 3, 8)]
    (merge_plan,) = map(plan_of, written["_rewrite"])
    assert (
        len(re.findall(r"Left keys \[2\]: \[run_date", merge_plan)) == 1
        and "rangepartitioning" not in merge_plan
    )
