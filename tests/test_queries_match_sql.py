"""Test every deterministic query against its reference SQL, on the sample tables and a corrupted copy."""

import inspect

import pytest

from ridgepole.queries import (
    lifecycle,
    lifecycle_sql,
    loading,
    loading_sql,
    monitoring,
    monitoring_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
    training,
    training_sql,
)
from tests.compare import assert_matches_sql

SQL_MODULES = {
    loading: loading_sql,
    preparation: preparation_sql,
    training: training_sql,
    lifecycle: lifecycle_sql,
    scoring: scoring_sql,
    monitoring: monitoring_sql,
}
QUERY_SQL_CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in SQL_MODULES.items()
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
    and not name.startswith("_")
    and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_CASES)
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(
    ("query", "sql", "fresh"),
    [
        pytest.param(
            loading.audit_columns,
            loading_sql.NEW_IDS,
            ["load_id", "created_at"],
            id="audit_columns",
        ),
        pytest.param(
            training.train_windowed,
            training_sql.WINDOWED_PREDICTIONS,
            ["run_id"],
            id="train_windowed",
        ),
        pytest.param(
            training.register_run,
            training_sql.REGISTRY_ENTRY,
            ["run_id"],
            id="register_run",
        ),
        pytest.param(
            training.train_holdout,
            training_sql.HOLDOUT_METRICS,
            ["run_id"],
            id="train_holdout",
        ),
        pytest.param(
            lifecycle.trial_and_release,
            lifecycle_sql.RELEASE_OUTCOME,
            ["champion_id"],
            id="release",
        ),
    ],
)
def test_query_matches_sql_except_for_generated_metadata(
    spark, data_dir, query, sql, fresh
):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df.drop(*fresh), sql, data_dir)
    (generated_values,) = result_df.select(*fresh).distinct().collect()
    assert None not in generated_values


def test_promotions_match_sql_and_have_unique_ids(spark, data_dir):
    history_df = lifecycle.promote_champion(spark, data_dir)
    assert_matches_sql(
        history_df.drop("champion_id"), lifecycle_sql.HISTORY_AFTER_PROMOTIONS, data_dir
    )
    ids = [row.champion_id for row in history_df.collect()]
    existing_ids = {
        row.champion_id
        for row in spark.read.parquet(f"{data_dir}/model_champion.parquet").collect()
    }
    assert len(ids) == len(set(ids)) and existing_ids < set(ids)
