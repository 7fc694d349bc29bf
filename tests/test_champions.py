"""Tests for the promotion rule, champion history and point-in-time champion lookup."""

import math
from datetime import datetime, time, timedelta

import pytest

from ridgepole import schemas
from ridgepole.errors import (
    EmptyInputError,
    NoChampionError,
    UnknownRunError,
    UnknownTargetError,
    UnusableModelError,
)
from ridgepole.models.champion import resolve_champion, score_point_in_time
from ridgepole.models.evaluation import compare_on_same_rows, load_usable_models
from ridgepole.operators import champions, runs
from ridgepole.operators.artifacts import is_valid_model
from ridgepole.operators.columns import derive_features
from ridgepole.plans.promotion import (
    PromotionReport,
    apply_requests,
    promote,
    retire_champion,
)
from ridgepole.sources import layout
from tests.builders import (
    NOON,
    make_artifact_row,
    day,
    make_df,
    make_house_row,
    make_prediction_log_row,
    make_promotion_row,
    register_models,
)
from tests.compare import assert_rows_equal


def make_model_tables(spark, promotions, artifacts):
    history = make_df(spark, schemas.CHAMPIONS, *promotions)
    return (
        history,
        make_df(spark, schemas.REGISTRY, *artifacts),
        make_df(spark, schemas.ARTIFACTS, *artifacts),
    )


@pytest.fixture
def log(spark):
    errors = {"champion": 4.0, "equal": 3.0, "better": 2.5, "unusable": math.nan}
    return make_df(
        spark,
        schemas.PREDICTION_LOG,
        *(
            make_prediction_log_row(run_id, 0.0, error)
            for run_id, error in errors.items()
        ),
    )


def test_challenger_error_must_be_strictly_below_threshold(log):
    rule = champions.PromotionRule(0.25)
    decisions_df = champions.compare_all_to(log, "champion", rule).select(
        "challenger_run_id", "qualifies", "winner_run_id"
    )
    assert_rows_equal(
        decisions_df, [("equal", False, "champion"), ("better", True, "better")]
    )
    assert [
        step.champion for step in rule.replay(zip("abcd", [4.0, 3.0, 2.5, 2.0]))
    ] == list("aacc")
    with pytest.raises(UnknownRunError, match="unusable"):
        champions.compare_runs(log, "better", "unusable")


def test_ranking_and_lookup_reject_unknown_runs(spark, log):
    registry = make_df(
        spark, schemas.REGISTRY, make_artifact_row("equal"), make_artifact_row("silent")
    )
    ranked = runs.rank_runs(log, registry, ["champion", "equal"]).select(
        "run_id", "model_name", "run_rank", "is_best"
    )
    assert_rows_equal(
        ranked, [("equal", "rooms", 1, True), ("champion", None, 2, False)]
    )
    with pytest.raises(ValueError, match="At least one"):
        runs.rank_runs(log, registry, [])
    with pytest.raises(UnknownRunError, match="silent"):
        runs.rank_runs(log, registry, ["equal", "silent"])
    with pytest.raises(UnknownRunError, match="not registered"):
        runs.get_run_predictions(log, registry, "champion")
    with pytest.raises(UnknownRunError, match="no logged predictions"):
        runs.get_run_predictions(log, registry, "silent")


def test_model_validation_ignores_terms_with_null_weights(spark):
    valid_term = ("rm", 0.0, 1.0, 1.0)
    invalid_terms = [
        ("garden", 0, 1, 1),
        (None, 0, 1, 1),
        ("rm", None, 1, 1),
        ("rm", 0, 0, 1),
        ("rm", 0, math.nan, 1),
    ]
    invalid_models = [
        make_artifact_row("bad", terms=[valid_term, term])
        for term in [*invalid_terms, ("rm", 0, 1, math.inf)]
    ]
    invalid_models += [
        make_artifact_row("bad", terms=terms)
        for terms in (None, [], [("rm", 0, 1, None)])
    ]
    invalid_models += [
        make_artifact_row("bad", intercept=intercept) for intercept in (None, math.nan)
    ]
    valid_model = make_artifact_row(
        "good", terms=[valid_term, ("garden", None, -1, None)]
    )
    actual_df = make_df(spark, schemas.ARTIFACTS, valid_model, *invalid_models).select(
        "run_id", is_valid_model()
    )
    assert_rows_equal(
        actual_df, [("good", True), *[("bad", False)] * len(invalid_models)]
    )


@pytest.mark.parametrize(
    ("promotions", "error"),
    [
        (
            [make_promotion_row("good", end=NOON), make_promotion_row("unregistered")],
            NoChampionError,
        ),
        ([make_promotion_row("good", target_col="tax")], UnknownTargetError),
        (
            [make_promotion_row("good"), make_promotion_row("unsound")],
            UnusableModelError,
        ),
        ([make_promotion_row("unsaved")], UnusableModelError),
    ],
)
def test_resolve_champion_raises_without_usable_champion(spark, promotions, error):
    artifacts = (
        make_artifact_row("good"),
        make_artifact_row("unsound", intercept=math.inf),
        make_artifact_row("unsaved", model_path=None),
    )
    with pytest.raises(error):
        resolve_champion(*make_model_tables(spark, promotions, artifacts))


def test_point_in_time_scoring_uses_champion_active_at_scheduled_time(spark):
    def scheduled_time(day_number):
        return datetime.combine(day(day_number + 1), time(0, 15))

    promotions = [
        make_promotion_row("a", scheduled_time(2), scheduled_time(5)),
        make_promotion_row(
            "b",
            scheduled_time(3) + timedelta.resolution,
            scheduled_time(4) + timedelta.resolution,
        ),
        make_promotion_row("b", scheduled_time(5), scheduled_time(5)),
        make_promotion_row("unsound", scheduled_time(6), scheduled_time(7)),
        make_promotion_row("b", scheduled_time(7), scheduled_time(8), target_col="tax"),
        make_promotion_row("a", scheduled_time(8)),
        make_promotion_row("unregistered", scheduled_time(8) + timedelta(hours=1)),
    ]
    artifacts = (
        make_artifact_row("a"),
        make_artifact_row("b", intercept=10.0),
        make_artifact_row("unsound", terms=[]),
    )
    features_df = derive_features(
        make_df(spark, schemas.RAW, *(make_house_row(n, n) for n in range(1, 10)))
    )
    scored = score_point_in_time(
        features_df, *make_model_tables(spark, promotions, artifacts)
    )
    no_champion = (None, None)
    scored_by_a = ("a", 1.0)
    expected = [
        no_champion,
        scored_by_a,
        scored_by_a,
        ("b", 11.0),
        no_champion,
        ("unsound", None),
        ("b", None),
        scored_by_a,
        scored_by_a,
    ]
    actual_df = scored.orderBy("run_date").select("champion_run_id", "predicted_medv")
    assert actual_df.collect() == expected
    scored_without_history = score_point_in_time(
        features_df, *make_model_tables(spark, [], [])
    )
    assert_rows_equal(
        scored_without_history.select("champion_run_id", "predicted_medv"),
        [no_champion] * 9,
    )


def test_compare_on_same_rows_requires_usable_rows_and_champion(spark):
    models = load_usable_models(
        *make_model_tables(
            spark,
            [],
            [make_artifact_row("a"), make_artifact_row("b", target_col="tax")],
        )[1:]
    )
    features_df = derive_features(
        make_df(spark, schemas.RAW, make_house_row(1, 1, tax=0.0))
    )
    with pytest.raises(UnusableModelError):
        compare_on_same_rows(features_df, models, "b")
    with pytest.raises(EmptyInputError):
        compare_on_same_rows(features_df, models, "a")


def test_last_promotion_is_active_when_timestamps_tie(warehouse):
    register_models(warehouse, make_artifact_row("a"), make_artifact_row("b"))
    for run_id in "aba":
        latest_promotion = promote(warehouse, run_id, time=NOON)
    assert warehouse.table(layout.CHAMPIONS).read().filter("is_active").collect() == [
        latest_promotion
    ]
    with pytest.raises(UnknownRunError):
        promote(warehouse, "A")
    history = (
        warehouse.table(layout.CHAMPIONS)
        .read()
        .select("run_id", "active_to", "is_active")
    )
    assert_rows_equal(
        history, [("a", NOON, False), ("b", NOON, False), ("a", None, True)]
    )


def test_many_rejected_requests_do_not_block_valid_promotion(spark, warehouse):
    register_models(warehouse, make_artifact_row("0"))
    columns = (
        "id AS request_id",
        "string(id) AS run_id",
        f"TIMESTAMP_NTZ '{NOON}' AS requested_at",
        "'' AS reason",
    )
    assert apply_requests(
        warehouse, spark.range(100_002).selectExpr(*columns)
    ) == PromotionReport(1, 100_001)
