"""Tests for training, run logging, weekly champion/challenger promotion and the end-to-end cycle."""

import json
from dataclasses import replace
from datetime import datetime, time

import pytest

from ridgepole import schemas
from ridgepole.errors import (
    EmptyInputError,
    MissingTablesError,
    NoChampionError,
    UnknownRunError,
    UnknownTargetError,
)
from ridgepole.functions.dates import DateRange
from ridgepole.models.linear import LinearModel
from ridgepole.models.store import load_model
from ridgepole.operators.metrics import regression_metrics
from ridgepole.operators.windows import rolling_windows
from ridgepole.plans import cycle, deployment, training
from ridgepole.plans.promotion import KEPT, PROMOTED, retrain_and_promote
from ridgepole.plans.release import release
from ridgepole.plans.reports import Reports
from ridgepole.sources import files
from ridgepole.sources.layout import (
    ARTIFACTS,
    CHAMPIONS,
    CORE_TABLES,
    GOLD,
    PREDICTION_LOG,
    REGISTRY,
    RUN_LOG,
)
from tests.builders import (
    Stopped,
    make_artifact_row,
    day,
    populate_bronze,
    make_df,
    make_house_row,
    install_champion,
    make_prediction_log_row,
    make_random_houses,
    fail_before_write,
    append_rows,
)
from tests.compare import assert_rows_equal

ANCHOR_DATE = day(15)
WINDOWS = rolling_windows(ANCHOR_DATE)
HOUSES = [
    *make_random_houses([1, 7, 8, 15], per_day=30),
    make_house_row(1, 99, rm=None),
    make_house_row(8, 99, medv=None),
]


@pytest.fixture
def ready(warehouse):
    warehouse.set_up(CORE_TABLES)
    populate_bronze(warehouse, *HOUSES)
    return warehouse


def install_baseline_champion(warehouse, error):
    install_champion(warehouse)
    append_rows(warehouse, PREDICTION_LOG, make_prediction_log_row("first", 0.0, error))


def test_run_is_saved_and_logged_consistently(spark, ready):
    report = training.train_windowed(
        ready, WINDOWS, replace(training.WEEKLY, alpha=2.0, features=["lstat", "rm"])
    )
    predictions_df, metrics_df, registry_df = (
        ready.table(spec).read() for spec in RUN_LOG
    )
    for df in (predictions_df, metrics_df, registry_df):
        assert_rows_equal(
            df.select("run_id", "created_at").distinct(),
            [(report.run.run_id, report.run.created_at)],
        )
    expected_metrics = (
        regression_metrics(predictions_df)
        .selectExpr("60", "n_valid", "mae", "rmse", "r2")
        .collect()
    )
    assert_rows_equal(
        metrics_df.select("n_train", "n_valid", "mae", "rmse", "r2"), expected_metrics
    )

    registry_row = registry_df.first()
    assert json.loads(registry_row.params_json) == {"alpha": 2.0, **WINDOWS.as_params()}
    assert (
        json.loads(registry_row.feature_list_json),
        json.loads(registry_row.metrics_json),
    ) == (["lstat", "rm"], report.metrics)
    artifact_model = LinearModel.from_record(ready.table(ARTIFACTS).read().first())
    assert (
        load_model(spark, registry_row.model_path) == artifact_model == report.run.model
    )
    assert report.n_valid == 30 and report.metrics["r2"] > 0.9


def test_dry_run_saves_model_without_logging(spark, ready):
    report = training.train_windowed(ready, WINDOWS, dry_run=True)
    assert load_model(spark, report.model_path).features == list(schemas.FEATURES)
    assert all(ready.table(spec).read().isEmpty() for spec in RUN_LOG)


def test_training_requires_run_log_tables(warehouse):
    with pytest.raises(MissingTablesError):
        training.train_windowed(warehouse, WINDOWS)


def test_unknown_targets_and_empty_windows_fail_without_writing(ready):
    with pytest.raises(UnknownTargetError):
        training.train_windowed(ready, WINDOWS, replace(training.WEEKLY, target="tax"))
    for window in ("train", "valid"):
        with pytest.raises(EmptyInputError, match=f"No {window}"):
            training.train_windowed(
                ready, replace(WINDOWS, **{window: DateRange(day(2), day(6))})
            )
    assert all(ready.table(spec).read().isEmpty() for spec in (*RUN_LOG, ARTIFACTS))


def test_holdout_runs_log_view_names_and_other_model_families_write_metrics_files(
    spark, ready
):
    training.create_holdout_views(ready, day(8))
    training.train_holdout(ready)
    for train_fn in (training.train_least_squares, training.train_mean_loss_ridge):
        report = train_fn(ready)
        assert (
            files.read_json(spark, f"{report.model_path}/metrics.json")
            == report.metrics
        )
    views_df = ready.table(REGISTRY).read().select("train_view", "valid_view")
    assert_rows_equal(views_df, [("silver.housing_train", "silver.housing_valid")])
    model_names_df = ready.table(ARTIFACTS).read().select("model_name")
    assert_rows_equal(
        model_names_df, [("ridge_baseline",), ("lm_housing",), ("ridge_housing",)]
    )


def test_every_candidate_is_saved_and_registered(ready):
    run_ids = (
        training.search_candidates(ready, WINDOWS, alphas=[1, 1e6])
        .select("run_id")
        .distinct()
        .collect()
    )
    assert len(run_ids) == 4
    for spec in (*RUN_LOG, ARTIFACTS):
        assert_rows_equal(ready.table(spec).read().select("run_id").distinct(), run_ids)


def test_retraining_requires_champion_with_logged_predictions(ready):
    with pytest.raises(NoChampionError):
        retrain_and_promote(ready, ANCHOR_DATE)
    install_champion(ready)
    with pytest.raises(UnknownRunError, match="first"):
        retrain_and_promote(ready, ANCHOR_DATE)


def test_rejected_challenger_stays_logged_and_is_reused(ready):
    install_baseline_champion(ready, error=0.01)
    report = retrain_and_promote(ready, ANCHOR_DATE)
    assert report.status == KEPT and retrain_and_promote(ready, ANCHOR_DATE) == report
    assert_rows_equal(
        ready.table(REGISTRY).read().select("run_id"),
        [("first",), (report.challenger_run_id,)],
    )
    assert_rows_equal(
        ready.table(CHAMPIONS).read().select("run_id", "is_active"), [("first", True)]
    )


@pytest.mark.parametrize(
    "spec", [*RUN_LOG, ARTIFACTS, CHAMPIONS], ids=lambda spec: spec.full_name
)
def test_retries_register_and_promote_one_challenger(ready, spec, monkeypatch):
    install_baseline_champion(ready, error=50.0)
    fail_before_write(monkeypatch, spec)
    with pytest.raises(Stopped):
        retrain_and_promote(ready, ANCHOR_DATE)
    report = retrain_and_promote(ready, ANCHOR_DATE)
    assert (report.status, report.champion_run_id) == (PROMOTED, "first")
    assert retrain_and_promote(ready, ANCHOR_DATE) == report
    history_df = ready.spark.table(ready.table(CHAMPIONS).name).select(
        "run_id", "is_active"
    )
    assert_rows_equal(history_df, [("first", False), (report.challenger_run_id, True)])
    run_metadata = (
        ready.table(REGISTRY)
        .read()
        .filter("run_id <> 'first'")
        .select("run_id", "created_at")
        .first()
    )
    for table_spec, expected_count in zip((*RUN_LOG, ARTIFACTS), (30, 1, 1, 1)):
        challenger_df = (
            ready.table(table_spec)
            .read()
            .filter("run_id <> 'first'")
            .withColumnRenamed("saved_at", "created_at")
        )
        assert_rows_equal(
            challenger_df.groupBy("run_id", "created_at").count(),
            [(*run_metadata, expected_count)],
        )


def test_trial_computes_metrics_without_persisting(spark, ready):
    trial = training.try_recipe(ready, WINDOWS, training.BASELINE)
    assert (
        trial.report.run.n_train,
        trial.report.n_valid,
        trial.report.model_path,
    ) == (60, 30, None)
    assert trial.price_rmse == pytest.approx(trial.report.metrics["rmse"])
    assert all(ready.table(spec).read().isEmpty() for spec in (*RUN_LOG, ARTIFACTS))
    assert not files.exists(spark, ready.path("models"))


def test_release_saves_only_best_model_and_resumes_after_failure(
    ready, tmp_path, monkeypatch
):
    install_baseline_champion(ready, error=50.0)
    release_time = datetime.combine(ANCHOR_DATE, time(12))
    period = DateRange(day(8), day(15))
    fail_before_write(monkeypatch, GOLD)
    with pytest.raises(Stopped):
        release(
            ready, WINDOWS, period, release_time, model_folder=str(tmp_path / "chosen")
        )
    report = release(
        ready, WINDOWS, period, release_time, model_folder=str(tmp_path / "chosen")
    )

    assert [trial.recipe for trial in report.trials] == [
        training.WEEKLY,
        training.BASELINE,
    ]
    decision = report.decision
    scoring = report.scoring
    expected_winner = (decision.challenger_run_id, "ridge_retrain_log1p", "log1p_medv")
    assert (
        decision.winner_run_id,
        decision.winner_model_name,
        decision.winner_target_col,
    ) == expected_winner
    assert (
        scoring.champion_run_id,
        scoring.model_name,
        scoring.target_col,
    ) == expected_winner
    assert (scoring.period, scoring.scored_rows, report.promoted_at) == (
        period,
        61,
        release_time,
    )
    history_df = ready.table(CHAMPIONS).read().select("champion_id", "is_active")
    assert_rows_equal(history_df, [("c-first", False), (report.champion_id, True)])
    (model_path,) = (tmp_path / "chosen").iterdir()
    assert_rows_equal(
        ready.table(REGISTRY).read().select("model_path"),
        [("models/first",), (f"file:{model_path}",)],
    )


def test_train_and_deploy_replaces_views_unless_training_fails(ready):
    view = deployment.LEAST_SQUARES_VIEW
    append_rows(
        ready,
        ARTIFACTS,
        make_artifact_row(
            "from the future", model_name=view.family, saved_at=datetime(2999, 1, 1)
        ),
    )
    deployment.deploy_view(ready, view)
    original_rows = ready.read(view.name).collect()
    training.create_holdout_views(ready, day(99))
    with pytest.raises(EmptyInputError):
        deployment.train_and_deploy(ready)
    assert_rows_equal(ready.read(view.name), original_rows)

    training.create_holdout_views(ready, day(8))
    for deployed_view, report in zip(
        (view, deployment.RIDGE_VIEW), deployment.train_and_deploy(ready), strict=True
    ):
        expected_df = ready.read("silver.housing_score").selectExpr(
            *schemas.KEY, report.run.model.output_sql()
        )
        assert_rows_equal(ready.read(deployed_view.name), expected_df.collect())


def test_cycle_resumes_from_first_incomplete_job(spark, warehouse, monkeypatch):
    warehouse.set_up(CORE_TABLES)
    install_baseline_champion(warehouse, error=50.0)
    feed_df = make_df(
        spark, schemas.FEED, *make_random_houses([1, 7, 8, 15], per_day=30)
    )
    fail_before_write(monkeypatch, REGISTRY)
    with pytest.raises(Stopped):
        cycle.run_cycle(warehouse, feed_df, ANCHOR_DATE)
    assert warehouse.table(GOLD).read().isEmpty()

    monkeypatch.setattr(
        cycle, "daily_ingest", lambda *args: pytest.fail("The load ran again")
    )
    reports = cycle.run_cycle(warehouse, feed_df, ANCHOR_DATE)
    scored_counts_df = (
        warehouse.table(GOLD).read().groupBy("run_date", "champion_run_id").count()
    )
    assert_rows_equal(
        scored_counts_df, [(ANCHOR_DATE, reports["retrain"]["challenger_run_id"], 30)]
    )
    provenance_df = Reports(warehouse, DateRange(ANCHOR_DATE, ANCHOR_DATE)).provenance()
    assert_rows_equal(provenance_df.select("by_due_champion"), [(True,)])
