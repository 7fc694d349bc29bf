"""Test metrics, coverage and window reports on datasets small enough to verify by hand."""

import math
from datetime import datetime, time, timedelta

import pytest

from ridgepole import schemas
from ridgepole.errors import EmptyInputError
from ridgepole.frames import create_local_df
from ridgepole.functions.dates import DateRange
from ridgepole.models.evaluation import RidgeStudy
from ridgepole.operators import (
    champions,
    coverage,
    keys,
    metrics,
    profiling,
    reconciliation,
    runs,
)
from ridgepole.operators.columns import derive_features
from ridgepole.operators.windows import WeeklySchedule, rolling_windows
from ridgepole.schemas import DATE, INT, make_schema
from tests.builders import (
    NOON,
    make_artifact_row,
    day,
    make_feed_row,
    make_df,
    make_house_row,
    make_prediction_log_row,
    make_promotion_row,
    make_random_houses,
)
from tests.compare import assert_rows_equal


def test_r2_and_squared_correlation_differ_and_handle_constants(spark):
    shifted_rows = [
        make_prediction_log_row("shifted", y_true, y_true + 1)
        for y_true in (1.0, 2.0, 3.0)
    ]
    constant_rows = [make_prediction_log_row("perfect", 0.1, 0.1)] * 3 + [
        make_prediction_log_row("off", 0.1, y_pred) for y_pred in (0.1, 2.1)
    ]
    invalid_rows = [
        make_prediction_log_row("shifted", math.nan, 1.0),
        make_prediction_log_row("empty", 1.0, None),
    ]
    metrics_df = metrics.regression_metrics(
        make_df(
            spark, schemas.PREDICTION_LOG, *shifted_rows, *constant_rows, *invalid_rows
        ),
        ["run_id"],
    )
    expected = [
        ("shifted", 3, 1.0, 1.0, -0.5, 1.0),
        ("perfect", 3, 0.0, 0.0, 1.0, None),
        ("off", 2, 1.0, 2**0.5, 0.0, None),
    ]
    assert_rows_equal(metrics_df, expected)


def test_price_metrics_invert_log_transform_before_computing_errors(spark):
    rows = make_prediction_log_row(
        "log", math.log1p(10), math.log1p(13), "log1p_medv"
    ), make_prediction_log_row("other", 1.0, 2.0, "tax")
    log_df = make_df(spark, schemas.PREDICTION_LOG, *rows)
    assert_rows_equal(metrics.price_metrics(log_df), [("log", 1, 3.0, 3.0)])
    assert_rows_equal(metrics.unsupported_runs(log_df), [("other", "tax")])


def test_classification_report_returns_zero_on_zero_division(spark):
    df = create_local_df(
        spark,
        [(0, 0), (0, 0), (1, 0), (None, 5), (2, None)],
        make_schema(truth=INT, guess=INT),
    )
    expected = [
        ("0", 2 / 3, 1.0, 0.8, 2),
        ("1", 0.0, 0.0, 0.0, 1),
        ("macro avg", 1 / 3, 0.5, 0.4, 3),
        ("weighted avg", 4 / 9, 2 / 3, 1.6 / 3, 3),
        ("accuracy", 2 / 3, 2 / 3, 2 / 3, 3),
    ]
    assert_rows_equal(metrics.classification_report(df, "truth", "guess"), expected)
    assert metrics.classification_report(
        df.filter("truth = 2"), "truth", "guess"
    ).isEmpty()


def test_missing_dates_and_high_water_marks_handle_sparse_and_empty_tables(spark):
    raw_df = make_df(
        spark,
        schemas.RAW,
        make_house_row(1, 1),
        make_house_row(2, 1),
        make_house_row(5, 1),
        make_house_row(5, 1),
        make_house_row(None, 1),
    )
    assert_rows_equal(
        coverage.missing_dates(raw_df, DateRange(day(1), day(6))),
        [(day(3), 1), (day(4), 2), (day(6), 3)],
    )
    assert coverage.missing_dates(raw_df, DateRange(day(4), day(3))).isEmpty()
    high_water_marks_df = coverage.high_water_marks(
        {"some": raw_df, "none": raw_df.limit(0)}, DateRange(day(1), day(4))
    )
    assert_rows_equal(
        high_water_marks_df, [("some", day(5), 2, 2, 2), ("none", day(1), 0, 0, 0)]
    )


def test_reconciliation_distinguishes_null_from_nan(spark):
    pairs = [
        (None, None),
        (math.nan, math.nan),
        (0.0, -0.0),
        (None, math.nan),
        (1.0, None),
    ]
    raw_df = make_df(
        spark,
        schemas.RAW,
        *(
            make_house_row(1, house_id, medv=pair[0])
            for house_id, pair in enumerate(pairs)
        ),
        make_house_row(1, 8)
    )
    feed_rows = [
        make_feed_row(10 + house_id, 1, house_id, medv=pair[1])
        for house_id, pair in enumerate(pairs)
    ]
    feed_df = make_df(
        spark,
        schemas.FEED,
        *feed_rows,
        make_feed_row(1, 1, 0, medv=5.0),
        make_feed_row(2, 2, 9),
        make_feed_row(3, 1, None)
    )
    assert_rows_equal(
        reconciliation.reconcile_feed(feed_df, raw_df),
        [(day(1), 1, 0, 3, 2), (day(2), 0, 1, 0, 0)],
    )


@pytest.mark.parametrize("train_days", [3, 14, 180])
def test_slices_cover_each_window_exactly(spark, train_days):
    schedule = WeeklySchedule(day(3), day(60), train_days)
    dates_df = create_local_df(
        spark,
        [(run_date,) for run_date in schedule.span.days()],
        make_schema(run_date=DATE),
    )
    slice_by_date = dict(dates_df.select("run_date", schedule.slice_number()).collect())
    for windows in schedule.windows.values():
        for window in (windows.train, windows.valid):
            assert [
                run_date
                for run_date, slice_number in slice_by_date.items()
                if slice_number in schedule.slices_of(window)
            ] == window.days()


def test_feature_drift_handles_constant_features_and_empty_windows(spark):
    raw_df = make_df(
        spark,
        schemas.RAW,
        *(make_house_row(1, house_id, rm=0.1) for house_id in range(3)),
        make_house_row(8, 1, rm=2.1)
    )
    expected = [
        (day(8), "rm", 0, 3, None, None, 0.1, None),
        (day(15), "rm", 3, 1, 0.1, 1.0, 2.1, 2.0),
    ]
    assert_rows_equal(
        profiling.feature_drift(raw_df, ["rm"], WeeklySchedule(day(8), day(15))),
        expected,
    )


def test_validation_leakage_counts_only_houses_in_training_window(spark):
    historical_rows = [
        make_house_row(-179, 1),
        make_house_row(-180, 2),
        make_house_row(0, 3),
    ]
    raw_df = make_df(
        spark,
        schemas.RAW,
        *historical_rows,
        make_house_row(1, 1),
        make_house_row(7, 1),
        make_house_row(1, 2),
        make_house_row(7, 3),
        make_house_row(2, 4)
    )
    expected = [(day(8), 5, 4, 3, 2, 0.6), (day(15), 0, 0, 0, 0, None)]
    assert_rows_equal(
        profiling.validation_leakage(raw_df, WeeklySchedule(day(8), day(15))), expected
    )


def test_ridge_study_skips_empty_weeks_and_folds(spark):
    study = RidgeStudy(
        derive_features(
            make_df(spark, schemas.RAW, *make_random_houses([1, 2], per_day=1))
        )
    )
    schedule = WeeklySchedule(day(8), day(15))
    assert_rows_equal(
        study.backtest(schedule),
        [(day(8), 0, 2, None, None), (day(15), 2, 0, None, None)],
    )
    assert study.replay_lifecycle(schedule).isEmpty()
    assert_rows_equal(
        study.cross_validate_by_house(folds=2),
        [(0, 0, 2, 1, None, None), (1, 2, 0, 0, None, None)],
    )
    assert_rows_equal(study.compare_window_lengths(schedule, [1]), [(1, 0, 0, None)])
    with pytest.raises(EmptyInputError):
        study.leave_out_each_feature(schedule.windows[day(8)])


def test_ablation_increases_rmse_only_for_predictive_features(spark):
    features_df = derive_features(
        make_df(spark, schemas.RAW, *make_random_houses([1, 8], per_day=40, noise=0.01))
    )
    ablation_df = RidgeStudy(
        features_df, ["zn", "rm", "lstat", "age"]
    ).leave_out_each_feature(rolling_windows(day(15)))
    assert_rows_equal(
        ablation_df.filter("rmse_rise > 0.01").select("feature"), [("rm",), ("lstat",)]
    )


def test_load_latency_counts_rows_as_late_only_after_deadline(spark):
    deadline = datetime.combine(day(2), time(0, 15))
    load_times = [
        deadline,
        deadline + timedelta(microseconds=1),
        deadline + timedelta(days=3),
        None,
    ]
    raw_df = make_df(
        spark,
        schemas.RAW,
        *(make_house_row(1, 1, created_at=load_time) for load_time in load_times),
        make_house_row(2, 1)
    )
    assert_rows_equal(
        coverage.load_latency(raw_df), [(day(1), 4, 2, 1, 4), (day(2), 1, 0, 1, None)]
    )


@pytest.mark.parametrize(
    ("count", "rows_kept"), [(1, 1), (2, 3), (3, 3), (4, 4), (9, 4)]
)
def test_take_latest_days_keeps_only_days_needed_for_row_count(spark, count, rows_kept):
    raw_df = make_df(
        spark,
        schemas.RAW,
        make_house_row(1, 1),
        make_house_row(3, 1),
        make_house_row(3, 2),
        make_house_row(9, 1),
    )
    assert coverage.take_latest_days(raw_df, count).count() == rows_kept


def test_scoring_coverage_reports_unscored_rows_orphans_and_missing_predictions(spark):
    raw_df = make_df(
        spark,
        schemas.RAW,
        make_house_row(1, 1),
        make_house_row(2, 1),
        make_house_row(2, 2),
        make_house_row(3, 1),
    )
    predictions = [(1, 1, 5.0), (1, 9, math.nan), (2, 1, None)]
    gold_df = make_df(
        spark,
        schemas.GOLD,
        *(make_house_row(*key, predicted_medv=price) for *key, price in predictions)
    )
    expected = [
        (day(1), 1, 2, 0, 1, 1, "complete"),
        (day(2), 2, 1, 1, 0, 1, "incomplete"),
        (day(3), 1, 0, 1, 0, 0, "unscored"),
    ]
    assert_rows_equal(reconciliation.scoring_coverage(raw_df, gold_df), expected)


def test_errors_are_grouped_by_predicted_price_band(spark):
    pairs = [(5.0, 8.0), (9.5, 5.5), (10.0, 10.0), (-0.5, 1.0), (7.0, None)]
    rows = [
        make_house_row(
            1, house_id, champion_run_id="a", predicted_medv=y_pred, medv=y_true
        )
        for house_id, (y_pred, y_true) in enumerate(pairs)
    ]
    errors_df = reconciliation.error_by_price_band(
        make_df(spark, schemas.GOLD, *rows), make_df(spark, schemas.RAW, *rows)
    )
    expected = [
        ("a", 5.0, 2, 3.5, 12.5**0.5, 0.5),
        ("a", 10.0, 1, 0.0, 0.0, 0.0),
        ("a", -5.0, 1, 1.5, 1.5, -1.5),
    ]
    assert_rows_equal(errors_df, expected)


def test_key_violations_count_rows_and_deliveries(spark):
    feed_rows = [(1, 1, 1), (3, 1, 2), (3, 1, 2), (2, 1, 2), (4, None, 1)]
    violations_df = keys.key_violations(
        make_df(spark, schemas.FEED, *(make_feed_row(*row) for row in feed_rows))
    )
    assert_rows_equal(
        violations_df,
        [(day(1), 2, "duplicate", 3, 2, 2), (None, 1, "null_key", 1, 1, 4)],
    )


def test_audit_runs_reports_each_run_across_tables(spark):
    artifact_rows = [make_artifact_row("fine"), make_artifact_row("broken", math.nan)]
    registry_df = make_df(
        spark,
        schemas.REGISTRY,
        *artifact_rows,
        make_artifact_row("lost"),
        make_artifact_row("dry", model_path=None)
    )
    log_df = make_df(
        spark,
        schemas.PREDICTION_LOG,
        *[make_prediction_log_row("fine", 1.0, 1.0)] * 3,
        make_prediction_log_row("stray", 1.0, 1.0)
    )
    history_df = make_df(
        spark,
        schemas.CHAMPIONS,
        make_promotion_row("fine"),
        make_promotion_row("fine"),
        make_promotion_row("ghost"),
    )
    expected = [
        ("fine", True, 3, 2, 2, "sound"),
        ("broken", True, 0, 0, 0, "unsound"),
        ("lost", True, 0, 0, 0, "missing"),
        ("dry", True, 0, 0, 0, "unsaved"),
        ("stray", False, 1, 0, 0, None),
        ("ghost", False, 0, 0, 1, None),
    ]
    assert_rows_equal(
        runs.audit_runs(
            log_df,
            registry_df,
            make_df(spark, schemas.ARTIFACTS, *artifact_rows),
            history_df,
        ),
        expected,
    )


def test_runs_are_ordered_by_timestamp_then_id_within_model_family(spark):
    created_at_by_run = {
        "z": NOON - timedelta(days=1),
        "a": NOON,
        "b": NOON,
        "undated": None,
    }
    registry_rows = [
        make_artifact_row(run_id, created_at=created_at)
        for run_id, created_at in created_at_by_run.items()
    ]
    registry_df = make_df(
        spark,
        schemas.REGISTRY,
        *registry_rows,
        make_artifact_row("other", model_name="Rooms", created_at=NOON)
    )
    latest_df = runs.latest_run_per_model(registry_df).select(
        "model_name", "run_id", "family_runs"
    )
    assert_rows_equal(latest_df, [("rooms", "a", 4), ("Rooms", "other", 1)])

    error_by_run = {"z": 10.0, "a": 4.0, "b": 3.9, "undated": 1.0, "other": 1.0}
    log_df = make_df(
        spark,
        schemas.PREDICTION_LOG,
        *(
            make_prediction_log_row(run_id, 0.0, error)
            for run_id, error in error_by_run.items()
        )
    )
    comparisons_df = champions.compare_successive(log_df, registry_df).select(
        "challenger_run_id", "champion_run_id", "winner_run_id"
    )
    assert_rows_equal(comparisons_df, [("a", "z", "a"), ("b", "a", "a")])
