"""Commands that train, compare and promote models."""

from dataclasses import asdict, replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from ridgepole.cli.options import (
    PERIOD,
    CommandRegistry,
    Options,
    argument,
    named_day,
    get_date_range,
)
from ridgepole.functions.dates import DateRange
from ridgepole.operators.champions import DEFAULT_REASON, PromotionRule, compare_runs
from ridgepole.operators.runs import rank_runs
from ridgepole.operators.windows import TrainValidWindows, rolling_windows
from ridgepole.plans import deployment, promotion, training
from ridgepole.plans.classifier import (
    ClassifierJob,
    ClassifierReport,
    TrainedClassifier,
    classify,
    train_from_csv,
)
from ridgepole.plans.release import ReleaseReport, release
from ridgepole.plans.training import Recipe, TrainingReport
from ridgepole.sources.layout import PREDICTION_LOG, REGISTRY
from ridgepole.sources.warehouse import Warehouse

command = CommandRegistry()

ANCHOR = argument(
    "--anchor",
    type=named_day,
    default="today",
    help="the day after the validation week",
)
HOLDOUT = argument(
    "valid_from", type=named_day, help="train before this day and validate from it on"
)
IMPROVEMENT = argument("--improvement", type=float, default=PromotionRule.improvement)
MODEL_FOLDER = argument("--model-folder", help="by default, `models` in the warehouse")
RECIPE = (
    argument("--model-name"),
    argument("--target"),
    argument("--alpha", type=float),
    argument("--features", nargs="+"),
)


@command(
    "train-windowed",
    argument(
        "--train", nargs=2, type=named_day, required=True, metavar=("START", "END")
    ),
    argument(
        "--valid", nargs=2, type=named_day, required=True, metavar=("START", "END")
    ),
    argument("--dry-run", action="store_true", help="save the model but log nothing"),
    argument(
        "--no-save", action="store_true", help="neither save the model nor log anything"
    ),
    MODEL_FOLDER,
    *RECIPE,
)
def _train_windowed(warehouse: Warehouse, options: Options) -> TrainingReport:
    """Train a ridge model on one date window and validate it on another."""
    windows = TrainValidWindows(DateRange(*options.train), DateRange(*options.valid))
    recipe = _build_recipe(training.WEEKLY, options)
    if options.no_save:
        return training.try_recipe(warehouse, windows, recipe).report
    return training.train_windowed(
        warehouse,
        windows,
        recipe,
        dry_run=options.dry_run,
        model_folder=options.model_folder,
    )


@command("train-holdout", HOLDOUT, *RECIPE)
def _train_holdout(warehouse: Warehouse, options: Options) -> TrainingReport:
    """Train the baseline ridge model on data before a cutoff date and validate it on the rest."""
    training.create_holdout_views(warehouse, options.valid_from)
    return training.train_holdout(
        warehouse, recipe=_build_recipe(training.BASELINE, options)
    )


@command("train-least-squares", HOLDOUT)
def _train_least_squares(warehouse: Warehouse, options: Options) -> TrainingReport:
    """Train the ordinary least squares price model."""
    training.create_holdout_views(warehouse, options.valid_from)
    return training.train_least_squares(warehouse)


@command(
    "train-mean-loss-ridge", HOLDOUT, argument("--penalty", type=float, default=1.0)
)
def _train_mean_loss_ridge(warehouse: Warehouse, options: Options) -> TrainingReport:
    """Train a ridge model with its L2 penalty weighted relative to the mean loss."""
    training.create_holdout_views(warehouse, options.valid_from)
    return training.train_mean_loss_ridge(warehouse, penalty=options.penalty)


@command("train-and-deploy", HOLDOUT)
def _train_and_deploy(warehouse: Warehouse, options: Options) -> list[TrainingReport]:
    """Train both price models and replace their SQL views."""
    training.create_holdout_views(warehouse, options.valid_from)
    return deployment.train_and_deploy(warehouse)


@command(
    "search",
    ANCHOR,
    argument("--alphas", nargs="+", type=float, default=training.CANDIDATE_ALPHAS),
)
def _search(warehouse: Warehouse, options: Options) -> DataFrame:
    """Grid-search ridge models over both targets and several alphas, and rank the candidates."""
    ranked_df = training.search_candidates(
        warehouse, rolling_windows(options.anchor), alphas=options.alphas
    )
    return ranked_df.orderBy("candidate_rank")


@command(
    "classify",
    argument("samples", help="Parquet files"),
    argument("folder", help="a new folder for the results"),
)
def _classify(warehouse: Warehouse, options: Options) -> ClassifierReport:
    """Split labelled flower samples, train a classifier and evaluate it."""
    return ClassifierJob(warehouse.spark, options.folder).run(
        warehouse.spark.read.parquet(options.samples)
    )


@command(
    "train-classifier",
    argument("samples", help="CSV files with a header"),
    argument("folder", help="where the model is saved"),
    argument(
        "--label",
        default="target",
        help="the column of classes; all others are features",
    ),
)
def _train_classifier(warehouse: Warehouse, options: Options) -> TrainedClassifier:
    """Train a classifier on all rows of any CSV files with numeric features."""
    return train_from_csv(
        warehouse.spark, options.samples, options.folder, options.label
    )


@command(
    "label",
    argument("samples", help="Parquet files"),
    argument("model", help="where the classifier is saved"),
    argument("folder", help="a new folder for the labelled samples"),
)
def _predict_labels(warehouse: Warehouse, options: Options) -> None:
    """Predict labels for samples with a saved classifier."""
    classify(
        warehouse.spark.read.parquet(options.samples), options.model
    ).write.parquet(options.folder)


@command("rank", argument("run_ids", nargs="*", help="by default, all logged runs"))
def _rank(warehouse: Warehouse, options: Options) -> DataFrame:
    """Rank runs by their error in price units."""
    prediction_log = warehouse.table(PREDICTION_LOG)
    registry = warehouse.table(REGISTRY)
    return rank_runs(
        prediction_log.read(), registry.read(), options.run_ids or None
    ).orderBy("run_rank")


@command(
    "compare",
    argument("run_id"),
    argument("--against", help="by default, the active champion"),
    IMPROVEMENT,
)
def _compare(warehouse: Warehouse, options: Options) -> dict[str, Any]:
    """Check whether a run qualifies to replace another, without promoting it."""
    baseline_run_id = (
        options.against or promotion.get_active_promotion(warehouse).run_id
    )
    prediction_log_df = warehouse.table(PREDICTION_LOG).read()
    return compare_runs(
        prediction_log_df,
        options.run_id,
        baseline_run_id,
        PromotionRule(options.improvement),
    ).asDict()


@command("retrain", ANCHOR, IMPROVEMENT, *RECIPE)
def _retrain(warehouse: Warehouse, options: Options) -> promotion.RetrainReport:
    """Train a challenger on the rolling windows and promote it if it meets the improvement threshold."""
    recipe = _build_recipe(training.WEEKLY, options)
    rule = PromotionRule(options.improvement)
    return promotion.retrain_and_promote(warehouse, options.anchor, recipe, rule)


@command(
    "release",
    argument(
        "run_time",
        type=datetime.fromisoformat,
        help="dates the release; give it again to resume",
    ),
    *PERIOD,
    IMPROVEMENT,
    MODEL_FOLDER,
)
def _release(warehouse: Warehouse, options: Options) -> ReleaseReport:
    """Evaluate both ridge recipes, promote the better one if it beats the champion by the threshold, and rescore."""
    windows = rolling_windows(options.run_time)
    rule = PromotionRule(options.improvement)
    return release(
        warehouse,
        windows,
        get_date_range(options),
        options.run_time,
        rule=rule,
        model_folder=options.model_folder,
    )


@command("champion")
def _show_champion(warehouse: Warehouse, options: Options) -> dict[str, Any]:
    """Show the run that is in production."""
    return promotion.get_active_promotion(warehouse).asDict()


@command("promote", argument("run_id"), argument("--reason", default=DEFAULT_REASON))
def _promote(warehouse: Warehouse, options: Options) -> dict[str, Any]:
    """Promote a registered run to champion."""
    return promotion.promote(warehouse, options.run_id, options.reason).asDict()


@command(
    "apply-requests", argument("requests", help="Parquet files with promotion requests")
)
def _apply_promotion_requests(
    warehouse: Warehouse, options: Options
) -> promotion.PromotionReport:
    """Apply each pending promotion request once, in chronological order."""
    return promotion.apply_requests(
        warehouse, warehouse.spark.read.parquet(options.requests)
    )


@command("retire")
def _retire(warehouse: Warehouse, options: Options) -> None:
    """Remove the champion from production without promoting a replacement."""
    promotion.retire_champion(warehouse)


def _build_recipe(base: Recipe, options: Options) -> Recipe:
    overrides = {name: getattr(options, name) for name in asdict(base)}
    return replace(
        base, **{name: value for name, value in overrides.items() if value is not None}
    )
