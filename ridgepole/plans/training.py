"""Train price models: fit, validate, save and log."""

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    row_number,
    when,
)

from ridgepole.errors import EmptyInputError
from ridgepole.frames import collect_bounded, create_local_df
from ridgepole.functions.dates import utc_now
from ridgepole.functions.sql import date_literal
from ridgepole.models import regression
from ridgepole.models.linear import predict_with_each
from ridgepole.models.store import Run, save_model
from ridgepole.operators.columns import drop_incomplete, select_features
from ridgepole.operators.metrics import price_metrics, regression_metrics
from ridgepole.operators.windows import TrainValidWindows
from ridgepole.schemas import (
    DAY,
    DOUBLE,
    INT,
    LOG_PRICE,
    LONG,
    PRICE,
    RUN_COLUMNS,
    TEXT,
    TIME,
    concat_schemas,
    make_schema,
)
from ridgepole.sources import files
from ridgepole.sources.layout import (
    ARTIFACTS,
    METRICS,
    PREDICTION_LOG,
    REGISTRY,
    SCORING_VIEW,
    TRAIN_VIEW,
    VALID_VIEW,
)
from ridgepole.sources.table import TableSpec
from ridgepole.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LEAST_SQUARES_FAMILY = "lm_housing"
MEAN_LOSS_RIDGE_FAMILY = "ridge_housing"
CANDIDATE_FAMILY = "ridge_candidate"
CANDIDATE_ALPHAS = (1.0, 100.0, 10_000.0, 1_000_000.0)


@dataclass(frozen=True)
class Recipe:
    """Config for ridge regression on standardized features. `features` defaults to all non-key, non-target columns."""

    model_name: str
    target: str
    alpha: float = 1.0
    features: Sequence[str] | None = None


BASELINE = Recipe("ridge_baseline", PRICE)
WEEKLY = Recipe("ridge_retrain_log1p", LOG_PRICE)


@dataclass(frozen=True)
class TrainingReport:
    """A run, its model path (None if not saved), and its validation metrics on the training target's scale."""

    run: Run
    model_path: str | None
    n_valid: int
    metrics: dict[str, float | None]


@dataclass(frozen=True)
class TrialResult:
    """The result of evaluating a recipe. `price_rmse` is in price units, so it is comparable across targets."""

    recipe: Recipe
    report: TrainingReport
    price_rmse: float


@dataclass(frozen=True)
class _Split:
    train: DataFrame
    valid: DataFrame
    train_view: str
    valid_view: str
    params: Mapping[str, str] = field(default_factory=dict)


def create_holdout_views(warehouse: Warehouse, valid_from: date) -> None:
    """Split the scoring view into a training view before `valid_from` and a validation view from that day onward."""
    base_query = f"SELECT * FROM {warehouse.catalog_name(SCORING_VIEW)}"
    warehouse.create_view(
        TRAIN_VIEW, f"{base_query} WHERE {DAY} < {date_literal(valid_from)}"
    )
    warehouse.create_view(
        VALID_VIEW, f"{base_query} WHERE {DAY} >= {date_literal(valid_from)}"
    )


def fit_recipe(
    train_df: DataFrame, recipe: Recipe, params: Mapping[str, str] | None = None
) -> Run:
    """Fit a recipe on the complete rows and return a run with a new ID. Nothing is persisted."""
    features = select_features(train_df, recipe.target, recipe.features)
    moments = regression.training_moments(train_df, features, recipe.target)
    model = regression.solve_ridge(moments, features, recipe.target, recipe.alpha)
    return Run(
        recipe.model_name,
        model,
        moments.count,
        {"alpha": recipe.alpha, **(params or {})},
    )


def train_windowed(
    warehouse: Warehouse,
    windows: TrainValidWindows,
    recipe: Recipe = WEEKLY,
    *,
    source_view: str = SCORING_VIEW,
    dry_run: bool = False,
    model_folder: str | None = None,
    run_id: str | None = None,
    run_time: datetime | None = None,
) -> TrainingReport:
    """Train on one date window of a view and validate on another. A dry run saves the model without logging the run.

    The model is saved to `model_folder`, which defaults to `models` in the warehouse. Retrying with the same `run_id`
    and `run_time` completes an interrupted run: each write replaces that run's earlier output.
    """
    warehouse.require_run_log()
    split = _split_from_windows(warehouse, source_view, windows)
    run = fit_recipe(split.train, recipe, split.params)
    run = replace(
        run, run_id=run_id or run.run_id, created_at=run_time or run.created_at
    )
    return (_save_without_logging if dry_run else _save_and_log)(
        warehouse, split, [run], model_folder
    )[0]


def try_recipe(
    warehouse: Warehouse,
    windows: TrainValidWindows,
    recipe: Recipe,
    source_view: str = SCORING_VIEW,
) -> TrialResult:
    """Train and validate like `train_windowed`, without saving the model or logging the run."""
    split = _split_from_windows(warehouse, source_view, windows)
    run = fit_recipe(split.train, recipe, split.params)
    predictions = _predict_validation(split.valid, [run])
    (report,) = _evaluate_runs([run], predictions)
    return TrialResult(recipe, report, price_metrics(predictions).first().rmse_medv)


def train_holdout(
    warehouse: Warehouse,
    train_view: str = TRAIN_VIEW,
    valid_view: str = VALID_VIEW,
    recipe: Recipe = BASELINE,
) -> TrainingReport:
    """Train on one view and validate on another, then save the model and log the run."""
    warehouse.require_run_log()
    split = _split_from_views(warehouse, train_view, valid_view)
    return _save_and_log(warehouse, split, [fit_recipe(split.train, recipe)])[0]


def search_candidates(
    warehouse: Warehouse,
    windows: TrainValidWindows,
    targets: Sequence[str] = (PRICE, LOG_PRICE),
    alphas: Sequence[float] = CANDIDATE_ALPHAS,
) -> DataFrame:
    """Grid-search ridge targets and penalties, save and log each model, and rank by validation RMSE in price units.

    All candidates share one pass over the training rows and one over the validation rows.
    """
    if not targets or not alphas:
        raise ValueError("A search needs at least one target and one penalty")
    warehouse.require_run_log()
    split = _split_from_windows(warehouse, SCORING_VIEW, windows)
    (features,) = {select_features(split.train, target) for target in targets}
    runs = []
    for target, moments in regression.training_moments_per_target(
        split.train, features, targets
    ).items():
        for alpha in map(float, alphas):
            model = regression.solve_ridge(moments, features, target, alpha)
            runs.append(
                Run(
                    CANDIDATE_FAMILY,
                    model,
                    moments.count,
                    {"alpha": alpha, **split.params},
                )
            )
    _save_and_log(warehouse, split, runs)

    candidates = create_local_df(
        warehouse.spark,
        [
            (run.run_id, run.model.target, run.params["alpha"], run.n_train)
            for run in runs
        ],
        make_schema(run_id=TEXT, target_col=TEXT, alpha=DOUBLE, n_train=LONG),
    )
    rank = row_number().over(Window.orderBy("rmse_medv", "alpha", "target_col"))
    return candidates.join(
        price_metrics(_read_logged_predictions(warehouse, runs)), "run_id"
    ).withColumn("candidate_rank", rank)


def train_least_squares(
    warehouse: Warehouse, train_view: str = TRAIN_VIEW, valid_view: str = VALID_VIEW
) -> TrainingReport:
    """Fit an ordinary least squares price model, dropping collinear features, and save it with its metrics."""
    return train_price_models(
        warehouse, [LEAST_SQUARES_FAMILY], train_view, valid_view
    )[0]


def train_mean_loss_ridge(
    warehouse: Warehouse,
    train_view: str = TRAIN_VIEW,
    valid_view: str = VALID_VIEW,
    penalty: float = 1.0,
) -> TrainingReport:
    """Fit a ridge price model with the penalty added to the mean loss, and save it with its metrics.

    This family reports the squared correlation as `r2`, so the metric ignores the bias from its strong shrinkage.
    """
    return train_price_models(
        warehouse, [MEAN_LOSS_RIDGE_FAMILY], train_view, valid_view, penalty
    )[0]


def train_price_models(
    warehouse: Warehouse,
    families: Sequence[str],
    train_view: str = TRAIN_VIEW,
    valid_view: str = VALID_VIEW,
    penalty: float = 1.0,
    saved_at: datetime | None = None,
) -> list[TrainingReport]:
    """Train and save a least squares model, a mean-loss ridge model or both, in a single pass over each view."""
    split = _split_from_views(warehouse, train_view, valid_view)
    features = select_features(split.train, PRICE)
    moments = regression.training_moments(split.train, features, PRICE)

    def fit_family(family: str) -> Run:
        if family == LEAST_SQUARES_FAMILY:
            model = regression.solve_least_squares(moments, features, PRICE)
            params = {}
        else:
            model = regression.solve_mean_loss_ridge(moments, features, PRICE, penalty)
            params = {"penalty": penalty}
        return Run(
            family, model, moments.count, params, created_at=saved_at or utc_now()
        )

    return _save_without_logging(
        warehouse, split, [fit_family(family) for family in families]
    )


def _split_from_views(warehouse: Warehouse, train_view: str, valid_view: str) -> _Split:
    return _Split(
        warehouse.read(train_view), warehouse.read(valid_view), train_view, valid_view
    )


def _split_from_windows(
    warehouse: Warehouse, view: str, windows: TrainValidWindows
) -> _Split:
    df = warehouse.read(view)
    return _Split(
        df.filter(windows.train.holds()),
        df.filter(windows.valid.holds()),
        view,
        view,
        windows.as_params(),
    )


def _predict_validation(valid_df: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Score complete validation rows with each run, adding the prediction log's columns. Runs must share features."""
    runs_df = create_local_df(
        valid_df.sparkSession,
        [(index, *run.identity, run.created_at) for index, run in enumerate(runs)],
        concat_schemas(
            make_schema(_run=INT), RUN_COLUMNS, make_schema(created_at=TIME)
        ),
    )
    targets = sorted({run.model.target for run in runs})
    y_true = coalesce(*(when(col("target_col") == name, col(name)) for name in targets))
    exploded_df = drop_incomplete(valid_df, runs[0].model.features).withColumn(
        "_run", explode(lit([*range(len(runs))]))
    )
    models = {index: run.model for index, run in enumerate(runs)}
    scored_df = predict_with_each(
        exploded_df.join(broadcast(runs_df), "_run"), col("_run"), models, complete=True
    )
    log_df = scored_df.withColumns(
        {"y_true": y_true.cast("double"), "y_pred": col("output")}
    )
    return drop_incomplete(log_df, ["y_true"])


def _save_without_logging(
    warehouse: Warehouse, split: _Split, runs: Sequence[Run], folder: str | None = None
) -> list[TrainingReport]:
    return _save_models(
        warehouse, _evaluate_runs(runs, _predict_validation(split.valid, runs)), folder
    )


def _save_and_log(
    warehouse: Warehouse, split: _Split, runs: Sequence[Run], folder: str | None = None
) -> list[TrainingReport]:
    """Log validation predictions, save the models and their metrics, and register the runs.

    Metrics are computed from the logged predictions, so the two agree and the validation rows are read once.
    Runs are registered last, so an interrupted run stays unregistered and cannot be promoted.
    """
    warehouse.table(PREDICTION_LOG).put_folders(_predict_validation(split.valid, runs))
    reports = _save_models(
        warehouse,
        _evaluate_runs(runs, _read_logged_predictions(warehouse, runs)),
        folder,
    )
    _write_run_rows(warehouse, METRICS, runs, map(_metrics_row, reports))
    _write_run_rows(
        warehouse, REGISTRY, runs, (_registry_row(report, split) for report in reports)
    )
    return reports


def _read_logged_predictions(warehouse: Warehouse, runs: Sequence[Run]) -> DataFrame:
    return (
        warehouse.table(PREDICTION_LOG)
        .read()
        .filter(col("run_id").isin([run.run_id for run in runs]))
    )


def _evaluate_runs(runs: Sequence[Run], predictions: DataFrame) -> list[TrainingReport]:
    """Compute validation metrics for all runs in a single pass."""
    metrics_by_run = {
        row.run_id: row
        for row in collect_bounded(
            regression_metrics(predictions, by=["run_id"]), "runs"
        )
    }
    if len(metrics_by_run) < len(runs):
        raise EmptyInputError("No validation row has all features and the target")

    def build_report(run: Run) -> TrainingReport:
        metrics = metrics_by_run[run.run_id]
        r2 = (
            metrics.squared_correlation
            if run.model_name == MEAN_LOSS_RIDGE_FAMILY
            else metrics.r2
        )
        return TrainingReport(
            run,
            None,
            metrics.n_valid,
            {"mae": metrics.mae, "rmse": metrics.rmse, "r2": r2},
        )

    return [build_report(run) for run in runs]


def _save_models(
    warehouse: Warehouse, reports: Sequence[TrainingReport], folder: str | None
) -> list[TrainingReport]:
    """Save each model with its metrics and record it in the artifacts table."""
    folder = files.qualify_path(warehouse.spark, folder or warehouse.path("models"))

    def save(report: TrainingReport) -> TrainingReport:
        path = save_model(warehouse.spark, folder, report.run)
        files.write_json(warehouse.spark, f"{path}/metrics.json", report.metrics)
        log.info("Saved %s with %s", path, report.metrics)
        return replace(report, model_path=path)

    saved_reports = [save(report) for report in reports]
    _write_run_rows(
        warehouse,
        ARTIFACTS,
        [report.run for report in saved_reports],
        map(_artifact_row, saved_reports),
    )
    return saved_reports


def _artifact_row(report: TrainingReport) -> tuple:
    run = report.run
    return (
        report.model_path,
        *run.identity,
        run.created_at,
        run.model.intercept,
        [*map(astuple, run.model.terms)],
    )


def _metrics_row(report: TrainingReport) -> tuple:
    return (
        *report.run.identity,
        report.run.n_train,
        report.n_valid,
        *report.metrics.values(),
        report.run.created_at,
    )


def _registry_row(report: TrainingReport, split: _Split) -> tuple:
    run = report.run
    params, features, metrics = map(
        json.dumps, (run.params, run.model.features, report.metrics)
    )
    views = split.train_view, split.valid_view
    return (
        *run.identity,
        params,
        features,
        *views,
        report.model_path,
        metrics,
        run.created_at,
    )


def _write_run_rows(
    warehouse: Warehouse, spec: TableSpec, runs: Sequence[Run], rows: Iterable[tuple]
) -> None:
    """Upsert rows by `run_id`, replacing any left by an interrupted attempt at the same runs."""
    table = warehouse.table(spec)
    new_df = create_local_df(warehouse.spark, rows, spec.schema)
    run_filter = col("run_id").isin([run.run_id for run in runs])
    if table.read().filter(run_filter).isEmpty():
        table.append(new_df)
    else:
        table.replace_all(table.read().filter(~run_filter).unionByName(new_df))
