"""Model training and evaluation queries."""

from collections.abc import Callable
from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from ridgepole.frames import create_local_df
from ridgepole.functions.dates import DateRange
from ridgepole.models import regression
from ridgepole.models.evaluation import RidgeStudy
from ridgepole.models.linear import LinearModel, predict
from ridgepole.models.logistic import fit_logistic
from ridgepole.models.store import load_model, save_model
from ridgepole.operators.artifacts import INTERCEPT
from ridgepole.operators.runs import parse_registry_json
from ridgepole.operators.windows import WeeklySchedule, TrainValidWindows
from ridgepole.plans import training
from ridgepole.plans.classifier import ClassifierJob
from ridgepole.plans.training import Recipe, TrainingReport
from ridgepole.queries.defaults import HOLDOUT_START, MONDAYS, WINDOWS
from ridgepole.queries.trial import create_modelling_warehouse
from ridgepole.schemas import (
    BOOLEAN,
    DOUBLE,
    FEATURES,
    FLOWER_MEASURES,
    HOUSE,
    INT,
    LONG,
    PRICE,
    TEXT,
    make_schema,
)
from ridgepole.sources.dataset import Dataset
from ridgepole.sources.layout import METRICS, PREDICTION_LOG, REGISTRY, RUN_LOG
from ridgepole.sources.scratch import Scratch
from ridgepole.sources.warehouse import Warehouse

COMPACT = Recipe(
    "ridge_compact", PRICE, features=("lstat", "rm", "ptratio", "nox", "tax")
)


def train_windowed(
    spark: SparkSession,
    data_dir: str,
    windows: TrainValidWindows = WINDOWS,
    recipe: Recipe = training.WEEKLY,
) -> DataFrame:
    """Train on explicit date windows and return the logged validation predictions."""
    warehouse = _warehouse_with_empty_run_log(Dataset(spark, data_dir))
    training.train_windowed(warehouse, windows, recipe)
    return warehouse.table(PREDICTION_LOG).read().drop("created_at")


def register_run(
    spark: SparkSession,
    data_dir: str,
    windows: TrainValidWindows = WINDOWS,
    recipe: Recipe = training.WEEKLY,
) -> DataFrame:
    """Train on explicit date windows and return the run's registry entry with its JSON fields parsed."""
    warehouse = _warehouse_with_empty_run_log(Dataset(spark, data_dir))
    training.train_windowed(warehouse, windows, recipe)
    return parse_registry_json(warehouse.table(REGISTRY).read())


def train_holdout(
    spark: SparkSession,
    data_dir: str,
    valid_from: date = HOLDOUT_START,
    recipe: Recipe = training.BASELINE,
) -> DataFrame:
    """Run holdout training using the training and validation views and return the logged metrics."""
    warehouse = _warehouse_with_empty_run_log(Dataset(spark, data_dir))
    training.create_holdout_views(warehouse, valid_from)
    training.train_holdout(warehouse, recipe=recipe)
    return warehouse.table(METRICS).read().drop("created_at")


def train_least_squares(
    spark: SparkSession, data_dir: str, valid_from: date = HOLDOUT_START
) -> DataFrame:
    """Return validation metrics for the OLS price model and the number of collinear features dropped."""
    return _holdout_summary(
        Dataset(spark, data_dir), valid_from, training.train_least_squares
    )


def train_mean_loss_ridge(
    spark: SparkSession, data_dir: str, valid_from: date = HOLDOUT_START
) -> DataFrame:
    """Return validation metrics for the ridge model whose penalty is relative to the mean loss."""
    summary_df = _holdout_summary(
        Dataset(spark, data_dir), valid_from, training.train_mean_loss_ridge
    )
    return summary_df.drop("dropped_features")


def ridge_candidate_search(
    spark: SparkSession, data_dir: str, windows: TrainValidWindows = WINDOWS
) -> DataFrame:
    """Grid-search ridge models over both targets and several penalties, ranking them by RMSE in price units."""
    ranked_df = training.search_candidates(
        _warehouse_with_empty_run_log(Dataset(spark, data_dir)), windows
    )
    return ranked_df.select(
        "target_col", "alpha", "n_train", "n_valid", "rmse_medv", "candidate_rank"
    )


def ridge_fit(
    spark: SparkSession, data_dir: str, recipe: Recipe = training.WEEKLY
) -> DataFrame:
    """Fit a ridge model on the full history and return its scaler parameters and weights."""
    return _model_terms_df(
        spark, training.fit_recipe(Dataset(spark, data_dir).features(), recipe).model
    )


def ridge_fit_mean_loss(
    spark: SparkSession, data_dir: str, penalty: float = 1.0
) -> DataFrame:
    """Fit the mean-loss ridge price model on the full history and return its scaler parameters and weights."""
    moments = regression.training_moments(
        Dataset(spark, data_dir).features(), FEATURES, PRICE
    )
    return _model_terms_df(
        spark, regression.solve_mean_loss_ridge(moments, FEATURES, PRICE, penalty)
    )


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS on the full history and return its coefficients, with collinear features flagged as dropped."""
    moments = regression.training_moments(
        Dataset(spark, data_dir).features(), FEATURES, PRICE
    )
    model = regression.solve_least_squares(moments, FEATURES, PRICE)
    coefficient_rows = [
        (term.feature, term.weight is None, term.weight) for term in model.terms
    ]
    schema = make_schema(term=TEXT, dropped=BOOLEAN, coefficient=DOUBLE)
    return create_local_df(
        spark, [(INTERCEPT, False, model.intercept), *coefficient_rows], schema
    )


def model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = WINDOWS.train,
    recipe: Recipe = COMPACT,
) -> DataFrame:
    """Train and save a model, reload it from its path alone, and predict prices for the snapshot's houses."""
    dataset = Dataset(spark, data_dir)
    run = training.fit_recipe(dataset.features().filter(period.holds()), recipe)
    model_path = save_model(spark, Scratch(spark).path("models"), run)
    return predict(dataset.snapshot(), load_model(spark, model_path)).select(
        HOUSE, "predicted_medv"
    )


def rolling_backtest(
    spark: SparkSession, data_dir: str, schedule: WeeklySchedule = MONDAYS
) -> DataFrame:
    """Backtest the weekly recipe and return each week's validation error in price units."""
    return RidgeStudy(Dataset(spark, data_dir).features()).backtest(schedule)


def lifecycle_replay(
    spark: SparkSession, data_dir: str, schedule: WeeklySchedule = MONDAYS
) -> DataFrame:
    """Replay weekly production retraining from raw data and return each day's champion and its error."""
    return RidgeStudy(Dataset(spark, data_dir).features()).replay_lifecycle(schedule)


def house_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Cross-validate the weekly recipe, grouped by house, and return its price error on held-out houses."""
    return RidgeStudy(Dataset(spark, data_dir).features()).cross_validate_by_house(
        folds
    )


def feature_ablation(
    spark: SparkSession, data_dir: str, windows: TrainValidWindows = WINDOWS
) -> DataFrame:
    """Measure each feature's importance as the increase in the weekly recipe's validation error without it."""
    return RidgeStudy(Dataset(spark, data_dir).features()).leave_out_each_feature(
        windows
    )


def window_length_backtest(
    spark: SparkSession, data_dir: str, schedule: WeeklySchedule = MONDAYS
) -> DataFrame:
    """Compare the weekly recipe's error over all past weeks for different training window lengths."""
    return RidgeStudy(Dataset(spark, data_dir).features()).compare_window_lengths(
        schedule
    )


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multinomial logistic regression on all complete flower samples and return its coefficients."""
    return fit_logistic(
        Dataset(spark, data_dir).flowers(), FLOWER_MEASURES, "target"
    ).coefficient_table(spark)


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier and return each complete flower sample's split, predicted class and split accuracy."""
    job = ClassifierJob(spark, Scratch(spark).path("classifier"))
    report = job.run(Dataset(spark, data_dir).flowers())
    accuracy_by_split = create_map(
        *(lit(x) for pair in report.accuracy.items() for x in pair)
    )
    predictions_df = job.predictions().select(
        "sample_id", "target", "split_name", "predicted"
    )
    return predictions_df.withColumn(
        "split_accuracy", accuracy_by_split[col("split_name")]
    )


def _model_terms_df(spark: SparkSession, model: LinearModel) -> DataFrame:
    terms = [(INTERCEPT, None, None, model.intercept), *map(astuple, model.terms)]
    return create_local_df(
        spark,
        terms,
        make_schema(term=TEXT, center=DOUBLE, spread=DOUBLE, weight=DOUBLE),
    )


def _warehouse_with_empty_run_log(dataset: Dataset) -> Warehouse:
    warehouse = create_modelling_warehouse(dataset)
    for spec in RUN_LOG:
        warehouse.table(spec)
    return warehouse


def _holdout_summary(
    dataset: Dataset, valid_from: date, train: Callable[[Warehouse], TrainingReport]
) -> DataFrame:
    warehouse = create_modelling_warehouse(dataset)
    training.create_holdout_views(warehouse, valid_from)
    report = train(warehouse)
    n_dropped = len(report.run.model.terms) - len(report.run.model.weighted_terms)
    schema = make_schema(
        n_train=LONG,
        n_valid=LONG,
        dropped_features=INT,
        **dict.fromkeys(report.metrics, DOUBLE)
    )
    return create_local_df(
        dataset.spark,
        [(report.run.n_train, report.n_valid, n_dropped, *report.metrics.values())],
        schema,
    )
