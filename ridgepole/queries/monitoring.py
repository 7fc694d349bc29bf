"""Monitoring queries for data loads, published predictions and training data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ridgepole.frames import union_all
from ridgepole.functions.dates import DateRange
from ridgepole.models import champion
from ridgepole.models.linear import predict
from ridgepole.models.regression import correlations
from ridgepole.operators import coverage, profiling, reconciliation
from ridgepole.operators.windows import WeeklySchedule
from ridgepole.plans.checkup import check_warehouse
from ridgepole.plans.ingest import daily_ingest
from ridgepole.plans.scoring import daily_scoring
from ridgepole.queries.defaults import DELIVERED_DAYS, MONDAYS, NIGHTLY_RUN, STORED_DAYS
from ridgepole.queries.trial import create_sandbox_warehouse
from ridgepole.schemas import FEATURES, KEY, LOG_PRICE, PRICE, VALUES
from ridgepole.sources.dataset import Dataset
from ridgepole.sources.layout import (
    BRONZE,
    FEATURE_STORE,
    GOLD,
    MODEL_TABLES,
    RAW,
    SERVING,
)

DAILY_TABLES = (
    "housing_feed",
    "daily_housing_raw",
    "housing_predictions_daily",
    "validation_predictions",
)


def morning_check(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = STORED_DAYS,
    run_time: datetime = NIGHTLY_RUN,
) -> DataFrame:
    """Run the nightly load and scoring, then return the latest daily row counts for the six warehouse layers."""
    data = Dataset(spark, data_dir)
    warehouse = create_sandbox_warehouse(
        data, RAW, FEATURE_STORE, BRONZE, GOLD, SERVING, *MODEL_TABLES
    )
    warehouse.create_scoring_view()
    daily_ingest(warehouse, data.feed(), period)
    daily_scoring(warehouse, run_time)
    return check_warehouse(warehouse).layers


def date_coverage(spark: SparkSession, data_dir: str, days: int = 5) -> DataFrame:
    """Return row counts for the latest dates in each daily input table."""
    return coverage.latest_days(_read_daily_tables(Dataset(spark, data_dir)), days)


def high_water_mark(
    spark: SparkSession, data_dir: str, period: DateRange = STORED_DAYS
) -> DataFrame:
    """Return the high-water mark of each daily table."""
    return coverage.high_water_marks(
        _read_daily_tables(Dataset(spark, data_dir)), period
    )


def missing_dates(
    spark: SparkSession, data_dir: str, period: DateRange = DELIVERED_DAYS
) -> DataFrame:
    """Return the dates in `period` that have no rows in the raw table."""
    return coverage.missing_dates(Dataset(spark, data_dir).raw(), period)


def unprocessed_dates(
    spark: SparkSession, data_dir: str, period: DateRange = DELIVERED_DAYS
) -> DataFrame:
    """Return the dates pending at each `stage`: delivered but not loaded, or loaded but not scored."""
    data = Dataset(spark, data_dir)
    stages = {"load": (data.feed(), data.raw()), "score": (data.raw(), data.gold())}
    return union_all(
        coverage.unprocessed_dates(upstream, downstream, period).select(
            lit(stage).alias("stage"), "*"
        )
        for stage, (upstream, downstream) in stages.items()
    )


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's late-arriving rows, which missed their scheduled nightly scoring run."""
    return coverage.load_latency(Dataset(spark, data_dir).raw())


def preview_top_k(
    spark: SparkSession, data_dir: str, count: int = coverage.PREVIEW_ROWS
) -> DataFrame:
    """Return the latest `count` published predictions."""
    return coverage.preview_latest_rows(
        Dataset(spark, data_dir).gold().select(*KEY, "model_name", "predicted_medv"),
        count,
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the raw table by date to detect partial loads and missed corrections."""
    data = Dataset(spark, data_dir)
    return reconciliation.reconcile_feed(data.feed(), data.raw())


def scoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each date for unscored rows and orphaned predictions."""
    data = Dataset(spark, data_dir)
    return reconciliation.scoring_coverage(data.raw(), data.gold())


def production_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and trailing-week error of published predictions against observed prices."""
    data = Dataset(spark, data_dir)
    return reconciliation.production_error(data.gold(), data.raw())


def error_by_price_band(
    spark: SparkSession, data_dir: str, width: float = reconciliation.PRICE_BAND
) -> DataFrame:
    """Compute each champion's error and bias by predicted price band to detect a poor fit at low or high prices."""
    data = Dataset(spark, data_dir)
    return reconciliation.error_by_price_band(data.gold(), data.raw(), width)


def prediction_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each day's published predictions to their model run and check it against the champion history."""
    data = Dataset(spark, data_dir)
    return champion.prediction_provenance(
        data.gold(), data.champions(), data.registry()
    )


def rescoring_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how rescoring with the active champion would change each day's published predictions. Read-only."""
    data = Dataset(spark, data_dir)
    active_champion = champion.resolve_champion(
        data.champions(), data.registry(), data.artifacts()
    )
    return reconciliation.rescoring_impact(
        data.gold(), predict(data.features(), active_champion.model)
    )


def incomplete_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, by month, which columns cause rows to be dropped from training."""
    return profiling.incomplete_rows_by_month(
        Dataset(spark, data_dir).features(), [*FEATURES, LOG_PRICE]
    )


def approx_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the monthly distribution of each measure and the price to detect bad loads and drift."""
    return profiling.distributions_by_month(Dataset(spark, data_dir).raw(), VALUES)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the price to detect collinearity."""
    return correlations(Dataset(spark, data_dir).features(), [*FEATURES, PRICE])


def feature_drift(
    spark: SparkSession, data_dir: str, schedule: WeeklySchedule = MONDAYS
) -> DataFrame:
    """Measure feature drift between the training and validation windows of each retraining run."""
    return profiling.feature_drift(
        Dataset(spark, data_dir).features(), FEATURES, schedule
    )


def validation_leakage(
    spark: SparkSession, data_dir: str, schedule: WeeklySchedule = MONDAYS
) -> DataFrame:
    """Measure how much of each retraining run's validation data comes from houses also in its training window."""
    return profiling.validation_leakage(Dataset(spark, data_dir).raw(), schedule)


def approx_window_houses(
    spark: SparkSession, data_dir: str, schedule: WeeklySchedule = MONDAYS
) -> DataFrame:
    """Estimate the number of distinct houses in the training window of each retraining run."""
    return profiling.houses_per_window(Dataset(spark, data_dir).raw(), schedule)


def _read_daily_tables(data: Dataset) -> dict[str, DataFrame]:
    return {name: data.read(name) for name in DAILY_TABLES}
