"""Data preparation queries: feature engineering, sampling, splitting and scaling."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ridgepole.functions.dates import DateRange
from ridgepole.models import regression
from ridgepole.operators import columns, sampling, windows
from ridgepole.operators.numbering import with_position
from ridgepole.queries.defaults import AS_OF, WEEKLY_RUN, WINDOWS
from ridgepole.queries.trial import create_modelling_warehouse
from ridgepole.schemas import DAY, FEATURES, HOUSE, KEY, LOG_PRICE, PRICE
from ridgepole.sources.dataset import Dataset
from ridgepole.sources.layout import FEATURES_TODAY_VIEW, TARGET_TODAY_VIEW
from ridgepole.sources.scratch import Scratch


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history with the five engineered features and the log target."""
    return Dataset(spark, data_dir).features()


def design_matrix(
    spark: SparkSession,
    data_dir: str,
    target: str = LOG_PRICE,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Return a feature array and a label for each complete historical row."""
    return columns.design_matrix(Dataset(spark, data_dir).features(), target, features)


def features_today(
    spark: SparkSession, data_dir: str, today: date | None = AS_OF
) -> DataFrame:
    """Return the view of one day's features, without targets. If `today` is None, it tracks the current date."""
    return _read_day_view(Dataset(spark, data_dir), FEATURES_TODAY_VIEW, today)


def target_today(
    spark: SparkSession, data_dir: str, today: date | None = AS_OF
) -> DataFrame:
    """Return the view of one day's observed prices. If `today` is None, it tracks the current date."""
    return _read_day_view(Dataset(spark, data_dir), TARGET_TODAY_VIEW, today)


def ordered_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row with its zero-based `row_position` in key order."""
    raw_df = Dataset(spark, data_dir).raw().select(*KEY, "id", PRICE)
    return with_position(raw_df, [*KEY, "id"], "row_position", Scratch(spark))


def daily_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = sampling.DAILY_SAMPLE_SIZE,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Return a reproducible, fixed-size sample for each day in the raw table."""
    sample_df = sampling.daily_sample(Dataset(spark, data_dir).raw(), "id", size, seed)
    return sample_df.select(DAY, "draw_no", "day_seed", HOUSE, PRICE)


def rolling_split(
    spark: SparkSession, data_dir: str, run_time: datetime = WEEKLY_RUN
) -> DataFrame:
    """Assign each raw row to a retraining run's training window, its validation window, or neither."""
    return windows.rolling_split(Dataset(spark, data_dir).raw().select(*KEY), run_time)


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = sampling.SEED
) -> DataFrame:
    """Split the labelled flower samples 80/20, preserving exact class proportions."""
    labelled_df = Dataset(spark, data_dir).flowers().select("sample_id", "target")
    return sampling.stratified_split(labelled_df, "sample_id", "target", seed=seed)


def standardize(
    spark: SparkSession,
    data_dir: str,
    training: DateRange = WINDOWS.train,
    sample_deviation: bool = False,
) -> DataFrame:
    """Convert all historical features to z-scores, using statistics from the complete training rows only."""
    features_df = Dataset(spark, data_dir).features()
    moments = regression.training_moments(
        features_df.filter(training.holds()), FEATURES, LOG_PRICE
    )
    return regression.standardize(
        features_df, FEATURES, moments, sample_deviation
    ).drop(*FEATURES, PRICE, LOG_PRICE)


def _read_day_view(dataset: Dataset, view: str, today: date | None) -> DataFrame:
    warehouse = create_modelling_warehouse(dataset)
    warehouse.create_today_views(today)
    return warehouse.read(view)
