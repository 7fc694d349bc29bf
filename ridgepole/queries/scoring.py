"""Queries that generate and publish price predictions."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ridgepole.frames import create_local_df
from ridgepole.functions.dates import DateRange, date_in, utc_now
from ridgepole.functions.numeric import finite_or_null_sql
from ridgepole.models.champion import resolve_champion, score_point_in_time
from ridgepole.operators.artifacts import unscaled_coefficients
from ridgepole.plans import deployment, repair, scoring
from ridgepole.plans.cycle import run_cycle
from ridgepole.plans.promotion import PROMOTED
from ridgepole.plans.training import create_holdout_views
from ridgepole.queries.defaults import (
    FEED_END,
    HOLDOUT_START,
    NIGHTLY_RUN,
    OUTAGE,
    RESCORE_PERIODS,
)
from ridgepole.queries.trial import (
    import_champion,
    create_modelling_warehouse,
    create_sandbox_warehouse,
)
from ridgepole.schemas import DELIVERY, DOUBLE, INT, KEY, LONG, TEXT, make_schema
from ridgepole.sources import layout
from ridgepole.sources.dataset import Dataset
from ridgepole.sources.layout import GOLD, MODEL_TABLES, RAW, SERVING
from ridgepole.sources.scratch import Scratch


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full history with the active champion model."""
    dataset = Dataset(spark, data_dir)
    champion = resolve_champion(
        dataset.champions(), dataset.registry(), dataset.artifacts()
    )
    return champion.score(dataset.features(), utc_now()).select(
        *KEY, "champion_run_id", "y_pred_log1p", "predicted_medv"
    )


def point_in_time_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each historical row with the model that was champion at its scheduled scoring time."""
    dataset = Dataset(spark, data_dir)
    scored_df = score_point_in_time(
        dataset.features(), dataset.champions(), dataset.registry(), dataset.artifacts()
    )
    return scored_df.select(*KEY, "champion_run_id", "predicted_medv")


def daily_scoring(
    spark: SparkSession, data_dir: str, run_time: datetime = NIGHTLY_RUN
) -> DataFrame:
    """Return the gold table after the nightly job publishes and exports predictions for the day before `run_time`."""
    warehouse = create_modelling_warehouse(
        Dataset(spark, data_dir), GOLD, SERVING, *MODEL_TABLES
    )
    scoring.daily_scoring(warehouse, run_time)
    return warehouse.table(GOLD).read()


def score_and_publish(
    spark: SparkSession, data_dir: str, periods: Sequence[DateRange] = RESCORE_PERIODS
) -> DataFrame:
    """Rescore each period and return its published row count and the resulting gold and serving table statistics."""
    warehouse = create_modelling_warehouse(
        Dataset(spark, data_dir), GOLD, SERVING, *MODEL_TABLES
    )
    rows = []
    for call_no, period in enumerate(periods, start=1):
        report = scoring.score_and_publish(warehouse, period)
        gold_count = warehouse.table(GOLD).read().count()
        stats_df = (
            warehouse.table(SERVING)
            .read()
            .selectExpr("count(*)", f"avg({finite_or_null_sql('predicted_medv')})")
        )
        rows.append(
            (
                call_no,
                report.champion_run_id,
                report.scored_rows,
                gold_count,
                *stats_df.first(),
            )
        )
    count_fields = dict.fromkeys(["scored_rows", "gold_rows", "serving_rows"], LONG)
    return create_local_df(
        spark,
        rows,
        make_schema(
            call_no=INT,
            champion_run_id=TEXT,
            **count_fields,
            mean_predicted_medv=DOUBLE,
        ),
    )


def scoring_catch_up(
    spark: SparkSession, data_dir: str, due: DateRange = OUTAGE
) -> DataFrame:
    """Backfill predictions for the unscored days in `due` and return the rows added to the gold table."""
    warehouse = create_modelling_warehouse(
        Dataset(spark, data_dir), GOLD, SERVING, *MODEL_TABLES
    )
    report = scoring.catch_up(warehouse, due)
    return warehouse.table(GOLD).read().filter(date_in(report.days)).drop("created_at")


def prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the champion's predictions for the full history and return all versions, without overwriting any."""
    warehouse = create_modelling_warehouse(
        Dataset(spark, data_dir), layout.PREDICTION_HISTORY, *MODEL_TABLES
    )
    scoring.extend_prediction_history(warehouse)
    versions_df = scoring.prediction_history(warehouse)
    return versions_df.select(
        *KEY, "champion_run_id", "predicted_medv", "version_no", "is_current"
    )


def repair_and_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late and corrected feed records to loaded days and return their keys with old and new predictions."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_sandbox_warehouse(
        dataset, RAW, layout.FEATURE_STORE, GOLD, SERVING, *MODEL_TABLES
    )
    repair.repair_and_rescore(warehouse, dataset.feed())
    return warehouse.table(layout.REPAIRS).read().drop(DELIVERY)


def ingest_retrain_score(
    spark: SparkSession, data_dir: str, day: date = FEED_END
) -> DataFrame:
    """Run a full cycle and return the day's predictions, with a `promoted` flag for the retrained challenger."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_sandbox_warehouse(dataset, RAW, layout.ARTIFACTS)
    import_champion(warehouse, dataset)
    promoted = (
        run_cycle(warehouse, dataset.feed(), day)["retrain"]["status"] == PROMOTED
    )
    gold_df = warehouse.table(GOLD).read().withColumn("promoted", lit(promoted))
    return gold_df.select(
        *KEY, "promoted", "model_name", "target_col", "y_pred_log1p", "predicted_medv"
    )


def linear_scoring_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SQL view that scores every row with the latest least-squares model."""
    return _deploy_and_read(Dataset(spark, data_dir), deployment.LEAST_SQUARES_VIEW)


def ridge_scoring_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SQL view that scores every row with the latest mean-loss ridge model, including its scaler."""
    return _deploy_and_read(Dataset(spark, data_dir), deployment.RIDGE_VIEW)


def train_and_deploy_views(
    spark: SparkSession, data_dir: str, valid_from: date = HOLDOUT_START
) -> DataFrame:
    """Retrain and deploy both price models, then join their SQL scoring views on the row key."""
    warehouse = create_modelling_warehouse(Dataset(spark, data_dir), layout.ARTIFACTS)
    create_holdout_views(warehouse, valid_from)
    deployment.train_and_deploy(warehouse)
    least_squares_df = warehouse.read(deployment.LEAST_SQUARES_VIEW.name)
    return least_squares_df.join(warehouse.read(deployment.RIDGE_VIEW.name), list(KEY))


def scoring_formula(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each valid model's SQL formula to `folder` and return its coefficients for the unscaled features."""
    artifacts_df = Dataset(spark, data_dir).artifacts()
    deployment.write_formulas(artifacts_df, folder or Scratch(spark).path("formulas"))
    return unscaled_coefficients(artifacts_df)


def _deploy_and_read(dataset: Dataset, view: deployment.ScoringView) -> DataFrame:
    warehouse = create_modelling_warehouse(dataset, layout.ARTIFACTS)
    deployment.deploy_view(warehouse, view)
    return warehouse.read(view.name)
