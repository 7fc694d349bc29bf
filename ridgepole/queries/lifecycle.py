"""Model lifecycle queries: run log inspection, evaluation, comparison and champion promotion."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, lit

from ridgepole.frames import collect_bounded, create_local_df
from ridgepole.functions.dates import DateRange, timestamp_lit
from ridgepole.functions.numeric import finite_or_null_sql
from ridgepole.models.evaluation import compare_on_same_rows, load_usable_models
from ridgepole.operators import champions, metrics, runs
from ridgepole.operators.champions import PromotionRule
from ridgepole.operators.windows import rolling_windows
from ridgepole.plans import promotion
from ridgepole.plans.release import release
from ridgepole.plans.training import BASELINE
from ridgepole.queries.defaults import AS_OF, RELEASE_RUN, STORED_DAYS, WINDOWS
from ridgepole.queries.trial import (
    import_champion,
    create_modelling_warehouse,
    create_sandbox_warehouse,
)
from ridgepole.sources.dataset import Dataset
from ridgepole.sources.layout import (
    ARTIFACTS,
    CHAMPIONS,
    GOLD,
    METRICS,
    REGISTRY,
    SERVING,
)

log = logging.getLogger(__name__)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each run's validation metrics from the prediction log, on the scale of its training target."""
    return metrics.regression_metrics(Dataset(spark, data_dir).prediction_log())


def original_scale_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's error in price units. Runs with an unsupported target are skipped with a warning."""
    predictions = Dataset(spark, data_dir).prediction_log()
    for run in collect_bounded(
        metrics.unsupported_runs(predictions), "runs with an unknown target"
    ):
        log.warning(
            "Run %s is refused: its target %r cannot be turned into a price",
            run.run_id,
            run.target_col,
        )
    return metrics.price_metrics(predictions, by=metrics.RUN_COLUMN_NAMES)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each run's absolute price error, which the mean does not show."""
    return metrics.error_quantiles(Dataset(spark, data_dir).prediction_log())


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the previous classifier's predictions against the true labels of the flower samples."""
    return metrics.classification_report(
        Dataset(spark, data_dir).flowers(), "target", "prior_guess"
    )


def lookup_run(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Return a run's logged predictions joined to its registry entry. Defaults to the latest baseline run."""
    data = Dataset(spark, data_dir)
    run_id = (
        runs.get_latest_run_id(data.registry(), BASELINE.model_name)
        if run_id is None
        else run_id
    )
    return runs.get_run_predictions(data.prediction_log(), data.registry(), run_id)


def latest_run_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest registered run for each model family."""
    return runs.latest_run_per_model(Dataset(spark, data_dir).registry())


def json_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the registry's JSON parameters, feature lists and metrics into typed columns."""
    return runs.parse_registry_json(Dataset(spark, data_dir).registry())


def run_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each known run across the prediction log, registry, model artifacts and champion history."""
    data = Dataset(spark, data_dir)
    return runs.audit_runs(
        data.prediction_log(), data.registry(), data.artifacts(), data.champions()
    )


def rank_runs(
    spark: SparkSession, data_dir: str, candidates: Sequence[str] | None = None
) -> DataFrame:
    """Rank the candidate runs by ascending price error. Defaults to all logged runs."""
    data = Dataset(spark, data_dir)
    return runs.rank_runs(data.prediction_log(), data.registry(), candidates)


def active_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active champion's promotion record and model path as a single row."""
    promotions = _read_promotions(Dataset(spark, data_dir))
    return create_local_df(
        spark, [champions.get_latest_active_promotion(promotions)], promotions.schema
    )


def compare_runs(
    spark: SparkSession, data_dir: str, rule: PromotionRule = PromotionRule()
) -> DataFrame:
    """Compare each run with the previous run in its model family using the promotion rule."""
    data = Dataset(spark, data_dir)
    return champions.compare_successive(data.prediction_log(), data.registry(), rule)


def compare_to_champion(
    spark: SparkSession, data_dir: str, rule: PromotionRule = PromotionRule()
) -> DataFrame:
    """Report which logged runs qualify to replace the active champion, without promoting any."""
    data = Dataset(spark, data_dir)
    return champions.compare_all_to(
        data.prediction_log(),
        champions.get_latest_active_promotion(_read_promotions(data)).run_id,
        rule,
    )


def same_rows_comparison(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = WINDOWS.valid,
    rule: PromotionRule = PromotionRule(),
) -> DataFrame:
    """Evaluate all usable registered models on the same rows in `period` and compare them with the champion."""
    data = Dataset(spark, data_dir)
    models = load_usable_models(data.registry(), data.artifacts())
    champion_run_id = champions.get_latest_active_promotion(
        _read_promotions(data)
    ).run_id
    return compare_on_same_rows(
        data.features().filter(period.holds()), models, champion_run_id, rule
    )


def promotion_replay(
    spark: SparkSession, data_dir: str, rule: PromotionRule = PromotionRule()
) -> DataFrame:
    """Simulate the champion history by replaying all registered runs through the promotion rule alone."""
    data = Dataset(spark, data_dir)
    return champions.replay_promotions(data.prediction_log(), data.registry(), rule)


def promote_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending manual promotion requests and return the updated champion history."""
    data = Dataset(spark, data_dir)
    warehouse = create_sandbox_warehouse(data, CHAMPIONS, REGISTRY)
    promotion.apply_requests(warehouse, data.promotion_requests())
    return warehouse.table(CHAMPIONS).read()


def retrain_and_promote(
    spark: SparkSession, data_dir: str, anchor: date = AS_OF
) -> DataFrame:
    """Run the weekly retraining and return its outcome with the resulting count of active champion rows."""
    data = Dataset(spark, data_dir)
    warehouse = create_modelling_warehouse(data)
    import_champion(warehouse, data)
    report = promotion.retrain_and_promote(warehouse, anchor)
    active_row_count = warehouse.table(CHAMPIONS).read().filter("is_active").count()
    return (
        warehouse.table(METRICS)
        .read()
        .filter(col("run_id") == report.challenger_run_id)
        .select(
            lit(report.status).alias("status"),
            lit(report.champion_run_id).alias("champion_run_id"),
            "n_train",
            "n_valid",
            lit(report.challenger_rmse).alias("challenger_rmse"),
            lit(report.champion_rmse).alias("champion_rmse"),
            lit(report.cutoff_rmse).alias("cutoff_rmse"),
            lit(active_row_count).cast("long").alias("active_rows"),
        )
    )


def trial_and_release(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RELEASE_RUN,
    rescored: DateRange = STORED_DAYS,
) -> DataFrame:
    """Run a manual release and report the RMSE of both recipes and the champion, the winner and serving statistics."""
    data = Dataset(spark, data_dir)
    warehouse = create_modelling_warehouse(data, GOLD, SERVING, ARTIFACTS)
    import_champion(warehouse, data)
    report = release(
        warehouse,
        rolling_windows(run_time),
        rescored,
        run_time,
        model_folder=warehouse.path("releases"),
    )
    best, runner_up = report.trials
    return (
        warehouse.table(SERVING)
        .read()
        .agg(
            lit(best.recipe.model_name).alias("challenger_model_name"),
            lit(report.decision.challenger_rmse).alias("challenger_rmse"),
            lit(runner_up.price_rmse).alias("runner_up_rmse"),
            lit(report.decision.champion_rmse).alias("champion_rmse"),
            lit(report.decision.status).alias("status"),
            lit(report.champion_id).alias("champion_id"),
            timestamp_lit(report.promoted_at).alias("promoted_at"),
            lit(report.scoring.model_name).alias("winner_model_name"),
            lit(report.scoring.target_col).alias("winner_target_col"),
            lit(report.scoring.scored_rows).cast("long").alias("scored_rows"),
            avg(expr(finite_or_null_sql("predicted_medv"))).alias(
                "mean_predicted_medv"
            ),
        )
    )


def _read_promotions(data: Dataset) -> DataFrame:
    return champions.registered_promotions(data.champions(), data.registry())
