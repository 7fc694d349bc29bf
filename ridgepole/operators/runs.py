"""Queries over the run registry and prediction log to look up, parse, rank and audit training runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    lit,
    row_number,
    zeroifnull,
)

from ridgepole.errors import UnknownRunError
from ridgepole.frames import collect_bounded, create_local_df
from ridgepole.functions.json_values import (
    as_date,
    as_number,
    parse_object_fields,
    parse_string_array,
)
from ridgepole.operators.artifacts import is_valid_model
from ridgepole.operators.metrics import price_metrics
from ridgepole.schemas import KEY

WINDOW_PARAMS = ("train_start_dt", "train_end_dt", "valid_start_dt", "valid_end_dt")
REPORTED_METRICS = ("mae", "rmse", "r2")


def get_registered_run(registry: DataFrame, run_id: str) -> Row:
    """Return the registry row for a run. Raises `UnknownRunError` if the run is not registered."""
    run = registry.filter(col("run_id") == run_id).first()
    if run is None:
        raise UnknownRunError(f"Run {run_id!r} is not registered")
    return run


def get_run_predictions(
    prediction_log: DataFrame, registry: DataFrame, run_id: str
) -> DataFrame:
    """Return a run's logged predictions with its `model_path` and `params_json` added."""
    run = get_registered_run(registry, run_id)
    predictions = prediction_log.filter(col("run_id") == run_id)
    if predictions.isEmpty():
        raise UnknownRunError(f"Run {run_id!r} has no logged predictions")
    return predictions.withColumns(
        {name: lit(run[name]).cast("string") for name in ("model_path", "params_json")}
    )


def latest_run_per_model(registry: DataFrame) -> DataFrame:
    """Return each model family's latest run and its run count, `family_runs`. Ties go to the lowest run id."""
    by_family = Window.partitionBy("model_name")
    recency_rank = row_number().over(
        by_family.orderBy(desc_nulls_last("created_at"), "run_id")
    )
    ranked = registry.withColumns(
        {"family_runs": count("*").over(by_family), "age": recency_rank}
    )
    latest_runs = ranked.filter("age = 1")
    return latest_runs.select(
        "model_name", "run_id", "target_col", "model_path", "created_at", "family_runs"
    )


def get_latest_run_id(registry: DataFrame, model_name: str) -> str:
    """Return the id of a model family's latest run. Raises `UnknownRunError` if the family has no runs."""
    latest_run = latest_run_per_model(
        registry.filter(col("model_name") == model_name)
    ).first()
    if latest_run is None:
        raise UnknownRunError(f"No run of {model_name!r} is registered")
    return latest_run.run_id


def parse_registry_json(registry: DataFrame) -> DataFrame:
    """Parse the registry's JSON parameters, feature lists and metrics into typed columns."""
    parsed = registry.select(
        "run_id",
        parse_object_fields(col("params_json"), ["alpha", *WINDOW_PARAMS]).alias(
            "params"
        ),
        parse_string_array(col("feature_list_json")).alias("features"),
        parse_object_fields(col("metrics_json"), REPORTED_METRICS).alias("metrics"),
    )
    params = col("params")
    metrics = col("metrics")
    return parsed.select(
        "run_id",
        as_number(params["alpha"]).alias("alpha"),
        *(as_date(params[name]).alias(name) for name in WINDOW_PARAMS),
        array_join("features", ",").alias("feature_names"),
        array_size("features").alias("feature_count"),
        *(as_number(metrics[name]).alias(name) for name in REPORTED_METRICS),
    )


def get_run_errors(prediction_log: DataFrame, run_ids: Sequence[str]) -> DataFrame:
    """Eagerly compute the runs' price error metrics. Raises `UnknownRunError` if any has no usable predictions."""
    if not run_ids:
        raise ValueError("At least one run is needed")
    metrics = price_metrics(prediction_log.filter(col("run_id").isin(*run_ids)))
    metric_rows = collect_bounded(metrics, "runs")
    missing_ids = sorted(set(run_ids) - {row.run_id for row in metric_rows})
    if missing_ids:
        raise UnknownRunError(
            f"No usable predictions are logged for {', '.join(missing_ids)}"
        )
    return create_local_df(prediction_log.sparkSession, metric_rows, metrics.schema)


def rank_runs(
    prediction_log: DataFrame,
    registry: DataFrame,
    candidates: Sequence[str] | None = None,
) -> DataFrame:
    """Rank the candidates, or all logged runs, by RMSE in price units. The current champion gets no preference."""
    metrics = (
        price_metrics(prediction_log)
        if candidates is None
        else get_run_errors(prediction_log, candidates)
    )
    joined = metrics.join(registry.select("run_id", "model_name"), "run_id", "left")
    rank = row_number().over(Window.orderBy("rmse_medv", "run_id"))
    ranked = joined.select(
        "run_id", "model_name", "mae_medv", "rmse_medv", rank.alias("run_rank")
    )
    return ranked.withColumn("is_best", col("run_rank") == 1)


def audit_runs(
    prediction_log: DataFrame,
    registry: DataFrame,
    artifacts: DataFrame,
    champions: DataFrame,
) -> DataFrame:
    """Audit every run referenced in any table for partial logging, duplicate predictions or an unusable model."""
    prediction_counts = prediction_log.groupBy("run_id").agg(
        count("*").alias("prediction_rows"),
        (count("*") - count_distinct(*KEY)).alias("surplus_rows"),
    )
    promotion_counts = champions.groupBy("run_id").agg(count("*").alias("promotions"))
    model_validity = artifacts.select("model_path", is_valid_model().alias("sound"))
    artifact_states = registry.join(model_validity, "model_path", "left").selectExpr(
        "run_id",
        """CASE WHEN model_path IS NULL THEN 'unsaved' WHEN sound IS NULL THEN 'missing'
                WHEN sound THEN 'sound' ELSE 'unsound' END AS artifact_state""",
    )
    runs = artifact_states.join(prediction_counts, "run_id", "full").join(
        promotion_counts, "run_id", "full"
    )
    return runs.select(
        "run_id",
        col("artifact_state").isNotNull().alias("registered"),
        *(
            zeroifnull(name).alias(name)
            for name in ("prediction_rows", "surplus_rows", "promotions")
        ),
        "artifact_state",
    )
