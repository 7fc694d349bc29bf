"""Champion/challenger model comparison and promotion history."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lag, lit, struct, when

from ridgepole.errors import NoChampionError
from ridgepole.frames import collect_bounded, create_local_df
from ridgepole.functions.dates import timestamp_lit
from ridgepole.operators.metrics import price_errors, price_metrics
from ridgepole.operators.runs import get_run_errors
from ridgepole.schemas import BOOLEAN, CHAMPIONS, DOUBLE, INT, TEXT, make_schema

DEFAULT_REASON = "manual promotion"


class Decision(NamedTuple):
    """The promotion decision for one candidate, including the resulting champion."""

    candidate: Any
    rmse: float
    cutoff: float | None
    promoted: bool
    champion: Any


@dataclass(frozen=True)
class PromotionRule:
    """Require a relative RMSE improvement strictly above a threshold, so noise does not trigger promotions."""

    improvement: float = 0.05

    @property
    def factor(self) -> float:
        """The fraction of the champion's RMSE that a challenger must stay below."""
        return 1 - self.improvement

    def decide(self, pairs: DataFrame) -> DataFrame:
        """Apply the rule to pairs of `challenger` and `champion` structs, each with a run ID and price metrics."""
        metrics = pairs.select(
            col("challenger.run_id").alias("challenger_run_id"),
            col("champion.run_id").alias("champion_run_id"),
            *(
                col(f"{role}.{metric}_medv").alias(f"{role}_{metric}")
                for role in ("challenger", "champion")
                for metric in ("mae", "rmse")
            ),
            (col("champion.rmse_medv") * self.factor).alias("cutoff_rmse"),
        )
        decisions = metrics.withColumn(
            "qualifies", expr("challenger_rmse < cutoff_rmse")
        )
        return decisions.withColumn(
            "winner_run_id", expr("if(qualifies, challenger_run_id, champion_run_id)")
        )

    def replay(self, candidates: Iterable[tuple[Any, float]]) -> Iterator[Decision]:
        """Yield a decision for each (candidate, RMSE) pair in order. The first candidate is always promoted."""
        champion = cutoff = None
        for candidate, rmse in candidates:
            promoted = cutoff is None or rmse < cutoff
            yield Decision(
                candidate, rmse, cutoff, promoted, candidate if promoted else champion
            )
            if promoted:
                champion, cutoff = candidate, rmse * self.factor


def registered_promotions(champions: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the champion history for registered runs, with `model_path` from the registry."""
    registered = champions.join(registry.select("run_id", "model_path"), "run_id")
    return registered.select(*CHAMPIONS.names, "model_path")


def get_latest_active_promotion(promotions: DataFrame) -> Row:
    """Return the latest active promotion, breaking ties by highest ID. Raise `NoChampionError` if none is active."""
    latest = (
        promotions.filter("is_active")
        .orderBy(desc("promoted_at"), desc("champion_id"))
        .first()
    )
    if latest is None:
        raise NoChampionError(
            "No registered run is the active champion; promote one first"
        )
    return latest


def compare_runs(
    predictions: DataFrame,
    challenger: str,
    champion: str,
    rule: PromotionRule = PromotionRule(),
) -> Row:
    """Compare two runs, each on its own predictions, and return the decision with the winner's model and target."""
    run_errors = get_run_errors(predictions, [challenger, champion])
    pair = run_errors.agg(
        *(
            F.max(when(col("run_id") == run_id, struct("*"))).alias(role)
            for role, run_id in (("challenger", challenger), ("champion", champion))
        )
    )
    decision = rule.decide(pair).first()
    winner = (
        price_errors(predictions)
        .filter(col("run_id") == decision.winner_run_id)
        .first()
    )
    return Row(
        **decision.asDict(),
        winner_model_name=winner.model_name,
        winner_target_col=winner.target_col,
    )


def compare_all_to(
    predictions: DataFrame, champion: str, rule: PromotionRule = PromotionRule()
) -> DataFrame:
    """Compare every other logged run to the champion. Raise if the champion has no valid predictions."""
    champion_metrics = get_run_errors(predictions, [champion]).first().asDict()
    pairs = price_metrics(predictions.filter(col("run_id") != champion)).select(
        struct("*").alias("challenger"),
        struct(
            *(lit(value).alias(name) for name, value in champion_metrics.items())
        ).alias("champion"),
    )
    return rule.decide(pairs)


def compare_successive(
    predictions: DataFrame, registry: DataFrame, rule: PromotionRule = PromotionRule()
) -> DataFrame:
    """Compare each registered run to the previous run with the same model name."""
    runs = _dated_run_metrics(predictions, registry).withColumn(
        "challenger", struct("run_id", "mae_medv", "rmse_medv")
    )
    previous_run = lag("challenger").over(
        Window.partitionBy("model_name").orderBy("created_at", "run_id")
    )
    return rule.decide(
        runs.withColumn("champion", previous_run).filter("champion IS NOT NULL")
    )


def replay_promotions(
    predictions: DataFrame, registry: DataFrame, rule: PromotionRule = PromotionRule()
) -> DataFrame:
    """Simulate the champion history by applying the rule to all registered runs in chronological order.

    Spark aggregates the predictions to one RMSE per run. Only the decisions run sequentially, as each depends on the last.
    """
    run_metrics = _dated_run_metrics(predictions, registry).select(
        "created_at", "run_id", "rmse_medv"
    )
    runs = sorted(collect_bounded(run_metrics, "registered runs"))
    steps = enumerate(rule.replay((run.run_id, run.rmse_medv) for run in runs), start=1)
    return create_local_df(
        predictions.sparkSession,
        [
            (
                step.candidate,
                step_no,
                step.rmse,
                step.cutoff,
                step.promoted,
                step.champion,
            )
            for step_no, step in steps
        ],
        make_schema(
            run_id=TEXT,
            step_no=INT,
            rmse_medv=DOUBLE,
            cutoff_rmse=DOUBLE,
            promoted=BOOLEAN,
            champion_run_id=TEXT,
        ),
    )


def as_promotions(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Convert promotion requests for registered runs to active history rows, keeping `request_id`.

    `champion_id` is a deterministic hash of the request, so previously applied requests can be detected.
    """
    digest = "md5(concat_ws('/', request_id, run_id, requested_at))"
    return requests.join(
        registry.select("run_id", "model_name", "target_col"), "run_id"
    ).select(
        expr(
            f"regexp_replace({digest}, '(.{{8}})(.{{4}})(.{{4}})(.{{4}})', '$1-$2-$3-$4-') AS champion_id"
        ),
        "run_id",
        "model_name",
        "target_col",
        col("requested_at").alias("promoted_at"),
        col("requested_at").alias("active_from"),
        lit(None).cast("timestamp_ntz").alias("active_to"),
        coalesce("reason", lit(DEFAULT_REASON)).alias("promotion_reason"),
        lit(True).alias("is_active"),
        "request_id",
    )


def extend_history(champions: DataFrame, promotions: DataFrame) -> DataFrame:
    """Append promotions to the history in time and request ID order, each closing all previously active rows."""
    history = champions.unionByName(promotions, allowMissingColumns=True)
    requested_at = when(col("request_id").isNotNull(), col("promoted_at"))
    newer_rows = Window.orderBy(
        requested_at.desc_nulls_last(), desc("request_id")
    ).rowsBetween(Window.unboundedPreceding, -1)
    with_closed_at = history.withColumn(
        "closed_at", when(col("is_active"), F.min(requested_at).over(newer_rows))
    )
    updated_history = with_closed_at.withColumns(
        {
            "active_to": coalesce("closed_at", "active_to"),
            "is_active": expr("is_active AND closed_at IS NULL"),
        }
    )
    return updated_history.select(*CHAMPIONS.names)


def close_history(champions: DataFrame, closed_at: datetime) -> DataFrame:
    """Deactivate all active history rows and set their `active_to` to `closed_at`."""
    active_to = when(col("is_active"), timestamp_lit(closed_at)).otherwise(
        col("active_to")
    )
    return champions.withColumns({"active_to": active_to, "is_active": lit(False)})


def _dated_run_metrics(predictions: DataFrame, registry: DataFrame) -> DataFrame:
    dated_runs = registry.filter("created_at IS NOT NULL").select(
        "run_id", "model_name", "created_at"
    )
    return price_metrics(predictions).join(dated_runs, "run_id")
