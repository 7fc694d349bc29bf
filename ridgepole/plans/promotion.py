"""Promote models to production, manually or through weekly retraining."""

import logging
from dataclasses import asdict, dataclass, fields
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from ridgepole.frames import create_local_df
from ridgepole.functions.dates import as_utc, to_utc_date, utc_now
from ridgepole.operators import champions
from ridgepole.operators.champions import DEFAULT_REASON, PromotionRule
from ridgepole.operators.runs import get_registered_run
from ridgepole.operators.windows import TrainValidWindows, rolling_windows
from ridgepole.plans.journal import Journal
from ridgepole.plans.training import WEEKLY, Recipe, train_windowed
from ridgepole.schemas import PROMOTION_REQUESTS
from ridgepole.sources.layout import (
    CHAMPIONS,
    PREDICTION_LOG,
    REFUSED_REQUESTS,
    REGISTRY,
)
from ridgepole.sources.table import TableSpec
from ridgepole.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PROMOTED = "promoted"
KEPT = "kept_existing_champion"


@dataclass(frozen=True)
class PromotionReport:
    """Counts of requests applied and of requests quarantined for referencing an unregistered run."""

    applied: int
    refused: int


@dataclass(frozen=True)
class RetrainReport:
    """The promotion decision for a challenger. `champion_run_id` is the champion it was evaluated against."""

    status: str
    challenger_run_id: str
    champion_run_id: str
    challenger_rmse: float
    champion_rmse: float
    cutoff_rmse: float
    winner_run_id: str
    winner_model_name: str
    winner_target_col: str


def get_active_promotion(warehouse: Warehouse) -> Row:
    """Return the active champion history row with its `model_path`. Raise an error if there is none."""
    history_df = warehouse.table(CHAMPIONS).read()
    registry_df = warehouse.table(REGISTRY).read()
    return champions.get_latest_active_promotion(
        champions.registered_promotions(history_df, registry_df)
    )


def apply_requests(warehouse: Warehouse, requests: DataFrame) -> PromotionReport:
    """Promote the requested runs in chronological order, without a quality check. Each request is applied once.

    Old rows are closed and new ones opened in a single write, so there is always an active champion. Requests
    for unregistered runs are quarantined in `ml.refused_requests`.
    """
    history = warehouse.table(CHAMPIONS)
    registry_df = warehouse.table(REGISTRY).read()
    history.finish_rewrite()
    n_refused = (
        warehouse.table(REFUSED_REQUESTS)
        .insert_new(requests.join(registry_df, "run_id", "left_anti"))
        .offered
    )
    if n_refused:
        log.warning(
            "%d promotion requests name no registered run; see %s",
            n_refused,
            REFUSED_REQUESTS.full_name,
        )
    new_promotions_df = champions.as_promotions(requests, registry_df).join(
        history.read(), "champion_id", "left_anti"
    )
    n_applied = new_promotions_df.count()
    if n_applied:
        history.replace_all(champions.extend_history(history.read(), new_promotions_df))
    return PromotionReport(n_applied, n_refused)


def promote(
    warehouse: Warehouse,
    run_id: str,
    reason: str = DEFAULT_REASON,
    time: datetime | None = None,
) -> Row:
    """Promote a registered run to champion, effective at `time` (default: now), and return its new history row."""
    history = warehouse.table(CHAMPIONS)
    registry_df = warehouse.table(REGISTRY).read()
    get_registered_run(registry_df, run_id)
    request = (uuid4().int % 2**63, run_id, as_utc(time or utc_now()), reason)
    promotion_df = champions.as_promotions(
        create_local_df(warehouse.spark, [request], PROMOTION_REQUESTS), registry_df
    )
    history.finish_rewrite()
    history.replace_all(champions.extend_history(history.read(), promotion_df))
    return promotion_df.drop("request_id").first()


def retire_champion(warehouse: Warehouse, time: datetime | None = None) -> None:
    """Remove the champion from production without a replacement. Scoring fails until the next promotion."""
    history = warehouse.table(CHAMPIONS)
    history.replace_all(champions.close_history(history.read(), time or utc_now()))


def retrain_and_promote(
    warehouse: Warehouse,
    anchor: date,
    recipe: Recipe = WEEKLY,
    rule: PromotionRule = PromotionRule(),
    run_time: datetime | None = None,
) -> RetrainReport:
    """Run weekly retraining: train a challenger on the anchor day's windows and promote it if it satisfies `rule`.

    The run and any promotion are timestamped with `run_time`, which defaults to the time of the first attempt.
    A retry with the same anchor day and recipe resumes the same run and promotes it at most once.
    """
    journal = Journal(warehouse, f"retrain-{to_utc_date(anchor)}")
    return run_challenger(
        warehouse,
        journal,
        rolling_windows(anchor),
        recipe,
        rule,
        "weekly retraining",
        run_time,
    )


def run_challenger(
    warehouse: Warehouse,
    journal: Journal,
    windows: TrainValidWindows,
    recipe: Recipe,
    rule: PromotionRule,
    trigger: str,
    run_time: datetime | None = None,
    model_folder: str | None = None,
) -> RetrainReport:
    """Train and log a challenger, then promote it only if it qualifies. Retries resume from the journal."""
    warehouse.table(CHAMPIONS).finish_rewrite()
    champion_run_id = get_active_promotion(warehouse).run_id
    attempt = journal.read("challenger")
    if not attempt or attempt["recipe"] != repr(recipe):
        attempt = {
            "run_id": str(uuid4()),
            "recipe": repr(recipe),
            "time": str(as_utc(run_time or utc_now())),
        }
        journal.write("challenger", attempt)
    challenger_run_id = attempt["run_id"]
    started_at = datetime.fromisoformat(attempt["time"])
    if not _contains_run(warehouse, REGISTRY, challenger_run_id):
        train_windowed(
            warehouse,
            windows,
            recipe,
            model_folder=model_folder,
            run_id=challenger_run_id,
            run_time=started_at,
        )

    saved_decision = journal.read(f"decision-{challenger_run_id}")
    if saved_decision and _contains_run(warehouse, CHAMPIONS, challenger_run_id):
        return RetrainReport(**saved_decision)
    comparison = champions.compare_runs(
        warehouse.table(PREDICTION_LOG).read(), challenger_run_id, champion_run_id, rule
    )
    report_fields = {
        field.name: comparison[field.name]
        for field in fields(RetrainReport)
        if field.name in comparison
    }
    report = RetrainReport(
        status=PROMOTED if comparison.qualifies else KEPT, **report_fields
    )
    journal.write(f"decision-{challenger_run_id}", asdict(report))
    if comparison.qualifies:
        reason = f"{trigger}: RMSE {report.challenger_rmse:.4f} is below the cutoff {report.cutoff_rmse:.4f}"
        promote(warehouse, challenger_run_id, reason, started_at)
    log.info("Challenge: %s", report)
    return report


def _contains_run(warehouse: Warehouse, spec: TableSpec, run_id: str) -> bool:
    return not warehouse.table(spec).read().filter(col("run_id") == run_id).isEmpty()
