"""Manual release: evaluate recipes, compare the best with the champion, and publish the winner's predictions."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from ridgepole.functions.dates import DateRange, as_utc
from ridgepole.operators.champions import PromotionRule
from ridgepole.operators.windows import TrainValidWindows
from ridgepole.plans.journal import Journal
from ridgepole.plans.promotion import (
    RetrainReport,
    get_active_promotion,
    run_challenger,
)
from ridgepole.plans.scoring import ScoringReport, score_and_publish
from ridgepole.plans.training import BASELINE, WEEKLY, Recipe, TrialResult, try_recipe
from ridgepole.session import run_concurrently
from ridgepole.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ReleaseReport:
    """Trials ranked from best to worst, the promotion decision, and the winner's promotion and scoring report."""

    trials: list[TrialResult]
    decision: RetrainReport
    champion_id: str
    promoted_at: datetime
    scoring: ScoringReport


def release(
    warehouse: Warehouse,
    windows: TrainValidWindows,
    rescore_period: DateRange,
    run_time: datetime,
    recipes: Sequence[Recipe] = (BASELINE, WEEKLY),
    rule: PromotionRule = PromotionRule(),
    model_folder: str | None = None,
) -> ReleaseReport:
    """Save and log only the recipe with the lowest price RMSE (first on ties), and rescore with the resulting champion.

    `run_time` timestamps the run, any promotion and the predictions. It is also the release's idempotency key:
    a retry with the same value resumes the same run and promotes it at most once.
    """
    if not recipes:
        raise ValueError("A release needs at least one recipe")
    results = run_concurrently(
        warehouse.spark,
        *(partial(try_recipe, warehouse, windows, recipe) for recipe in recipes),
    )
    trials = sorted(results, key=lambda trial: trial.price_rmse)
    journal = Journal(warehouse, f"release-{as_utc(run_time):%Y%m%dT%H%M%S}")
    decision = run_challenger(
        warehouse,
        journal,
        windows,
        trials[0].recipe,
        rule,
        "manual release",
        run_time,
        model_folder,
    )
    active_promotion = get_active_promotion(warehouse)
    scoring = score_and_publish(warehouse, rescore_period, run_time)
    return ReleaseReport(
        trials,
        decision,
        active_promotion.champion_id,
        active_promotion.promoted_at,
        scoring,
    )
