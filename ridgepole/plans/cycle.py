"""Entry point for the end-to-end ingest, retraining and scoring cycle."""

from datetime import date, datetime, time
from typing import Any

from pyspark.sql import DataFrame

from ridgepole.functions.dates import ONE_DAY, SCORING_DELAY, DateRange
from ridgepole.plans.ingest import HISTORY_START, daily_ingest
from ridgepole.plans.journal import Journal
from ridgepole.plans.promotion import retrain_and_promote
from ridgepole.plans.scoring import daily_scoring
from ridgepole.sources.warehouse import Warehouse

# Logical run time of a retraining on its anchor day, set after the previous day's scoring is due.
RETRAINING_TIME = time(2)


def run_cycle(
    warehouse: Warehouse,
    feed: DataFrame,
    day: date,
    history_start: date = HISTORY_START,
) -> dict[str, dict[str, Any]]:
    """Ingest data up to `day`, retrain with it as the anchor day, then score it with the resulting champion.

    Each job starts only after the previous one succeeds, and a restart resumes from the first incomplete
    job. Returns the reports of the three jobs.
    """
    warehouse.create_scoring_view()
    scoring_time = datetime.combine(day + ONE_DAY, time.min) + SCORING_DELAY
    retrain_time = datetime.combine(day, RETRAINING_TIME)
    journal = Journal(warehouse, f"cycle-{day}")
    return {
        "ingest": journal.once(
            "ingest",
            lambda: daily_ingest(warehouse, feed, DateRange(history_start, day)),
        ),
        "retrain": journal.once(
            "retrain",
            lambda: retrain_and_promote(warehouse, day, run_time=retrain_time),
        ),
        "score": journal.once("score", lambda: daily_scoring(warehouse, scoring_time)),
    }
