"""Commands for scoring and for publishing predictions and models."""

from datetime import datetime
from typing import Any

from ridgepole.cli.options import (
    EXPLICIT_PERIOD,
    EXPORT_FOLDER,
    FEED,
    PERIOD,
    CommandRegistry,
    Options,
    argument,
    get_date_range,
)
from ridgepole.functions.dates import utc_now
from ridgepole.plans import deployment, scoring
from ridgepole.plans.cycle import run_cycle
from ridgepole.plans.scoring import ScoringReport
from ridgepole.sources.exports import FORMATS, export_object
from ridgepole.sources.layout import ARTIFACTS
from ridgepole.sources.warehouse import Warehouse

command = CommandRegistry()

VIEWS = {"least-squares": deployment.LEAST_SQUARES_VIEW, "ridge": deployment.RIDGE_VIEW}


@command(
    "score-daily", argument("--run-time", type=datetime.fromisoformat), EXPORT_FOLDER
)
def _score_daily(warehouse: Warehouse, options: Options) -> ScoringReport:
    """Score the day before the run time, publish the predictions and export the gold layer."""
    return scoring.daily_scoring(
        warehouse, options.run_time or utc_now(), options.export_folder
    )


@command("score", *EXPLICIT_PERIOD)
def _score(warehouse: Warehouse, options: Options) -> ScoringReport:
    """Rescore a date range and publish the predictions."""
    return scoring.score_and_publish(warehouse, get_date_range(options))


@command("catch-up", *EXPLICIT_PERIOD, EXPORT_FOLDER)
def _catch_up(warehouse: Warehouse, options: Options) -> ScoringReport:
    """Backfill predictions for the unscored dates in a date range."""
    return scoring.catch_up(
        warehouse, get_date_range(options), export_folder=options.export_folder
    )


@command("record-history", *PERIOD)
def _record_history(warehouse: Warehouse, options: Options) -> None:
    """Add the champion's predictions to the append-only prediction history."""
    scoring.extend_prediction_history(warehouse, get_date_range(options))


@command("cycle", FEED, *PERIOD)
def _run_pipeline(warehouse: Warehouse, options: Options) -> dict[str, Any]:
    """Ingest data up to the end date, retrain, and score that date."""
    return run_cycle(
        warehouse,
        warehouse.spark.read.parquet(options.feed),
        options.end,
        options.start,
    )


@command("deploy-view", argument("family", choices=VIEWS))
def _deploy_view(warehouse: Warehouse, options: Options) -> list[dict]:
    """Deploy the latest model in a model family as a SQL view, and preview it."""
    return deployment.deploy_view(warehouse, VIEWS[options.family])


@command("formulas", argument("folder", help="a new folder for the results"))
def _export_formulas(warehouse: Warehouse, options: Options) -> None:
    """Export every valid model as a SQL formula for use in other databases."""
    deployment.write_formulas(warehouse.table(ARTIFACTS).read(), options.folder)


@command(
    "export",
    argument("object", help="a table or view, as schema.object"),
    argument("--format", choices=FORMATS, default="csv"),
    EXPORT_FOLDER,
    argument("--file-name"),
)
def _export(warehouse: Warehouse, options: Options) -> dict[str, str]:
    """Export a table or view."""
    export = export_object(
        warehouse,
        options.object,
        options.format,
        options.export_folder,
        options.file_name,
    )
    return {"path": export.path}
