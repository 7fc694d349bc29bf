"""Commands for warehouse health checks, reporting and model monitoring."""

import inspect
from dataclasses import replace

from pyspark.sql import DataFrame

from ridgepole.cli.options import (
    EXPORT_FOLDER,
    INTERVAL,
    PERIOD,
    CommandRegistry,
    Options,
    argument,
    get_date_range,
)
from ridgepole.plans.checkup import CHECKED_DAYS, HealthCheckReport, check_warehouse
from ridgepole.plans.reports import Reports
from ridgepole.sources.warehouse import Warehouse
from ridgepole.streaming import monitors
from ridgepole.streaming.runner import StreamOptions

command = CommandRegistry()

REPORTS = {
    name.replace("_", "-"): method
    for name, method in inspect.getmembers(Reports, inspect.isfunction)
    if not name.startswith("_")
}


@command("check", argument("--days", type=int, default=CHECKED_DAYS), EXPORT_FOLDER)
def _health_check(warehouse: Warehouse, options: Options) -> HealthCheckReport:
    """Run the daily health check: row counts for each layer's latest dates, and export status."""
    report = check_warehouse(warehouse, options.days, options.export_folder)
    return replace(report, layers=report.layers.orderBy("layer", "recency"))


@command(
    "report",
    argument("name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)),
    *PERIOD
)
def _report(warehouse: Warehouse, options: Options) -> DataFrame:
    """Report on loads, predictions, features or models for a date range."""
    report_df = REPORTS[options.name](Reports(warehouse, get_date_range(options)))
    return report_df.orderBy(*report_df.columns)


@command(
    "stream-errors", argument("prediction_inbox"), argument("price_inbox"), INTERVAL
)
def _stream_errors(warehouse: Warehouse, options: Options) -> None:
    """Join the prediction and price streams and update the weekly error metrics."""
    input_dirs = options.prediction_inbox, options.price_inbox
    monitors.stream_prediction_error(
        warehouse, *input_dirs, StreamOptions(options.interval)
    ).awaitTermination()
