"""Command registration and shared CLI arguments."""

import argparse
import json
from collections.abc import Callable
from datetime import date
from pathlib import Path
from typing import Any

from ridgepole.functions.dates import ONE_DAY, DateRange, utc_now
from ridgepole.plans.ingest import HISTORY_START
from ridgepole.sources.jdbc import Database
from ridgepole.sources.warehouse import Warehouse

Options = argparse.Namespace
Argument = tuple[str, dict[str, Any]]
Job = Callable[[Warehouse, Options], Any]


class CommandRegistry:
    """A decorator that registers functions as CLI commands, using their docstrings as help text."""

    def __init__(self) -> None:
        self.offered: dict[str, tuple[Job, tuple[Argument, ...]]] = {}

    def __call__(self, name: str, *arguments: Argument) -> Callable[[Job], Job]:
        def register(job: Job) -> Job:
            self.offered[name] = job, arguments
            return job

        return register


def argument(name: str, **kwargs: Any) -> Argument:
    """Define a command argument to be passed to `ArgumentParser.add_argument`."""
    return name, kwargs


def named_day(text: str) -> date:
    """Parse an ISO date, or resolve `today` or `yesterday` in UTC."""
    today = utc_now().date()
    return {"today": today, "yesterday": today - ONE_DAY}.get(
        text
    ) or date.fromisoformat(text)


def database_in(path: str) -> Database:
    """Load database connection settings from a JSON file, keeping credentials off the command line."""
    return Database(**json.loads(Path(path).read_text()))


def get_date_range(options: Options) -> DateRange:
    """Return the date range specified by the `PERIOD` or `EXPLICIT_PERIOD` arguments."""
    return DateRange(options.start, options.end)


FEED = argument("feed", help="Parquet files with deliveries")
EXPORT_FOLDER = argument(
    "--export-folder", help="by default, `exports` in the warehouse"
)
INTERVAL = argument(
    "--interval", help='keep watching for files, for example every "1 minute"'
)
PERIOD = (
    argument("--start", type=named_day, default=HISTORY_START),
    argument("--end", type=named_day, default="today"),
)
EXPLICIT_PERIOD = argument("start", type=named_day), argument("end", type=named_day)
