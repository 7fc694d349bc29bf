"""Run one job on a warehouse and print its report as JSON."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import is_dataclass
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ridgepole.cli import checks, loading, models, publishing
from ridgepole.cli.options import Options, database_in
from ridgepole.errors import RidgepoleError
from ridgepole.plans.deployment import register_view
from ridgepole.session import build_session
from ridgepole.sources.layout import SERVING
from ridgepole.sources.warehouse import Warehouse

# Larger reports are written in full to the warehouse's `reports` directory, and the path is printed instead.
MAX_PRINTED_ROWS = 10_000


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ridgepole", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="a folder that all executors can reach"
    )
    parser.add_argument(
        "--prefix", default="", help="goes before the names of the catalog databases"
    )
    parser.add_argument(
        "--serving",
        type=database_in,
        help="a JSON file with the url and properties of a database",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (loading, models, publishing, checks):
        for name, (job, arguments) in module.command.offered.items():
            subparser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            subparser.set_defaults(job=job)
            for flag, kwargs in arguments:
                subparser.add_argument(flag, **kwargs)
    return parser


def _to_json_value(warehouse: Warehouse, value: Any) -> Any:
    if isinstance(value, DataFrame):
        rows = value.head(MAX_PRINTED_ROWS + 1)
        if len(rows) <= MAX_PRINTED_ROWS:
            return [row.asDict() for row in rows]
        report_dir = warehouse.path(f"reports/{uuid4().hex}")
        value.write.json(report_dir, ignoreNullFields=False)
        return {"written_to": report_dir}
    return vars(value) if is_dataclass(value) else str(value)
