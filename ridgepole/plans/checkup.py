"""Read-only health check that reports the progress of the nightly load and scoring in each layer."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ridgepole.functions.dates import date_in
from ridgepole.operators.coverage import latest_days
from ridgepole.sources import files
from ridgepole.sources.exports import FORMATS, export_path
from ridgepole.sources.layout import BRONZE, FEATURE_STORE, GOLD, RAW, SCORING_VIEW
from ridgepole.sources.table import Table
from ridgepole.sources.warehouse import Sink, Warehouse

CHECKED_DAYS = 5
HEAD_LINES = 5


@dataclass(frozen=True)
class ExportStatus:
    """The existence and size of a gold table export."""

    file_format: str
    path: str
    exists: bool
    size_in_bytes: int


@dataclass(frozen=True)
class HealthCheckReport:
    """Recent daily row counts per `layer`, the status of the gold exports, and the first lines of the CSV export."""

    layers: DataFrame
    exports: list[ExportStatus]
    csv_head: list[str]


def check_warehouse(
    warehouse: Warehouse, days: int = CHECKED_DAYS, export_folder: str | None = None
) -> HealthCheckReport:
    """Count rows for the latest days in all six layers, reading only those partitions, and check the exports."""

    def read_recent(sink: Sink) -> DataFrame:
        return (
            sink.read().filter(date_in(sink.days()[-days:]))
            if isinstance(sink, Table)
            else sink.read()
        )

    def get_export_status(file_format: str) -> ExportStatus:
        path = export_path(warehouse, GOLD.full_name, file_format, export_folder)
        exists = files.exists(warehouse.spark, path)
        return ExportStatus(
            file_format,
            path,
            exists,
            files.size_in_bytes(warehouse.spark, path) if exists else 0,
        )

    bronze = warehouse.table(BRONZE)
    layers = {
        "raw": read_recent(warehouse.table(RAW)),
        "features": read_recent(warehouse.table(FEATURE_STORE)),
        "bronze": read_recent(bronze),
        "silver": warehouse.read(SCORING_VIEW).filter(date_in(bronze.days()[-days:])),
        "gold": read_recent(warehouse.table(GOLD)),
        "serving": read_recent(warehouse.serving()),
    }
    exports = {file_format: get_export_status(file_format) for file_format in FORMATS}
    csv_export = exports["csv"]
    csv_head = (
        warehouse.spark.read.text(csv_export.path).head(HEAD_LINES)
        if csv_export.exists
        else []
    )
    counts = latest_days(layers, days).withColumnRenamed("table_name", "layer")
    return HealthCheckReport(
        counts, list(exports.values()), [line.value for line in csv_head]
    )
