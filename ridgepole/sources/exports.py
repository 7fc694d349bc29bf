"""Export warehouse tables and views to CSV or Parquet files."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridgepole.errors import ExportError
from ridgepole.sources import files
from ridgepole.sources.csv_files import read_written_csv, write_csv
from ridgepole.sources.warehouse import Warehouse

FORMATS = ("csv", "parquet")

_OBJECT_NAME = re.compile(r"(\w+)\.(\w+)")
_FILE_NAME = re.compile(r"\w[\w .-]*")


@dataclass(frozen=True)
class Export:
    """A completed export. `path` is a directory of part files written in parallel."""

    object_name: str
    file_format: str
    path: str
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the exported data with its original warehouse schema."""
        if self.file_format == "csv":
            return read_written_csv(spark, self.path, self.schema)
        return spark.read.schema(self.schema).parquet(self.path)


def export_object(
    warehouse: Warehouse,
    object_name: str,
    file_format: str = "csv",
    base_folder: str | None = None,
    file_name: str | None = None,
) -> Export:
    """Export the entire table or view `schema.object` to `<base_folder>/<schema>/<object>.<format>`.

    A previous export is overwritten. If anything else exists at the destination, it is left untouched and
    `ExportError` is raised.
    """
    path = export_path(warehouse, object_name, file_format, base_folder, file_name)
    if not warehouse.spark.catalog.tableExists(warehouse.catalog_name(object_name)):
        raise ExportError(f"There is no table or view {object_name}")

    df = warehouse.read(object_name)
    _write_export_marker(warehouse.spark, path)
    if file_format == "csv":
        write_csv(df, path, mode="overwrite")
    else:
        df.write.parquet(path, mode="overwrite")
    return Export(object_name, file_format, path, df.schema)


def export_path(
    warehouse: Warehouse,
    object_name: str,
    file_format: str,
    base_folder: str | None = None,
    file_name: str | None = None,
) -> str:
    """Validate the arguments and return the output path that `export_object` uses for them."""
    name_match = _OBJECT_NAME.fullmatch(object_name)
    if not name_match:
        raise ExportError(f"Name the object as schema.object, not {object_name!r}")
    if file_format not in FORMATS:
        raise ExportError(
            f"Unknown format {file_format!r}; expected one of {', '.join(FORMATS)}"
        )
    file_name = file_name or f"{name_match[2]}.{file_format}"
    if not _FILE_NAME.fullmatch(file_name):
        raise ExportError(f"{file_name!r} is not a plain file name")
    return f"{base_folder or warehouse.path('exports')}/{name_match[1]}/{file_name}"


def _write_export_marker(spark: SparkSession, path: str) -> None:
    """Mark `path` as an export destination. The marker is a sibling file, so it survives a partial write."""
    parent_dir, _, file_name = path.rpartition("/")
    marker_path = f"{parent_dir}/.{file_name}.export"
    if not files.exists(spark, marker_path):
        if files.exists(spark, path):
            raise ExportError(f"{path} exists and is not an earlier export")
        files.write_text(spark, marker_path, "")
