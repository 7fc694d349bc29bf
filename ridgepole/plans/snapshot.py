"""Build and read the cached snapshot of houses from source extracts."""

import logging
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ridgepole.operators.extracts import data_lines, incomplete_extracts, typed_values
from ridgepole.operators.numbering import with_position
from ridgepole.schemas import HOUSE, PRICE, SNAPSHOT, VALUE_COLUMNS, VALUES
from ridgepole.session import run_concurrently
from ridgepole.sources import files
from ridgepole.sources.scratch import Scratch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Manifest:
    """Snapshot metadata. `version` is the name of the subfolder containing the data files."""

    source: str
    target: str
    rows: int
    columns: list[str]
    refused_files: int
    rejected_lines: int
    version: str


@dataclass(frozen=True)
class Snapshot:
    """A committed snapshot stored in `folder`."""

    spark: SparkSession
    folder: str
    manifest: Manifest

    def houses(self) -> DataFrame:
        """Return one row per house, numbered from 0 in file and line order."""
        return self.spark.read.schema(SNAPSHOT).parquet(self._part("houses"))

    def refused_files(self) -> DataFrame:
        """Return the files that were rejected entirely, with their missing columns."""
        return self.spark.read.parquet(self._part("refused_files"))

    def rejected_lines(self) -> DataFrame:
        """Return the lines in accepted files whose field count does not match the header."""
        return self.spark.read.parquet(self._part("rejected_lines"))

    def _part(self, name: str) -> str:
        return f"{self.folder}/{self.manifest.version}/{name}"


def open_snapshot(spark: SparkSession, folder: str) -> Snapshot | None:
    """Return the committed snapshot in `folder`, or None if there is none."""
    manifest = files.read_json(spark, f"{folder}/manifest.json")
    return Snapshot(spark, folder, Manifest(**manifest)) if manifest else None


def ensure_snapshot(
    extracts_df: DataFrame, folder: str, source: str, force: bool = False
) -> Snapshot:
    """Return the snapshot in `folder`, building it from the extracts if it is missing or `force` is set.

    Each build writes to a new subfolder and the manifest is written last, so a failed refresh leaves the
    previous snapshot in use.
    """
    spark = extracts_df.sparkSession
    cached = None if force else open_snapshot(spark, folder)
    if cached:
        return cached
    version = uuid4().hex

    def write_and_count(df: DataFrame, name: str) -> int:
        path = f"{folder}/{version}/{name}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path).count()

    with Scratch(spark) as scratch:
        # Sort malformed (ragged) lines last to keep house IDs contiguous. Numbering also repartitions the lines
        # evenly, so a large file is not parsed by a single task.
        sort_cols = ["ragged", "file_id", "line_no"]
        lines_df = with_position(
            data_lines(extracts_df, VALUES), sort_cols, HOUSE, scratch, even_rows=True
        )
        n_houses, n_rejected_lines, n_refused_files = run_concurrently(
            spark,
            lambda: write_and_count(
                typed_values(
                    lines_df.filter("NOT ragged"), VALUE_COLUMNS, carry=[HOUSE]
                ),
                "houses",
            ),
            lambda: write_and_count(
                lines_df.filter("ragged").select("file_id", "line_no", "line"),
                "rejected_lines",
            ),
            lambda: write_and_count(
                incomplete_extracts(extracts_df, VALUES), "refused_files"
            ),
        )
    manifest = Manifest(
        source,
        PRICE,
        n_houses,
        SNAPSHOT.names,
        n_refused_files,
        n_rejected_lines,
        version,
    )
    files.write_json(spark, f"{folder}/manifest.json", asdict(manifest))
    log.info("Snapshot: %s", manifest)
    return Snapshot(spark, folder, manifest)
