"""Read and write small files, such as manifests and saved models, on any Hadoop-compatible file system."""

import json
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so the catalog does not resolve it relative to its own directory."""
    fs, location = resolve_path(spark, path)
    return fs.makeQualified(location).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, location = resolve_path(spark, path)
    return fs.exists(location)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, location = resolve_path(spark, path)
    fs.mkdirs(location)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or the total size of a directory's contents."""
    fs, location = resolve_path(spark, path)
    return fs.getContentSummary(location).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 file, creating its parent directory if needed.

    A sibling temporary file is renamed over the target, so an interrupted write leaves the old or new content intact.
    """
    fs, location = _resolve_without_checksum(spark, path)
    temp_location = location.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_location)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    _rename_over(spark, fs, temp_location, location)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a UTF-8 file, or return None if it does not exist."""
    fs, location = _resolve_without_checksum(spark, path)
    if not fs.exists(location):
        return None
    stream = fs.open(location)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON file, serializing dates and timestamps as ISO strings."""
    write_text(spark, path, json.dumps(document, indent=2, default=str) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a JSON file, or return None if it is missing or empty."""
    text = read_text(spark, path)
    return json.loads(text) if text else None


def _resolve_without_checksum(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Like `resolve_path`, but bypass local checksum files, which cannot be renamed atomically with the data file."""
    fs, location = resolve_path(spark, path)
    return fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs, location


def _rename_over(
    spark: SparkSession, system: JavaObject, draft: JavaObject, location: JavaObject
) -> None:
    if not system.rename(draft, location):
        # HDFS also supports atomic overwrite on rename, but only through the newer FileContext API.
        hadoop = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(system.getUri(), system.getConf()).rename(
            draft, location, rename_options
        )
