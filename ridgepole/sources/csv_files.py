"""Spreadsheet-compatible CSV readers and writers that support lossless round trips."""

from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

# Escape embedded quotes by doubling them, as spreadsheets expect, and preserve leading and trailing whitespace.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"lineSep": "\n", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

# Keep each file within spreadsheet row limits. This also caps read task size, since multiline CSV is not splittable.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write UTF-8 CSV files with a header. Nulls are written as empty fields and empty strings are quoted."""
    df.write.options(**_DIALECT, **_WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        path, mode=mode
    )


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`, preserving all values exactly."""
    has_strings = any(field.dataType.typeName() == "string" for field in schema)
    # By default, Spark also reads quoted empty strings as null. A nullValue that matches no data prevents this.
    reader = spark.read.options(
        **_DIALECT, **_WRITE_OPTIONS, multiLine=has_strings, nullValue=uuid4().hex
    )
    return reader.schema(schema).csv(path)


def scan_csv(
    spark: SparkSession, path: str, as_text: Collection[str] = ()
) -> DataFrame:
    """Read CSV files, taking column names from the header and inferring types from all rows.

    Columns in `as_text` are read verbatim as strings, even if they look numeric.
    """
    reader = spark.read.options(**_DIALECT, inferSchema=True, enforceSchema=False)
    inferred_schema = reader.csv(path).schema
    fields = [
        StructField(field.name, StringType()) if field.name in as_text else field
        for field in inferred_schema
    ]
    return reader.schema(StructType(fields)).csv(path)


def read_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV file under `path` as one row, so headers can differ per file. The file path is used as its ID."""
    files_df = spark.read.text(
        path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    return files_df.selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_name AS file_name",
        "value AS body",
    )


def describe_type(column_type: DataType) -> str:
    """Map an inferred Spark type to `integer`, `float` or `text`."""
    if isinstance(column_type, IntegralType):
        return "integer"
    return "float" if isinstance(column_type, FractionalType) else "text"
