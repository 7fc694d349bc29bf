"""Validation and parsing of source extracts. Each row has `file_id`, `file_name` and the full CSV text as `body`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    posexplode_outer,
    size,
    transform,
    trim,
    when,
)
from pyspark.sql.types import IntegralType, StructType

from ridgepole.functions.delimited import (
    field_count,
    split_fields,
    first_line,
    non_empty_lines,
    parse_number_sql,
    unquoted,
)
from ridgepole.functions.sql import quoted


def read_headers(extracts: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Return each file's non-empty `lines`, header column `names` and `missing` expected columns."""
    body = col("body")
    with_lines = extracts.withColumns(
        {"header": lower(first_line(body)), "lines": non_empty_lines(body)}
    )
    names = transform(split_fields(col("header")), lambda field: trim(unquoted(field)))
    headers = with_lines.select(
        "file_id", "file_name", "lines", coalesce(names, array()).alias("names")
    )
    return headers.withColumn(
        "missing", array_except(lit(list(expected_columns)), "names")
    )


def check_extracts(extracts: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Report each file's found and missing columns, and count lines whose field count differs from the header's."""
    ragged_lines = F.filter("lines", lambda line: field_count(line) != size("names"))
    return read_headers(extracts, expected_columns).select(
        "file_id",
        array_join("names", ",").alias("found_columns"),
        array_join("missing", ",").alias("missing_columns"),
        (size("missing") == 0).alias("accepted"),
        greatest(size("lines") - 1, lit(0)).cast("long").alias("data_lines"),
        size(ragged_lines).cast("long").alias("ragged_lines"),
    )


def incomplete_extracts(
    extracts: DataFrame, expected_columns: Sequence[str]
) -> DataFrame:
    """Return the files that lack expected columns, listing those columns in `missing`."""
    return (
        read_headers(extracts, expected_columns)
        .filter("size(missing) > 0")
        .select("file_id", "file_name", "missing")
    )


def data_lines(extracts: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Explode each file that has all expected columns into one row per data line.

    `line_no` is the one-based data line number, `ragged` flags a field count that differs from the header's,
    and `places` holds the zero-based field index of each expected column.
    """
    indices = transform(
        lit(list(expected_columns)),
        lambda name: array_position("names", name).cast("int") - 1,
    )
    # Avoid filtering the files, either explicitly or through the filter inferred from an inner explode. Spark would
    # push the predicate down to the scan and parse every file again to evaluate it.
    files = read_headers(extracts, expected_columns).select(
        "file_id",
        when(size("missing") == 0, col("lines")).alias("lines"),
        size("names").alias("width"),
        indices.alias("places"),
    )
    lines = files.select(
        "file_id", "width", "places", posexplode_outer("lines").alias("line_no", "line")
    )
    is_ragged = field_count(col("line")) != col("width")
    return lines.filter("line_no > 0").withColumn("ragged", is_ragged).drop("width")


def typed_values(
    lines: DataFrame, schema: StructType, carry: Sequence[str] = ()
) -> DataFrame:
    """Parse well-formed lines into the schema's columns, passing `carry` through. Non-numeric values become null."""
    # Unlike indexing, `get` keeps the generated line-parsing method small enough for the JVM to compile.
    parse_exprs = [
        parse_number_sql(
            f"get(fields, get(places, {index}))",
            isinstance(field.dataType, IntegralType),
        )
        + f" AS {quoted(field.name)}"
        for index, field in enumerate(schema)
    ]
    return lines.withColumn("fields", split_fields(col("line"))).selectExpr(
        *map(quoted, carry), *parse_exprs
    )
