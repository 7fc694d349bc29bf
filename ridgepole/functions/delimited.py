"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader requires all files to share a header. These expressions support files with different headers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    when,
)

# Matches a comma and the following field: quoted segments, which may contain commas, then text up to the next comma.
_FIELD = r',((?:"[^"]*+"?)*+[^,]*+)'
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INTEGER = r"[+-]?[0-9]++"


def non_empty_lines(text: Column) -> Column:
    """Split text on LF or CRLF and drop empty lines. Null text yields an empty array."""
    normalized_text = replace(coalesce(text, lit("")), lit("\r\n"), lit("\n"))
    return array_remove(split(normalized_text, "\n"), "")


def first_line(text: Column) -> Column:
    """Return the first non-empty line without splitting the whole text, or null if there is none."""
    return nullif(
        regexp_extract(text, r"\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)", 1), lit("")
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD), 1)
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def field_count(line: Column) -> Column:
    """Count the fields in a line. Most lines have no quotes and take the fast path of counting commas."""
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    return when(line.contains('"'), size(split_fields(line))).otherwise(comma_count + 1)


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    return when(
        field.startswith('"'), regexp_replace(field, r'\A"|"("?)', "$1")
    ).otherwise(field)


def parse_number_sql(field: str, as_integer: bool) -> str:
    """Build SQL that parses a field as a double, or a 32-bit integer if `as_integer`; invalid values become null.

    The field may be quoted or padded. The regex rejects values that a plain cast would accept, such as `NaN`, `1d`
    or hexadecimal.
    """
    pattern, sql_type = (_INTEGER, "INT") if as_integer else (_DECIMAL, "DOUBLE")
    extract_sql = rf"""regexp_extract({field}, r'\A("?) *+({pattern}) *+\1 *+\z', 2)"""
    # Convert empty strings to null first, since each failed cast incurs the cost of an exception.
    return f"try_cast(nullif({extract_sql}, '') AS {sql_type})"
