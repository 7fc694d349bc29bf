"""Strict JSON parsing for string columns. Malformed input and type mismatches yield null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    from_json,
    get,
    lit,
    md5,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from ridgepole.functions.sql import quoted

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_object_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the given fields into a struct of variants, or return null unless the text is exactly one JSON object.

    Other fields are skipped, so they may have duplicate keys. Spark's parser stops after the first value and
    ignores trailing content. To detect such content, the text is wrapped in an array with its own digest appended
    as a sentinel, which parses as the second element only if nothing follows the object.
    """
    digest = md5(text)
    fields_ddl = ", ".join(f"{quoted(name)}: variant" for name in field_names)
    wrapped = concat(lit("["), text, lit(',{"_digest":"'), digest, lit('"}]'))
    parsed = from_json(
        wrapped, f"array<struct<{fields_ddl}, _digest: string>>", _STRICT_JSON_OPTIONS
    )
    return when(get(parsed, 1)["_digest"] == digest, get(parsed, 0))


def as_number(variant: Column) -> Column:
    """Convert a variant to a double, or return null if it is not a JSON number."""
    is_number = schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, try_variant_get(variant, "$", "double"))


def as_date(variant: Column) -> Column:
    """Convert a variant to a date, or return null if it is not an ISO date string."""
    text = try_variant_get(variant, "$", "string")
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_string_array(text: Column) -> Column:
    """Parse text into an array, or return null unless it is exactly one JSON array containing only strings."""
    digest = md5(text)
    parsed = try_parse_json(concat(lit("["), text, lit(',"'), digest, lit('"]')))
    items = try_variant_get(parsed, "$[0]", "array<variant>")
    all_strings = forall(items, lambda item: schema_of_variant(item) == "STRING")
    is_fully_parsed = try_variant_get(parsed, "$[1]", "string") == digest
    return when(
        is_fully_parsed & all_strings, try_variant_get(parsed, "$[0]", "array<string>")
    )
