"""Helpers for safely formatting SQL identifiers and literals."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql.types import StructField


def quoted(name: str) -> str:
    """Quote a column, table or database name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def columns_ddl(columns: Iterable[StructField]) -> str:
    """Format column names and types as a DDL column list."""
    return ", ".join(
        f"{quoted(column.name)} {column.dataType.simpleString()}" for column in columns
    )


def text_literal(text: str) -> str:
    """Format text as an escaped Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(value: float) -> str:
    """Format a finite double as a full-precision literal. The exponent prevents SQL from parsing it as a decimal."""
    return f"{value:.17e}"


def date_literal(day: date) -> str:
    """Format a date as a SQL DATE literal."""
    return f"DATE '{day.isoformat()}'"


def timestamp_literal(timestamp: datetime) -> str:
    """Format a datetime as a TIMESTAMP_NTZ literal, which is unaffected by the session time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"
