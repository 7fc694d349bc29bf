"""Expressions that distinguish finite numbers from null, NaN and infinity."""

from itertools import batched

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ridgepole.functions.sql import quoted

# Spark's filter inference time doubles with each aliased column in a single predicate.
_COLUMNS_PER_CHECK = 3


def finite_sql(*columns: str) -> str:
    """Build a SQL predicate that is true if all columns are finite, and otherwise false (possibly null for null input).

    Multiplying by zero gives zero for finite numbers and NaN for NaN or infinity. Using one multiplication per
    column keeps the generated code for wide checks small enough for the JVM to compile.
    """
    checks = [
        f"0e0 * {' * '.join(map(quoted, group))} = 0"
        for group in batched(columns, _COLUMNS_PER_CHECK)
    ]
    return f"({' AND '.join(checks) or 'true'})"


def finite_or_null_sql(column: str) -> str:
    """Build SQL that casts a column to double, replacing NaN and infinity with null."""
    return f"CASE WHEN {finite_sql(column)} THEN CAST({quoted(column)} AS DOUBLE) END"


def all_finite(*columns: str) -> Column:
    """Check whether all columns are finite. The result is never null."""
    return expr(f"{finite_sql(*columns)} IS TRUE")
