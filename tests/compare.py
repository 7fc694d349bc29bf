"""Assertions that compare Spark results with expected rows or DuckDB query results."""

import math
from functools import cache
from pathlib import Path

import duckdb

SPARK_TYPES = {
    "BOOLEAN": "boolean",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


@cache
def _connect_database(data_dir):
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
        )
    return connection


def fetch_sql_rows(sql, data_dir):
    """Run a DuckDB query on the tables in `data_dir` and return its rows."""
    return _connect_database(data_dir).sql(sql).fetchall()


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected = _connect_database(data_dir).sql(sql)
    assert df.dtypes == [
        (name, SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_rows_equal(df, expected.fetchall())


def assert_rows_equal(df, expected, tolerance=1e-8):
    """Assert that the DataFrame's rows match `expected`, ignoring order and treating NaNs as equal."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def _values_match(actual, expected, tolerance):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected


def _sort_key(row):
    """Build a sort key with exact values first, so floating-point error cannot misalign rows."""
    exact_values = [str(value) for value in row if not isinstance(value, (float, list))]
    return exact_values, [
        f"{value:.6e}" if isinstance(value, float) else "" for value in row
    ]
