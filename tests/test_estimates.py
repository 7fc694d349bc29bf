"""Tests that approximate quantiles and distinct counts stay within their documented error bounds."""

import math

import numpy as np

from ridgepole.operators.profiling import distributions_by_month, houses_per_window
from ridgepole.operators.windows import WeeklySchedule
from ridgepole.queries import lifecycle, lifecycle_sql, monitoring, monitoring_sql
from tests.builders import day
from tests.compare import fetch_sql_rows

RANK_TOLERANCE = 0.005


def assert_quantile(estimate, probability, sorted_values):
    count = len(sorted_values)
    ranks = (
        math.floor((probability - RANK_TOLERANCE) * count),
        math.ceil((probability + RANK_TOLERANCE) * count) + 1,
    )
    low, high = (sorted_values[min(max(rank, 1), count) - 1] for rank in ranks)
    assert low - 1e-9 <= estimate <= high + 1e-9


def test_approx_error_quantiles_are_within_tolerance(spark, data_dir):
    exact = dict(fetch_sql_rows(lifecycle_sql.SORTED_PRICE_ERRORS, data_dir))
    actual = lifecycle.approx_error_quantiles(spark, data_dir).collect()
    assert sorted(row.run_id for row in actual) == sorted(exact)
    for row in actual:
        errors = exact[row.run_id]
        assert row.n_valid == len(errors) and math.isclose(
            row.max_error, errors[-1], abs_tol=1e-9
        )
        for probability, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert_quantile(estimate, probability, errors)


def test_approx_monthly_profile_is_within_tolerance(spark, data_dir):
    exact = {
        (month, name): values
        for month, name, values in fetch_sql_rows(
            monitoring_sql.SORTED_MONTHLY_VALUES, data_dir
        )
    }
    actual = monitoring.approx_measure_profile(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(exact)
    for row in actual:
        values = exact[row[:2]]
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for probability, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            assert_quantile(estimate, probability, values)


def test_approx_distinct_houses_per_window_are_within_tolerance(spark, data_dir):
    actual = sorted(monitoring.approx_window_houses(spark, data_dir).collect())
    exact = sorted(fetch_sql_rows(monitoring_sql.EXACT_WINDOW_HOUSES, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert all(
        abs(row.approx_houses - count) <= max(2, 0.05 * count)
        for row, (*_, count) in zip(actual, exact)
    )


def test_sketches_stay_accurate_when_input_far_exceeds_sketch_size(spark):
    df = spark.range(400_000).selectExpr(
        f"DATE '{day(1)}' AS run_date",
        "id DIV 2 AS house_id",
        "sqrt(id) AS crim",
        "double('NaN') AS zn",
    )
    (profile,) = distributions_by_month(df, ["crim", "zn"]).collect()
    for probability, estimate in (
        (0.01, profile.p01),
        (0.5, profile.p50),
        (0.99, profile.p99),
    ):
        assert_quantile(estimate, probability, np.sqrt(np.arange(400_000)))

    empty_window, full_window = sorted(
        houses_per_window(df, WeeklySchedule(day(8), day(15))).collect()
    )
    assert empty_window == (day(8), 0, 0)
    assert (
        full_window.window_rows == 400_000
        and abs(full_window.approx_houses / 200_000 - 1) < 0.05
    )
