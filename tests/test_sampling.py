"""Test sampling, splitting and row numbering for exact sizes, uniformity and independence from row order."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import col, date_format, desc, row_number, xxhash64

from ridgepole.operators import sampling
from ridgepole.operators.numbering import with_audit_columns, with_position
from ridgepole.queries import preparation
from ridgepole.sources.scratch import Scratch
from tests.builders import day
from tests.compare import assert_rows_equal, fetch_sql_rows


@pytest.fixture
def uneven_days(spark):
    """Return a DataFrame skewed by date: one day has seven rows, one has a fifth of all rows and one has the rest."""
    offset = "CASE WHEN id < 7 THEN 0 WHEN id % 5 = 0 THEN 1 ELSE 2 END"
    return spark.range(20_000).selectExpr(
        "id", f"date_add(DATE '{day(1)}', {offset}) AS run_date"
    )


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_dir:
        yield scratch_dir


@pytest.mark.parametrize(
    "band", [sampling.BAND_DEVIATIONS, 0.01], ids=["usual_band", "band_that_misses"]
)
@pytest.mark.parametrize("size", [0, 1, 1500])
def test_daily_sample_matches_full_sort_per_day(uneven_days, size, band, monkeypatch):
    monkeypatch.setattr(sampling, "BAND_DEVIATIONS", band)
    seeded_df = uneven_days.withColumn(
        "day_seed", date_format("run_date", "yyyyMMdd").cast("long") + 42
    )
    rank = row_number().over(
        Window.partitionBy("run_date").orderBy(xxhash64("day_seed", "id"))
    )
    expected = (
        seeded_df.withColumn("draw_no", rank).where(col("draw_no") <= size).collect()
    )
    assert_rows_equal(
        sampling.daily_sample(uneven_days.repartition(5), "id", size), expected
    )


def test_daily_sample_is_uniform_and_independent_of_other_days(uneven_days):
    is_last_day = col("run_date") == day(3)
    single_day_sample = sampling.daily_sample(
        uneven_days.where(is_last_day), "id", 2000
    ).collect()
    assert_rows_equal(
        sampling.daily_sample(uneven_days, "id", 2000).where(is_last_day),
        single_day_sample,
    )
    quartile_counts = Counter(row.id // 5000 for row in single_day_sample)
    assert all(420 < quartile_counts[quartile] < 580 for quartile in range(4))


def test_daily_sample_of_raw_table_has_exact_sizes_and_unique_keys(spark, data_dir):
    sampled_rows = preparation.daily_sample(spark, data_dir, size=5).collect()
    sample_sizes = fetch_sql_rows(
        "SELECT run_date, least(5, count(*)) FROM daily_housing_raw GROUP BY run_date",
        data_dir,
    )
    expected_ranks = [
        (run_date, rank)
        for run_date, size in sample_sizes
        for rank in range(1, size + 1)
    ]
    assert sorted((row.run_date, row.draw_no) for row in sampled_rows) == sorted(
        expected_ranks
    )
    keys = {(row.run_date, row.house_id) for row in sampled_rows}
    assert len(keys) == len(sampled_rows)
    assert keys <= set(
        fetch_sql_rows("SELECT run_date, house_id FROM daily_housing_raw", data_dir)
    )


@settings(database=None)
@given(st.dictionaries(st.integers(0, 9), st.integers(1, 10**15), min_size=1))
def test_quotas_sum_to_total_and_are_within_one_of_proportional_share(class_sizes):
    population_size = sum(class_sizes.values())
    sample_size = -(-population_size // 5)
    quotas = sampling.allocate_quotas(sample_size, class_sizes)
    assert sum(quotas.values()) == sample_size
    assert all(
        abs(quotas[label] * population_size - sample_size * size) < population_size
        for label, size in class_sizes.items()
    )


def test_quotas_break_remainder_ties_by_lowest_class_label():
    assert sampling.allocate_quotas(2, {2: 3, 0: 3, 1: 3}) == {0: 1, 1: 1, 2: 0}


def test_stratified_split_meets_exact_quotas_regardless_of_row_order(spark, data_dir):
    split_rows = preparation.stratified_split(spark, data_dir).collect()
    class_sizes = dict(
        fetch_sql_rows(
            "SELECT target, count(*) FROM flower_samples WHERE target IS NOT NULL GROUP BY 1",
            data_dir,
        )
    )
    quotas = sampling.allocate_quotas(
        math.ceil(sum(class_sizes.values()) / 5), class_sizes
    )
    assert Counter(row.target for row in split_rows) == class_sizes
    assert (
        Counter(row.target for row in split_rows if row.split_name == "test") == quotas
    )
    assert all(
        (row.class_rows, row.class_test_rows)
        == (class_sizes[row.target], quotas[row.target])
        for row in split_rows
    )
    repartitioned_df = (
        spark.read.parquet(f"{data_dir}/flower_samples.parquet")
        .select("sample_id", "target")
        .repartition(7)
    )
    assert_rows_equal(
        sampling.stratified_split(repartitioned_df, "sample_id", "target"), split_rows
    )


def test_house_sample_varies_by_day_but_not_by_join_strategy(
    spark, scratch, monkeypatch
):
    houses_df = spark.range(0, 3000, 3).toDF("house_id")
    sampled_rows = sampling.sample_houses_for_days(
        houses_df, [day(1), day(2)], 50, 42, scratch
    ).collect()
    day1_ids, day2_ids = (
        {row.house_id for row in sampled_rows if row.run_date == day(day_number)}
        for day_number in (1, 2)
    )
    assert (
        len(sampled_rows) == 100
        and len(day1_ids) == len(day2_ids) == 50
        and len(day1_ids & day2_ids) < 15
    )
    monkeypatch.setattr(sampling, "METADATA_ROWS", 0)
    resampled_rows = sampling.sample_houses_for_days(
        houses_df.repartition(3), [day(2)], 50, 42, scratch
    ).collect()
    assert {row.house_id for row in resampled_rows} == day2_ids


@pytest.mark.parametrize("houses", [0, 7])
def test_all_houses_are_sampled_when_sample_size_exceeds_population(
    spark, scratch, houses
):
    sampled_df = sampling.sample_houses_for_days(
        spark.range(houses).toDF("house_id"), [day(1)], 100, 42, scratch
    )
    assert_rows_equal(sampled_df, [(house_id, day(1)) for house_id in range(houses)])


def test_positions_are_contiguous_across_range_partitions(
    spark, uneven_days, scratch, uncoalesced
):
    numbered_pdf = with_position(
        uneven_days, ["run_date", desc("id")], "place", scratch
    ).toPandas()
    sorted_pdf = numbered_pdf.sort_values(["run_date", "id"], ascending=[True, False])
    assert np.array_equal(sorted_pdf["place"], np.arange(20_000))


def test_ids_start_at_one_for_empty_table(spark, scratch):
    result_df = with_audit_columns(
        spark.range(5, 8).toDF("delivery_id"), ["delivery_id"], None, scratch
    )
    assert_rows_equal(result_df.select("delivery_id", "id"), [(5, 1), (6, 2), (7, 3)])
    assert result_df.first().created_at.microsecond == 0
