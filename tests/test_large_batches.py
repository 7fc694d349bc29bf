"""Tests that batches with too many keys to broadcast match small-batch results and shuffle few existing rows."""

import math

import pytest
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType

from ridgepole import schemas
from ridgepole.frames import create_local_df
from ridgepole.functions.dates import DateRange
from ridgepole.operators import sieve as sieve_module
from ridgepole.operators.columns import derive_features
from ridgepole.operators.sieve import prefilter_by_keys
from ridgepole.plans.migration import import_tables
from ridgepole.plans.repair import rebuild_features, repair_and_rescore
from ridgepole.schemas import (
    DAY,
    DOUBLE,
    KEY,
    KEY_COLUMNS,
    LONG,
    VALUE_COLUMNS,
    concat_schemas,
    make_schema,
)
from ridgepole.sources import table as table_module
from ridgepole.sources.dataset import Dataset
from ridgepole.sources.layout import BRONZE, FEATURE_STORE, RAW
from ridgepole.sources.table import Table, TableSpec
from tests.builders import day, make_house_row, install_champion, append_rows
from tests.compare import assert_rows_equal

NUM_HOUSES = 20_000
# Random doubles do not compress, so this is a lower bound on the size of a full-table shuffle.
ALL_VALUES_BYTES = NUM_HOUSES * 12 * 8


@pytest.fixture(autouse=True)
def no_batch_is_small(monkeypatch):
    monkeypatch.setattr(table_module, "BROADCAST_KEYS", 0)


@pytest.fixture
def shuffled_bytes(spark):
    """Yield a function that returns the cumulative shuffle write bytes.

    Automatic broadcast joins are disabled so that joins are planned as they would be on large tables.
    """
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    sc = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes():
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorList(True).head().totalShuffleWrite()

    spark.conf.set(conf_key, "-1")
    yield get_shuffle_write_bytes
    spark.conf.unset(conf_key)


@pytest.fixture
def history(spark):
    """Return three days of raw rows with random values."""
    values = (
        expr(f"{seed} + rand({seed * 100})").alias(name)
        for seed, name in enumerate(VALUE_COLUMNS.names)
    )
    keys = expr(f"date_add(DATE '{day(1)}', int(id % 3)) AS run_date"), col("id").alias(
        "house_id"
    )
    return (
        spark.range(NUM_HOUSES, numPartitions=2)
        .select("id", *keys, *values)
        .to(RAW.schema)
    )


def assert_dataframes_equal(actual_df, expected_df):
    assert (
        actual_df.exceptAll(expected_df)
        .union(expected_df.exceptAll(actual_df))
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("most_blocks", "most_candidates"),
    [(sieve_module.MOST_BLOCKS, 2_400), (1, NUM_HOUSES)],
)
def test_prefilter_has_no_false_negatives_even_when_saturated(
    history, monkeypatch, most_blocks, most_candidates
):
    monkeypatch.setattr(sieve_module, "MOST_BLOCKS", most_blocks)
    df = history.withColumn("house_id", expr("nullif(house_id, 7)"))
    keys_df = history.filter("id % 10 = 0").withColumn(
        "house_id", col("house_id").cast("int")
    )
    candidates_df, unmatched_df = prefilter_by_keys(
        df, keys_df.union(keys_df), KEY, NUM_HOUSES // 10
    )
    assert_dataframes_equal(candidates_df.union(unmatched_df), df)
    assert (
        unmatched_df.filter("id % 10 = 0").isEmpty()
        and candidates_df.count() <= most_candidates
    )
    assert prefilter_by_keys(df, keys_df.limit(0), KEY, 0).others.count() == NUM_HOUSES


def test_repair_avoids_full_table_shuffle(warehouse, history, shuffled_bytes):
    install_champion(warehouse)
    warehouse.table(RAW).put_folders(history)
    warehouse.table(FEATURE_STORE).put_folders(derive_features(history))
    corrected_df = history.withColumn("medv", expr("if(id % 50 = 0, NULL, medv)"))
    feed = (
        corrected_df.filter("id % 25 = 0")
        .withColumn("delivery_id", col("id"))
        .to(schemas.FEED)
    )

    bytes_before = shuffled_bytes()
    assert repair_and_rescore(warehouse, feed) == NUM_HOUSES // 50
    assert 0 < shuffled_bytes() - bytes_before < ALL_VALUES_BYTES / 2
    assert_dataframes_equal(
        warehouse.table(RAW).read().to(schemas.RAW), corrected_df.to(schemas.RAW)
    )
    assert_dataframes_equal(
        warehouse.table(FEATURE_STORE).read(), derive_features(corrected_df)
    )


@pytest.mark.parametrize("raw_in_use", [False, True])
def test_bronze_import_avoids_shuffle_when_raw_is_newly_imported(
    spark, warehouse, history, tmp_path, monkeypatch, capsys, raw_in_use
):
    dataset = Dataset(spark, str(tmp_path))
    original_insert = Table._insert
    history.filter("id < 9").write.parquet(dataset.path("daily_housing_raw"))
    if raw_in_use:
        append_rows(warehouse, RAW, make_house_row(9, 1))

    def explain_and_insert(table, df, overwrite=False):
        if table.spec == BRONZE:
            df.explain()
        return original_insert(table, df, overwrite)

    monkeypatch.setattr(Table, "_insert", explain_and_insert)
    import_tables(warehouse, dataset, [BRONZE, RAW])
    assert ("Exchange" in capsys.readouterr().out) == raw_in_use
    assert_rows_equal(
        warehouse.table(BRONZE).read(), dataset.features().collect(), tolerance=0
    )


def test_rebuild_shuffles_values_only_for_changed_rows(
    warehouse, history, shuffled_bytes
):
    warehouse.table(RAW).put_folders(history)
    stale_df = history.filter("id % 200 != 1").withColumn(
        "medv", expr("if(id % 300 = 0, NULL, medv)")
    )
    for spec in (FEATURE_STORE, BRONZE):
        warehouse.table(spec).put_folders(derive_features(stale_df))

    bytes_before = shuffled_bytes()
    assert rebuild_features(warehouse, DateRange(day(1), day(3))) == NUM_HOUSES
    assert 0 < shuffled_bytes() - bytes_before < ALL_VALUES_BYTES
    for spec in (FEATURE_STORE, BRONZE):
        assert_dataframes_equal(warehouse.table(spec).read(), derive_features(history))


def test_row_hashes_distinguish_null_positions_and_match_equal_values(spark, warehouse):
    schema = concat_schemas(
        KEY_COLUMNS, make_schema(low=DOUBLE, high=DOUBLE, bids=ArrayType(LONG))
    )
    table = warehouse.table(TableSpec("gold", "offers", schema, KEY, DAY))
    existing_rows = [
        (day(1), 1, None, 1.0, None),
        (day(1), 2, 1.0, 1.0, [None, 1]),
        (day(1), 3, None, 1.0, None),
    ]
    changed_rows = [
        (day(1), 1, 1.0, None, None),
        (day(1), 2, 1.0, 1.0, [1, None]),
        (day(1), 3, math.nan, 1.0, None),
    ]
    table.append(
        create_local_df(
            spark, [*existing_rows, (day(2), 1, math.nan, 0.0, None)], schema
        )
    )
    unchanged_files = {
        path for path in table.read().inputFiles() if str(day(2)) in path
    }

    updates_df = create_local_df(
        spark, [*changed_rows, (day(2), 1, math.nan, -0.0, None)], schema
    )
    table.upsert(updates_df.withColumn("house_id", col("house_id").cast("int")))
    expected = [
        (1.0, None, None),
        (1.0, 1.0, 1),
        (math.nan, 1.0, None),
        (math.nan, 0.0, None),
    ]
    assert_rows_equal(table.read().selectExpr("low", "high", "bids[0]"), expected)
    assert unchanged_files and unchanged_files < set(table.read().inputFiles())
