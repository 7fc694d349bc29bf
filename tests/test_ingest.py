"""Tests for the ingestion jobs: backfills, incremental loads, idempotency and failure recovery."""

import pytest

from ridgepole import schemas
from ridgepole.errors import MissingColumnsError
from ridgepole.functions.dates import DateRange
from ridgepole.plans import ingest
from ridgepole.plans.ingest import FillReport, SyncReport
from ridgepole.plans.migration import import_tables
from ridgepole.plans.repair import rebuild_features
from ridgepole.sources.dataset import Dataset
from ridgepole.sources.layout import BRONZE, FEATURE_STORE, RAW, REJECTED
from tests.builders import (
    NOON,
    Stopped,
    day,
    make_feed_row,
    make_df,
    make_house_row,
    fail_after_one_partition,
    fail_before_write,
    fail_during_write,
    append_rows,
)
from tests.compare import assert_rows_equal

WEEK = DateRange(day(1), day(7))
EXPECTED_PRICES = [(day(1), 1, 10.0), (day(2), 1, 21.0), (day(2), 2, 23.0)]


@pytest.fixture
def feed(spark):
    rows = [
        make_feed_row(1, 1, 2, medv=11.0),
        make_feed_row(3, 2, 1, medv=22.0),
        *[make_feed_row(2, 2, 1, medv=21.0)] * 2,
        make_feed_row(4, 2, 2, medv=23.0),
        *[make_feed_row(5, 3, None)] * 2,
        make_feed_row(6, None, 1),
        make_feed_row(7, 9, 1, medv=90.0),
    ]
    return make_df(spark, schemas.FEED, *rows)


@pytest.fixture
def started(warehouse):
    append_rows(warehouse, RAW, make_house_row(1, 1, id=40, medv=10.0, created_at=NOON))
    return warehouse


def read_prices(warehouse, spec):
    return warehouse.table(spec).read().select("run_date", "house_id", "medv")


def test_daily_ingest_reports_counts_and_is_idempotent(started, feed):
    first_run = ingest.daily_ingest(started, feed, WEEK)
    assert (first_run.rows_rejected, first_run.raw) == (3, FillReport(7, 6, [day(2)]))
    assert (first_run.features.filled, first_run.bronze) == (
        [day(1), day(2)],
        SyncReport(day(1), "ok", 3, 3, 3),
    )

    rerun = ingest.daily_ingest(started, feed, WEEK)
    assert (rerun.raw.filled, rerun.features.filled, rerun.bronze) == (
        [],
        [],
        SyncReport(day(2), "ok", 2, 0, 2),
    )
    assert_rows_equal(read_prices(started, BRONZE), EXPECTED_PRICES)
    assert_rows_equal(
        started.table(RAW).read().select("id", "delivery_id"),
        [(40, None), (41, 2), (42, 4)],
    )
    assert_rows_equal(
        started.table(REJECTED).read().select("delivery_id"), [(5,), (6,)]
    )


@pytest.mark.parametrize(
    "spec", [RAW, FEATURE_STORE, BRONZE], ids=lambda spec: spec.full_name
)
def test_daily_ingest_resumes_after_failure(started, feed, spec, monkeypatch):
    fail_before_write(monkeypatch, spec)
    with pytest.raises(Stopped):
        ingest.daily_ingest(started, feed, WEEK)
    ingest.daily_ingest(started, feed, WEEK)
    for table in (RAW, FEATURE_STORE, BRONZE):
        assert_rows_equal(read_prices(started, table), EXPECTED_PRICES)


def test_rejects_inputs_with_missing_columns(started, feed):
    with pytest.raises(MissingColumnsError, match="feed: missing columns tax, medv"):
        ingest.daily_ingest(started, feed.drop("tax", "medv"), WEEK)
    with pytest.raises(MissingColumnsError, match="snapshot: missing columns rm"):
        ingest.backfill_days(started, feed.drop("rm"), WEEK)


def test_backfill_skips_non_empty_partitions_and_is_idempotent(spark, started):
    snapshot = make_df(
        spark,
        schemas.SNAPSHOT,
        *(make_house_row(1, house_id, medv=house_id or None) for house_id in range(5)),
    )
    date_range = DateRange(day(1), day(3))
    assert ingest.backfill_days(
        started, snapshot, date_range, sample_size=3
    ).filled == [day(2), day(3)]
    assert ingest.backfill_days(
        started, snapshot, date_range, sample_size=3
    ) == FillReport(3, 0, [])
    inserted_rows = started.table(RAW).read().filter("id > 40").collect()
    assert sorted(row.id for row in inserted_rows) == list(range(41, 47))
    assert all(
        row.medv == (row.house_id or None) and row.created_at for row in inserted_rows
    )

    assert ingest.insert_samples(started, snapshot, [day(1)], sample_size=9) == 5
    assert started.table(RAW).read().filter(f"run_date = '{day(1)}'").count() == 5


def test_upsert_preserves_id_and_created_at(spark, started, feed):
    correction = make_df(spark, schemas.FEED, make_feed_row(0, 1, 1, medv=None))
    for _ in range(2):
        ingest.upsert_deliveries(started, feed.unionByName(correction))
        actual_df = (
            started.table(RAW)
            .read()
            .selectExpr("id", "medv", f"created_at = TIMESTAMP_NTZ '{NOON}'")
        )
        inserted_rows = [
            (row_id, price, False)
            for row_id, price in zip(range(41, 45), (11.0, 22.0, 23.0, 90.0))
        ]
        assert_rows_equal(actual_df, [(40, None, True), *inserted_rows])


def test_sync_inserts_only_new_keys_on_or_after_watermark(warehouse):
    append_rows(warehouse, BRONZE, make_house_row(5, 1, medv=1.0))
    append_rows(
        warehouse,
        FEATURE_STORE,
        make_house_row(3, 1),
        make_house_row(5, 1, medv=9.0),
        make_house_row(5, 2),
        make_house_row(6, 1),
        make_house_row(8, 1),
    )
    assert ingest.sync_bronze(warehouse, WEEK) == SyncReport(day(5), "ok", 3, 2, 3)
    assert_rows_equal(
        read_prices(warehouse, BRONZE),
        [(day(5), 1, 1.0), (day(5), 2, 1.0), (day(6), 1, 1.0)],
    )
    assert ingest.sync_bronze(warehouse, DateRange(day(1), day(4))) == SyncReport(
        day(6), "noop", 0, 0, 0
    )


def test_rebuild_propagates_late_arriving_rows_and_corrections(
    spark, started, feed, monkeypatch
):
    ingest.daily_ingest(started, feed, WEEK)
    updates_df = make_df(
        spark,
        schemas.FEED,
        make_feed_row(8, 0, 1),
        make_feed_row(9, 1, 1, medv=None),
        make_feed_row(10, 6, 1),
    )
    ingest.upsert_deliveries(started, updates_df)
    fail_before_write(monkeypatch, BRONZE)
    with pytest.raises(Stopped):
        rebuild_features(started, DateRange(day(0), day(7)))
    assert rebuild_features(started, DateRange(day(0), day(7))) == 5
    for spec in (FEATURE_STORE, BRONZE):
        assert_rows_equal(
            read_prices(started, spec),
            [
                (day(0), 1, 1.0),
                (day(1), 1, None),
                *EXPECTED_PRICES[1:],
                (day(6), 1, 1.0),
            ],
        )

    files_before = set(started.table(BRONZE).read().inputFiles())
    rebuild_features(started, DateRange(day(0), day(7)))
    assert set(started.table(BRONZE).read().inputFiles()) == files_before


def test_daily_ingest_reports_unsynced_days_before_watermark_until_rebuilt(
    spark, started, feed
):
    assert ingest.daily_ingest(started, feed, WEEK).left_behind == []
    late_feed = make_df(spark, schemas.FEED, make_feed_row(8, 0, 1))
    date_range = DateRange(day(0), day(7))
    assert ingest.daily_ingest(started, late_feed, date_range).left_behind == [day(0)]
    rebuild_features(started, DateRange(day(0), day(0)))
    assert ingest.daily_ingest(started, late_feed, date_range).left_behind == []


def test_rebuild_past_watermark_does_not_cause_sync_gaps(started):
    ingest.backfill_features(started, WEEK)
    ingest.sync_bronze(started, WEEK)
    append_rows(started, RAW, make_house_row(2, 1), make_house_row(3, 1))
    rebuild_features(started, DateRange(day(3), day(3)))
    ingest.backfill_features(started, WEEK)
    ingest.sync_bronze(started, WEEK)
    assert started.table(BRONZE).days() == [day(1), day(2), day(3)]


def test_interrupted_backfill_leaves_no_partial_partitions(spark, started, monkeypatch):
    snapshot = make_df(
        spark, schemas.SNAPSHOT, *(make_house_row(1, house_id) for house_id in range(5))
    )
    fail_after_one_partition(monkeypatch, RAW, day(3))
    with pytest.raises(Stopped):
        ingest.backfill_days(
            started, snapshot, DateRange(day(2), day(4)), sample_size=3
        )
    assert ingest.backfill_days(
        started, snapshot, DateRange(day(2), day(4)), sample_size=3
    ).filled == [day(2), day(4)]
    assert_rows_equal(
        started.table(RAW).read().selectExpr("count(*)", "count(DISTINCT id)"),
        [(10, 10)],
    )


def test_import_resumes_after_failure_and_is_noop_once_complete(
    spark, warehouse, tmp_path, monkeypatch
):
    make_df(
        spark, schemas.RAW, make_house_row(1, 1), make_house_row(2, 1)
    ).write.parquet(str(tmp_path / "daily_housing_raw.parquet"))
    dataset = Dataset(spark, str(tmp_path))
    fail_after_one_partition(monkeypatch, RAW, day(2))
    with pytest.raises(Stopped):
        import_tables(warehouse, dataset, [RAW])
    import_tables(warehouse, dataset, [RAW])
    append_rows(warehouse, RAW, make_house_row(1, 2))
    import_tables(warehouse, dataset, [RAW])
    assert_rows_equal(
        read_prices(warehouse, RAW),
        [(day(1), 1, 1.0), (day(1), 2, 1.0), (day(2), 1, 1.0)],
    )


def test_daily_ingest_recovers_from_interrupted_journal_write(
    started, feed, monkeypatch
):
    fail_during_write(monkeypatch, "unfinished_from.json")
    with pytest.raises(Stopped):
        ingest.daily_ingest(started, feed, WEEK)
    ingest.daily_ingest(started, feed, WEEK)
    assert_rows_equal(read_prices(started, BRONZE), EXPECTED_PRICES)


def test_sync_retry_fills_gaps_after_out_of_order_partial_write(warehouse, monkeypatch):
    append_rows(
        warehouse,
        FEATURE_STORE,
        *(
            make_house_row(day_number, house_id)
            for day_number in (1, 2, 3)
            for house_id in (1, 2)
        ),
    )
    fail_before_write(monkeypatch, BRONZE)
    with pytest.raises(Stopped):
        ingest.sync_bronze(warehouse, WEEK)
    append_rows(warehouse, BRONZE, make_house_row(3, 1))

    assert ingest.sync_bronze(warehouse, WEEK) == SyncReport(day(1), "ok", 6, 5, 6)
    assert_rows_equal(
        read_prices(warehouse, BRONZE), read_prices(warehouse, FEATURE_STORE).collect()
    )
    assert ingest.days_to_sync(warehouse, WEEK) == DateRange(day(3), day(7))
