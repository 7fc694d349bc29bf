"""Tests that streaming results are independent of micro-batch boundaries and of replays after a failure."""

import math
from datetime import datetime, time

import pytest
from pyspark.errors import StreamingQueryException

from ridgepole import schemas
from ridgepole.errors import NoChampionError
from ridgepole.models.champion import resolve_champion
from ridgepole.plans.promotion import promote, retire_champion
from ridgepole.sources import layout
from ridgepole.sources.table import Table
from ridgepole.streaming import feed, monitors
from ridgepole.streaming.runner import StreamOptions
from tests.builders import (
    NOON,
    make_artifact_row,
    day,
    make_feed_row,
    make_df,
    make_house_row,
    install_champion,
    register_models,
    fail_before_write,
    append_rows,
)
from tests.compare import assert_rows_equal

ONE_FILE_PER_BATCH = StreamOptions(bytes_per_batch=1)


class StreamInputDirectory:
    """A streaming source directory that receives one Parquet file per call to `drop`."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema

    def drop(self, *rows):
        make_df(self.spark, self.schema, *rows).coalesce(1).write.parquet(
            self.folder, mode="append"
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDirectory(spark, tmp_path / "inbox", schemas.FEED)


def run_with_failure_and_restart(start_query, monkeypatch, spec):
    fail_before_write(monkeypatch, spec)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_ingest_deduplicates_by_key(warehouse, inbox, monkeypatch):
    append_rows(warehouse, layout.RAW, make_house_row(1, 1, id=7, medv=1.0))
    inbox.drop(
        make_feed_row(1, 1, 1, medv=9.0),
        make_feed_row(2, 2, 1, medv=2.0),
        make_feed_row(3, None, 1),
    )
    inbox.drop(
        make_feed_row(3, None, 1),
        make_feed_row(4, 2, 1, medv=9.0),
        make_feed_row(5, -20_000, 1, medv=5.0),
    )
    run_with_failure_and_restart(
        lambda: feed.stream_ingest(warehouse, inbox.folder, ONE_FILE_PER_BATCH),
        monkeypatch,
        layout.RAW,
    )
    assert_rows_equal(
        warehouse.table(layout.RAW).read().select("id", "medv"),
        [(7, 1.0), (8, 2.0), (9, 5.0)],
    )
    assert_rows_equal(
        warehouse.table(layout.REJECTED).read().select("delivery_id"), [(3,)]
    )


def test_ingest_keeps_lowest_delivery_id_across_interleaved_files(
    warehouse, inbox, monkeypatch
):
    append_rows(
        warehouse,
        layout.RAW,
        make_house_row(1, 9, id=7, delivery_id=99, load_id="a repair"),
    )
    inbox.drop(make_feed_row(1, 1, 1), make_feed_row(4, 1, 2), make_feed_row(5, 2, 1))
    inbox.drop(
        make_feed_row(2, 1, 1),
        make_feed_row(3, 1, 2),
        make_feed_row(6, 2, 2),
        make_feed_row(7, 1, 9),
    )
    query = feed.stream_ingest(warehouse, inbox.folder, ONE_FILE_PER_BATCH)
    monkeypatch.setattr(
        Table, "greatest", lambda *args: pytest.fail("The last id was looked up again")
    )
    query.awaitTermination()
    raw_df = warehouse.table(layout.RAW).read().select("id", "delivery_id")
    assert_rows_equal(raw_df, [(7, 99), (8, 1), (9, 3), (10, 5), (11, 6)])


def test_new_duplicate_and_stale_deliveries_do_not_rewrite_predictions_after_promotion(
    warehouse, inbox
):
    install_champion(warehouse)
    register_models(warehouse, make_artifact_row("second", intercept=10.0))
    inbox.drop(make_feed_row(5, 1, 1), make_feed_row(6, 1, 2))
    feed.stream_scoring(warehouse, inbox.folder).awaitTermination()
    original_files = set(warehouse.table(layout.LIVE_GOLD).read().inputFiles())

    promote(warehouse, "second")
    inbox.drop(make_feed_row(5, 1, 1), make_feed_row(4, 1, 2), make_feed_row(7, 1, 3))
    feed.stream_scoring(warehouse, inbox.folder).awaitTermination()
    scored_df = warehouse.table(layout.LIVE_GOLD).read()
    assert_rows_equal(
        scored_df.select("delivery_id", "champion_run_id"),
        [(5, "first"), (6, "first"), (7, "second")],
    )
    assert original_files < set(scored_df.inputFiles())


def test_lower_delivery_id_does_not_overwrite_features(warehouse, inbox, monkeypatch):
    inbox.drop(make_feed_row(5, 1, 1, rm=None), make_feed_row(1, 1, 2, rm=2.0))
    feed.stream_features(warehouse, inbox.folder).awaitTermination()
    inbox.drop(
        make_feed_row(4, 1, 1, rm=9.0),
        make_feed_row(2, 1, 2, rm=3.0),
        make_feed_row(6, 1, None),
    )
    run_with_failure_and_restart(
        lambda: feed.stream_features(warehouse, inbox.folder),
        monkeypatch,
        layout.LIVE_FEATURES,
    )
    assert_rows_equal(
        warehouse.table(layout.LIVE_FEATURES).read().select("delivery_id", "rm_sq"),
        [(5, None), (2, 9.0)],
    )


def test_scoring_does_not_start_without_a_champion(warehouse, inbox):
    with pytest.raises(NoChampionError):
        feed.stream_scoring(warehouse, inbox.folder)


def test_running_stream_picks_up_promotions_and_skips_invalid_models(warehouse, inbox):
    install_champion(warehouse)
    register_models(
        warehouse,
        make_artifact_row("second", intercept=10.0),
        make_artifact_row("broken", intercept=math.nan),
    )
    query = feed.stream_scoring(
        warehouse, inbox.folder, StreamOptions(interval="100 milliseconds")
    )
    try:
        for index, run_id in enumerate(["first", "second", "broken"]):
            promote(warehouse, run_id)
            inbox.drop(make_feed_row(index, 1, index))
            query.processAllAvailable()
    finally:
        query.stop()
    scored_df = (
        warehouse.table(layout.LIVE_GOLD)
        .read()
        .select("house_id", "champion_run_id", "predicted_medv")
    )
    assert_rows_equal(
        scored_df, [(0, "first", 1.0), (1, "second", 11.0), (2, "second", 11.0)]
    )


def test_champion_lookup_retries_after_concurrent_promotion(
    warehouse, inbox, monkeypatch
):
    def resolve_during_promotion(warehouse):
        monkeypatch.undo()
        stale_dfs = [warehouse.table(spec).read() for spec in layout.MODEL_TABLES]
        promote(warehouse, "second")
        return resolve_champion(*stale_dfs)

    install_champion(warehouse)
    register_models(warehouse, make_artifact_row("second"))
    query = feed.stream_scoring(
        warehouse, inbox.folder, StreamOptions(interval="100 milliseconds")
    )
    try:
        monkeypatch.setattr(feed, "active_champion", resolve_during_promotion)
        inbox.drop(make_feed_row(1, 1, 1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        warehouse.table(layout.LIVE_GOLD).read().select("champion_run_id"),
        [("second",)],
    )


def test_scoring_fails_after_champion_is_retired(warehouse, inbox, monkeypatch):
    monkeypatch.setattr(feed, "LOOKUP_PAUSES", (0,))
    install_champion(warehouse)
    query = feed.stream_scoring(
        warehouse, inbox.folder, StreamOptions(interval="100 milliseconds")
    )
    try:
        retire_champion(warehouse)
        inbox.drop(make_feed_row(1, 1, 1))
        with pytest.raises(StreamingQueryException, match="NoChampionError"):
            query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.table(layout.LIVE_GOLD).read().isEmpty()


@pytest.mark.parametrize(
    "spec", [layout.DATE_COVERAGE, layout.SIGHTINGS], ids=lambda spec: spec.full_name
)
def test_date_coverage_deduplicates_deliveries_across_batches(
    warehouse, inbox, monkeypatch, spec
):
    late_arrival = datetime.combine(day(2), time.min)
    inbox.drop(
        make_feed_row(1, 1, 1, received_at=late_arrival),
        make_feed_row(2, 1, None),
        make_feed_row(3, 2, 1),
        make_feed_row(4, None, 1),
    )
    inbox.drop(
        make_feed_row(1, 1, 1, received_at=late_arrival),
        make_feed_row(5, 1, 1, received_at=datetime.combine(day(1), time.max)),
    )
    run_with_failure_and_restart(
        lambda: monitors.stream_date_coverage(
            warehouse, inbox.folder, ONE_FILE_PER_BATCH
        ),
        monkeypatch,
        spec,
    )
    coverage_df = warehouse.table(layout.DATE_COVERAGE).read().drop("batch_no")
    assert_rows_equal(
        coverage_df, [(day(1), 3, 1, 1, late_arrival), (day(2), 1, 1, 0, None)]
    )


def test_feed_quality_counts_a_replayed_batch_once(warehouse, inbox, monkeypatch):
    def start_query():
        return monitors.stream_feed_quality(warehouse, inbox.folder)

    inbox.drop(
        make_feed_row(1, 1, 1, received_at=NOON, medv=2.0),
        make_feed_row(2, 1, None, medv=math.nan),
    )
    start_query().awaitTermination()
    inbox.drop(make_feed_row(3, 1, 1, received_at=NOON, medv=4.0, rm=None))
    run_with_failure_and_restart(start_query, monkeypatch, layout.FEED_QUALITY)
    assert_rows_equal(
        warehouse.table(layout.FEED_QUALITY).read(),
        [(NOON.date(), 2, 0, 1, 3.0), (None, 1, 1, 1, None)],
    )


@pytest.mark.parametrize(
    "spec", [layout.OUTCOMES, layout.WEEKLY_ERRORS], ids=lambda spec: spec.full_name
)
def test_predictions_join_prices_regardless_of_arrival_order(
    spark, warehouse, tmp_path, monkeypatch, spec
):
    predictions_dir = StreamInputDirectory(spark, tmp_path / "gold", schemas.GOLD)
    prices_dir = StreamInputDirectory(spark, tmp_path / "raw", schemas.RAW)

    def start_query():
        return monitors.stream_prediction_error(
            warehouse, predictions_dir.folder, prices_dir.folder
        )

    def make_prediction_row(day_number, predicted_medv):
        return make_house_row(
            day_number, 1, champion_run_id="run", predicted_medv=predicted_medv
        )

    predictions_dir.drop(
        make_prediction_row(1, 4.0),
        make_prediction_row(8, 2.0),
        make_prediction_row(9, math.nan),
    )
    prices_dir.drop(make_house_row(7, 1), make_house_row(8, 1), make_house_row(9, 1))
    start_query().awaitTermination()
    assert_rows_equal(
        warehouse.table(layout.WEEKLY_ERRORS).read(), [(day(8), "run", 1, 1.0, 1.0)]
    )

    predictions_dir.drop(make_prediction_row(7, -3.0), make_prediction_row(1, 4.0))
    prices_dir.drop(make_house_row(1, 1))
    run_with_failure_and_restart(start_query, monkeypatch, spec)
    expected = [(day(1), "run", 2, 3.5, 12.5**0.5), (day(8), "run", 1, 1.0, 1.0)]
    assert_rows_equal(warehouse.table(layout.WEEKLY_ERRORS).read(), expected)
