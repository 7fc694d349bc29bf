"""Streaming ingestion, feature derivation and scoring of the feed."""

import logging
import time
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ridgepole.errors import NoChampionError, UnknownTargetError, UnusableModelError
from ridgepole.functions.dates import utc_now
from ridgepole.models.champion import Champion
from ridgepole.operators.columns import derive_features
from ridgepole.operators.keys import last_per_key
from ridgepole.plans.ingest import continue_load, set_aside_rejects
from ridgepole.plans.scoring import active_champion
from ridgepole.schemas import DELIVERY, FEED
from ridgepole.session import run_concurrently
from ridgepole.sources.layout import LIVE_FEATURES, LIVE_GOLD, RAW
from ridgepole.sources.table import TableSpec
from ridgepole.sources.warehouse import Warehouse
from ridgepole.streaming.runner import StreamOptions, read_inbox, start_stream

log = logging.getLogger(__name__)

# Backoff delays, in seconds, between champion lookup attempts.
LOOKUP_PAUSES = (0.5, 1, 2, 4, 8)

# The `load_id` of all raw rows that the stream inserts.
STREAM_LOAD = "stream"


def stream_ingest(
    warehouse: Warehouse, inbox: str, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Ingest new keys into the raw table, keeping the lowest delivery id regardless of arrival order or batching.

    The stream is the table's only writer, so it reads the last id once and then tracks it across micro-batches.
    """
    last_id = warehouse.table(RAW).greatest("id") or 0

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_id
        load = partial(continue_load, warehouse, batch_df, STREAM_LOAD, last_id)
        last_id, _ = run_concurrently(
            warehouse.spark, load, partial(set_aside_rejects, warehouse, batch_df)
        )

    return start_stream(
        warehouse,
        "ingest",
        read_inbox(warehouse.spark, inbox, FEED, pace),
        process_batch,
        pace,
    )


def stream_features(
    warehouse: Warehouse, inbox: str, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Upsert the features for each key's highest delivery id, regardless of arrival order."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _upsert_latest(warehouse, LIVE_FEATURES, batch_df, _latest_features(batch_df))

    return start_stream(
        warehouse,
        "features",
        read_inbox(warehouse.spark, inbox, FEED, pace),
        process_batch,
        pace,
    )


def stream_scoring(
    warehouse: Warehouse,
    inbox: str,
    pace: StreamOptions = StreamOptions(),
    follow_promotions: bool = True,
) -> StreamingQuery:
    """Upsert the prediction for each key's highest delivery id. Requires a usable champion to start.

    With `follow_promotions`, the active champion is reloaded for each micro-batch. If it is unusable, the stream
    logs a warning and falls back to the last usable one. If there is no longer an active champion, the stream fails.
    """
    champion = active_champion(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal champion
        if follow_promotions:
            champion = _load_champion_or_fallback(champion, warehouse)
        _upsert_latest(
            warehouse,
            LIVE_GOLD,
            batch_df,
            champion.score(_latest_features(batch_df), utc_now()),
        )

    return start_stream(
        warehouse,
        "scoring",
        read_inbox(warehouse.spark, inbox, FEED, pace),
        process_batch,
        pace,
    )


def _latest_features(batch_df: DataFrame) -> DataFrame:
    return derive_features(last_per_key(batch_df), carry=[DELIVERY])


def _upsert_latest(
    warehouse: Warehouse, spec: TableSpec, batch_df: DataFrame, latest_df: DataFrame
) -> None:
    run_concurrently(
        warehouse.spark,
        partial(set_aside_rejects, warehouse, batch_df),
        partial(warehouse.table(spec).upsert, latest_df, unique=True, version=DELIVERY),
    )


def _load_champion_or_fallback(fallback: Champion, warehouse: Warehouse) -> Champion:
    try:
        return _load_champion_with_retry(warehouse)
    except (UnknownTargetError, UnusableModelError) as exc:
        log.warning("%s; run %s goes on scoring", exc, fallback.run_id)
        return fallback


def _load_champion_with_retry(warehouse: Warehouse) -> Champion:
    """Load the active champion, retrying with backoff.

    A promotion overwrites the champion history files, so a concurrent lookup may fail or find no row.
    """
    for delay in LOOKUP_PAUSES:
        try:
            return active_champion(warehouse)
        except (NoChampionError, PySparkException, Py4JJavaError) as exc:
            log.info(
                "Looking up the champion again in %s s, after a %s",
                delay,
                type(exc).__name__,
            )
            time.sleep(delay)
    return active_champion(warehouse)
