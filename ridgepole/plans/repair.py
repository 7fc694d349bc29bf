"""Propagate late-arriving rows and corrections, which the nightly load skips, to the predictions."""

import logging
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from ridgepole.functions.dates import DateRange, date_in, utc_now
from ridgepole.operators.columns import conform_to_schema, derive_features
from ridgepole.operators.coverage import count_by_day
from ridgepole.operators.reconciliation import find_repairs
from ridgepole.operators.sieve import prefilter_by_keys
from ridgepole.plans.ingest import pin_sync_watermark, upsert_raw
from ridgepole.plans.scoring import active_champion, publish
from ridgepole.schemas import DELIVERY, FEED, KEY
from ridgepole.session import run_concurrently
from ridgepole.sources.layout import BRONZE, FEATURE_STORE, GOLD, RAW, REPAIRS
from ridgepole.sources.scratch import Scratch
from ridgepole.sources.table import Table
from ridgepole.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def repair_and_rescore(
    warehouse: Warehouse, feed_df: DataFrame, run_time: datetime | None = None
) -> int:
    """Reconcile already loaded days with the feed's latest deliveries, and return the number of repaired keys.

    The write order makes restarts safe. The repair log is written first, while gold still holds the old
    predictions. The raw table is written last, because a key counts as repaired once its raw row matches the feed.
    """
    feed_df = conform_to_schema(feed_df, FEED, "The feed")
    champion = active_champion(warehouse)
    raw = warehouse.table(RAW)
    raw.finish_rewrite()
    counts = count_by_day(feed_df)
    days = sorted(set(counts) & set(raw.days()))
    day_filter = date_in(days)
    source_df = feed_df.filter(day_filter)
    target_df = prefilter_by_keys(
        raw.read().filter(day_filter), source_df, KEY, sum(counts[day] for day in days)
    ).candidates
    with Scratch(warehouse.spark) as scratch:
        repairs_df = scratch.pin(find_repairs(source_df, target_df))
        scored_df = champion.score(
            derive_features(repairs_df, carry=[DELIVERY, "reason"]),
            run_time or utc_now(),
        )
        gold_df = warehouse.table(GOLD).read().filter(day_filter)
        published_df = gold_df.selectExpr(*KEY, "predicted_medv AS old_predicted_medv")
        changes_df = scored_df.withColumnRenamed(
            "predicted_medv", "new_predicted_medv"
        ).join(published_df, list(KEY), "left")
        insert_result = warehouse.table(REPAIRS).insert_new(changes_df)
        if insert_result.offered:
            run_concurrently(
                warehouse.spark,
                partial(
                    _update_existing_days, warehouse.table(FEATURE_STORE), scored_df
                ),
                partial(_update_existing_days, warehouse.table(BRONZE), scored_df),
                partial(publish, warehouse, scored_df),
            )
            upsert_raw(warehouse, replace(insert_result, rows=repairs_df))
    log.info("Repaired %d keys", insert_result.offered)
    return insert_result.offered


def rebuild_features(warehouse: Warehouse, period: DateRange) -> int:
    """Recompute the period's features from raw, upsert them into both feature tables, and return the row count.

    This picks up data the nightly load never revisits: raw rows merged or streamed into completed days, and days
    backfilled before bronze's latest day. Only daily partitions with changed values are rewritten.
    """
    features_df = derive_features(warehouse.table(RAW).read().filter(period.holds()))
    # Pin the watermark first: the upsert may advance bronze's latest day, making the sync skip the days in between.
    pin_sync_watermark(warehouse)
    upserts = (
        partial(warehouse.table(spec).upsert, features_df, unique=True)
        for spec in (FEATURE_STORE, BRONZE)
    )
    return run_concurrently(warehouse.spark, *upserts)[0].offered


def _update_existing_days(features: Table, rows: DataFrame) -> None:
    """Upsert into existing days only. A single row in a missing day would make the nightly load treat it as loaded."""
    features.upsert(rows.filter(date_in(features.days())), unique=True)
