"""Ingest feed deliveries through to bronze. Each step derives its work from the stored tables, so reruns are safe."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit, struct, when

from ridgepole.functions.dates import DateRange, date_in
from ridgepole.operators.columns import conform_to_schema, derive_features
from ridgepole.operators.coverage import count_by_day, distinct_days
from ridgepole.operators.keys import first_per_key, has_null_key, last_per_key
from ridgepole.operators.numbering import STORED_STAMPS, with_audit_columns
from ridgepole.operators.sampling import DAILY_SAMPLE_SIZE, SEED, sample_houses_for_days
from ridgepole.plans.journal import Journal
from ridgepole.schemas import DAY, DELIVERY, FEED, KEY, SNAPSHOT, VALUES
from ridgepole.session import run_concurrently
from ridgepole.sources.layout import BRONZE, FEATURE_STORE, RAW, REJECTED
from ridgepole.sources.scratch import Scratch
from ridgepole.sources.table import Batch, Table, validate_batch
from ridgepole.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

HISTORY_START = date(2025, 1, 1)
PREVIEW_DAYS = 10
SYNC_JOURNAL = "bronze-sync"


@dataclass(frozen=True)
class FillReport:
    """The result of a backfill step: the number of days checked and missing, and the days filled."""

    days_checked: int
    days_missing: int
    filled: list[date]

    def __str__(self) -> str:
        preview = ", ".join(map(str, self.filled[:PREVIEW_DAYS])) or "none"
        return f"{self.days_checked} days checked, {self.days_missing} missing, {len(self.filled)} filled ({preview})"


@dataclass(frozen=True)
class SyncReport:
    """The result of a bronze sync. `rows_in_range` is the bronze row count from `pull_from` onward after the sync."""

    pull_from: date
    status: str
    pulled_rows: int
    inserted_rows: int
    rows_in_range: int


@dataclass(frozen=True)
class IngestReport:
    """The results of the three steps of a nightly load.

    `left_behind` lists the days that have features but are missing from bronze and older than its watermark.
    Incremental syncs skip them, so they require a rebuild.
    """

    rows_rejected: int
    raw: FillReport
    features: FillReport
    bronze: SyncReport
    left_behind: list[date]


def daily_ingest(
    warehouse: Warehouse, feed: DataFrame, period: DateRange
) -> IngestReport:
    """Run the nightly load: fill the period's missing days from the feed, derive features and sync bronze."""
    feed = conform_to_schema(feed, FEED, "The feed")
    rejected_count, raw_report = run_concurrently(
        warehouse.spark,
        lambda: set_aside_rejects(warehouse, feed),
        lambda: load_missing_days(warehouse, feed, period),
    )
    features_report = backfill_features(warehouse, period)
    bronze_report = sync_bronze(warehouse, period)
    unsynced_days = set(warehouse.table(FEATURE_STORE).days()) - set(
        warehouse.table(BRONZE).days()
    )
    if skipped_days := sorted(day for day in unsynced_days if day in period):
        log.warning(
            "%d days from %s on lie behind bronze's latest; rebuild them",
            len(skipped_days),
            skipped_days[0],
        )
    return IngestReport(
        rejected_count, raw_report, features_report, bronze_report, skipped_days
    )


def set_aside_rejects(warehouse: Warehouse, feed: DataFrame) -> int:
    """Quarantine deliveries with a null key column, storing each only once, and return the rejected row count."""
    rejected_count = (
        warehouse.table(REJECTED).insert_new(feed.filter(has_null_key())).offered
    )
    log.info("Rejected %d rows with a null in the key", rejected_count)
    return rejected_count


def load_missing_days(
    warehouse: Warehouse, feed: DataFrame, period: DateRange
) -> FillReport:
    """Load the first delivery of each key for days with no raw rows. Existing partitions are unchanged."""
    missing_days = _days_without_raw_rows(warehouse, period)
    if missing_days:
        with _with_new_audit_columns(
            warehouse, first_per_key(feed.filter(date_in(missing_days))), [DELIVERY]
        ) as rows:
            warehouse.table(RAW).put_folders(rows)
    return _report_fill(
        "Raw load", warehouse.table(RAW), len(period.days()), missing_days
    )


def backfill_days(
    warehouse: Warehouse,
    snapshot: DataFrame,
    period: DateRange,
    sample_size: int = DAILY_SAMPLE_SIZE,
    seed: int = SEED,
) -> FillReport:
    """Backfill each day that has no raw rows with a snapshot sample that depends only on the seed and date."""
    missing_days = _days_without_raw_rows(warehouse, period)
    insert_samples(warehouse, snapshot, missing_days, sample_size, seed)
    return _report_fill(
        "Raw backfill", warehouse.table(RAW), len(period.days()), missing_days
    )


def insert_samples(
    warehouse: Warehouse,
    snapshot: DataFrame,
    days: Sequence[date],
    sample_size: int = DAILY_SAMPLE_SIZE,
    seed: int = SEED,
) -> int:
    """Insert each day's snapshot sample into the raw table, skipping houses that already exist for that day.

    Returns the total row count for those days after the insert.
    """
    houses = conform_to_schema(snapshot, SNAPSHOT, "The snapshot")
    raw = warehouse.table(RAW)
    if not days:
        return 0
    existing = raw.read().filter(date_in(days))
    with Scratch(warehouse.spark) as scratch:
        sample = sample_houses_for_days(houses, days, sample_size, seed, scratch).join(
            existing, list(KEY), "left_anti"
        )
        with _with_new_audit_columns(
            warehouse, sample.withColumn(DELIVERY, lit(None).cast("long")), KEY
        ) as rows:
            return existing.count() + raw.add(rows, days)


def insert_deliveries(warehouse: Warehouse, feed: DataFrame) -> int:
    """Insert the first delivery of each key missing from the raw table, for any date, and return the insert count."""
    feed, raw = conform_to_schema(feed, FEED, "The feed"), warehouse.table(RAW)

    def insert() -> int:
        batch = _build_batch(feed, first_per_key(feed))
        with _with_new_audit_columns(warehouse, raw.unknown(batch), [DELIVERY]) as rows:
            return raw.add(rows, batch.days)

    return run_concurrently(
        warehouse.spark, insert, lambda: set_aside_rejects(warehouse, feed)
    )[0]


def continue_load(
    warehouse: Warehouse, deliveries: DataFrame, load_id: str, last_id: int
) -> int:
    """Write one batch of a multi-batch load, assigning ids after `last_id`, and return the new last id.

    The result matches calling `insert_deliveries` on all batches at once, regardless of arrival order: a row from
    this load is replaced by a lower-numbered delivery of the same key, and rows from other loads never change.
    """
    raw = warehouse.table(RAW)
    batch = _build_batch(deliveries, first_per_key(deliveries))
    current = when(col("load_id") == load_id, col(DELIVERY)).alias("own_delivery")
    joined = batch.rows.join(
        raw.rivals(batch).select(*KEY, *map(expr, STORED_STAMPS), current),
        list(KEY),
        "left",
    )
    is_new = col("stored_id").isNull()
    with Scratch(warehouse.spark) as scratch:
        changes, days = scratch.pin_measured(
            joined.filter(is_new | (col(DELIVERY) < col("own_delivery"))),
            new=collect_set(when(is_new, col(DAY))),
            overtaken=collect_set(when(~is_new, col(DAY))),
        )
        raw.upsert_batch(
            replace(
                batch,
                rows=_with_stored_audit_columns(changes, load_id),
                days=sorted(days["overtaken"]),
            )
        )
        if not days["new"]:
            return last_id
        inserts = with_audit_columns(
            changes.filter(is_new), [DELIVERY], last_id, scratch, load_id=load_id
        )
        return last_id + raw.add(inserts, days["new"])


def upsert_deliveries(warehouse: Warehouse, feed: DataFrame) -> None:
    """Upsert the latest delivery of each key into the raw table. Incoming nulls overwrite existing values.

    New keys first become stub rows with audit columns, so a single join updates both existing rows and stubs.
    """
    feed, raw = conform_to_schema(feed, FEED, "The feed"), warehouse.table(RAW)
    update_columns = [*VALUES, DELIVERY, "load_id"]

    def upsert() -> None:
        raw.finish_rewrite()
        days = distinct_days(feed.filter(~has_null_key()))
        target = raw.read().filter(date_in(days))
        latest = last_per_key(feed)
        source = latest.withColumn("load_id", lit(str(uuid4()))).select(
            *KEY, struct(*update_columns).alias("sent")
        )
        new_keys = latest.select(*KEY, DELIVERY).join(target, list(KEY), "left_anti")
        with _with_new_audit_columns(warehouse, new_keys, [DELIVERY]) as stubs:
            merged = target.unionByName(stubs, allowMissingColumns=True).join(
                source, list(KEY), "left"
            )
            update_exprs = {
                name: expr(f"nvl2(sent, sent.{name}, {name})")
                for name in update_columns
            }
            raw.replace_days(merged.withColumns(update_exprs).drop("sent"), days)

    run_concurrently(
        warehouse.spark, upsert, lambda: set_aside_rejects(warehouse, feed)
    )


def upsert_raw(warehouse: Warehouse, batch: Batch) -> None:
    """Upsert deliveries with unique keys, reusing `stored_id` and `stored_at` if set or assigning new audit values."""
    load_id = str(uuid4())
    with _with_new_audit_columns(
        warehouse, batch.rows.filter("stored_id IS NULL"), [DELIVERY], load_id
    ) as inserts:
        rows = _with_stored_audit_columns(batch.rows, load_id).unionByName(
            inserts.select(*RAW.schema.names)
        )
        warehouse.table(RAW).upsert_batch(replace(batch, rows=rows))


def backfill_features(
    warehouse: Warehouse, period: DateRange, raw: DataFrame | None = None
) -> FillReport:
    """Derive features for days that have raw rows but no feature rows. Existing partitions are never recomputed.

    If given, `raw` is used instead of the warehouse's raw table.
    """
    feature_store = warehouse.table(FEATURE_STORE)
    is_internal = raw is None
    if is_internal:
        raw, raw_days = warehouse.table(RAW).read(), warehouse.table(RAW).days()
    else:
        raw_days = distinct_days(raw.filter(period.holds()))
    checked_days = {day for day in raw_days if day in period}
    missing_days = sorted(checked_days - set(feature_store.days()))
    if missing_days:
        _copy_days(
            feature_store,
            derive_features(raw.filter(date_in(missing_days))),
            is_internal,
        )
    return _report_fill("Features", feature_store, len(checked_days), missing_days)


def sync_bronze(
    warehouse: Warehouse, period: DateRange, source: DataFrame | None = None
) -> SyncReport:
    """Copy feature rows with new keys to bronze, starting at its latest day, or the period's start if it is empty.

    The latest day is reread because it may have been incomplete. Late-arriving rows for earlier days are left to
    the repair job. If given, `source` is used instead of the warehouse's feature table.
    """
    bronze = warehouse.table(BRONZE)
    is_internal = source is None
    bronze_days = bronze.days()
    journal = Journal(warehouse, SYNC_JOURNAL)
    sync_range = _pull_range(journal, bronze_days, period)
    rows = (warehouse.table(FEATURE_STORE).read() if is_internal else source).filter(
        sync_range.holds()
    )
    overlap_days = [day for day in bronze_days if day in sync_range]

    journal.write("unfinished_from", sync_range.start)
    existing = reread = added = 0
    if overlap_days:
        overlap_batch = validate_batch(
            rows.filter(date_in(overlap_days)), BRONZE, unique=True
        )
        existing = bronze.read().filter(date_in(overlap_days)).count()
        reread = overlap_batch.offered
        added = bronze.append(bronze.unknown(overlap_batch))
    copied = _copy_days(bronze, rows.filter(~date_in(overlap_days)), is_internal)
    journal.write("unfinished_from", None)

    report = SyncReport(
        sync_range.start,
        "ok" if reread + copied else "noop",
        reread + copied,
        added + copied,
        existing + added + copied,
    )
    log.info("Bronze: %s", report)
    return report


def days_to_sync(warehouse: Warehouse, period: DateRange) -> DateRange:
    """Return the date range of the next sync, so that reads from a remote source can be limited to it."""
    return _pull_range(
        Journal(warehouse, SYNC_JOURNAL), warehouse.table(BRONZE).days(), period
    )


def pin_sync_watermark(warehouse: Warehouse) -> None:
    """Pin the next sync to the current watermark, even if another job writes later days to bronze."""
    journal = Journal(warehouse, SYNC_JOURNAL)
    bronze_days = warehouse.table(BRONZE).days()
    if not journal.read("unfinished_from"):
        journal.write("unfinished_from", max(bronze_days, default=HISTORY_START))


def _pull_range(
    journal: Journal, bronze_days: Sequence[date], period: DateRange
) -> DateRange:
    """Return the date range to sync, resuming from the start of any unfinished sync.

    Partitions are committed in no fixed order, so an interrupted write can leave gaps before the latest stored day.
    """
    if not bronze_days:
        return period
    resume_from = journal.read("unfinished_from")
    return DateRange(
        date.fromisoformat(resume_from) if resume_from else max(bronze_days), period.end
    )


def _days_without_raw_rows(warehouse: Warehouse, period: DateRange) -> list[date]:
    return sorted(set(period.days()) - set(warehouse.table(RAW).days()))


def _build_batch(deliveries: DataFrame, deduplicated: DataFrame) -> Batch:
    """Build a batch of the deduplicated rows. Counts come from the original deliveries to avoid a shuffle by key."""
    counts = count_by_day(deliveries.filter(~has_null_key()))
    return Batch(deduplicated, sum(counts.values()), list(counts))


@contextmanager
def _with_new_audit_columns(
    warehouse: Warehouse,
    rows: DataFrame,
    order: Sequence[str],
    load_id: str | None = None,
) -> Iterator[DataFrame]:
    """Yield the rows with audit columns and ids above the raw table's maximum. Only readable within the context."""
    with Scratch(warehouse.spark) as scratch:
        yield with_audit_columns(
            rows, order, warehouse.table(RAW).greatest("id"), scratch, load_id=load_id
        )


def _with_stored_audit_columns(df: DataFrame, load_id: str) -> DataFrame:
    """Return the deliveries that update an existing row, in the raw schema, preserving its `id` and `created_at`."""
    audit_columns = {
        "id": col("stored_id"),
        "created_at": col("stored_at"),
        "load_id": lit(load_id),
    }
    return (
        df.filter("stored_id IS NOT NULL")
        .withColumns(audit_columns)
        .select(*RAW.schema.names)
    )


def _copy_days(table: Table, rows: DataFrame, is_internal: bool) -> int:
    """Write rows to date partitions. Rows from the warehouse's own partitions need no key validation or shuffle."""
    return table.put_folders(
        rows if is_internal else validate_batch(rows, table.spec, True).rows,
        is_internal,
    )


def _report_fill(
    step: str, table: Table, checked_count: int, missing_days: Sequence[date]
) -> FillReport:
    report = FillReport(
        checked_count, len(missing_days), sorted(set(missing_days) & set(table.days()))
    )
    log.info("%s: %s", step, report)
    return report
