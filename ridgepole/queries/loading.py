"""Warehouse ingestion and export queries."""

from dataclasses import astuple
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from ridgepole.frames import create_local_df
from ridgepole.functions.dates import DateRange, date_in, timestamp_lit
from ridgepole.operators import keys
from ridgepole.operators.columns import derive_features
from ridgepole.operators.coverage import date_spine
from ridgepole.operators.extracts import check_extracts
from ridgepole.operators.numbering import with_audit_columns
from ridgepole.plans import ingest
from ridgepole.plans.migration import import_tables
from ridgepole.plans.snapshot import Snapshot, ensure_snapshot
from ridgepole.queries.defaults import DELIVERED_DAYS, EARLIER_LOAD, STORED_DAYS
from ridgepole.queries.trial import create_sandbox_warehouse
from ridgepole.schemas import (
    DATE,
    DAY,
    DELIVERY,
    HOUSE,
    INT,
    KEY,
    LONG,
    TEXT,
    VALUES,
    make_schema,
)
from ridgepole.sources.dataset import Dataset
from ridgepole.sources.exports import export_object
from ridgepole.sources.layout import (
    BRONZE,
    CORE_TABLES,
    FEATURE_STORE,
    GOLD,
    PREDICTION_LOG,
    RAW,
    SCORING_VIEW,
)
from ridgepole.sources.scratch import Scratch
from ridgepole.sources.table import TableSpec


def daily_ingest(
    spark: SparkSession, data_dir: str, period: DateRange = DELIVERED_DAYS
) -> DataFrame:
    """Run the nightly load to fill the raw table's missing dates from the feed, and return the bronze table."""
    data = Dataset(spark, data_dir)
    warehouse = create_sandbox_warehouse(data, RAW)
    ingest.daily_ingest(warehouse, data.feed(), period)
    return warehouse.table(BRONZE).read()


def backfill_days(
    spark: SparkSession, data_dir: str, period: DateRange = STORED_DAYS
) -> DataFrame:
    """Backfill missing dates from the snapshot and return a `filled` flag, row count and house count for every date."""
    data = Dataset(spark, data_dir)
    warehouse = create_sandbox_warehouse(data, RAW)
    backfilled_dates = ingest.backfill_days(warehouse, data.snapshot(), period).filled
    daily_counts = (
        warehouse.table(RAW)
        .read()
        .filter(period.holds())
        .groupBy(DAY)
        .agg(
            count("*").alias("rows_present"),
            count_distinct(HOUSE).alias("houses_present"),
        )
    )
    return (
        date_spine(spark, period)
        .withColumn("filled", date_in(backfilled_dates))
        .join(daily_counts, DAY, "left")
        .fillna(0)
    )


def backfill_features(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = STORED_DAYS,
    earlier: datetime = EARLIER_LOAD,
) -> DataFrame:
    """Backfill features from rows loaded before `earlier`, then from all rows, and return them tagged by `load_run`."""
    data = Dataset(spark, data_dir)
    warehouse = create_sandbox_warehouse(data)
    first_report = ingest.backfill_features(
        warehouse, period, _raw_loaded_before(data, earlier)
    )
    ingest.backfill_features(warehouse, period, data.raw())
    load_run = when(date_in(first_report.filled), 1).otherwise(2)
    return warehouse.table(FEATURE_STORE).read().withColumn("load_run", load_run)


def incremental_sync(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = STORED_DAYS,
    earlier: datetime = EARLIER_LOAD,
) -> DataFrame:
    """Report on three syncs into an empty bronze table: rows loaded before `earlier`, then all rows, then a rerun."""
    data = Dataset(spark, data_dir)
    warehouse = create_sandbox_warehouse(data)
    report_rows = []
    for sync_no, source_df in enumerate(
        [_raw_loaded_before(data, earlier), data.raw(), data.raw()], start=1
    ):
        report = ingest.sync_bronze(warehouse, period, derive_features(source_df))
        report_rows.append(
            (sync_no, *astuple(report), warehouse.table(BRONZE).read().count())
        )
    count_fields = dict.fromkeys(
        ["pulled_rows", "inserted_rows", "rows_in_range", "bronze_rows"], LONG
    )
    return create_local_df(
        spark,
        report_rows,
        make_schema(sync_no=INT, pull_from=DATE, status=TEXT, **count_fields),
    )


def insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first delivery of each new feed key and return the raw table with each row's `outcome`."""
    data = Dataset(spark, data_dir)
    warehouse = create_sandbox_warehouse(data, RAW)
    ingest.insert_deliveries(warehouse, data.feed())
    outcome = when(col(DELIVERY).isNull(), "kept").otherwise("inserted")
    return warehouse.table(RAW).read().select(*KEY, *VALUES, outcome.alias("outcome"))


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest delivery of each feed key and return the raw table with each row's `outcome`."""
    data = Dataset(spark, data_dir)
    warehouse = create_sandbox_warehouse(data, RAW)
    max_existing_id = warehouse.table(RAW).greatest("id")
    ingest.upsert_deliveries(warehouse, data.feed())
    outcome = (
        when(col(DELIVERY).isNull(), "kept")
        .when(col("id") <= max_existing_id, "updated")
        .otherwise("inserted")
    )
    return warehouse.table(RAW).read().select(*KEY, *VALUES, outcome.alias("outcome"))


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's new keys with the audit columns assigned on insert: row ID, load ID and load timestamp."""
    data = Dataset(spark, data_dir)
    new_keys = keys.first_per_key(data.feed().select(*KEY, DELIVERY)).join(
        data.raw(), list(KEY), "left_anti"
    )
    return with_audit_columns(
        new_keys, [DELIVERY], data.raw().agg(F.max("id")).first()[0], Scratch(spark)
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed keys that contain nulls or are duplicated."""
    return keys.key_violations(Dataset(spark, data_dir).feed())


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source extract against the expected columns before loading."""
    return check_extracts(Dataset(spark, data_dir).extracts(), VALUES)


def snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the housing snapshot from the source extracts, and return its rows."""
    return _build_snapshot(Dataset(spark, data_dir)).houses()


def snapshot_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a new snapshot's manifest: target, row count, columns, and counts of rejected files and lines."""
    manifest = _build_snapshot(Dataset(spark, data_dir)).manifest
    row = (
        manifest.target,
        manifest.rows,
        ",".join(manifest.columns),
        manifest.refused_files,
        manifest.rejected_lines,
    )
    schema = make_schema(
        target_col=TEXT,
        n_rows=LONG,
        column_names=TEXT,
        refused_files=LONG,
        rejected_lines=LONG,
    )
    return create_local_df(spark, [row], schema)


def layered_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run setup and import twice to exercise idempotency; return an inventory of the core tables and scoring view."""
    data = Dataset(spark, data_dir)
    warehouse = create_sandbox_warehouse(data)
    for _ in range(2):
        warehouse.set_up(CORE_TABLES)
        import_tables(warehouse, data, CORE_TABLES)
    warehouse.require_run_log()
    return warehouse.inventory(
        [SCORING_VIEW, *(spec.full_name for spec in CORE_TABLES)]
    )


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gold table to CSV and read it back."""
    return _export_and_read(
        Dataset(spark, data_dir), "housing_predictions_daily", GOLD, "csv"
    )


def export_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the validation prediction log to Parquet and read it back."""
    return _export_and_read(
        Dataset(spark, data_dir), "validation_predictions", PREDICTION_LOG, "parquet"
    )


def _build_snapshot(data: Dataset) -> Snapshot:
    return ensure_snapshot(
        data.extracts(),
        Scratch(data.spark).path("snapshot"),
        data.path("snapshot_files"),
    )


def _export_and_read(
    data: Dataset, table: str, spec: TableSpec, file_format: str
) -> DataFrame:
    warehouse = create_sandbox_warehouse(data)
    warehouse.attach(spec.full_name, data.path(table), spec.schema)
    return export_object(warehouse, spec.full_name, file_format).read(data.spark)


def _raw_loaded_before(data: Dataset, cutoff: datetime) -> DataFrame:
    return data.raw().filter(col("created_at") < timestamp_lit(cutoff))
