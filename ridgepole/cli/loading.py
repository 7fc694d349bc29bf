"""Commands for warehouse setup and data ingestion."""

from typing import Any

from pyspark.sql import DataFrame

from ridgepole.cli.options import (
    EXPLICIT_PERIOD,
    FEED,
    INTERVAL,
    PERIOD,
    CommandRegistry,
    Options,
    argument,
    database_in,
    get_date_range,
)
from ridgepole.errors import EmptyInputError
from ridgepole.operators.sampling import DAILY_SAMPLE_SIZE, SEED
from ridgepole.plans import ingest
from ridgepole.plans.migration import import_tables, list_importable_tables
from ridgepole.plans.repair import rebuild_features, repair_and_rescore
from ridgepole.plans.snapshot import Manifest, ensure_snapshot, open_snapshot
from ridgepole.sources.csv_files import read_extracts
from ridgepole.sources.dataset import Dataset
from ridgepole.sources.jdbc import DatabaseTable
from ridgepole.sources.layout import FEATURE_STORE, TABLES
from ridgepole.sources.warehouse import Warehouse
from ridgepole.streaming import feed, monitors
from ridgepole.streaming.runner import StreamOptions

command = CommandRegistry()

MERGES = {"first": ingest.insert_deliveries, "last": ingest.upsert_deliveries}
FEED_STREAMS = {
    "ingest": feed.stream_ingest,
    "features": feed.stream_features,
    "scoring": feed.stream_scoring,
    "date-coverage": monitors.stream_date_coverage,
    "feed-quality": monitors.stream_feed_quality,
}


@command("setup")
def _set_up(warehouse: Warehouse, options: Options) -> DataFrame:
    """Create any missing layers, tables and views, and list the tables."""
    return warehouse.inventory(list(TABLES))


@command("import", argument("folder", help="holds one <name>.parquet per table"))
def _import(warehouse: Warehouse, options: Options) -> DataFrame:
    """Import tables from a directory, skipping non-empty target tables, and list the target tables."""
    dataset = Dataset(warehouse.spark, options.folder)
    tables = list_importable_tables(dataset)
    if not tables:
        raise EmptyInputError(f"{options.folder} holds none of the known tables")
    import_tables(warehouse, dataset, tables)
    return warehouse.inventory([spec.full_name for spec in tables])


@command(
    "snapshot",
    argument("extracts", help="a folder of CSV files"),
    argument("--force", action="store_true"),
)
def _snapshot(warehouse: Warehouse, options: Options) -> Manifest:
    """Build the house snapshot from CSV extracts, unless one already exists."""
    extracts = read_extracts(warehouse.spark, options.extracts)
    return ensure_snapshot(
        extracts, warehouse.path("snapshot"), options.extracts, options.force
    ).manifest


@command("ingest", FEED, *PERIOD)
def _ingest(warehouse: Warehouse, options: Options) -> ingest.IngestReport:
    """Ingest missing dates from the feed, compute their features and sync bronze."""
    return ingest.daily_ingest(
        warehouse, warehouse.spark.read.parquet(options.feed), get_date_range(options)
    )


@command(
    "backfill",
    *PERIOD,
    argument("--sample-size", type=int, default=DAILY_SAMPLE_SIZE),
    argument("--seed", type=int, default=SEED),
)
def _backfill(warehouse: Warehouse, options: Options) -> dict[str, Any]:
    """Backfill missing dates with samples from the snapshot, compute their features and sync bronze."""
    snapshot = open_snapshot(warehouse.spark, warehouse.path("snapshot"))
    date_range = get_date_range(options)
    if snapshot is None:
        raise EmptyInputError("The warehouse has no snapshot; build one first")
    return {
        "raw": ingest.backfill_days(
            warehouse, snapshot.houses(), date_range, options.sample_size, options.seed
        ),
        "features": ingest.backfill_features(warehouse, date_range),
        "bronze": ingest.sync_bronze(warehouse, date_range),
    }


@command(
    "merge",
    FEED,
    argument(
        "--keep", choices=MERGES, required=True, help="which delivery of a key wins"
    ),
)
def _merge(warehouse: Warehouse, options: Options) -> None:
    """Merge feed records for any date into the raw table without updating downstream tables."""
    MERGES[options.keep](warehouse, warehouse.spark.read.parquet(options.feed))


@command(
    "sync",
    argument(
        "database",
        type=database_in,
        help="a JSON file with the url and properties of a database",
    ),
    argument("--table", default=FEATURE_STORE.name),
    *PERIOD,
)
def _sync(warehouse: Warehouse, options: Options) -> ingest.SyncReport:
    """Sync bronze from a feature table in a relational database."""
    source = DatabaseTable(
        warehouse.spark, options.database, FEATURE_STORE, options.table
    )
    date_range = get_date_range(options)
    return ingest.sync_bronze(
        warehouse, date_range, source.read(ingest.days_to_sync(warehouse, date_range))
    )


@command("repair", FEED)
def _repair(warehouse: Warehouse, options: Options) -> dict[str, int]:
    """Propagate late-arriving rows and corrections for already loaded dates through to the predictions."""
    return {
        "repaired_keys": repair_and_rescore(
            warehouse, warehouse.spark.read.parquet(options.feed)
        )
    }


@command("rebuild", *EXPLICIT_PERIOD)
def _rebuild(warehouse: Warehouse, options: Options) -> dict[str, int]:
    """Recompute features for a date range from the raw table and update bronze."""
    return {"rebuilt_rows": rebuild_features(warehouse, get_date_range(options))}


@command("stream", argument("kind", choices=FEED_STREAMS), argument("inbox"), INTERVAL)
def _stream(warehouse: Warehouse, options: Options) -> None:
    """Run a streaming job on the feed files arriving in a landing directory."""
    FEED_STREAMS[options.kind](
        warehouse, options.inbox, StreamOptions(options.interval)
    ).awaitTermination()


@command("compact", argument("table", choices=TABLES, metavar="table"), *PERIOD)
def _compact(warehouse: Warehouse, options: Options) -> None:
    """Compact the small files written to a table by streaming jobs. Stop the table's writer first."""
    warehouse.table(TABLES[options.table]).compact(get_date_range(options))
