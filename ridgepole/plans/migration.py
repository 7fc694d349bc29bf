"""Import an existing set of tables into a warehouse."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ridgepole.operators.columns import derive_features
from ridgepole.plans.journal import Journal
from ridgepole.session import run_concurrently
from ridgepole.sources import files, layout
from ridgepole.sources.dataset import Dataset
from ridgepole.sources.table import TableSpec
from ridgepole.sources.warehouse import Warehouse


class ImportSource(NamedTuple):
    """The dataset table that seeds a warehouse table, and the transform that adds its missing columns.

    `also_in` is another warehouse table seeded with all rows and columns of that source, with the same partitioning.
    """

    table: str
    complete: Callable[[DataFrame], DataFrame] = lambda df: df
    also_in: TableSpec | None = None


def _with_null_lineage(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {column.name: lit(None).cast(column.dataType) for column in layout.LINEAGE}
    )


def _with_initial_version(gold: DataFrame) -> DataFrame:
    return gold.withColumn("version_no", lit(1))


IMPORT_SOURCES = {
    layout.RAW: ImportSource("daily_housing_raw", _with_null_lineage),
    layout.FEATURE_STORE: ImportSource(
        "daily_housing_raw", derive_features, also_in=layout.RAW
    ),
    layout.BRONZE: ImportSource(
        "daily_housing_raw", derive_features, also_in=layout.RAW
    ),
    layout.GOLD: ImportSource("housing_predictions_daily"),
    layout.SERVING: ImportSource("housing_predictions_daily", also_in=layout.GOLD),
    layout.PREDICTION_HISTORY: ImportSource(
        "housing_predictions_daily", _with_initial_version, also_in=layout.GOLD
    ),
    layout.PREDICTION_LOG: ImportSource("validation_predictions"),
    layout.REGISTRY: ImportSource("model_registry"),
    layout.ARTIFACTS: ImportSource("model_artifacts"),
    layout.CHAMPIONS: ImportSource("model_champion"),
}


def list_importable_tables(dataset: Dataset) -> list[TableSpec]:
    """Return the warehouse tables whose source table exists in the dataset."""
    return [
        spec
        for spec, source in IMPORT_SOURCES.items()
        if files.exists(dataset.spark, dataset.path(source.table))
    ]


def import_tables(
    warehouse: Warehouse, dataset: Dataset, tables: Sequence[TableSpec]
) -> None:
    """Create the tables and load the dataset's rows as-is into those that are still empty.

    An interrupted import is rerun in full, even if the table was partially written. A source shared by several
    tables is shuffled into daily partitions once, and the remaining tables read from that copy.
    """
    journal = Journal(warehouse, "import")
    exact_copies: set[TableSpec] = set()

    def import_table(spec: TableSpec) -> None:
        table = warehouse.table(spec)
        source = IMPORT_SOURCES.get(spec)
        in_progress_key = f"unfinished-{spec.full_name}"
        if source and (
            (was_interrupted := journal.read(in_progress_key)) or table.read().isEmpty()
        ):
            journal.write(in_progress_key, True)
            is_partitioned = source.also_in in exact_copies
            source_df = (
                warehouse.table(source.also_in).read()
                if is_partitioned
                else dataset.read(source.table)
            )
            table.put_folders(source.complete(source_df), is_partitioned)
            journal.write(in_progress_key, False)
            if not was_interrupted:
                exact_copies.add(spec)

    requested = dict.fromkeys(tables)
    dependents = [
        spec
        for spec in requested
        if spec in IMPORT_SOURCES and IMPORT_SOURCES[spec].also_in in requested
    ]
    for specs in ([spec for spec in requested if spec not in dependents], dependents):
        run_concurrently(
            warehouse.spark, *(partial(import_table, spec) for spec in specs)
        )
