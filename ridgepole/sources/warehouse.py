"""Tables, views and storage locations of the layered warehouse."""

from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from ridgepole.errors import MissingTablesError, RidgepoleError, UnfinishedWriteError
from ridgepole.frames import union_all
from ridgepole.functions.sql import date_literal, columns_ddl, quoted, text_literal
from ridgepole.schemas import DAY, FEATURES, KEY, PRICE
from ridgepole.sources import files
from ridgepole.sources.layout import (
    ALL_TABLES,
    BRONZE,
    FEATURES_TODAY_VIEW,
    RUN_LOG,
    SCORING_VIEW,
    SERVING,
    TABLES,
    TARGET_TODAY_VIEW,
)
from ridgepole.sources.table import Batch, Table, TableSpec


class Sink(Protocol):
    """A destination for published predictions, such as a catalog table or a database table."""

    def read(self) -> DataFrame:
        """Return all rows in the sink."""

    def upsert_batch(self, batch: Batch) -> None:
        """Upsert the batch's rows by key."""


class Warehouse:
    """A directory of layers, each registered as a catalog database.

    Args:
        root: A directory accessible to all executors.
        prefix: Prepended to every database name, so that several warehouses can share a catalog.
        serving: The sink for published predictions. Defaults to the warehouse's own serving table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        prefix: str = "",
        serving: Sink | None = None,
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix
        self._serving = serving
        self._created: dict[str, Table] = {}
        if files.read_json(spark, self.path("warehouse.json")) == {
            "partitioned": False
        }:
            raise RidgepoleError(
                f"{self.root} was made by version 0.1 without day folders; import it into a new one"
            )

    def path(self, name: str) -> str:
        """Return a path under the warehouse root."""
        return f"{self.root}/{name}"

    def catalog_name(self, name: str) -> str:
        """Return the qualified SQL identifier for the table or view `layer.name`."""
        layer, _, relation = name.partition(".")
        return f"{quoted(self.prefix + layer)}.{quoted(relation)}"

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, creating it and its layer if needed."""
        if spec.full_name not in self._created:
            self._create_layer(spec.layer)
            table = self._handle(spec)
            table.create()
            self._created[spec.full_name] = table
        return self._created[spec.full_name]

    def serving(self) -> Sink:
        """Return the sink that consumers read predictions from."""
        return self._serving or self.table(SERVING)

    def read(self, name: str) -> DataFrame:
        """Read the table or view `layer.name`."""
        if name in TABLES:
            return self._handle(TABLES[name]).read()
        if self._handle(BRONZE).is_being_rewritten():
            raise UnfinishedWriteError(
                f"{name} cannot be read until the repair of {BRONZE.full_name} has ended"
            )
        return self.spark.table(self.catalog_name(name))

    def attach(self, name: str, path: str, schema: StructType) -> str:
        """Register Parquet files as the external table `layer.name` and return its SQL identifier."""
        self._create_layer(name.partition(".")[0])
        location = text_literal(files.qualify_path(self.spark, path))
        table_name = self.catalog_name(name)
        self.spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl(schema)}) USING parquet LOCATION {location}"
        )
        return table_name

    def create_view(self, name: str, query: str) -> None:
        """Create or replace the view `layer.name`."""
        self._create_layer(name.partition(".")[0])
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.catalog_name(name)} AS {query}")

    def create_scoring_view(self) -> None:
        """Create a stable input view for training and scoring over all bronze rows, without cleaning."""
        columns = ", ".join(BRONZE.schema.names)
        self.create_view(
            SCORING_VIEW, f"SELECT {columns} FROM {self.table(BRONZE).name}"
        )

    def create_today_views(self, today: date | None = None) -> None:
        """Create separate feature and target views for one day, to prevent target leakage.

        If `today` is omitted, the views use the current date at query time.
        """
        day_expr = date_literal(today) if today else "current_date()"
        source = f"FROM {self.catalog_name(SCORING_VIEW)} WHERE {DAY} = {day_expr}"
        self.create_view(
            FEATURES_TODAY_VIEW, f"SELECT {', '.join((*KEY, *FEATURES))} {source}"
        )
        self.create_view(
            TARGET_TODAY_VIEW, f"SELECT {', '.join((*KEY, PRICE))} {source}"
        )

    def set_up(self, tables: tuple[TableSpec, ...] = ALL_TABLES) -> None:
        """Create any missing layers, tables, columns and views. This is idempotent and preserves existing data."""
        self._created.clear()
        for spec in tables:
            self.table(spec).add_missing_columns(spec.schema)
        self.create_scoring_view()
        self.create_today_views()

    def require_run_log(self) -> None:
        """Raise `MissingTablesError` listing the missing run log tables, if any."""
        missing = [
            spec.full_name for spec in RUN_LOG if not self._handle(spec).exists()
        ]
        if missing:
            raise MissingTablesError(
                f"Missing run-log tables: {', '.join(missing)}; set up the warehouse"
            )

    def inventory(self, names: list[str]) -> DataFrame:
        """Return the relation type, column count and row count of each named table or view."""

        def describe(name: str) -> DataFrame:
            df = self.read(name)
            table_type = self.spark.catalog.getTable(self.catalog_name(name)).tableType
            return df.agg(
                lit(name).alias("relation_name"),
                lit(table_type == "VIEW").alias("is_view"),
                lit(len(df.columns)).alias("column_count"),
                count("*").alias("row_count"),
            )

        return union_all(map(describe, names))

    def _handle(self, spec: TableSpec) -> Table:
        return Table(self.spark, spec, self.prefix + spec.layer, self.path(spec.layer))

    def _create_layer(self, layer: str) -> None:
        database = quoted(self.prefix + layer)
        location = text_literal(self.path(layer))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
