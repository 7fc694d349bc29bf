"""Parquet tables in the Spark catalog, with key-based inserts and upserts that plain Parquet lacks."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from ridgepole.errors import NullKeyError
from ridgepole.frames import collect_bounded
from ridgepole.functions.dates import DateRange, date_in
from ridgepole.functions.sql import columns_ddl, quoted, text_literal
from ridgepole.operators.columns import require_columns, row_hash
from ridgepole.operators.coverage import distinct_days
from ridgepole.operators.keys import has_null_key, min_row_per_key
from ridgepole.operators.sieve import prefilter_by_keys
from ridgepole.schemas import DAY
from ridgepole.sources import files
from ridgepole.sources.scratch import Scratch

log = logging.getLogger(__name__)

BROADCAST_KEYS = 250_000
ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"


@dataclass(frozen=True)
class TableSpec:
    """A table's layer, name, schema, primary key and optional partition column."""

    layer: str
    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition: str | None = None

    @property
    def full_name(self) -> str:
        """The user-facing table name, `layer.name`."""
        return f"{self.layer}.{self.name}"


@dataclass(frozen=True)
class Batch:
    """Validated rows to write to a table with a primary key.

    Attributes:
        rows: One row per key.
        offered: The input row count before deduplication.
        days: The distinct dates in the batch, sorted.
        in_day_order: Whether the rows are already partitioned by date, so the write can skip the shuffle.
    """

    rows: DataFrame
    offered: int
    days: list[date]
    in_day_order: bool = False

    @property
    def is_small(self) -> bool:
        """Whether the batch is small enough to broadcast its keys."""
        return self.offered <= BROADCAST_KEYS


def validate_batch(rows: DataFrame, spec: TableSpec, unique: bool = False) -> Batch:
    """Enforce the table's primary key: raise on null keys and deduplicate, keeping the minimum row per key.

    Set `unique` if the keys are known to be distinct, to skip the shuffle needed for the duplicate check.
    """
    rows = require_columns(rows, spec.schema.names, f"Rows for {spec.full_name}")
    key_counts_df = (
        rows.withColumn("count", lit(1)) if unique else rows.groupBy(*spec.key).count()
    )
    day_col = col(DAY) if DAY in spec.key else lit(None).cast("date")
    daily_stats_df = key_counts_df.groupBy(day_col.alias("day")).agg(
        F.sum("count").alias("offered"),
        count("*").alias("keys"),
        bool_or(has_null_key(spec.key)).alias("null_key"),
    )
    stats = collect_bounded(daily_stats_df, "days")
    if any(row.null_key for row in stats):
        raise _null_key_error(spec)
    duplicate_count = sum(row.offered - row["keys"] for row in stats)
    if duplicate_count:
        log.info(
            "%d rows for %s repeat a key and are stored once",
            duplicate_count,
            spec.full_name,
        )
        rows = min_row_per_key(rows, spec.key)
    return Batch(
        rows,
        sum(row.offered for row in stats),
        sorted(row.day for row in stats if row.day),
    )


def materialize_batch(rows: DataFrame, spec: TableSpec, scratch: Scratch) -> Batch:
    """Materialize and validate daily rows in one pass, for reuse across tables. Keys must already be distinct."""
    rows = require_columns(rows, spec.schema.names, f"Rows for {spec.full_name}").hint(
        "rebalance", DAY
    )
    materialized_df, stats = scratch.pin_measured(
        rows,
        offered=count("*"),
        days=collect_set(DAY),
        null_key=bool_or(has_null_key(spec.key)),
    )
    if stats["null_key"]:
        raise _null_key_error(spec)
    return Batch(
        materialized_df, stats["offered"], sorted(stats["days"]), in_day_order=True
    )


def _null_key_error(spec: TableSpec) -> NullKeyError:
    return NullKeyError(
        f"Rows for {spec.full_name} have a null in {', '.join(spec.key)}"
    )


class Table:
    """A Parquet table that supports a single writer at a time.

    New dates are written as whole partitions, new keys in existing partitions are appended, and only partitions
    with updated rows are rewritten. Spark deletes a partition before overwriting it, so the new data is first staged
    and recorded in a marker file. If the job fails midway, `read` returns the staged data and the next write
    commits it.
    """

    def __init__(
        self, spark: SparkSession, spec: TableSpec, database: str, layer_folder: str
    ):
        self.spark = spark
        self.spec = spec
        self.name = f"{quoted(database)}.{quoted(spec.name)}"
        self.folder = f"{layer_folder}/{spec.name}"
        self._rewrites = f"{layer_folder}/{spec.name}.rewrites"
        self._marker = f"{self._rewrites}/unfinished.json"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def create(self) -> None:
        """Create the table if it does not exist, registering any data already at its location."""
        files.make_folder(self.spark, self.folder)
        partition_clause = (
            f"PARTITIONED BY ({quoted(self.spec.partition)})"
            if self.spec.partition
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl(self.spec.schema)}) "
            f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} "
            f"LOCATION {text_literal(self.folder)}"
        )
        if self.spec.partition:
            self.spark.catalog.recoverPartitions(self.name)

    def add_missing_columns(self, target_schema: StructType) -> list[str]:
        """Append any missing columns of `target_schema` and return their names. They are null for existing rows."""
        existing_cols = {name.lower() for name in self.spark.table(self.name).columns}
        missing_fields = [
            field for field in target_schema if field.name.lower() not in existing_cols
        ]
        if missing_fields:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({columns_ddl(missing_fields)})"
            )
        declared_cols = {name.lower() for name in self.spec.schema.names}
        undeclared_fields = [
            field for field in target_schema if field.name.lower() not in declared_cols
        ]
        self.spec = replace(
            self.spec, schema=StructType([*self.spec.schema, *undeclared_fields])
        )
        return [field.name for field in missing_fields]

    def read(self) -> DataFrame:
        """Return the current rows with columns in schema order. Call it again after a write."""
        self.spark.catalog.refreshTable(self.name)
        existing_df = self.spark.table(self.name).to(self.spec.schema)
        rewrite = self._noted_rewrite()
        if not rewrite:
            return existing_df
        staged_df = self._rows_of(rewrite)
        if rewrite["days"] is None:
            return staged_df
        return existing_df.filter(
            ~date_in(map(date.fromisoformat, rewrite["days"]))
        ).unionByName(staged_df)

    def days(self) -> list[date]:
        """Return the sorted dates that have rows, using partition metadata instead of a scan where possible."""
        if self.spec.partition != DAY or self.is_being_rewritten():
            return distinct_days(self.read())
        partitions = collect_bounded(
            self.spark.sql(f"SHOW PARTITIONS {self.name}"), "day folders"
        )
        return sorted(
            date.fromisoformat(row.partition.removeprefix(f"{DAY}="))
            for row in partitions
        )

    def greatest(self, column: str) -> Any:
        """Return the maximum of a column that increases over time, such as an id, or None if it has no values.

        The latest partition provides a lower bound, so Parquet statistics can skip all data below it.
        """
        df = self.read()
        if self.spec.partition == DAY:
            lower_bound = (
                df.filter(date_in(self.days()[-1:])).agg(F.max(column)).first()[0]
            )
            if lower_bound is not None:
                df = df.filter(col(column) >= lower_bound)
        return df.agg(F.max(column)).first()[0]

    def rivals(self, batch: Batch, on: Sequence[str] = ()) -> DataFrame:
        """Return a superset of the existing rows that match the batch on the primary key, or on the `on` columns.

        A small batch gets exact matches, so a later join shuffles no other existing rows. A large batch gets a few
        false positives, unless it covers so much of its partitions that prefiltering is not worth the cost.
        """
        df = (
            self.read().filter(date_in(batch.days))
            if DAY in self.spec.key
            else self.read()
        )
        join_keys = list(on or self.spec.key)
        if batch.is_small:
            return df.join(
                broadcast(batch.rows.select(*join_keys)), join_keys, "left_semi"
            )
        return (
            prefilter_by_keys(df, batch.rows, join_keys, batch.offered).candidates
            if 2 * batch.offered < df.count()
            else df
        )

    def unknown(self, batch: Batch) -> DataFrame:
        """Return the batch rows whose key is not in the table."""
        return batch.rows.join(self.rivals(batch), list(self.spec.key), "left_anti")

    def append(self, rows: DataFrame) -> int:
        """Append rows file by file without checking keys, and return the row count."""
        self.finish_rewrite()
        return self._insert(self._grouped_by_folder(rows))

    def put_folders(self, rows: DataFrame, grouped: bool = False) -> int:
        """Overwrite each partition present in `rows` and return the row count.

        A failure leaves each partition either complete or absent. Set `grouped` to skip the shuffle if the rows are
        already clustered by the partition column.
        """
        self.finish_rewrite()
        return self._insert(
            rows if grouped else self._grouped_by_folder(rows), overwrite=True
        )

    def add(self, rows: DataFrame, days: Sequence[date]) -> int:
        """Insert rows with new keys, all within `days`, and return the row count.

        A failure never leaves a new partition partially written.
        """
        new_days = set(days) - set(self.days()) if self.spec.partition == DAY else set()
        if not new_days:
            return self.append(rows)
        row_count = self.put_folders(rows.filter(date_in(new_days)))
        return (
            row_count
            if len(new_days) == len(days)
            else row_count + self.append(rows.filter(~date_in(new_days)))
        )

    def insert_new(self, rows: DataFrame, *, unique: bool = False) -> Batch:
        """Insert only rows with new keys and return the validated input batch. Existing rows are never updated."""
        batch = validate_batch(rows, self.spec, unique)
        if batch.offered:
            self.add(self.unknown(batch), batch.days)
        return batch

    def upsert(
        self, rows: DataFrame, *, unique: bool = False, version: str | None = None
    ) -> Batch:
        """Upsert rows into a date-partitioned table and return the validated input batch.

        Updates replace the whole row, so nulls overwrite existing values. Unchanged rows are skipped. If `version`
        is set, a row is only updated when the incoming value in that column is greater than the existing one.
        """
        self.finish_rewrite()
        batch = validate_batch(rows, self.spec, unique)
        if set(batch.days).isdisjoint(self.days()):
            self.upsert_batch(batch)
            return batch
        with Scratch(self.spark) as scratch:
            changes, updated_days = self._changes(batch, version, scratch)
            if insert_only_days := sorted(set(changes.days) - set(updated_days)):
                self.add(
                    changes.rows.filter(date_in(insert_only_days)), insert_only_days
                )
            self.upsert_batch(
                Batch(
                    changes.rows.filter(date_in(updated_days)),
                    changes.offered,
                    updated_days,
                )
            )
        return batch

    def upsert_batch(self, batch: Batch) -> None:
        """Upsert a validated batch without change detection, rewriting every existing partition it touches."""
        self.finish_rewrite()
        existing_days = sorted(set(batch.days) & set(self.days()))
        key_cols = list(self.spec.key)
        if existing_days:
            existing_df = self.read().filter(date_in(existing_days))
            rows = batch.rows.filter(date_in(existing_days))
            # Copy rows that cannot match the batch without shuffling them.
            if batch.is_small:
                unchanged_df = existing_df.join(
                    broadcast(rows.select(*key_cols)), key_cols, "left_anti"
                )
                grouped_df = (
                    rows if batch.in_day_order else self._grouped_by_folder(rows)
                )
            else:
                candidates_df, unchanged_df = prefilter_by_keys(
                    existing_df, rows, key_cols, batch.offered
                )
                grouped_df = self._grouped_by_folder(
                    candidates_df.join(rows, key_cols, "left_anti").unionByName(rows)
                )
            self._rewrite(unchanged_df.unionByName(grouped_df), existing_days)
        if len(existing_days) < len(batch.days):
            self.put_folders(
                batch.rows.filter(~date_in(existing_days)), batch.in_day_order
            )

    def replace_days(self, rows: DataFrame, days: list[date]) -> None:
        """Overwrite the partitions in `rows`, which `days` must list. `rows` may be derived from this table."""
        self.finish_rewrite()
        self._rewrite(self._grouped_by_folder(rows), days)

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite an unpartitioned table with `rows`, which may be derived from this table."""
        if self.spec.partition:
            raise ValueError(
                f"{self.spec.full_name} is partitioned; upsert into it instead"
            )
        self._rewrite(rows, days=None)

    def compact(self, date_range: DateRange) -> None:
        """Compact small files left by appends in the partitions within `date_range`, or in an unpartitioned table."""
        self.finish_rewrite()
        if not self.spec.partition:
            self.replace_all(self.read().hint("rebalance"))
        elif self.spec.partition == DAY:
            days = [day for day in self.days() if day in date_range]
            self.replace_days(self.read().filter(date_in(days)), days)

    def is_being_rewritten(self) -> bool:
        """Return whether a rewrite is pending, in which case plain SQL queries may see incomplete data."""
        return self._noted_rewrite() is not None

    def finish_rewrite(self) -> None:
        """Commit the pending rewrite, if any. Only the table's writer may call this."""
        if rewrite := self._noted_rewrite():
            self._insert(self._rows_of(rewrite), overwrite=True)
            files.write_json(self.spark, self._marker, None)

    def _changes(
        self, batch: Batch, version: str | None, scratch: Scratch
    ) -> tuple[Batch, list[date]]:
        """Return the materialized inserts and updates, and the dates that contain updates.

        A large batch without a version column is compared using only keys and row hashes, so full rows are
        shuffled only if they differ.
        """
        key_cols = list(self.spec.key)
        incoming_df = batch.rows
        existing_df = self.rivals(batch)
        compare_col = struct(
            *map(quoted, [version] if version else self.spec.schema.names)
        )
        if use_hash := not (batch.is_small or version):
            hash_col = row_hash(self.spec.schema).alias("_digest")
            compare_col = col("_digest")
            incoming_df = incoming_df.select(*key_cols, hash_col)
            existing_df = existing_df.select(*key_cols, hash_col)
        joined_df = incoming_df.join(
            existing_df.select(*key_cols, compare_col.alias("_stored")),
            key_cols,
            "left",
        )
        is_update = (
            compare_col > col("_stored") if version else compare_col != col("_stored")
        )
        diff_df, stats = scratch.pin_measured(
            joined_df.withColumn("_replaces", is_update)
            .filter("_replaces IS NOT FALSE")
            .drop("_stored", "_digest"),
            keys=count("*"),
            touched=collect_set(DAY),
            changed=collect_set(when(col("_replaces"), col(DAY))),
        )
        changes = Batch(
            diff_df.drop("_replaces"), stats["keys"], sorted(stats["touched"])
        )
        if use_hash:
            candidates_df = prefilter_by_keys(
                batch.rows.filter(date_in(changes.days)),
                diff_df,
                key_cols,
                changes.offered,
            ).candidates
            changes = replace(
                changes,
                rows=scratch.pin(candidates_df.join(diff_df, key_cols, "left_semi")),
            )
        return changes, sorted(stats["changed"])

    def _grouped_by_folder(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files and split skewed partitions across tasks."""
        return (
            rows.hint("rebalance", self.spec.partition) if self.spec.partition else rows
        )

    def _insert(self, rows: DataFrame, overwrite: bool = False) -> int:
        # Use a random attempt id; with the default, the commit would also pick up files left by a killed job.
        options = f"WITH ('{ATTEMPT_SETTING}' = '{uuid4().int % 2**31}')"
        columns = ", ".join(map(quoted, self.spec.schema.names))
        target = (
            f"{'OVERWRITE' if overwrite else 'INTO'} {self.name} {options} ({columns})"
        )
        observation = Observation()
        observed_df = rows.observe(observation, count("*").alias("rows"))
        rows.sparkSession.sql(
            f"INSERT {target} SELECT {columns} FROM {{rows}}", rows=observed_df
        )
        self.spark.catalog.refreshTable(self.name)
        return observation.get["rows"]

    def _rewrite(self, rows: DataFrame, days: list[date] | None) -> None:
        """Overwrite the given partitions, or the whole table, via staging so a failure at any point is recoverable."""
        staging_id = uuid4().hex
        rows.to(self.spec.schema).write.parquet(f"{self._rewrites}/{staging_id}")
        files.write_json(self.spark, self._marker, {"copy": staging_id, "days": days})
        self.finish_rewrite()
        fs, staging_path = files.resolve_path(
            self.spark, f"{self._rewrites}/{staging_id}"
        )
        fs.delete(staging_path, True)

    def _noted_rewrite(self) -> dict[str, Any] | None:
        return files.read_json(self.spark, self._marker)

    def _rows_of(self, rewrite: dict[str, Any]) -> DataFrame:
        return self.spark.read.schema(self.spec.schema).parquet(
            f"{self._rewrites}/{rewrite['copy']}"
        )
