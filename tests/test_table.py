"""Tests for keyed inserts and upserts on catalog tables, including recovery from failed writes."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridgepole.errors import (
    MissingColumnsError,
    MissingTablesError,
    NullKeyError,
    RidgepoleError,
)
from ridgepole.frames import create_local_df
from ridgepole.functions.dates import DateRange
from ridgepole.schemas import (
    DAY,
    DOUBLE,
    KEY,
    KEY_COLUMNS,
    LONG,
    TEXT,
    concat_schemas,
    make_schema,
)
from ridgepole.sources import files, layout
from ridgepole.sources import table as table_module
from ridgepole.sources.table import Table, TableSpec
from ridgepole.sources.warehouse import Warehouse
from tests.builders import (
    Stopped,
    day,
    populate_bronze,
    make_house_row,
    inject_failure,
    fail_during_write,
)
from tests.compare import assert_rows_equal

PRICES_SPEC = TableSpec(
    "gold",
    "prices",
    concat_schemas(KEY_COLUMNS, make_schema(price=DOUBLE, version=LONG)),
    KEY,
    DAY,
)
EXISTING_ROWS = [(day(1), 1, 1.0, 5), (day(1), 2, 2.0, 5), (day(2), 1, 3.0, 5)]


@pytest.fixture(
    params=[table_module.BROADCAST_KEYS, 0], ids=["small_batch", "large_batch"]
)
def any_batch_size(request, monkeypatch):
    monkeypatch.setattr(table_module, "BROADCAST_KEYS", request.param)


def make_prices_df(spark, *rows):
    return create_local_df(spark, rows, PRICES_SPEC.schema)


def filled(warehouse):
    table = warehouse.table(PRICES_SPEC)
    table.append(make_prices_df(warehouse.spark, *EXISTING_ROWS))
    return table


def test_insert_new_preserves_existing_rows(spark, warehouse, any_batch_size):
    table = filled(warehouse)
    batch = table.insert_new(
        make_prices_df(spark, (day(1), 1, 9.0, 6), (day(1), 3, 4.0, 6))
    )
    assert (batch.offered, batch.days) == (2, [day(1)])
    assert_rows_equal(table.read(), [*EXISTING_ROWS, (day(1), 3, 4.0, 6)])


def test_upsert_overwrites_with_null_and_preserves_unmatched_rows(
    spark, warehouse, any_batch_size
):
    table = filled(warehouse)
    incoming_rows = [(day(1), 1, None, 1), (day(3), 3, float("nan"), 1)]
    for _ in range(2):
        table.upsert(make_prices_df(spark, *incoming_rows))
        assert_rows_equal(table.read(), [*EXISTING_ROWS[1:], *incoming_rows])
    assert table.days() == [day(1), day(2), day(3)]


def test_versioned_upsert_ignores_older_rows(spark, warehouse, any_batch_size):
    table = filled(warehouse)
    table.upsert(
        make_prices_df(spark, (day(1), 1, 9.0, 4), (day(1), 2, None, 6)),
        version="version",
    )
    assert_rows_equal(
        table.read(), [EXISTING_ROWS[0], (day(1), 2, None, 6), EXISTING_ROWS[2]]
    )


@pytest.mark.parametrize("version", [None, "version"])
def test_upsert_does_not_rewrite_files_for_inserts_or_noop_updates(
    spark, warehouse, any_batch_size, version
):
    table = filled(warehouse)
    new_rows = [(day(1), 3, 4.0, 1), (day(3), 1, 4.0, 1)]
    original_files = set(table.read().inputFiles())
    noop_rows = [(day(1), 1, 9.0, 5), (day(1), 2, 9.0, 4)] if version else EXISTING_ROWS
    table.upsert(make_prices_df(spark, *noop_rows, *new_rows), version=version)
    assert_rows_equal(table.read(), [*EXISTING_ROWS, *new_rows])
    assert original_files < set(table.read().inputFiles())


def test_failure_during_marker_write_leaves_table_unchanged(
    spark, warehouse, monkeypatch
):
    table = filled(warehouse)
    updated_row = (day(1), 1, 9.0, 6)
    fail_during_write(monkeypatch, "unfinished.json")
    with pytest.raises(Stopped):
        table.upsert(make_prices_df(spark, updated_row))
    assert_rows_equal(table.read(), EXISTING_ROWS)
    table.upsert(make_prices_df(spark, updated_row))
    assert_rows_equal(table.read(), [updated_row, *EXISTING_ROWS[1:]])


def test_upsert_does_not_rewrite_other_partitions(spark, warehouse):
    table = filled(warehouse)
    original_files = {path for path in table.read().inputFiles() if str(day(2)) in path}
    table.upsert(make_prices_df(spark, (day(1), 1, 9.0, 6)))
    assert original_files and original_files < set(table.read().inputFiles())


def test_upsert_deduplicates_keys_deterministically(spark, warehouse):
    table = warehouse.table(PRICES_SPEC)
    assert (
        table.upsert(
            make_prices_df(
                spark, (day(1), 1, 8.0, 1), (day(1), 1, 7.0, 2), (day(1), 1, 8.0, 1)
            )
        ).offered
        == 3
    )
    assert_rows_equal(table.read(), [(day(1), 1, 7.0, 2)])


def test_upsert_rejects_invalid_batches_and_ignores_empty_batches(spark, warehouse):
    table = filled(warehouse)
    with pytest.raises(NullKeyError):
        table.upsert(make_prices_df(spark, (day(1), None, 1.0, 1)))
    with pytest.raises(MissingColumnsError, match="price"):
        table.upsert(make_prices_df(spark, *EXISTING_ROWS).drop("price"))
    table.upsert(make_prices_df(spark))
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_failure_during_partition_overwrite_does_not_lose_rows(
    spark, warehouse, monkeypatch
):
    table = filled(warehouse)

    def simulate_partial_overwrite(target_table, df, overwrite=False):
        if not target_table.is_being_rewritten():
            return False
        partial_df = make_prices_df(spark, EXISTING_ROWS[0]).select(
            *spark.table(target_table.name).columns
        )
        partial_df.write.insertInto(target_table.name, overwrite=True)
        return True

    inject_failure(monkeypatch, Table, "_insert", simulate_partial_overwrite)
    with pytest.raises(Stopped):
        table.upsert(make_prices_df(spark, (day(1), 1, 9.0, 6), (day(4), 1, 4.0, 6)))
    expected = [(day(1), 1, 9.0, 6), *EXISTING_ROWS[1:], (day(4), 1, 4.0, 6)]
    assert_rows_equal(table.read(), expected)
    assert table.days() == [day(1), day(2), day(4)]

    table.insert_new(make_prices_df(spark, (day(1), 2, 0.0, 1), (day(5), 1, 5.0, 1)))
    assert_rows_equal(
        spark.table(table.name).select(*PRICES_SPEC.schema.names),
        [*expected, (day(5), 1, 5.0, 1)],
    )


def test_append_does_not_commit_orphaned_temporary_files(spark, warehouse):
    table = filled(warehouse)
    orphan_dir = Path(
        urlparse(table.folder).path, "_temporary/0/task_202501010000_0001_m_000000"
    )
    orphan_dir = orphan_dir / f"{DAY}={day(1)}"
    orphan_dir.mkdir(parents=True)
    pq.write_table(pa.table({"house_id": [77]}), orphan_dir / "part-0.parquet")
    table.append(make_prices_df(spark, (day(3), 1, 5.0, 1)))
    assert_rows_equal(table.read(), [*EXISTING_ROWS, (day(3), 1, 5.0, 1)])


def test_compaction_merges_files_and_preserves_rows(spark, warehouse):
    table = filled(warehouse)
    new_rows = [(day(day_number), 9, 1.0, 1) for day_number in (1, 2)]
    table.append(make_prices_df(spark, *new_rows))
    table.compact(DateRange(day(0), day(1)))
    assert_rows_equal(table.read(), [*EXISTING_ROWS, *new_rows])
    assert len(table.read().inputFiles()) == 3


def test_greatest_returns_max_across_all_partitions(spark, warehouse):
    assert warehouse.table(PRICES_SPEC).greatest("version") is None
    table = filled(warehouse)
    table.append(make_prices_df(spark, (day(1), 9, 1.0, 80)))
    assert table.greatest("version") == 80


def test_add_missing_columns_is_idempotent_and_existing_rows_read_null(
    spark, warehouse
):
    table = filled(warehouse)
    required_schema = make_schema(PRICE=DOUBLE, note=TEXT)
    assert [
        table.add_missing_columns(required_schema),
        table.add_missing_columns(required_schema),
    ] == [["note"], []]
    table.upsert(
        create_local_df(spark, [(day(1), 7, 1.0, 1, "new")], table.spec.schema)
    )
    assert_rows_equal(
        table.read(),
        [*((*row, None) for row in EXISTING_ROWS), (day(1), 7, 1.0, 1, "new")],
    )


def test_set_up_adds_missing_columns_to_existing_table(spark, warehouse):
    table = filled(warehouse)
    warehouse.set_up(
        (
            replace(
                PRICES_SPEC,
                schema=concat_schemas(PRICES_SPEC.schema, make_schema(note=TEXT)),
            ),
        )
    )
    assert_rows_equal(
        spark.table(table.name).select("note"), [(None,)] * len(EXISTING_ROWS)
    )


def test_reopening_warehouse_preserves_rows_and_rejects_unpartitioned_layout(
    spark, warehouse
):
    filled(warehouse)
    assert_rows_equal(
        Warehouse(spark, warehouse.root, prefix=f"again_{warehouse.prefix}")
        .table(PRICES_SPEC)
        .read(),
        EXISTING_ROWS,
    )
    files.write_json(spark, warehouse.path("warehouse.json"), {"partitioned": False})
    with pytest.raises(RidgepoleError, match="without day folders"):
        Warehouse(spark, warehouse.root)


def test_require_run_log_reports_missing_tables(warehouse):
    warehouse.table(layout.METRICS)
    with pytest.raises(MissingTablesError, match="ml.predictions, ml.model_registry;"):
        warehouse.require_run_log()
    warehouse.set_up()
    warehouse.require_run_log()


def test_today_views_default_to_current_date_and_exclude_earlier_dates(
    spark, warehouse
):
    today = spark.sql("SELECT current_date()").first()[0]
    populate_bronze(
        warehouse, make_house_row(1, 1), make_house_row(1, 2, run_date=today, medv=4.0)
    )
    warehouse.create_today_views()
    assert_rows_equal(warehouse.read(layout.TARGET_TODAY_VIEW), [(today, 2, 4.0)])
    assert not {"medv", "log1p_medv"} & set(
        warehouse.read(layout.FEATURES_TODAY_VIEW).columns
    )
    warehouse.create_today_views(day(2))
    assert warehouse.read(layout.FEATURES_TODAY_VIEW).isEmpty()
