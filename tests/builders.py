"""Test data builders and fault injection helpers. All houses, runs and models are synthetic."""

import os
from datetime import date, datetime, timedelta

import numpy as np

from ridgepole import schemas
from ridgepole.frames import create_local_df
from ridgepole.operators.columns import derive_features
from ridgepole.sources import files, layout
from ridgepole.sources.table import Table

NOON = datetime(2025, 6, 1, 12)


def day(day_number):
    """Return the test date for a 1-based day number. Day 1 is a Monday."""
    return date(2025, 9, 1) + timedelta(days=day_number - 1)


def make_df(spark, schema, *rows):
    """Build a DataFrame from dicts, filling missing columns with null."""
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def make_house_row(day_number, house_id, **values):
    """Build a house row with the given key. Value columns default to 1."""
    run_date = None if day_number is None else day(day_number)
    return {
        "run_date": run_date,
        "house_id": house_id,
        **dict.fromkeys(schemas.VALUES, 1),
        **values,
    }


def make_feed_row(delivery_id, day_number, house_id, **values):
    """Build a feed row."""
    return make_house_row(day_number, house_id, delivery_id=delivery_id, **values)


def make_random_houses(days, per_day, noise=0.1, seed=0):
    """Generate house rows whose log price is linear in `rm` and `lstat`, plus Gaussian noise."""
    rng = np.random.default_rng(seed)
    rows = []
    for day_number in days:
        for house_id in range(per_day):
            values = dict(
                zip(schemas.MEASURES, rng.uniform(1, 9, len(schemas.MEASURES)).tolist())
            )
            values |= {name: int(values[name]) for name in schemas.INTEGER_MEASURES}
            price = np.expm1(
                2 + 0.2 * values["rm"] - 0.1 * values["lstat"] + rng.normal(0, noise)
            )
            rows.append(
                make_house_row(
                    day_number,
                    house_id,
                    **values,
                    medv=float(price),
                    delivery_id=len(rows),
                )
            )
    return rows


def populate_bronze(warehouse, *houses):
    """Derive features from raw rows, append them to bronze and create the scoring view."""
    warehouse.table(layout.BRONZE).append(
        derive_features(make_df(warehouse.spark, schemas.RAW, *houses))
    )
    warehouse.create_scoring_view()


def make_artifact_row(
    run_id, intercept=0.0, terms=(("rm", 0.0, 1.0, 1.0),), target_col="medv", **columns
):
    """Build a model artifact row, including the registry columns. The default model predicts the room count."""
    metadata = {
        "run_id": run_id,
        "model_name": "rooms",
        "model_path": f"models/{run_id}",
        "saved_at": NOON,
    }
    return metadata | {
        "intercept": intercept,
        "terms": terms and list(terms),
        "target_col": target_col,
        **columns,
    }


def make_promotion_row(run_id, start=NOON, end=None, target_col="medv", **columns):
    """Build a champion history row, which is active unless `end` is set."""
    validity = {
        "promoted_at": start,
        "active_from": start,
        "active_to": end,
        "is_active": end is None,
    }
    metadata = {
        "champion_id": f"c-{run_id}",
        "run_id": run_id,
        "model_name": "rooms",
        "target_col": target_col,
    }
    return metadata | validity | columns


def make_prediction_log_row(run_id, y_true, y_pred, target_col="medv", house_id=1):
    """Build a prediction log row."""
    metadata = {"run_id": run_id, "model_name": "rooms", "target_col": target_col}
    return metadata | {
        "run_date": day(1),
        "house_id": house_id,
        "y_true": y_true,
        "y_pred": y_pred,
    }


def append_rows(warehouse, spec, *rows):
    """Append rows to a warehouse table."""
    warehouse.table(spec).append(make_df(warehouse.spark, spec.schema, *rows))


def register_models(warehouse, *artifacts):
    """Save and register models."""
    append_rows(warehouse, layout.ARTIFACTS, *artifacts)
    append_rows(warehouse, layout.REGISTRY, *artifacts)


def install_champion(warehouse, run_id="first", **artifact_kwargs):
    """Save, register and promote a model."""
    register_models(warehouse, make_artifact_row(run_id, **artifact_kwargs))
    append_rows(warehouse, layout.CHAMPIONS, make_promotion_row(run_id))


class Stopped(Exception):
    """Raised to simulate a killed job."""


def inject_failure(monkeypatch, target, name, should_fail=lambda *args, **kwargs: True):
    """Patch a function so the first call matching `should_fail` raises `Stopped` instead of running."""
    original = getattr(target, name)
    failure_pending = [True]

    def fail_once(*args, **kwargs):
        if failure_pending and should_fail(*args, **kwargs):
            failure_pending.clear()
            raise Stopped
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, fail_once)


def fail_before_write(monkeypatch, spec):
    """Make the first write to a table fail."""
    inject_failure(
        monkeypatch,
        Table,
        "_insert",
        lambda table, *args, **kwargs: table.spec.full_name == spec.full_name,
    )


def fail_during_write(monkeypatch, file_name):
    """Make the first write of a small file fail before the rename, leaving a truncated temp file."""

    def truncate_if_target(spark, fs, temp_path, dest_path):
        if dest_path.getName() == file_name:
            os.truncate(temp_path.toUri().getPath(), 3)
        return dest_path.getName() == file_name

    inject_failure(monkeypatch, files, "_rename_over", truncate_if_target)


def fail_after_one_partition(monkeypatch, spec, committed_day):
    """Make the first write to a date-partitioned table fail after committing only one partition."""
    original_insert = Table._insert

    def write_partition_if_target(table, rows, overwrite=False):
        if table.spec == spec:
            assert overwrite, "Folders must land whole"
            original_insert(
                table, rows.filter(f"run_date = '{committed_day}'"), overwrite
            )
        return table.spec == spec

    inject_failure(monkeypatch, Table, "_insert", write_partition_if_target)
