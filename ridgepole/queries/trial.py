"""Sandbox warehouses for running jobs against a dataset without modifying it."""

from uuid import uuid4

from pyspark.sql.functions import col

from ridgepole import schemas
from ridgepole.functions.features import feature_table_sql
from ridgepole.plans.migration import import_tables
from ridgepole.plans.promotion import get_active_promotion
from ridgepole.sources.dataset import Dataset
from ridgepole.sources.layout import (
    CHAMPIONS,
    METRICS,
    PREDICTION_LOG,
    REGISTRY,
    SCORING_VIEW,
)
from ridgepole.sources.scratch import Scratch
from ridgepole.sources.table import TableSpec
from ridgepole.sources.warehouse import Sink, Warehouse


def create_sandbox_warehouse(
    dataset: Dataset, *tables: TableSpec, serving: Sink | None = None
) -> Warehouse:
    """Create a warehouse in the shared checkpoint directory and copy the given tables into it."""
    root = Scratch(dataset.spark).path("warehouse")
    warehouse = Warehouse(
        dataset.spark, root, prefix=f"trial_{uuid4().hex[:12]}_", serving=serving
    )
    import_tables(warehouse, dataset, tables)
    return warehouse


def create_modelling_warehouse(
    dataset: Dataset, *tables: TableSpec, serving: Sink | None = None
) -> Warehouse:
    """Create a sandbox warehouse whose scoring view reads the raw table in place, since models need no copy."""
    warehouse = create_sandbox_warehouse(dataset, *tables, serving=serving)
    raw_table = warehouse.attach(
        "landing.attached_raw", dataset.path("daily_housing_raw"), schemas.RAW
    )
    warehouse.create_view(
        SCORING_VIEW, f"SELECT {', '.join(feature_table_sql())} FROM {raw_table}"
    )
    return warehouse


def import_champion(warehouse: Warehouse, dataset: Dataset) -> None:
    """Import the promotion history, registry, metrics and champion predictions needed to evaluate a challenger."""
    import_tables(warehouse, dataset, [CHAMPIONS, REGISTRY, METRICS])
    champion_run_id = get_active_promotion(warehouse).run_id
    warehouse.table(PREDICTION_LOG).put_folders(
        dataset.prediction_log().filter(col("run_id") == champion_run_id)
    )
