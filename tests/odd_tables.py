"""Generate test copies of the sample tables with injected nulls, NaNs, infinities and duplicates."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from ridgepole.schemas import FLOWER_MEASURES, VALUES

CORRUPTED_COLUMNS = {
    "daily_housing_raw": (*VALUES, "created_at"),
    "housing_feed": (*VALUES, "received_at", "run_date", "house_id"),
    "housing_snapshot": VALUES,
    "snapshot_files": (),
    "housing_predictions_daily": ("y_pred_log1p", "predicted_medv"),
    "validation_predictions": ("y_true", "y_pred", "created_at"),
    "model_registry": (
        "params_json",
        "feature_list_json",
        "metrics_json",
        "created_at",
    ),
    "model_artifacts": (),
    "model_champion": ("promotion_reason",),
    "promotion_requests": ("run_id", "reason"),
    "flower_samples": (*FLOWER_MEASURES, "target", "prior_guess"),
}
TABLES = tuple(CORRUPTED_COLUMNS)
SKEWED_TABLES = ("housing_feed", "validation_predictions")


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Write the sample tables in random row order, with a few corrupted values in each nullable column.

    Tables in SKEWED_TABLES also get duplicates, with one row making up about a third of the table.
    """
    rng = np.random.default_rng(7)
    for name, columns in CORRUPTED_COLUMNS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        for column in columns:
            table = table.set_column(
                table.column_names.index(column),
                column,
                _corrupt_column(table[column], rng),
            )
        indices = (
            _first_occurrence_indices(table)
            if name == "housing_feed"
            else np.arange(table.num_rows)
        )
        if name in SKEWED_TABLES:
            indices = np.concatenate(
                [
                    indices,
                    rng.choice(indices, len(indices) // 20),
                    np.full(len(indices) // 2, 5),
                ]
            )
        pq.write_table(
            table.take(rng.permutation(indices)), target_dir / f"{name}.parquet"
        )


def _first_occurrence_indices(feed: pa.Table) -> np.ndarray:
    """Map each row to the index of the first row with the same delivery_id.

    This keeps duplicate deliveries identical after corruption.
    """
    _, first_indices, inverse_indices = np.unique(
        feed["delivery_id"], return_index=True, return_inverse=True
    )
    return first_indices[inverse_indices]


def _corrupt_column(
    column: pa.ChunkedArray, rng: np.random.Generator
) -> pa.ChunkedArray:
    bad_values = (
        [None, np.nan, np.inf, -np.inf] if pa.types.is_floating(column.type) else [None]
    )
    for value in bad_values:
        column = pc.if_else(
            rng.random(len(column)) < 0.012 / len(bad_values),
            pa.scalar(value, column.type),
            column,
        )
    return column
