"""Deploy linear models as SQL, so that scoring needs neither the model artifact nor this library."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, md5

from ridgepole.errors import UnusableModelError
from ridgepole.functions.dates import utc_now
from ridgepole.functions.sql import quoted
from ridgepole.models.linear import LinearModel
from ridgepole.operators.artifacts import get_latest_artifact, unscaled_formulas
from ridgepole.operators.coverage import (
    PREVIEW_ROWS,
    take_latest_days,
    preview_latest_rows,
)
from ridgepole.plans.training import (
    LEAST_SQUARES_FAMILY,
    MEAN_LOSS_RIDGE_FAMILY,
    TrainingReport,
    train_price_models,
)
from ridgepole.schemas import KEY, PRICE
from ridgepole.sources import files
from ridgepole.sources.layout import ARTIFACTS, SCORING_VIEW, TRAIN_VIEW, VALID_VIEW
from ridgepole.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringView:
    """A scoring view's model family, view name and prediction column name."""

    family: str
    name: str
    column: str


LEAST_SQUARES_VIEW = ScoringView(
    LEAST_SQUARES_FAMILY, "ml.lm_housing_predictions_rt", "predicted_medv_lm_sql"
)
RIDGE_VIEW = ScoringView(
    MEAN_LOSS_RIDGE_FAMILY, "ml.ridge_housing_predictions_rt", "predicted_medv_r_sql"
)


def train_and_deploy(
    warehouse: Warehouse,
    train_view: str = TRAIN_VIEW,
    valid_view: str = VALID_VIEW,
    source: str = SCORING_VIEW,
) -> list[TrainingReport]:
    """Train both price models, save them and replace their views. If training fails, the views are unchanged.

    The models are timestamped after all existing artifacts, so they are the latest even with clock skew.
    """
    views = LEAST_SQUARES_VIEW, RIDGE_VIEW
    last_saved_at = (
        warehouse.table(ARTIFACTS).read().agg(F.max("saved_at")).first()[0]
        or datetime.min
    )
    saved_at = max(utc_now(), last_saved_at + timedelta(seconds=1))
    reports = train_price_models(
        warehouse,
        [view.family for view in views],
        train_view,
        valid_view,
        saved_at=saved_at,
    )
    for view in views:
        deploy_view(warehouse, view, source)
    return reports


def deploy_view(
    warehouse: Warehouse, view: ScoringView, source: str = SCORING_VIEW
) -> list[dict]:
    """Create or replace a view that scores `source` on read with the family's latest price model.

    Writes the SQL expression and its metadata to the warehouse's `views` folder. Returns a ten-row preview,
    which also serves as a smoke test of the view.
    """
    model = get_latest_artifact(
        warehouse.table(ARTIFACTS).read(), view.family, PRICE
    ).first()
    if model is None:
        raise UnusableModelError(
            f"No {PRICE} model of the family {view.family} is saved"
        )
    if not model.sound:
        raise UnusableModelError(
            f"The newest model of the family {view.family} is unsound: {model.model_path}"
        )
    expression = LinearModel.from_record(model).output_sql()

    expression_file = warehouse.path(f"views/{view.name}.sql")
    metadata = {
        "model_path": model.model_path,
        "source": source,
        "view": view.name,
        "expression_file": expression_file,
    }
    files.write_text(warehouse.spark, expression_file, expression + "\n")
    files.write_json(
        warehouse.spark, warehouse.path(f"views/{view.name}.json"), metadata
    )
    register_view(warehouse, view)

    # Filter to the latest days first, because ranking the whole view would score every stored row.
    recent_df = take_latest_days(warehouse.read(view.name), PREVIEW_ROWS)
    preview = [row.asDict() for row in preview_latest_rows(recent_df).collect()]
    log.info("Deployed %s as %s: %s", model.model_path, view.name, preview)
    return preview


def register_view(warehouse: Warehouse, view: ScoringView) -> None:
    """Register a view's last deployed definition, if any, in the catalog. Also restores the view in a new catalog."""
    metadata = files.read_json(
        warehouse.spark, warehouse.path(f"views/{view.name}.json")
    )
    if metadata:
        expression = files.read_text(warehouse.spark, metadata["expression_file"])
        columns = f"{', '.join(KEY)}, {expression} AS {quoted(view.column)}"
        warehouse.create_view(
            view.name,
            f"SELECT {columns} FROM {warehouse.catalog_name(metadata['source'])}",
        )


def write_formulas(artifacts: DataFrame, folder: str) -> None:
    """Export every valid model to a new folder as a SQL formula over the unscaled features.

    `expressions` contains one text file per model, and `metadata` one JSON line per model that points to it.
    """
    formulas = unscaled_formulas(artifacts).withColumn("model", md5("model_path"))
    formulas.select("model", "expression").write.partitionBy("model").text(
        f"{folder}/expressions"
    )
    expression_file = concat(lit(f"{folder}/expressions/model="), "model").alias(
        "expression_file"
    )
    formulas.select("model_path", expression_file, "features").write.json(
        f"{folder}/metadata"
    )
