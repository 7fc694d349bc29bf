"""JSON model persistence, so that a downstream job needs only a model's path to score with it."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime
from typing import Any
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession

from ridgepole.errors import UnusableModelError
from ridgepole.functions.dates import utc_now
from ridgepole.models.linear import LinearModel
from ridgepole.models.logistic import LogisticModel
from ridgepole.sources import files


@dataclass(frozen=True)
class Run:
    """A fitted model and its training run metadata. `params` holds the penalty and any windows."""

    model_name: str
    model: LinearModel
    n_train: int
    params: Mapping[str, Any] = field(default_factory=dict)
    run_id: str = field(default_factory=lambda: str(uuid4()))
    created_at: datetime = field(default_factory=utc_now)

    @property
    def identity(self) -> tuple[str, str, str]:
        """The leading values of every run-log row: `run_id`, `model_name` and `target_col`."""
        return self.run_id, self.model_name, self.model.target


def save_model(spark: SparkSession, base_dir: str, run: Run) -> str:
    """Save a run's model under `base_dir` as `<model name>__<target>__<run id>` and return its path."""
    dir_name = quote(f"{run.model_name}__{run.model.target}__{run.run_id}", safe="")
    document = {
        "run_id": run.run_id,
        "model_name": run.model_name,
        "target_col": run.model.target,
        "saved_at": run.created_at,
        "params": dict(run.params),
        "features": run.model.features,
        "intercept": run.model.intercept,
        "terms": [asdict(term) for term in run.model.terms],
    }
    files.write_json(spark, f"{base_dir}/{dir_name}/model.json", document)
    return f"{base_dir}/{dir_name}"


def load_model(spark: SparkSession, model_path: str) -> LinearModel:
    """Load a model written by `save_model`, raising `UnusableModelError` if its weights or feature list are missing."""
    document = _read_model_document(
        spark, model_path, ("target_col", "features", "intercept", "terms")
    )
    try:
        model = LinearModel.from_record(document)
    except KeyError as exc:
        raise UnusableModelError(
            f"A term of the model at {model_path} lacks its {exc}"
        ) from None
    if model.features != document["features"] or not model.weighted_terms:
        raise UnusableModelError(
            f"The model at {model_path} lacks weights for its features"
        )
    return model


def save_classifier(spark: SparkSession, model_path: str, model: LogisticModel) -> None:
    """Save a classifier to `model_path`."""
    files.write_json(spark, f"{model_path}/model.json", asdict(model))


def load_classifier(spark: SparkSession, model_path: str) -> LogisticModel:
    """Load a classifier written by `save_classifier`."""
    return LogisticModel(
        **_read_model_document(
            spark, model_path, ("features", "classes", "coefficients", "converged")
        )
    )


def _read_model_document(
    spark: SparkSession, model_path: str, required_keys: tuple[str, ...]
) -> dict[str, Any]:
    document = files.read_json(spark, f"{model_path}/model.json")
    if not isinstance(document, dict):
        raise UnusableModelError(f"There is no saved model at {model_path}")
    missing_keys = [key for key in required_keys if document.get(key) in (None, [])]
    if missing_keys:
        raise UnusableModelError(
            f"The model at {model_path} lacks {', '.join(missing_keys)}"
        )
    return document
