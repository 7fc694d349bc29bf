"""Classification job: write train and test splits to CSV, then train and evaluate a classifier."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ridgepole.errors import ColumnTypeError
from ridgepole.frames import collect_bounded, union_all
from ridgepole.models.logistic import fit_logistic
from ridgepole.models.store import load_classifier, save_classifier
from ridgepole.operators.columns import drop_incomplete, require_columns
from ridgepole.operators.metrics import accuracy, classification_report
from ridgepole.operators.sampling import SEED, stratified_split
from ridgepole.schemas import DOUBLE, FLOWER_MEASURES, INT, LONG, make_schema
from ridgepole.session import run_concurrently
from ridgepole.sources.csv_files import (
    describe_type,
    read_written_csv,
    scan_csv,
    write_csv,
)

log = logging.getLogger(__name__)

SPLITS = ("train", "test")


@dataclass(frozen=True)
class ClassifierReport:
    """The accuracy on each split and the classification report for the test set."""

    accuracy: dict[str, float]
    test_report: list[dict[str, Any]]


@dataclass(frozen=True)
class TrainedClassifier:
    """A saved classifier's location and training accuracy."""

    location: str
    train_accuracy: float


def train_from_csv(
    spark: SparkSession, path: str, model_path: str, label: str = "target"
) -> TrainedClassifier:
    """Fit a classifier on CSV files and save it. `label` is read as a string; all other columns are features."""
    df = scan_csv(spark, path, as_text=[label])
    features = [name for name in df.columns if name != label]
    samples = require_columns(df, [label, *features], path)
    text_columns = [
        name
        for name in features
        if describe_type(samples.schema[name].dataType) == "text"
    ]
    if text_columns:
        raise ColumnTypeError(
            f"{path}: columns with more than numbers: {', '.join(text_columns)}"
        )
    model = fit_logistic(samples, features, label)
    save_classifier(spark, model_path, model)
    predictions = samples.select(
        samples[0].alias("truth"), model.most_probable_class().alias("guess")
    )
    return TrainedClassifier(
        model_path, accuracy(predictions, "truth", "guess").first().accuracy
    )


def classify(samples: DataFrame, model_path: str) -> DataFrame:
    """Add a saved classifier's `predicted_label` and `probability`. Both are null unless all features are finite."""
    model = load_classifier(samples.sparkSession, model_path)
    require_columns(samples, model.features, "The samples")
    return samples.withColumns(
        {
            "predicted_label": model.most_probable_class(),
            "probability": model.highest_probability(),
        }
    )


class ClassifierJob:
    """Split, train and evaluate steps that exchange files in a new `folder`, so each can run as a separate task."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        features: Sequence[str] = FLOWER_MEASURES,
        label: str = "target",
        id_column: str = "sample_id",
    ):
        self.spark = spark
        self.folder = folder
        self.features = features
        self.label = label
        self.id_column = id_column
        self._layout = make_schema(
            **{id_column: LONG, **dict.fromkeys(features, DOUBLE), label: INT}
        )

    def run(self, samples: DataFrame, seed: int = SEED) -> ClassifierReport:
        """Split, train and evaluate."""
        self.split(samples, seed)
        self.train()
        return self.evaluate()

    def split(self, samples: DataFrame, seed: int = SEED) -> None:
        """Drop incomplete samples and write a stratified train/test split."""
        samples = require_columns(samples, self._layout.names, "The samples")
        complete_df = drop_incomplete(samples, [*self.features, self.label])
        split_df = stratified_split(complete_df, self.id_column, self.label, seed=seed)

        def write_split(name: str) -> None:
            write_csv(
                split_df.filter(col("split_name") == name).to(self._layout),
                f"{self.folder}/{name}.csv",
            )

        run_concurrently(self.spark, *(partial(write_split, name) for name in SPLITS))

    def train(self) -> None:
        """Fit on the training set and save the model."""
        model = fit_logistic(self._read("train"), self.features, self.label)
        save_classifier(self.spark, f"{self.folder}/model", model)

    def predictions(self) -> DataFrame:
        """Score both splits with the saved model, adding `split_name` and the `predicted` class."""
        model = load_classifier(self.spark, f"{self.folder}/model")
        samples = union_all(
            self._read(name).withColumn("split_name", lit(name)) for name in SPLITS
        )
        return samples.withColumn("predicted", model.most_probable_class())

    def evaluate(self) -> ClassifierReport:
        """Compute the saved model's accuracy per split and its classification report on the test set."""
        predictions = self.predictions()
        accuracy_by_split = accuracy(
            predictions, self.label, "predicted", by=["split_name"]
        )
        test_metrics = classification_report(
            predictions.filter("split_name = 'test'"), self.label, "predicted"
        )
        test_report = [
            row.asDict() for row in sorted(collect_bounded(test_metrics, "classes"))
        ]
        report = ClassifierReport(
            dict(collect_bounded(accuracy_by_split, "splits")), test_report
        )
        log.info("Classifier: %s", report)
        return report

    def _read(self, name: str) -> DataFrame:
        return read_written_csv(self.spark, f"{self.folder}/{name}.csv", self._layout)
