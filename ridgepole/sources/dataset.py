"""Read-only access to input tables, each stored as a Parquet file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridgepole import schemas
from ridgepole.operators.columns import derive_features

# The library owns these tables' schemas, so reads skip schema inference.
TABLE_SCHEMAS: dict[str, StructType] = {
    "daily_housing_raw": schemas.RAW,
    "housing_predictions_daily": schemas.GOLD,
    "validation_predictions": schemas.PREDICTION_LOG,
    "model_registry": schemas.REGISTRY,
    "model_artifacts": schemas.ARTIFACTS,
    "model_champion": schemas.CHAMPIONS,
    "promotion_requests": schemas.PROMOTION_REQUESTS,
    "snapshot_files": schemas.EXTRACTS,
    "flower_samples": schemas.FLOWERS,
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables in `folder`, each stored as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table by name. Externally supplied tables keep their source schema so it can be validated."""
        reader = (
            self.spark.read.schema(TABLE_SCHEMAS[name])
            if name in TABLE_SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    def raw(self) -> DataFrame:
        """Read the raw table, with one row per house and measurement date."""
        return self.read("daily_housing_raw")

    def features(self) -> DataFrame:
        """Derive the feature table from the raw table."""
        return derive_features(self.raw())

    def feed(self) -> DataFrame:
        """Read the unvalidated deliveries that feed the raw table."""
        return self.read("housing_feed")

    def snapshot(self) -> DataFrame:
        """Read the snapshot of houses and their baseline values."""
        return self.read("housing_snapshot")

    def extracts(self) -> DataFrame:
        """Read the source extracts for a new snapshot, with one CSV file per row."""
        return self.read("snapshot_files")

    def gold(self) -> DataFrame:
        """Read the published predictions."""
        return self.read("housing_predictions_daily")

    def prediction_log(self) -> DataFrame:
        """Read the validation predictions logged by training runs."""
        return self.read("validation_predictions")

    def registry(self) -> DataFrame:
        """Read the model registry, with one row per registered training run."""
        return self.read("model_registry")

    def artifacts(self) -> DataFrame:
        """Read the model artifacts, with one row per saved linear model."""
        return self.read("model_artifacts")

    def champions(self) -> DataFrame:
        """Read the champion promotion history."""
        return self.read("model_champion")

    def promotion_requests(self) -> DataFrame:
        """Read the pending manual promotion requests."""
        return self.read("promotion_requests")

    def flowers(self) -> DataFrame:
        """Read the labelled samples for the classification job."""
        return self.read("flower_samples")
