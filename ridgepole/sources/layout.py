"""Warehouse table specs and view names, grouped by layer."""

from ridgepole import schemas
from ridgepole.schemas import (
    DATE,
    DAY,
    DELIVERY,
    DOUBLE,
    INT,
    KEY,
    LONG,
    TEXT,
    TIME,
    concat_schemas,
    make_schema,
)
from ridgepole.sources.table import TableSpec

# landing: ingested data and the features derived from it.
LINEAGE = make_schema(delivery_id=LONG, load_id=TEXT)
RAW = TableSpec(
    "landing", "daily_housing_raw", concat_schemas(schemas.RAW, LINEAGE), KEY, DAY
)
REJECTED = TableSpec("landing", "rejected_deliveries", schemas.FEED, (DELIVERY,))
FEATURE_STORE = TableSpec(
    "landing", "housing_features", schemas.FEATURE_TABLE, KEY, DAY
)
REPAIRS = TableSpec(
    "landing",
    "repairs",
    concat_schemas(
        schemas.KEY_COLUMNS,
        make_schema(
            delivery_id=LONG,
            reason=TEXT,
            old_predicted_medv=DOUBLE,
            new_predicted_medv=DOUBLE,
        ),
    ),
    (*KEY, DELIVERY),
    DAY,
)

# bronze and silver: the analytical copy of the features, and the views that models read.
BRONZE = TableSpec("bronze", "housing_features", schemas.FEATURE_TABLE, KEY, DAY)
SCORING_VIEW = "silver.housing_score"
TRAIN_VIEW = "silver.housing_train"
VALID_VIEW = "silver.housing_valid"
FEATURES_TODAY_VIEW = "silver.housing_features_today"
TARGET_TODAY_VIEW = "silver.housing_target_today"

# gold and serving: predictions.
GOLD = TableSpec("gold", "housing_predictions_daily", schemas.GOLD, KEY, DAY)
PREDICTION_HISTORY = TableSpec(
    "gold",
    "housing_prediction_history",
    concat_schemas(schemas.GOLD, make_schema(version_no=INT)),
    (*KEY, "champion_run_id"),
    DAY,
)
SERVING = TableSpec("serving", "housing_predictions_daily", schemas.GOLD, KEY, DAY)

# ml: the run log, the model artifacts and the champion history.
PREDICTION_LOG = TableSpec(
    "ml", "predictions", schemas.PREDICTION_LOG, partition="run_id"
)
METRICS = TableSpec("ml", "metrics", schemas.METRICS, ("run_id",))
REGISTRY = TableSpec("ml", "model_registry", schemas.REGISTRY, ("run_id",))
ARTIFACTS = TableSpec("ml", "model_artifacts", schemas.ARTIFACTS, ("model_path",))
CHAMPIONS = TableSpec("ml", "model_champion", schemas.CHAMPIONS, ("champion_id",))
REFUSED_REQUESTS = TableSpec(
    "ml", "refused_requests", schemas.PROMOTION_REQUESTS, ("request_id",)
)

# live: tables maintained by streaming jobs. Rows store their delivery ID so older deliveries cannot overwrite them.
LIVE_FEATURES = TableSpec(
    "live",
    "housing_features",
    concat_schemas(schemas.FEATURE_TABLE, schemas.DELIVERY_COLUMN),
    KEY,
    DAY,
)
LIVE_GOLD = TableSpec(
    "live",
    "housing_predictions_daily",
    concat_schemas(schemas.GOLD, schemas.DELIVERY_COLUMN),
    KEY,
    DAY,
)
# Monitors track the records already counted, and their aggregates store the ID of the last micro-batch applied.
SIGHTINGS = TableSpec(
    "live",
    "sightings",
    make_schema(run_date=DATE, kind=TEXT, id=LONG, received_at=TIME),
    (DAY, "kind", "id"),
    DAY,
)
DATE_COVERAGE = TableSpec(
    "live",
    "date_coverage",
    make_schema(
        run_date=DATE,
        deliveries=LONG,
        houses=LONG,
        late_deliveries=LONG,
        last_received_at=TIME,
        batch_no=LONG,
    ),
    (DAY,),
)
FEED_QUALITY = TableSpec(
    "live",
    "feed_quality",
    make_schema(
        received_on=DATE,
        n_rows=LONG,
        null_key_rows=LONG,
        incomplete_rows=LONG,
        mean_medv=DOUBLE,
    ),
)
OUTCOMES = TableSpec(
    "live",
    "outcomes",
    concat_schemas(
        schemas.KEY_COLUMNS, make_schema(side=TEXT, champion_run_id=TEXT, value=DOUBLE)
    ),
    (*KEY, "side"),
    DAY,
)
DAILY_ERRORS = TableSpec(
    "live",
    "daily_errors",
    concat_schemas(
        make_schema(run_date=DATE, champion_run_id=TEXT, n_rows=LONG),
        make_schema(
            error_sum=DOUBLE, absolute_sum=DOUBLE, squared_sum=DOUBLE, batch_no=LONG
        ),
    ),
    (DAY, "champion_run_id"),
)
WEEKLY_ERRORS = TableSpec(
    "live",
    "weekly_errors",
    make_schema(
        week_start=DATE, champion_run_id=TEXT, n_rows=LONG, mae=DOUBLE, rmse=DOUBLE
    ),
    ("week_start", "champion_run_id"),
)

RUN_LOG = (PREDICTION_LOG, METRICS, REGISTRY)
MODEL_TABLES = (CHAMPIONS, REGISTRY, ARTIFACTS)
CORE_TABLES = (BRONZE, GOLD, *RUN_LOG, CHAMPIONS)
LIVE_TABLES = (
    LIVE_FEATURES,
    LIVE_GOLD,
    SIGHTINGS,
    DATE_COVERAGE,
    FEED_QUALITY,
    OUTCOMES,
    DAILY_ERRORS,
    WEEKLY_ERRORS,
)
AUXILIARY_TABLES = (REJECTED, REPAIRS, PREDICTION_HISTORY, REFUSED_REQUESTS)
ALL_TABLES = (
    RAW,
    FEATURE_STORE,
    *CORE_TABLES,
    SERVING,
    ARTIFACTS,
    *AUXILIARY_TABLES,
    *LIVE_TABLES,
)
TABLES = {spec.full_name: spec for spec in ALL_TABLES}
