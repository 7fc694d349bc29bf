"""Column names and schemas for all tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()  # Timestamps are timezone-naive and interpreted as UTC.


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas into one schema."""
    return StructType([field for schema in schemas for field in schema])


DAY = "run_date"
HOUSE = "house_id"
KEY = (DAY, HOUSE)
DELIVERY = "delivery_id"
PRICE = "medv"
LOG_PRICE = "log1p_medv"

# Raw housing measurements, in schema order.
MEASURES = (
    "crim",
    "zn",
    "indus",
    "chas",
    "nox",
    "rm",
    "age",
    "dis",
    "rad",
    "tax",
    "ptratio",
    "b",
    "lstat",
)
INTEGER_MEASURES = ("chas", "rad")
VALUES = (*MEASURES, PRICE)

# Features derived from the measurements, in schema order.
DERIVED = (
    "rm_sq",
    "crime_tax_ratio",
    "lstat_ptratio_interact",
    "dis_rm_interact",
    "tax_norm",
)
FEATURES = (*MEASURES, *DERIVED)

FLOWER_MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")

KEY_COLUMNS = make_schema(run_date=DATE, house_id=LONG)
MEASURE_COLUMNS = make_schema(
    **{name: INT if name in INTEGER_MEASURES else DOUBLE for name in MEASURES}
)
VALUE_COLUMNS = concat_schemas(MEASURE_COLUMNS, make_schema(medv=DOUBLE))
RUN_COLUMNS = make_schema(run_id=TEXT, model_name=TEXT, target_col=TEXT)
DELIVERY_COLUMN = make_schema(delivery_id=LONG)

SNAPSHOT = concat_schemas(make_schema(house_id=LONG), VALUE_COLUMNS)
EXTRACTS = make_schema(file_id=LONG, file_name=TEXT, body=TEXT)
FEED = concat_schemas(
    DELIVERY_COLUMN, make_schema(received_at=TIME), KEY_COLUMNS, VALUE_COLUMNS
)
RAW = concat_schemas(
    make_schema(id=LONG), VALUE_COLUMNS, make_schema(created_at=TIME), KEY_COLUMNS
)

FEATURE_TABLE = concat_schemas(
    KEY_COLUMNS,
    MEASURE_COLUMNS,
    make_schema(**dict.fromkeys(DERIVED, DOUBLE)),
    make_schema(medv=DOUBLE, log1p_medv=DOUBLE),
)

GOLD = concat_schemas(
    KEY_COLUMNS,
    make_schema(
        champion_run_id=TEXT,
        model_name=TEXT,
        target_col=TEXT,
        y_pred_log1p=DOUBLE,
        predicted_medv=DOUBLE,
        created_at=TIME,
    ),
)

PREDICTION_LOG = concat_schemas(
    RUN_COLUMNS, KEY_COLUMNS, make_schema(y_true=DOUBLE, y_pred=DOUBLE, created_at=TIME)
)

METRICS = concat_schemas(
    RUN_COLUMNS,
    make_schema(
        n_train=LONG, n_valid=LONG, mae=DOUBLE, rmse=DOUBLE, r2=DOUBLE, created_at=TIME
    ),
)

REGISTRY = concat_schemas(
    RUN_COLUMNS,
    make_schema(
        params_json=TEXT,
        feature_list_json=TEXT,
        train_view=TEXT,
        valid_view=TEXT,
        model_path=TEXT,
        metrics_json=TEXT,
        created_at=TIME,
    ),
)

TERM = make_schema(feature=TEXT, center=DOUBLE, spread=DOUBLE, weight=DOUBLE)
ARTIFACTS = concat_schemas(
    make_schema(model_path=TEXT),
    RUN_COLUMNS,
    make_schema(saved_at=TIME, intercept=DOUBLE, terms=ArrayType(TERM)),
)

CHAMPIONS = concat_schemas(
    make_schema(champion_id=TEXT),
    RUN_COLUMNS,
    make_schema(
        promoted_at=TIME,
        active_from=TIME,
        active_to=TIME,
        promotion_reason=TEXT,
        is_active=BOOLEAN,
    ),
)

PROMOTION_REQUESTS = make_schema(
    request_id=LONG, run_id=TEXT, requested_at=TIME, reason=TEXT
)

FLOWERS = concat_schemas(
    make_schema(sample_id=LONG),
    make_schema(**dict.fromkeys(FLOWER_MEASURES, DOUBLE)),
    make_schema(target=INT, prior_guess=INT),
)
