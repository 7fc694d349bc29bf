"""Column selection, validation and derivation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64
from pyspark.sql.types import AtomicType, StructType

from ridgepole.errors import MissingColumnsError
from ridgepole.functions.features import feature_table_sql
from ridgepole.functions.numeric import finite_sql
from ridgepole.functions.sql import quoted
from ridgepole.functions.targets import TARGETS, require_target
from ridgepole.schemas import KEY


def require_columns(
    df: DataFrame, columns: Sequence[str], dataset_name: str
) -> DataFrame:
    """Select `columns` in order. Raise `MissingColumnsError` listing any that are missing."""
    _raise_if_missing(columns, df.columns, dataset_name)
    return df.selectExpr(*map(quoted, columns))


def conform_to_schema(
    df: DataFrame, schema: StructType, dataset_name: str
) -> DataFrame:
    """Select and cast columns to match `schema`, ignoring case and surrounding whitespace in input names.

    Extra columns are dropped, and duplicate names resolve to the first match. Missing columns raise an error.
    """
    normalized_names = [name.strip().lower() for name in df.columns]
    _raise_if_missing(schema.names, normalized_names, dataset_name)
    renamed = df.toDF(*(f"c{index}" for index in range(len(normalized_names))))
    return renamed.selectExpr(
        *(
            f"CAST(c{normalized_names.index(field.name)} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        )
    )


def derive_features(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Derive the feature table columns from keyed raw rows and append the `carry` passthrough columns."""
    return raw.selectExpr(*feature_table_sql(), *map(quoted, carry))


def row_hash(schema: StructType) -> Column:
    """Build a 64-bit hash of a row's values, cast to the schema's types, for compact row comparison.

    Spark's hash skips nulls, so null flags are hashed too. Nested columns are returned unhashed alongside the hash.
    """
    hash_inputs, nested_columns = [], []
    for field in schema:
        value = col(quoted(field.name)).cast(field.dataType)
        if isinstance(field.dataType, AtomicType):
            hash_inputs += [value.isNull(), value]
        else:
            nested_columns.append(value)
    return (
        struct(xxhash64(*hash_inputs), *nested_columns)
        if nested_columns
        else xxhash64(*hash_inputs)
    )


def select_features(
    df: DataFrame, target: str, features: Sequence[str] | None = None
) -> tuple[str, ...]:
    """Validate and return the feature names, defaulting to all non-key, non-target columns in table order."""
    require_target(target)
    if features is None:
        features = [
            name for name in df.columns if name not in KEY and name not in TARGETS
        ]
    _raise_if_missing([*features, target], df.columns, "Training rows")
    if (
        not features
        or len(set(features)) < len(features)
        or TARGETS.keys() & set(features)
    ):
        raise ValueError(
            f"Features must be distinct columns, at least one and no target: {list(features)}"
        )
    return tuple(features)


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or non-finite value in any of `columns`. No values are imputed."""
    return df.filter(finite_sql(*columns))


def design_matrix(
    df: DataFrame, target: str, features: Sequence[str] | None = None
) -> DataFrame:
    """Build model input from complete rows: the key, a `features` array and the target as `label`."""
    features = select_features(df, target, features)
    features_sql = ", ".join(f"CAST({quoted(name)} AS DOUBLE)" for name in features)
    complete_rows = drop_incomplete(df, [*features, target])
    return complete_rows.selectExpr(
        *KEY, f"array({features_sql}) AS features", f"{quoted(target)} AS label"
    )


def _raise_if_missing(
    required: Sequence[str], available: Sequence[str], dataset_name: str
) -> None:
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{dataset_name}: missing columns {', '.join(missing)}"
        )
