"""Edge-case tests for column expressions."""

import csv
import math
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from ridgepole import schemas
from ridgepole.errors import MissingColumnsError, TooManyRowsError, UnknownTargetError
from ridgepole.frames import collect_bounded, create_local_df
from ridgepole.functions import delimited
from ridgepole.functions.dates import (
    DateRange,
    to_utc_date,
    day_seed,
    date_bucket_index,
)
from ridgepole.functions.numeric import all_finite
from ridgepole.operators.columns import (
    conform_to_schema,
    derive_features,
    select_features,
)
from ridgepole.operators.runs import parse_registry_json
from ridgepole.schemas import DATE, DOUBLE, INT, TEXT, make_schema
from tests.builders import day, make_df, make_house_row
from tests.compare import assert_rows_equal

NAN, INF = math.nan, math.inf


def make_text_df(spark, *values):
    return create_local_df(
        spark, [(value,) for value in values], make_schema(text=TEXT)
    )


def test_crime_tax_ratio_requires_positive_tax(spark):
    raw = make_df(
        spark,
        schemas.RAW,
        *(
            make_house_row(1, 1, crim=3.0, tax=tax)
            for tax in (300.0, 0.0, -1.0, None, NAN)
        ),
    )
    expected = [(0.01, 0.3), (None, 0.0), (None, -0.001), (None, None), (NAN, NAN)]
    assert_rows_equal(
        derive_features(raw).select("crime_tax_ratio", "tax_norm"), expected
    )


def test_log_target_is_null_outside_its_domain(spark):
    raw = make_df(
        spark,
        schemas.RAW,
        *(make_house_row(1, 1, medv=price) for price in (0.0, -1.0, -9.0, None, NAN)),
    )
    assert_rows_equal(
        derive_features(raw).select("log1p_medv"),
        [(0.0,), (None,), (None,), (None,), (NAN,)],
    )


def test_all_finite_accepts_extreme_values_and_rejects_inf_nan_and_null(spark):
    rows = [(1.7e308, -1.7e308, -(2**31)), (-0.0, 5e-324, 0)]
    rows += [(INF, 0.0, 1), (1.0, -INF, 1), (NAN, 1.0, 1), (1, 1, None)]
    actual_df = create_local_df(
        spark, rows, make_schema(a=DOUBLE, b=DOUBLE, c=INT)
    ).select(all_finite("a", "b", "c"))
    assert [row[0] for row in actual_df.collect()] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_conform_to_schema_ignores_case_whitespace_and_extra_columns(spark):
    df = spark.sql("SELECT 'x' AS Notes, 2 AS ` CRIM `, 9 AS crim")
    assert_rows_equal(
        conform_to_schema(df, make_schema(crim=DOUBLE), "Input"), [(2.0,)]
    )
    with pytest.raises(MissingColumnsError, match="tax, zn"):
        conform_to_schema(df, make_schema(crim=DOUBLE, tax=DOUBLE, zn=DOUBLE), "Input")


def test_default_features_exclude_keys_and_targets(spark):
    df = make_df(spark, schemas.FEATURE_TABLE)
    assert select_features(df, "medv") == schemas.FEATURES
    with pytest.raises(UnknownTargetError):
        select_features(df, "tax")
    with pytest.raises(MissingColumnsError, match="garden"):
        select_features(df, "medv", ["garden"])
    with pytest.raises(ValueError, match="no target"):
        select_features(df, "medv", ["rm", "log1p_medv"])


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text('a1é," ', min_size=1, max_size=12), min_size=20, max_size=40))
def test_field_count_matches_csv_module(spark, lines):
    counts_df = make_text_df(spark, *lines).select(delimited.field_count(col("text")))
    assert [row[0] for row in counts_df.collect()] == [
        len(next(csv.reader([line]))) for line in lines
    ]


def test_quoted_fields_support_commas_escaped_quotes_and_long_values(spark):
    long_note = 'say ""a,b"" ' * 20_000
    fields = transform(delimited.split_fields(col("text")), delimited.unquoted)
    (actual,) = make_text_df(spark, f'1,"",,"{long_note}",a"b,').select(fields).first()
    assert actual == ["1", "", "", long_note.replace('""', '"'), 'a"b', ""]


def test_number_parsing_accepts_only_decimal_and_scientific_notation(spark):
    cases = {
        " 12 ": (12.0, 12),
        '" -3 "': (-3.0, -3),
        "+.5e1": (5.0, None),
        "4.": (4.0, None),
        "2147483648": (2147483648.0, None),
        **dict.fromkeys(
            ["", "NaN", "inf", "1d", "0x10", '"4,5"', "1 2", "\t1", "1\r", "٣", '1"'],
            (None, None),
        ),
    }
    parsed_df = make_text_df(spark, *cases).selectExpr(
        "text",
        *(
            delimited.parse_number_sql("text", as_integer)
            for as_integer in (False, True)
        ),
    )
    assert_rows_equal(parsed_df, [(text, *values) for text, values in cases.items()])


def test_json_parsing_requires_well_formed_objects_and_matching_types(spark):
    # The malformed documents are synthetic test data.
    documents = {
        '{"train_end_dt" : "2026-03-22",\n "alpha": 1e-3, "x": [1]}': (
            0.001,
            date(2026, 3, 22),
        ),
        '{"alpha": 2, "train_end_dt": "2026-02-30"}': (2.0, None),
        **dict.fromkeys(
            ['{"alpha":2,"note":1,"note":2}', '{"x": {"a": 1, "a": 2}, "alpha": 2}'],
            (2.0, None),
        ),
        '{"alpha": "1.0", "train_end_dt": "2026-03"}': (None, None),
        '{"Alpha": 1, "alpha": true, "train_end_dt": 20260322}': (None, None),
        **dict.fromkeys(
            ['{"alpha": 1} x', '{"alpha": 1}]', '{"alpha": 1}, 2', '{"alpha": 1', ""],
            (None, None),
        ),
        **dict.fromkeys(
            ["{'alpha': 1}", '[{"alpha": 1}]', '{"alpha": 1, "x": NaN}', "1"],
            (None, None),
        ),
    }
    registry = make_df(
        spark,
        schemas.REGISTRY,
        *({"run_id": text, "params_json": text} for text in documents),
    )
    parsed_df = parse_registry_json(registry).select("run_id", "alpha", "train_end_dt")
    assert_rows_equal(
        parsed_df, [(text, *values) for text, values in documents.items()]
    )


def test_feature_list_must_be_string_array(spark):
    cases = {'["b", "a"]': ("b,a", 2), "[]": ("", 0)}
    cases |= dict.fromkeys(
        ['["a", 1]', '["a", null]', '[["a"]]', '"a"', '{"a": "b"}', "null"],
        (None, None),
    )
    registry = make_df(
        spark,
        schemas.REGISTRY,
        *({"run_id": text, "feature_list_json": text} for text in cases),
    )
    parsed_df = parse_registry_json(registry).select(
        "run_id", "feature_names", "feature_count"
    )
    assert_rows_equal(parsed_df, [(text, *values) for text, values in cases.items()])


def test_date_helpers(spark):
    assert DateRange(day(2), day(1)).days() == []
    assert to_utc_date(
        datetime(2026, 3, 30, 1, tzinfo=timezone(timedelta(hours=2)))
    ) == date(2026, 3, 29)
    assert to_utc_date(datetime(2026, 3, 30, 1, tzinfo=UTC)) == to_utc_date(
        date(2026, 3, 30)
    )
    dates_df = create_local_df(
        spark, [(day(n),) for n in range(1, 7)], make_schema(run_date=DATE)
    )
    actual_df = dates_df.select(
        day_seed(42), date_bucket_index([day(2), day(3), day(6)])
    )
    assert_rows_equal(
        actual_df,
        [
            (20250942 + n, bucket)
            for n, bucket in enumerate([0, 1, 2, 2, 2, 3], start=1)
        ],
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "numbers", bound=3)) == 3
    with pytest.raises(TooManyRowsError, match="3 numbers"):
        collect_bounded(spark.range(4), "numbers", bound=3)
