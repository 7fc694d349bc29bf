"""Tests that exports round-trip losslessly and only overwrite previous exports."""

import math
from datetime import datetime

import pytest

from ridgepole.errors import ExportError
from ridgepole.sources.csv_files import describe_type, scan_csv
from ridgepole.sources.exports import FORMATS, export_object
from ridgepole.sources.layout import GOLD
from tests.builders import make_house_row, append_rows
from tests.compare import assert_rows_equal

# Synthetic model names that exercise quoting, escaping and encoding.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    'say "hi", twice',
    '"',
    '""',
    "one\ntwo",
    "one\r\ntwo",
    "one\rtwo",
    "end\r",
    "\n",
]
EDGE_CASE_STRINGS += [
    "back\\slash\\",
    "größe ネル 🏠",
    "#note",
    "null",
    "\ttab\t",
    "model_name",
]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    5e-324,
    1.7976931348623157e308,
    0.1 + 0.2,
]


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trips_and_is_idempotent(spark, warehouse, tmp_path, file_format):
    timestamp = datetime(2026, 3, 29, 2, 30, 0, 120)
    string_rows = [
        make_house_row(1, house_id, model_name=name, created_at=timestamp)
        for house_id, name in enumerate(EDGE_CASE_STRINGS)
    ]
    append_rows(
        warehouse,
        GOLD,
        *string_rows,
        *(
            make_house_row(2, house_id, predicted_medv=value)
            for house_id, value in enumerate(EDGE_CASE_NUMBERS)
        ),
    )
    for _ in range(2):
        export = export_object(warehouse, GOLD.full_name, file_format, str(tmp_path))
    assert export.path == f"{tmp_path}/gold/housing_predictions_daily.{file_format}"
    assert export.read(spark).schema == GOLD.schema
    assert_rows_equal(
        export.read(spark), warehouse.table(GOLD).read().collect(), tolerance=0
    )


def test_exports_view_with_custom_file_name(spark, warehouse):
    warehouse.create_view(
        "silver.sample", "SELECT 1 AS whole, 0.5D AS part, 'x' AS word"
    )
    export = export_object(warehouse, "silver.sample", file_name="for finance.csv")
    csv_df = scan_csv(spark, export.path)
    assert export.path.endswith(
        "/exports/silver/for finance.csv"
    ) and csv_df.collect() == [(1, 0.5, "x")]
    assert [describe_type(field.dataType) for field in csv_df.schema] == [
        "integer",
        "float",
        "text",
    ]


@pytest.mark.parametrize(
    "request_",
    [
        {"object_name": "predictions"},
        {"file_format": "xlsx"},
        {"file_name": ".."},
        {"file_name": "a/../../b"},
    ],
)
def test_export_rejects_invalid_arguments(warehouse, request_):
    with pytest.raises(ExportError):
        export_object(warehouse, **{"object_name": GOLD.full_name, **request_})


def test_export_does_not_overwrite_non_export_files(warehouse):
    append_rows(warehouse, GOLD, make_house_row(1, 1))
    with pytest.raises(ExportError, match="not an earlier export"):
        export_object(warehouse, GOLD.full_name, "parquet", warehouse.root, GOLD.name)
    assert warehouse.table(GOLD).read().count() == 1
