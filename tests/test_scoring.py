"""Test publishing and repairing predictions, and deploying models as SQL."""

import math
from datetime import timedelta

import pytest

from ridgepole import schemas
from ridgepole.errors import UnusableModelError
from ridgepole.functions.dates import DateRange
from ridgepole.plans import deployment
from ridgepole.plans.promotion import promote
from ridgepole.plans.repair import repair_and_rescore
from ridgepole.sources import files
from ridgepole.sources.layout import (
    ARTIFACTS,
    BRONZE,
    FEATURE_STORE,
    GOLD,
    RAW,
    REPAIRS,
    SERVING,
)
from tests.builders import (
    NOON,
    make_artifact_row,
    day,
    populate_bronze,
    make_df,
    make_house_row,
    install_champion,
    append_rows,
)
from tests.compare import assert_rows_equal

WEEK = DateRange(day(1), day(7))
HOUSES = [
    make_house_row(1, 1, id=1, rm=5.0),
    make_house_row(2, 1, id=2, rm=6.0),
    make_house_row(2, 2, id=3, rm=math.nan),
]
EXPECTED_PREDICTIONS = [(day(1), 1, 5.0), (day(2), 1, 6.0), (day(2), 2, None)]


@pytest.fixture
def ready(warehouse):
    install_champion(warehouse)
    populate_bronze(warehouse, *HOUSES)
    return warehouse


def assert_published(warehouse, expected):
    for spec in (GOLD, SERVING):
        assert_rows_equal(
            warehouse.table(spec)
            .read()
            .select("run_date", "house_id", "predicted_medv"),
            expected,
        )


def test_deployed_view_scores_new_rows_in_plain_sql(spark, ready):
    view = deployment.RIDGE_VIEW
    terms = [("rm", 4.0, 2.0, 3.0), ("zn", 0.0, 1.0, None)]
    older_artifact = make_artifact_row(
        "older", model_name=view.family, saved_at=NOON - timedelta(days=1)
    )
    append_rows(
        ready,
        ARTIFACTS,
        older_artifact,
        make_artifact_row("newest", 1.0, terms, model_name=view.family),
    )
    preview = deployment.deploy_view(ready, view)
    assert [row[view.column] for row in preview] == [4.0, None, 2.5]

    populate_bronze(ready, make_house_row(3, 1, rm=8.0, zn=None))
    assert_rows_equal(
        spark.sql(f"SELECT max({view.column}) FROM {ready.catalog_name(view.name)}"),
        [(7.0,)],
    )
    metadata = files.read_json(spark, ready.path(f"views/{view.name}.json"))
    assert metadata["model_path"] == "models/newest"
    expression = files.read_text(spark, metadata["expression_file"])
    assert spark.sql(f"SELECT {expression} FROM VALUES (8) t(rm)").first()[0] == 7


def test_deploy_view_does_not_fall_back_to_older_model(ready):
    view = deployment.LEAST_SQUARES_VIEW
    with pytest.raises(UnusableModelError, match="No medv model"):
        deployment.deploy_view(ready, view)
    append_rows(
        ready,
        ARTIFACTS,
        make_artifact_row("a", math.nan, model_name=view.family),
        make_artifact_row("b", model_name=view.family),
    )
    with pytest.raises(UnusableModelError, match="unsound"):
        deployment.deploy_view(ready, view)


def test_exported_formulas_match_model_predictions(spark, tmp_path):
    terms = [
        ("rm", 1 / 3, 7e-9, -1e-10),
        ("zn", 0.0, 0.0, None),
        ("tax", 300.0, 90.0, 2 / 7),
    ]
    artifacts_df = make_df(
        spark,
        schemas.ARTIFACTS,
        make_artifact_row("a", 0.1, terms),
        make_artifact_row("unsound", math.inf),
    )
    deployment.write_formulas(artifacts_df, str(tmp_path))
    (metadata,) = spark.read.json(str(tmp_path / "metadata")).collect()
    assert (metadata.model_path, metadata.features) == ("models/a", ["rm", "tax"])
    formula = spark.read.text(metadata.expression_file).first().value
    prediction = spark.sql(f"SELECT {formula} FROM VALUES (6, 250) t(rm, tax)").first()[
        0
    ]
    assert prediction == pytest.approx(
        0.1 - 1e-10 * (6 - 1 / 3) / 7e-9 + 2 / 7 * (250 - 300) / 90, rel=1e-14
    )
