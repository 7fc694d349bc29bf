"""Test model fitting against NumPy reference solutions, on typical and degenerate data."""

import json
import logging
import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from ridgepole.errors import ColumnTypeError, EmptyInputError, UnusableModelError
from ridgepole.frames import create_local_df
from ridgepole.models import regression
from ridgepole.models.linear import LinearModel, Term, predict, predict_with_each
from ridgepole.models.logistic import fit_logistic
from ridgepole.models.store import Run, load_classifier, load_model, save_model
from ridgepole.models.summaries import Moments, compute_moments_by_group
from ridgepole.plans.classifier import (
    ClassifierJob,
    TrainedClassifier,
    classify,
    train_from_csv,
)
from ridgepole.queries import training
from ridgepole.schemas import DOUBLE, FLOWER_MEASURES, make_schema
from ridgepole.sources.dataset import Dataset
from tests.compare import assert_rows_equal

FEATURE_NAMES = ["a", "b", "c"]
SAMPLE_MODEL = LinearModel(
    "log1p_medv", 1.0, (Term("a", 2.0, 4.0, 8.0), Term("b", 0.0, 1.0, None))
)


def table(spark, values, names=(*FEATURE_NAMES, "y")):
    rows = values.tolist() if isinstance(values, np.ndarray) else values
    return create_local_df(
        spark, rows, make_schema(**dict.fromkeys(names, DOUBLE))
    ).repartition(5)


@pytest.fixture
def inputs():
    return np.random.default_rng(1).normal([1e8, 0, 5], [1, 1e-4, 30], (400, 3))


@pytest.fixture
def outputs(inputs):
    return (inputs - [1e8, 0, 0]) @ [2, 3e4, -0.1] + np.random.default_rng(2).normal(
        size=400
    )


def compute_moments(spark, inputs, outputs):
    invalid_rows = [[math.nan, 1, 1, 1], [1, None, 1, 1], [1, 1, 1, math.inf]]
    return regression.training_moments(
        table(spark, np.column_stack([inputs, outputs]).tolist() + invalid_rows),
        FEATURE_NAMES,
        "y",
    )


def get_weights(model):
    return [term.weight for term in model.terms]


def test_grouped_moments_are_numerically_stable_with_large_means(
    spark, inputs, uncoalesced
):
    moments_by_group = compute_moments_by_group(
        table(spark, inputs, FEATURE_NAMES), FEATURE_NAMES, (col("c") > 40).cast("int")
    )
    for group, moments in moments_by_group.items():
        group_rows = inputs[(inputs[:, 2] > 40) == group]
        assert moments.count == len(group_rows)
        np.testing.assert_allclose(
            moments.scatter / moments.count, np.cov(group_rows.T, bias=True), rtol=1e-5
        )
    assert set(moments_by_group) == {0, 1}


@pytest.mark.parametrize("alpha", [0.0, 1.0, 1e6])
def test_ridge_matches_closed_form_solution(spark, inputs, outputs, alpha):
    model = regression.solve_ridge(
        compute_moments(spark, inputs, outputs), FEATURE_NAMES, "y", alpha
    )
    z_scores = (inputs - inputs.mean(axis=0)) / inputs.std(axis=0)
    expected = np.linalg.solve(
        z_scores.T @ z_scores + alpha * np.eye(3),
        z_scores.T @ (outputs - outputs.mean()),
    )
    np.testing.assert_allclose(
        [model.intercept, *get_weights(model)], [outputs.mean(), *expected], rtol=1e-6
    )


def test_mean_loss_ridge_minimises_its_objective(spark, inputs, outputs):
    model = regression.solve_mean_loss_ridge(
        compute_moments(spark, inputs, outputs), FEATURE_NAMES, "y"
    )
    weights = np.array(get_weights(model))
    z_scores = (inputs - inputs.mean(axis=0)) / inputs.std(axis=0, ddof=1)
    errors = outputs.mean() + z_scores @ weights - outputs
    np.testing.assert_allclose(
        z_scores.T @ errors / len(errors) + weights / outputs.std(), 0, atol=1e-6
    )


def test_ridge_weights_collinear_features_equally_and_zeroes_constants_at_scale(
    inputs, outputs
):
    moments = Moments.of(
        np.array([inputs[:, 2], np.full(400, 0.1), inputs[:, 2] / 1000, outputs])
    )
    for _ in range(40):
        moments += moments
    original, constant, collinear = regression.solve_ridge(
        moments, FEATURE_NAMES, "y"
    ).terms
    assert (constant.spread, constant.weight) == (1.0, 0.0)
    assert (
        original.weight == pytest.approx(collinear.weight, rel=1e-9)
        and original.weight != 0
    )


def test_constant_target_gives_zero_weights(inputs):
    moments = Moments.of(np.array([*inputs.T, np.full(400, 0.1)]))
    assert (
        get_weights(regression.solve_mean_loss_ridge(moments, FEATURE_NAMES, "y"))
        == [0.0] * 3
    )


def test_least_squares_drops_later_collinear_features():
    a = np.array([1.0, 2, 3, 4, 5])
    b = np.array([2.0, 1, 0, 1, 2])
    moments = Moments.of(np.array([np.full(5, 0.3), a, b, 0.1 * a - b + 7, a + b]))
    model = regression.solve_least_squares(moments, ["constant", "a", "b", "mix"], "y")
    assert get_weights(model) == [None, pytest.approx(1), pytest.approx(1), None]
    assert model.intercept == pytest.approx(0, abs=1e-12)


def test_single_row_fits_intercept_only_and_empty_input_raises(spark):
    moments = regression.training_moments(
        table(spark, [[1, 2, 3, 4]]), FEATURE_NAMES, "y"
    )
    assert regression.solve_least_squares(moments, FEATURE_NAMES, "y").intercept == 4
    assert (
        get_weights(regression.solve_mean_loss_ridge(moments, FEATURE_NAMES, "y"))
        == [0.0] * 3
    )
    with pytest.raises(EmptyInputError):
        regression.training_moments(table(spark, [[1, 2, 3, None]]), FEATURE_NAMES, "y")


def test_standardize_supports_population_and_sample_stddev(spark):
    df = table(spark, [[1, 5, 0, 0], [3, 5, 0, 0], [math.nan, 6, 0, 0]])
    moments = regression.training_moments(df, ["a", "b"], "y")
    for use_sample_stddev, z_score in ((False, 1.0), (True, 0.5**0.5)):
        scaled_df = regression.standardize(
            df, ["a", "b"], moments, use_sample_stddev
        ).select("z_a", "z_b")
        assert_rows_equal(scaled_df, [(-z_score, 0.0), (z_score, 0.0), (None, 1.0)])


def test_correlation_is_null_for_constant_columns_and_empty_input(spark):
    df = table(spark, [[1, 0.1, 6, 0], [2, 0.1, 4, 0], [4, 0.1, 0, 0]])
    assert_rows_equal(
        regression.correlations(df, FEATURE_NAMES),
        [("a", "b", 3, None), ("a", "c", 3, -1.0), ("b", "c", 3, None)],
    )
    assert_rows_equal(
        regression.correlations(df.limit(0), ["b", "a"]), [("a", "b", 0, None)]
    )


def test_predict_requires_only_used_features_to_be_finite(spark):
    df = table(
        spark,
        [[3, math.nan, None, 0], [math.inf, 1, 1, 0], [None, 1, 1, 1], [1, 1, 1, 2]],
    )
    assert_rows_equal(
        predict(df, SAMPLE_MODEL).select("y_pred_log1p"),
        [(3.0,), (None,), (None,), (-1.0,)],
    )
    models = {0: SAMPLE_MODEL, 1: LinearModel("medv", 5.0, (Term("c", 0.0, 1.0, 2.0),))}
    predictions_df = predict_with_each(df, col("y").cast("int"), models)
    assert_rows_equal(
        predictions_df.select("y", "predicted_medv"),
        [(0.0, math.expm1(3)), (0.0, None), (1.0, 7.0), (2.0, None)],
    )


@pytest.mark.parametrize("member", ["terms", "features"])
def test_saved_model_round_trips_and_incomplete_or_missing_model_raises(
    spark, tmp_path, member
):
    model_path = save_model(
        spark, str(tmp_path), Run("a/b", SAMPLE_MODEL, 10, {"alpha": 1.0}, run_id="r1")
    )
    assert Path(model_path) == tmp_path / "a%2Fb__log1p_medv__r1"
    assert load_model(spark, model_path) == SAMPLE_MODEL

    model_json = json.loads(Path(model_path, "model.json").read_text())
    del model_json[member]
    (tmp_path / "model.json").write_text(json.dumps(model_json))
    with pytest.raises(UnusableModelError, match=member):
        load_model(spark, str(tmp_path))
    with pytest.raises(UnusableModelError, match="no saved model"):
        load_model(spark, str(tmp_path / "absent"))


def compute_loss_gradient(coefficients, classes, values, labels):
    """Return the gradient of the summed log loss with an L2 penalty of half the squared weights."""
    coefficients = np.array(coefficients)
    design_matrix = np.column_stack([np.ones(len(values)), values])
    logits = design_matrix @ coefficients.T
    probabilities = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
    is_weight = np.arange(design_matrix.shape[1]) > 0
    return (
        probabilities - np.equal.outer(labels, classes)
    ).T @ design_matrix + coefficients * is_weight


@pytest.mark.parametrize(
    ("centres", "sizes"),
    [
        pytest.param([0, 1, 2], [200, 100, 3], id="overlapping"),
        pytest.param([0, 500], [50, 50], id="separable"),
        pytest.param([0, 300], [3000, 5], id="rare_and_separable"),
        pytest.param([1e4, 1e4 + 1, 9e4], [80, 80, 80], id="one_class_far_off"),
        pytest.param([0, 0], [1, 1], id="two_rows"),
    ],
)
def test_logistic_fit_converges_within_max_passes(spark, centres, sizes):
    labels = np.repeat(np.arange(len(sizes)) * 3, sizes)
    rng = np.random.default_rng(3)
    signal = rng.normal(np.repeat(centres, sizes))
    noise = rng.normal(size=len(labels))
    values = np.column_stack([signal, noise, np.full(len(labels), 2)])
    model = fit_logistic(
        table(spark, np.column_stack([values, labels])),
        FEATURE_NAMES,
        "y",
        max_passes=30,
    )
    assert model.converged
    np.testing.assert_allclose(
        compute_loss_gradient(model.coefficients, model.classes, values, labels),
        0,
        atol=1e-4,
    )
    np.testing.assert_allclose(np.sum(model.coefficients, axis=0), 0, atol=1e-8)


def test_logistic_fit_requires_two_classes_and_warns_on_non_convergence(spark, caplog):
    df = table(
        spark,
        [
            [1, 0, 0, 0],
            [2, 1, 0, 0],
            [5, 3, 1, 1],
            [math.nan, 0, 0, 2],
            [1, 1, 1, None],
        ],
    )
    with pytest.raises(EmptyInputError):
        fit_logistic(df.where("y <> 1"), FEATURE_NAMES, "y")
    with caplog.at_level(logging.WARNING):
        assert not fit_logistic(df, FEATURE_NAMES, "y", max_passes=1).converged
    assert "not converged" in caplog.text


def load_complete_iris_samples(spark, data_dir):
    iris_pdf = Dataset(spark, data_dir).flowers().drop("prior_guess").toPandas()
    return iris_pdf[np.isfinite(iris_pdf).all(axis=1)].set_index("sample_id")


def test_iris_coefficients_minimise_loss(spark, data_dir):
    coefficients_pdf = (
        training.logistic_fit(spark, data_dir)
        .toPandas()
        .pivot(index="class_label", columns="term")["coefficient"]
    )
    iris_pdf = load_complete_iris_samples(spark, data_dir)
    coefficients = coefficients_pdf[["(intercept)", *FLOWER_MEASURES]].to_numpy()
    values = iris_pdf[list(FLOWER_MEASURES)].to_numpy()
    labels = iris_pdf["target"].to_numpy()
    np.testing.assert_allclose(
        compute_loss_gradient(
            coefficients, coefficients_pdf.index.to_numpy(), values, labels
        ),
        0,
        atol=1e-6,
    )


def test_classifier_scores_all_complete_samples_and_beats_baseline(spark, data_dir):
    predictions_pdf = (
        training.train_classifier(spark, data_dir).toPandas().set_index("sample_id")
    )
    iris_pdf = load_complete_iris_samples(spark, data_dir)
    assert predictions_pdf["target"].to_dict() == iris_pdf["target"].to_dict()
    assert (predictions_pdf["split_name"] == "test").sum() == math.ceil(
        len(iris_pdf) / 5
    )
    baseline_accuracy = (
        Dataset(spark, data_dir)
        .flowers()
        .selectExpr("avg(int(target = prior_guess))")
        .first()[0]
    )
    for _, split_pdf in predictions_pdf.groupby("split_name"):
        accuracy = (split_pdf["predicted"] == split_pdf["target"]).mean()
        assert accuracy > baseline_accuracy and np.allclose(
            split_pdf["split_accuracy"], accuracy
        )

    train_pdf = iris_pdf.loc[
        predictions_pdf.index[predictions_pdf["split_name"] == "train"]
    ]
    values = train_pdf[list(FLOWER_MEASURES)].to_numpy()
    labels = train_pdf["target"].to_numpy()
    reference_model = fit_logistic(
        spark.createDataFrame(train_pdf), FLOWER_MEASURES, "target"
    )
    np.testing.assert_allclose(
        compute_loss_gradient(
            reference_model.coefficients, reference_model.classes, values, labels
        ),
        0,
        atol=1e-6,
    )
    design_matrix = np.column_stack(
        [
            np.ones(len(predictions_pdf)),
            iris_pdf.loc[predictions_pdf.index, list(FLOWER_MEASURES)],
        ]
    )
    expected_labels = np.array(reference_model.classes)[
        (design_matrix @ np.transpose(reference_model.coefficients)).argmax(axis=1)
    ]
    assert (predictions_pdf["predicted"] == expected_labels).mean() >= 0.995


def test_classifier_job_persists_outputs_between_steps(spark, small_dir, tmp_path):
    report = ClassifierJob(spark, str(tmp_path)).run(
        Dataset(spark, small_dir).flowers()
    )
    assert [row["label"] for row in report.test_report] == [
        "0",
        "1",
        "2",
        "accuracy",
        "macro avg",
        "weighted avg",
    ]
    assert report.test_report[3]["f1_score"] == pytest.approx(report.accuracy["test"])
    assert (
        next((tmp_path / "test.csv").glob("*.csv"))
        .read_text()
        .startswith("sample_id,sepal_length,")
    )
    assert ClassifierJob(spark, str(tmp_path)).evaluate().accuracy == report.accuracy


def test_train_from_csv_accepts_arbitrary_column_names_and_requires_numeric_features(
    spark, tmp_path
):
    csv_path = tmp_path / "samples.csv"
    model_path = str(tmp_path / "model")
    csv_path.write_text(
        "length (cm),kind,no. of petals\n1.0,0,3\n1.5,0,4\n9.0,7,3\n9.5,7,4\n,0,3\n"
    )
    assert train_from_csv(
        spark, str(csv_path), model_path, label="kind"
    ) == TrainedClassifier(model_path, 1.0)
    assert load_classifier(spark, model_path).features == [
        "length (cm)",
        "no. of petals",
    ]

    csv_path.write_text("length,kind\nshort,0\nlong,1\n")
    with pytest.raises(ColumnTypeError, match="length"):
        train_from_csv(spark, str(csv_path), model_path, label="kind")


@pytest.mark.parametrize(
    "labels", [("1.25", "1.75"), ("07", "7"), ("côte, wild", "It's")], ids=str
)
def test_class_labels_round_trip_unchanged(spark, tmp_path, labels):
    negative_label, positive_label = labels
    (tmp_path / "samples.csv").write_text(
        f'x,target\n-2,"{negative_label}"\n-1,"{negative_label}"\n1,"{positive_label}"\n2,"{positive_label}"\n0,\n'
    )
    classifier = train_from_csv(
        spark, str(tmp_path / "samples.csv"), str(tmp_path / "model")
    )
    samples_df = spark.createDataFrame(
        [(-900.0,), (1e-9,), (900.0,), (math.nan,)], "x double"
    )
    assert_rows_equal(
        classify(samples_df, classifier.location).drop("x"),
        [
            (negative_label, 1.0),
            (positive_label, 0.5),
            (positive_label, 1.0),
            (None, None),
        ],
    )
