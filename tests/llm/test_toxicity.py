"""Tests for ordinal regression and the severity model. Nonsense words stand in for toxic terms."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from ridgepole.llm.ordinal import OrdinalLoss, SparseMatrix, fit_ordinal
from ridgepole.llm.queries import toxicity_severity
from ridgepole.llm.toxicity import (
    SeverityModel,
    Training,
    drop_toxic,
    fit_severity,
    fit_severity_from_flags,
    score_toxicity,
)
from tests.llm.samples import (
    collect_by_key,
    make_documents_df,
    get_physical_plan,
    generate_text,
    with_extra_columns,
)

INSULTS = {1: ["zib", "zob"], 2: ["quex", "quax"], 3: ["xyrk", "xork"]}


def make_labeled_texts(count):
    rng = random.Random(0)
    grades = [rng.choice([0, 0, 0, 0, 0, 0, 1, 2, 3]) for _ in range(count)]
    return [
        (n, f"{generate_text(n, 60)} {rng.choice(INSULTS[g]) if g else ''}", g)
        for n, g in enumerate(grades)
    ]


def make_random_ordinal_problem(num_samples):
    rng = np.random.default_rng(0)
    dense = rng.poisson(0.4, (num_samples, 4)).astype(float)
    weights = np.array([0.0, 0.7, 1.5, 3.0])
    thresholds = np.array([1.0, 2.5, 5.0])
    levels = (
        (dense @ weights + rng.logistic(size=num_samples))[:, None] > thresholds
    ).sum(axis=1)
    rows, columns = np.nonzero(dense)
    return (
        SparseMatrix(rows, columns, dense[rows, columns], dense.shape),
        levels,
        weights,
        thresholds,
    )


def test_gradient_matches_finite_differences():
    features, levels, *_ = make_random_ordinal_problem(200)
    loss = OrdinalLoss(features, levels, 0.3, 0.2)
    params = np.array([0.2, 0.4, 1.0, 2.0, 0.5, 1.0, 2.0])
    numerical_grad = [
        (loss.at(params + step)[0] - loss.at(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert loss.at(params)[1] == pytest.approx(numerical_grad, rel=1e-5)


def test_fit_recovers_known_weights_and_thresholds():
    features, levels, weights, thresholds = make_random_ordinal_problem(30_000)
    fitted = fit_ordinal(OrdinalLoss(features, levels, 0.0, 0.0))
    assert fitted[0] == pytest.approx(weights, abs=0.08) and fitted[1] == pytest.approx(
        thresholds, abs=0.1
    )


def test_predicts_grades_for_held_out_texts(spark):
    examples = make_labeled_texts(900)
    docs = make_documents_df(spark, [row[:2] for row in examples])
    dirty_labels = [(None, 3), (0, None), (99_999, 3), (1, 0)]
    labels = spark.createDataFrame(
        [(n, g) for n, _, g in examples[:600]] + dirty_labels, "doc_id long, grade int"
    )
    model = fit_severity(docs, labels)
    assert model.grades == [0, 1, 2, 3] and model.thresholds == sorted(model.thresholds)
    scored = collect_by_key(score_toxicity(docs, model))
    assert np.mean([scored[n].grade == g for n, _, g in examples[600:]]) > 0.97
    assert (
        np.mean([abs(scored[n].expected_severity - g) for n, _, g in examples[600:]])
        < 0.1
    )


def test_fit_from_binary_flags_grades_by_toxic_term_frequency(spark):
    term_counts = [0, 0, 0, 0, 0, 1, 6, 20] * 40
    docs = make_documents_df(
        spark,
        [
            (n, generate_text(n, 60) + " zib" * count)
            for n, count in enumerate(term_counts)
        ],
    )
    labels = spark.createDataFrame(
        [(n, int(count > 0)) for n, count in enumerate(term_counts[:240])],
        "doc_id long, toxic int",
    )
    scored = collect_by_key(
        score_toxicity(
            docs,
            fit_severity_from_flags(docs, labels, training=Training(max_examples=200)),
        )
    )
    assert [scored[n].grade for n in range(240, 320)] == [0, 0, 0, 0, 0, 1, 2, 3] * 10


def test_severity_matches_cumulative_link_on_edge_cases(spark):
    model = SeverityModel({"zib": 4.0, "xyrk": 9.0}, [0, 1, 3], [2.0, 6.0])
    rows = [
        (1, None),
        (2, ""),
        (3, "ZIB!"),
        (3, "ZIB!"),
        (None, generate_text(1)),
        (5, generate_text(2, 100_000) + " xyrk"),
    ]
    docs = with_extra_columns(
        make_documents_df(spark, rows), "key", "severity", "toxic", "grade"
    )
    scored = score_toxicity(docs, model)
    assert (
        "Exchange" not in get_physical_plan(scored)
        and get_physical_plan(scored).count("ArrowEvalPython") == 1
    )
    for row, score in zip(scored.collect(), [0, 0, 4, 4, 0, 9], strict=True):
        p_above = 1 / (1 + np.exp(np.array([2.0, 6.0]) - score))
        assert row.grade_probabilities == pytest.approx(
            [1 - p_above[0], p_above[0] - p_above[1], p_above[1]]
        )
        assert row.expected_severity == pytest.approx(p_above[0] + 2 * p_above[1])
        assert (row.grade, row.toxic) == ({0: 0, 4: 1, 9: 3}[score], score > 0)
    non_toxic_df = drop_toxic(docs, model)
    assert non_toxic_df.columns == docs.columns and [
        row.doc_id for row in non_toxic_df.collect()
    ] == [1, 2, None]


@pytest.mark.parametrize(
    "flags", [[], [(1, 0), (2, None)]], ids=["no_labels", "one_grade"]
)
def test_severity_is_zero_without_toxic_training_examples(spark, flags):
    docs = make_documents_df(spark, [(1, "zib"), (2, None)])
    model = fit_severity_from_flags(
        docs, spark.createDataFrame(flags, "doc_id long, toxic int")
    )
    assert [row.expected_severity for row in score_toxicity(docs, model).collect()] == [
        0.0,
        0.0,
    ]
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_predicts_base_rate_without_informative_terms(spark):
    docs = make_documents_df(spark, [(n, None) for n in range(8)])
    labels = spark.createDataFrame(
        [(n, int(n < 2)) for n in range(8)], "doc_id long, toxic int"
    )
    scored = score_toxicity(docs, fit_severity_from_flags(docs, labels))
    assert [row.expected_severity for row in scored.collect()] == pytest.approx(
        [0.25] * 8
    )


def test_toxicity_query_matches_labels(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").withColumnRenamed(
        "toxic", "flag"
    )
    scored = toxicity_severity(spark, medium_dir).join(labels, "doc_id")
    positive_rate_by_label = dict(
        scored.groupBy("flag").agg(avg(col("toxic").cast("int"))).collect()
    )
    assert positive_rate_by_label[1] > 0.95 and positive_rate_by_label[0] < 0.01
