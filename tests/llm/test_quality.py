"""Tests for text statistics, minimum covariance determinant (MCD) estimates and quality filtering."""

import math
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from ridgepole.llm import robust
from ridgepole.llm.quality import drop_low_quality, evaluate_quality, text_statistics
from ridgepole.llm.queries import quality_outliers
from ridgepole.llm.robust import (
    RobustEstimates,
    chi_square_quantile,
    consistency_factor,
)
from tests.llm.samples import (
    collect_by_key,
    make_documents_df,
    get_physical_plan,
    generate_text,
    with_extra_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    words = WORD_PATTERN.findall(text or "")
    chars = "".join(words)
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    categories = list(map(unicodedata.category, chars))
    return (
        len(words),
        len(chars),
        sum(char in "#*$%&|<>" for char in chars),
        sum(category[0] not in "LM" for category in categories),
        categories.count("Lu"),
        len(lines),
        len(lines) - len(set(lines)),
        len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
    )


def reference_mcd_distances(points, std_floor, support_fraction=0.75):
    """Compute robust Mahalanobis distances using MCD concentration steps with exact selection of the nearest rows."""
    center = np.median(points, axis=0)
    covariance = np.eye(points.shape[1])
    for _ in range(50):
        squared_distances = np.einsum(
            "ni,ij,nj->n", points - center, np.linalg.inv(covariance), points - center
        )
        support_points = points[
            np.argsort(squared_distances)[: math.ceil(support_fraction * len(points))]
        ]
        scatter = consistency_factor(support_fraction, points.shape[1]) * np.cov(
            support_points.T, bias=True
        )
        center = support_points.mean(axis=0)
        covariance = scatter + std_floor**2 * np.eye(points.shape[1])
    return np.sqrt(squared_distances)


def test_text_statistics_match_reference(spark, small_dir):
    texts = [
        None,
        "",
        "\n \n",
        "a",
        "a b c",
        "a a a a",
        "a b c x a b c",
        "x\n\nx\n x\nx\r\n \n ",
    ]
    texts += ["😀\xa0<É> #\x0b\x1c", generate_text(1, 200_000), "spam " * 20_000]
    texts += [
        row.text
        for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    ]
    stats_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", text_statistics("text")
    )
    assert [tuple(stats) for _, stats in sorted(stats_df.collect())] == list(
        map(plain_statistics, texts)
    )


def test_approximations_match_tabulated_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, rel=0.01)
    assert consistency_factor(0.75, 2) == pytest.approx(1.859, rel=0.03)


@pytest.mark.parametrize(
    "broadcast_groups", [robust.BROADCAST_GROUPS, 0], ids=["broadcast", "shuffled"]
)
def test_estimates_are_robust_to_clustered_outliers(
    spark, scratch, monkeypatch, broadcast_groups
):
    monkeypatch.setattr(robust, "BROADCAST_GROUPS", broadcast_groups)
    rng, groups = np.random.default_rng(5), {}
    for name, correlation in (("rising", 0.95), ("falling", -0.95)):
        # The outliers lie within the range of each coordinate, so they are detectable only through the correlation.
        inliers = rng.multivariate_normal(
            [0, 0], [[1, correlation], [correlation, 1]], 850
        )
        groups[name] = np.vstack(
            [inliers, rng.normal([2, -2 * correlation], 0.1, (150, 2))]
        )
    rows = [
        (name, index, *point.tolist())
        for name, points in groups.items()
        for index, point in enumerate(points)
    ]
    points_df = scratch.pin(
        spark.createDataFrame(rows, "group string, place int, x0 double, x1 double")
    )
    scored_rows = (
        RobustEstimates(points_df, [0.01, 0.01], scratch)
        .with_distance(points_df)
        .orderBy("place")
        .collect()
    )
    for name, points in groups.items():
        distances = np.array([row.distance for row in scored_rows if row.group == name])
        assert distances == pytest.approx(
            reference_mcd_distances(points, 0.01), rel=0.05, abs=0.05
        )
        assert distances[850:].min() > distances[:850].max()


def test_detects_outliers_per_group(spark, scratch):
    # Synthetic text, deliberately corrupted.
    join_with_pipes = " | ".join
    web_rows = [
        *((n, generate_text(n)) for n in range(20)),
        (20, join_with_pipes(generate_text(20).split())),
        (21, generate_text(21).upper()),
    ]
    web_rows += [
        (22, generate_text(22, 49)),
        (23, generate_text(23, 40) * 3),
        (24, None),
        (25, ""),
        (None, generate_text(26)),
        (0, generate_text(0)),
    ]
    tabular_rows = [
        (n, join_with_pipes(generate_text(n).split())) for n in range(100, 110)
    ]
    docs_df = (
        make_documents_df(spark, web_rows)
        .union(make_documents_df(spark, tabular_rows, None, None))
        .union(make_documents_df(spark, web_rows[21:22], "de"))
    )
    docs_df = with_extra_columns(
        docs_df, "row", "group", "kept", "n_words", "x0", "statistics", "a.b"
    )

    quality_df = evaluate_quality(docs_df, scratch)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(quality_df))
    rejected = {
        row.doc_id: row.base_failed for row in quality_df.collect() if not row.kept
    }
    assert rejected == {20: False, 21: False, 22: True, 23: True, 24: True, 25: True}
    filtered_df = drop_low_quality(docs_df, scratch)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [*range(20), None, 0, *range(100, 110), 21]
    )


def test_base_rule_thresholds_are_inclusive(spark, scratch):
    def make_text(num_repeated, num_words):
        return " ".join(
            [f"r{n}" for n in range(num_repeated)] * 2
            + [f"u{n}" for n in range(num_words - 2 * num_repeated)]
        )

    results_by_id = collect_by_key(
        evaluate_quality(
            make_documents_df(
                spark,
                enumerate([make_text(0, 50), make_text(25, 100), make_text(25, 99)]),
            ),
            scratch,
        )
    )
    assert [
        (results_by_id[n].base_failed, results_by_id[n].kept) for n in range(3)
    ] == [(False, True), (False, True), (True, False)]


def test_filter_results_agree_with_quality_labels(spark, medium_dir):
    labeled_df = quality_outliers(spark, medium_dir).join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    pass_rate_by_label = dict(
        labeled_df.where("n_words >= 50")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rate_by_label[1] > 0.98 and pass_rate_by_label[0] < 0.2


def test_empty_input_returns_no_quality_results(spark, scratch):
    assert evaluate_quality(make_documents_df(spark, []), scratch).isEmpty()
