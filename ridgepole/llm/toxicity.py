"""Toxicity scoring: predict a text's expected severity grade by ordinal regression on its word counts.

Spark samples the labelled documents, counts words and selects features. Only a sparse matrix of bounded size is
fitted in memory. Weights are non-negative and counts are not normalized by length, so padding abusive content with
harmless text cannot lower its score.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import starmap

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    split,
    sqrt,
    struct,
    tanh,
    try_divide,
    when,
    xxhash64,
)

from ridgepole.llm.ordinal import OrdinalLoss, SparseMatrix, fit_ordinal
from ridgepole.llm.relational import let
from ridgepole.llm.texts import normalized_words, map_texts
from ridgepole.sources.scratch import Scratch

MAX_SEVERITY = 0.5
# Abusive-word counts at which a flagged text moves up one grade.
GRADE_STEPS = (4, 12)
# A word is abusive if its weight exceeds this fraction of the binary model's decision threshold.
ABUSIVE_SHARE = 0.25


@dataclass(frozen=True)
class Training:
    """Size limits, feature selection thresholds and regularization settings for training.

    Attributes:
        max_examples: Maximum number of labels to use, sampled by key hash.
        max_terms: Maximum vocabulary size. Terms with the highest z-scores are selected first.
        max_cells: Maximum number of non-zero entries in the feature matrix, which also limits the vocabulary.
        min_excess: Minimum z-score: the number of texts containing a term that reach some grade must exceed the
            count expected by chance by this many standard errors.
        min_lift: Minimum ratio between the rates at which texts with and without the term reach that grade.
        lasso: L1 penalty on the sum of the weights, which drives most of them to zero.
        ridge: L2 penalty on half the sum of the squared weights.
    """

    max_examples: int = 50_000
    max_terms: int = 30_000
    max_cells: int = 2_000_000
    min_excess: float = 3.0
    min_lift: float = 3.0
    lasso: float = 0.2
    ridge: float = 0.1


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model with term weights shared by all grades and increasing thresholds between adjacent grades."""

    weights: Mapping[str, float]
    grades: Sequence[int]
    thresholds: Sequence[float]

    def severity(self, text: Column | str) -> Column:
        """Score the full text, returning a struct of `expected_severity`, median `grade` and `grade_probabilities`.

        A null or empty text is scored like any text with no weighted terms.
        """
        score = map_texts(text, lambda: partial(_score, weights=self.weights), "double")

        def to_distribution(value: Column) -> Column:
            tail_probs = [
                (1 + tanh((value - threshold) / 2)) / 2 for threshold in self.thresholds
            ]
            probs = [
                at_least - above
                for at_least, above in zip(
                    [lit(1.0), *tail_probs], [*tail_probs, lit(0.0)]
                )
            ]
            median_index = sum(
                ((value > threshold).cast("int") for threshold in self.thresholds),
                lit(0),
            )
            return struct(
                sum(grade * prob for grade, prob in zip(self.grades, probs)).alias(
                    "expected_severity"
                ),
                lit(list(self.grades))[median_index].alias("grade"),
                array(*probs).alias("grade_probabilities"),
            )

        return let(score, to_distribution)


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "grade",
    training: Training = Training(),
    key: str = "doc_id",
    text: str = "text",
) -> SeverityModel:
    """Fit a severity model on integer grade labels, where 0 is harmless and higher is more severe.

    Labels with a null key or grade, or with no matching document, are ignored. Duplicate keys count once, using the
    maximum grade and the maximum text. If only one grade remains, the model always predicts it; if none, it predicts 0.
    """
    return _fit_model(
        _build_examples(docs, labels, col(grade), training, key, text), training
    )


def fit_severity_from_flags(
    docs: DataFrame,
    labels: DataFrame,
    flag: str = "toxic",
    training: Training = Training(),
    key: str = "doc_id",
    text: str = "text",
    grade_steps: Sequence[int] = GRADE_STEPS,
) -> SeverityModel:
    """Fit a severity model like `fit_severity`, but from binary toxicity labels.

    An initial binary model identifies the abusive words. Unflagged texts keep grade 0. Flagged texts get grade 1, plus
    one for each threshold in `grade_steps` that their abusive-word count reaches.
    """
    examples = _build_examples(
        docs, labels, col(flag).cast("boolean"), training, key, text
    )
    binary_model = _fit_model(examples, training)
    if not binary_model.thresholds:
        return binary_model
    min_weight = max(ABUSIVE_SHARE * binary_model.thresholds[0], 0)
    abusive_mask = np.array(
        [binary_model.weights.get(term, 0) > min_weight for term in examples.terms],
        float,
    )
    grades = examples.grades * (
        1
        + np.searchsorted(
            grade_steps, examples.counts.times(abusive_mask), side="right"
        )
    )
    return _fit_model(replace(examples, grades=grades), training)


def score_toxicity(
    docs: DataFrame,
    model: SeverityModel,
    max_severity: float = MAX_SEVERITY,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, its `SeverityModel.severity` fields and `toxic` (expected severity above `max_severity`).

    Rows are scored independently with no shuffle, so null and duplicate keys pass through. Other columns are ignored.
    """
    scored = docs.select(col(key).alias("key"), model.severity(text).alias("severity"))
    is_toxic = col("severity.expected_severity") > max_severity
    return scored.select(col("key").alias(key), "severity.*", is_toxic.alias("toxic"))


def drop_toxic(
    docs: DataFrame,
    model: SeverityModel,
    max_severity: float = MAX_SEVERITY,
    text: str = "text",
) -> DataFrame:
    """Drop the rows that `score_toxicity` would flag as toxic, preserving all columns."""
    return docs.filter(model.severity(text)["expected_severity"] <= max_severity)


@dataclass(frozen=True)
class _Examples:
    terms: list[str]
    counts: SparseMatrix
    grades: np.ndarray


def _build_examples(
    docs: DataFrame,
    labels: DataFrame,
    grade: Column,
    training: Training,
    key: str,
    text: str,
) -> _Examples:
    valid_labels = labels.select(
        col(key).alias("key"), grade.cast("int").alias("grade")
    ).dropna()
    valid_labels = valid_labels.groupBy("key").agg(F.max("grade").alias("grade"))
    with Scratch(docs.sparkSession) as scratch:
        sample = scratch.pin(
            valid_labels.orderBy(xxhash64("key"), "key").limit(training.max_examples)
        )
        texts = docs.select(col(key).alias("key"), col(text).alias("text")).join(
            broadcast(sample), "key"
        )
        texts = texts.groupBy("key", "grade").agg(F.max("text").alias("text"))
        word_bags = scratch.pin(
            texts.select(
                "key",
                "grade",
                map_texts("text", lambda: _bag_of_words, "map<string, int>").alias(
                    "bag"
                ),
            )
        )
        term_counts = word_bags.select(
            "key", "grade", explode("bag").alias("term", "count")
        )
        label_table = word_bags.select("key", "grade").toArrow().sort_by("key")
        grades = label_table["grade"].to_numpy()
        terms = _select_terms(term_counts, grades, training)
        vocabulary = docs.sparkSession.range(1).select(
            posexplode(split(lit(" ".join(terms)), " "))
        )
        entries = term_counts.join(
            broadcast(vocabulary.toDF("column", "term")), "term"
        ).select("key", "column", "count")
        entries = entries.toArrow().sort_by(
            [("key", "ascending"), ("column", "ascending")]
        )
    row_indices = np.searchsorted(
        label_table["key"].to_numpy(), entries["key"].to_numpy()
    )
    counts = SparseMatrix(
        row_indices,
        entries["column"].to_numpy(),
        entries["count"].to_numpy(),
        (len(grades), len(terms)),
    )
    return _Examples(terms, counts, grades)


def _select_terms(
    term_counts: DataFrame, grades: np.ndarray, training: Training
) -> list[str]:
    """Select terms associated with higher grades. Each threshold is tested separately to retain mildly toxic terms."""
    num_docs = len(grades)
    positives_by_grade = {
        grade: int((grades >= grade).sum()) for grade in np.unique(grades)[1:].tolist()
    }
    if not positives_by_grade:
        return []
    doc_freq = F.count("*").cast("double")

    def z_score(grade: int, num_positives: int) -> Column:
        observed = count_if(col("grade") >= grade)
        base_rate = num_positives / num_docs
        meets_min_lift = (
            observed * (num_docs - doc_freq)
            >= training.min_lift * (num_positives - observed) * doc_freq
        )
        std_error = sqrt(
            doc_freq * (1 - doc_freq / num_docs) * base_rate * (1 - base_rate)
        )
        return when(
            meets_min_lift, try_divide(observed - doc_freq * base_rate, std_error)
        )

    max_z_score = array_max(array(*starmap(z_score, positives_by_grade.items())))
    term_stats = term_counts.groupBy("term").agg(
        doc_freq.alias("texts"), max_z_score.alias("excess")
    )
    significant_terms = term_stats.filter(col("excess") >= training.min_excess)
    ranked = (
        significant_terms.orderBy(desc("excess"), "term")
        .limit(training.max_terms)
        .toArrow()
    )
    vocab_size = np.searchsorted(
        np.cumsum(ranked["texts"].to_numpy()), training.max_cells, side="right"
    )
    return ranked["term"].to_pylist()[:vocab_size]


def _fit_model(examples: _Examples, training: Training) -> SeverityModel:
    grades, levels = np.unique(examples.grades, return_inverse=True)
    if len(grades) < 2:
        return SeverityModel({}, grades.tolist() or [0], [])
    features = replace(examples.counts, values=1 + np.log(examples.counts.values))
    weights, thresholds = fit_ordinal(
        OrdinalLoss(features, levels, training.lasso, training.ridge)
    )
    nonzero_weights = {
        term: weight for term, weight in zip(examples.terms, weights.tolist()) if weight
    }
    return SeverityModel(nonzero_weights, grades.tolist(), thresholds.tolist())


def _bag_of_words(text: str) -> list[tuple[str, int]]:
    return list(Counter(normalized_words(text)).items())


def _score(text: str, weights: Mapping[str, float]) -> float:
    counts = Counter(filter(weights.__contains__, normalized_words(text)))
    return math.fsum(
        weights[term] * (1 + math.log(count)) for term, count in counts.items()
    )
