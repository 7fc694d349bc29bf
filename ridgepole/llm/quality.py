"""Quality filtering: two fixed base rules, followed by robust outlier detection per language and source.

All logic uses SQL expressions, and computing text statistics requires no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    length,
    lit,
    pmod,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ridgepole.functions.sql import quoted
from ridgepole.llm.relational import let, null_to_empty
from ridgepole.llm.robust import RobustEstimates, chi_square_quantile
from ridgepole.sources.scratch import Scratch

# In Java regexes, this matches space, tab, line feed, vertical tab, form feed and carriage return.
SPACE = r"\s"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 3


@dataclass(frozen=True)
class Feature:
    """A SQL expression over a document's statistics, with a tolerance within which deviations are never anomalous."""

    sql: str
    tolerance: float


# Log-transform the ratio and take square roots of the proportions to make their distributions roughly normal.
FEATURES = (
    Feature("ln(word_chars / n_words)", 0.08),
    Feature("sqrt(n_symbols / word_chars)", 0.04),
    Feature("sqrt(n_non_letters / word_chars)", 0.05),
    Feature("sqrt(n_capitals / word_chars)", 0.07),
    Feature("sqrt(n_dup_lines / n_lines)", 0.17),
    Feature("sqrt(n_repeat_words / n_words)", 0.17),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality criteria that a document must meet.

    Attributes:
        min_words: Minimum word count to pass the base rules. Documents with no words always fail.
        max_repeat_percent: Maximum percentage of words in repeated n-grams to pass the base rules.
        features: Features used to compare documents that pass the base rules with their group.
        support: Fraction of each group assumed to be inliers.
        coverage: Fraction of normally distributed vectors that would fall within `max_distance`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    features: Sequence[Feature] = FEATURES
    support: float = 0.75
    coverage: float = 0.9999

    @property
    def max_distance(self) -> float:
        """The Mahalanobis distance beyond which a document is an outlier."""
        return chi_square_quantile(self.coverage, len(self.features)) ** 0.5


def text_statistics(text: Column | str) -> Column:
    """Compute counts over the full text as a struct of longs. Words are split on ASCII whitespace; null has no words.

    - `n_words`, `word_chars`: the number of words and of code points in them.
    - `n_symbols`, `n_non_letters`, `n_capitals`: counts of those code points by character class.
    - `n_lines`, `n_dup_lines`: the number of non-blank lines, and how many of them duplicate an earlier line.
    - `n_repeat_words`: the number of words covered by a trigram that occurs more than once.
    """
    content = null_to_empty(text)

    def build_counts(words: Column, lines: Column, remaining_chars: Column) -> Column:
        def count_matching(pattern: str) -> Column:
            return length(remaining_chars) - length(
                regexp_replace(remaining_chars, pattern + "+", "")
            )

        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matching(SYMBOL),
            "n_non_letters": count_matching(r"[^\p{L}\p{M}]"),
            "n_capitals": count_matching(r"\p{Lu}"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    text_parts = struct(
        array_remove(split(content, SPACE), "").alias("words"),
        F.filter(split(content, "\n"), lambda line: line.rlike(f"[^{SPACE}]")).alias(
            "lines"
        ),
        # This single pass strips most characters while keeping all those needed for the character class counts.
        regexp_replace(content, f"[{ascii_lowercase}{whitespace}]+", "").alias(
            "unusual"
        ),
    )
    return let(
        text_parts,
        lambda parts: build_counts(parts["words"], parts["lines"], parts["unusual"]),
    )


def evaluate_quality(
    docs: DataFrame,
    scratch: Scratch,
    rules: QualityRules = QualityRules(),
    group_by: Sequence[str] = ("lang", "source"),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, `text_statistics`, `base_failed`, `distance` and `kept` flag.

    Rows that fail the base rules, such as those with null or empty text, have no distance and are excluded from their
    group's estimate. All other rows contribute, including duplicates. Null is treated as a separate language or source.
    At the default support, groups of up to three rows have no outliers. Other input columns are ignored.
    """
    evaluated = _with_quality_verdict(docs, [key], scratch, rules, group_by, text)
    return evaluated.select("row.*", "statistics.*", "base_failed", "distance", "kept")


def drop_low_quality(
    docs: DataFrame,
    scratch: Scratch,
    rules: QualityRules = QualityRules(),
    group_by: Sequence[str] = ("lang", "source"),
    text: str = "text",
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all their input columns."""
    return (
        _with_quality_verdict(docs, docs.columns, scratch, rules, group_by, text)
        .filter("kept")
        .select("row.*")
    )


def _with_quality_verdict(
    docs: DataFrame,
    keep_cols: Sequence[str],
    scratch: Scratch,
    rules: QualityRules,
    group_by: Sequence[str],
    text: str,
) -> DataFrame:
    # Materialize the statistics so they are computed once. The fit then reads only this table's narrow columns.
    doc_stats = scratch.pin(
        docs.select(
            struct(*map(quoted, keep_cols)).alias("row"),
            to_json(struct(lit(0), *map(quoted, group_by))).alias("group"),
            text_statistics(text).alias("statistics"),
        )
    ).select("*", "statistics.*")
    n_words = col("n_words")
    failed = (n_words < max(rules.min_words, 1)) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    feature_cols = {
        f"x{axis}": when(~failed, expr(feature.sql))
        for axis, feature in enumerate(rules.features)
    }
    vectors = doc_stats.withColumns({"base_failed": failed, **feature_cols})
    tolerances = [feature.tolerance for feature in rules.features]
    estimates = RobustEstimates(
        vectors.filter("NOT base_failed"), tolerances, scratch, rules.support
    )
    is_inlier = coalesce(col("distance") <= rules.max_distance, lit(False))
    return estimates.with_distance(vectors).withColumn("kept", is_inlier)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams. Sort by hash to find the few candidates, then compare those exactly."""
    starts = when(
        size(words) > WINDOW_WORDS, sequence(lit(0), size(words) - WINDOW_WORDS)
    )

    def hash_ngram(start: Column) -> Column:
        return (
            shiftleft(
                xxhash64(*(words[start + offset] for offset in range(WINDOW_WORDS))), 32
            )
            + start
        )

    def get_ngram(start: Column) -> Column:
        return struct(
            F.slice(words, start + 1, WINDOW_WORDS).alias("words"), start.alias("start")
        )

    candidates = _duplicate_key_starts(
        transform(starts, hash_ngram),
        lambda packed: shiftright(packed, 32),
        lambda packed: pmod(packed, 2**32).cast("int"),
    )
    repeated = _duplicate_key_starts(
        transform(candidates, get_ngram),
        lambda ngram: ngram["words"],
        lambda ngram: ngram["start"],
    )
    covered = flatten(
        transform(repeated, lambda start: sequence(start, start + WINDOW_WORDS - 1))
    )
    return zeroifnull(array_size(array_distinct(covered)))


def _duplicate_key_starts(
    entries: Column, key: Callable[[Column], Column], start: Callable[[Column], Column]
) -> Column:
    """Return the `start` of every entry with a duplicate `key`. Entries must sort by their key first."""

    def find_duplicates(ordered: Column) -> Column:
        indices = sequence(lit(1), size(ordered))
        duplicate_indices = F.filter(
            indices, lambda i: key(get(ordered, i)) == key(get(ordered, i - 1))
        )
        pairs = transform(
            duplicate_indices, lambda i: array(start(ordered[i - 1]), start(ordered[i]))
        )
        return array_distinct(flatten(pairs))

    return let(sort_array(entries), find_duplicates)
