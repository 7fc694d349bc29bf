"""Tests for edit-distance matching of benchmark items. The items and their corrupted copies are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridgepole.llm import edit_search
from ridgepole.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from ridgepole.llm.edit_search import SegmentIndex, best_ending
from ridgepole.llm.queries import benchmark_leaks
from ridgepole.llm.texts import normalized_words
from tests.llm.samples import (
    collect_by_key,
    make_documents_df,
    get_physical_plan,
    generate_text,
    with_extra_columns,
)

QUESTION = (
    "Which river flows through the old capital before it reaches the northern sea?"
)
OTHER_QUESTION = (
    "If seven bakers need nine hours, how long do three bakers need for it?"
)


def word_lists(min_size, max_size):
    return st.lists(st.sampled_from("abc"), min_size=min_size, max_size=max_size)


def reference_edit_distances(pattern, text, free_start=True):
    """Return the last row of the edit-distance dynamic programming table."""
    row = [0 if free_start else j for j in range(len(text) + 1)]
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


@settings(deadline=None)
@given(word_lists(1, 80), word_lists(0, 120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    distances = reference_edit_distances(pattern, text)
    assert best_ending(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(word_lists(1, 14), min_size=1, max_size=4),
    word_lists(0, 60),
    st.integers(0, 60),
)
def test_segment_index_finds_all_patterns_within_edit_budget(
    patterns, text, max_edit_percent
):
    budgets = [len(pattern) * max_edit_percent // 100 for pattern in patterns]
    matches = SegmentIndex(patterns, budgets).search(text)
    min_distances = [
        min(reference_edit_distances(pattern, text)) for pattern in patterns
    ]
    assert {n: match.edits for n, match in matches.items()} == {
        n: d for n, d in enumerate(min_distances) if d <= budgets[n]
    }
    for pattern_index, match in matches.items():
        assert (
            reference_edit_distances(
                patterns[pattern_index], text[match.start : match.end], free_start=False
            )[-1]
            == match.edits
        )


def test_verifies_only_leaked_item_when_all_items_share_a_phrase(monkeypatch):
    patterns = [
        normalized_words(f"Which of the following is {generate_text(n, 35)}")
        for n in range(500)
    ]
    text = (
        normalized_words(
            " which of the following is ".join(
                generate_text(1000 + n) for n in range(5)
            )
        )
        + patterns[7]
    )
    verified_patterns = []

    def best_ending_spy(pattern, text_window):
        verified_patterns.append(pattern)
        return best_ending(pattern, text_window)

    monkeypatch.setattr(edit_search, "best_ending", best_ending_spy)
    assert list(SegmentIndex(patterns, [10] * len(patterns)).search(text)) == [7]
    assert verified_patterns == [patterns[7], patterns[7][::-1]]


@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(block_chars=80)], ids=["one_block", "many_blocks"]
)
def test_reports_leaks_with_edit_distances_and_offsets(spark, scratch, rule):
    benchmark_df = items(
        spark,
        [
            (1, QUESTION),
            (1, QUESTION),
            (None, OTHER_QUESTION),
            (3, None),
            (4, "?!"),
            (5, "the"),
        ],
    )
    rows = [
        (1, f"{generate_text(1, 60_000)} {QUESTION.upper().replace(' ', ',\n')}"),
        (
            2,
            "So: which long river runs through the capital before it reaches the northern sea",
        ),
        (
            3,
            "Which long river runs through the capital after it reaches the northern sea",
        ),
        (4, f"{OTHER_QUESTION} {QUESTION} {QUESTION}"),
        (5, "The."),
        (6, None),
        (7, ""),
        (None, generate_text(2)),
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows), "leaks", "key", "contaminated", "item_id"
    )
    leaks_by_id = {
        row.doc_id: list(map(tuple, row.leaks))
        for row in find_leaks(docs_df, benchmark_df, scratch, rule).collect()
    }
    assert leaks_by_id == {
        1: [(1, 0, 60_000, 60_013)],
        2: [(1, 3, 3, 14)],
        3: [],
        4: [(None, 0, 0, 14), (1, 0, 14, 27)],
        5: [(5, 0, 0, 1)],
        6: [],
        7: [],
        None: [],
    }
    clean_df = drop_contaminated(docs_df, benchmark_df, scratch, rule)
    assert clean_df.columns == docs_df.columns and collect_by_key(clean_df).keys() == {
        3,
        6,
        7,
        None,
    }
    assert "Exchange" not in get_physical_plan(clean_df)


def test_empty_inputs_return_no_leaks(spark, scratch):
    assert (
        not find_leaks(
            make_documents_df(spark, [(1, QUESTION)]), items(spark, []), scratch
        )
        .first()
        .contaminated
    )
    assert find_leaks(
        make_documents_df(spark, []), items(spark, [(1, QUESTION)]), scratch
    ).isEmpty()


def test_query_finds_all_exact_matches_and_reports_correct_distances(spark, medium_dir):
    def load_normalized_texts(table):
        rows = spark.read.parquet(f"{medium_dir}/{table}.parquet").collect()
        return {row[0]: f" {' '.join(normalized_words(row.text))} " for row in rows}

    docs = load_normalized_texts("documents")
    benchmark = load_normalized_texts("benchmark")
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in docs.items()
        for item_id, passage in benchmark.items()
        if passage in text
    }
    leaks = [
        (row.doc_id, leak)
        for row in benchmark_leaks(spark, medium_dir).collect()
        for leak in row.leaks
    ]
    assert (
        exact_matches
        and {(doc_id, leak.item_id) for doc_id, leak in leaks if not leak.edits}
        == exact_matches
    )
    for doc_id, leak in leaks:
        assert (
            min(
                reference_edit_distances(
                    benchmark[leak.item_id].split(), docs[doc_id].split()
                )
            )
            == leak.edits
        )
