"""Benchmark decontamination: detect documents containing an exact or fuzzy match of a test item.

Items are sent to the executors in blocks of bounded size, so the corpus is never shuffled and a passage shared by
many documents cannot become a hot key.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, size, sort_array

from ridgepole.llm.edit_search import SegmentIndex
from ridgepole.llm.relational import unique_column_name
from ridgepole.llm.texts import normalized_words, map_texts
from ridgepole.sources.scratch import Scratch

Items = list[tuple[Any, str]]


@dataclass(frozen=True)
class LeakRule:
    """Criteria for matching an item in a document. Words are compared ignoring case, punctuation and whitespace.

    Attributes:
        edit_percent: Percentage of an item's words that may be inserted, deleted or substituted, rounded down to a
            whole number of edits.
        min_words: Items with fewer words could be common phrases, so they only match documents that are also below
            this threshold.
        block_chars: Number of item characters a task indexes at once. Each additional block costs another pass over
            the documents but does not affect the results.
    """

    edit_percent: int = 25
    min_words: int = 5
    block_chars: int = 8_000_000

    def __post_init__(self):
        if not 0 <= self.edit_percent < 100:
            raise ValueError("The share of edits must be from 0 to 99 percent")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    scratch: Scratch,
    rule: LeakRule = LeakRule(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Match each row against the benchmark items (`item_id`, `text`) and return its key, `contaminated` and `leaks`.

    `leaks` has one entry per matched item, sorted by item: `item_id`, the minimum number of `edits`, and the word range
    [`start_word`, `end_word`) of the first match at that distance. Texts that are null or have no words never match,
    on either side. Items are deduplicated, while null and duplicate document keys are preserved. Other input columns
    are ignored.
    """
    input_df = docs.select(col(key).alias("key"), col(text).alias("text"))
    leaks_df = _with_leaks(input_df, "leaks", benchmark, scratch, rule, "text")
    return leaks_df.select(
        col("key").alias(key),
        (size("leaks") > 0).alias("contaminated"),
        sort_array("leaks").alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    scratch: Scratch,
    rule: LeakRule = LeakRule(),
    text: str = "text",
) -> DataFrame:
    """Drop the rows that `find_leaks` would flag as contaminated, preserving all columns."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        _with_leaks(docs, leaks_col, benchmark, scratch, rule, text)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _with_leaks(
    docs: DataFrame,
    name: str,
    benchmark: DataFrame,
    scratch: Scratch,
    rule: LeakRule,
    text: str,
) -> DataFrame:
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    return_type = f"array<struct<item_id: {item_type}, edits: int, start_word: int, end_word: int>>"
    for index, items in enumerate(_iter_item_blocks(benchmark, rule.block_chars)):
        leaks = map_texts(text, partial(_build_text_matcher, items, rule), return_type)
        docs = (
            scratch.pin(docs).withColumn(name, concat(name, leaks))
            if index
            else docs.withColumn(name, leaks)
        )
    return docs


def _iter_item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[Items]:
    """Stream items in blocks. An oversized item gets its own block, and an empty benchmark yields one empty block."""
    block, n_chars = [], 0
    for item_id, text in (
        benchmark.select("item_id", "text")
        .filter("text <> ''")
        .distinct()
        .toLocalIterator(True)
    ):
        if block and n_chars + len(text) > block_chars:
            yield block
            block, n_chars = [], 0
        block.append((item_id, text))
        n_chars += len(text)
    yield block


def _build_text_matcher(items: Items, rule: LeakRule) -> Callable[[str], list[tuple]]:
    tokenized = [
        (item_id, words)
        for item_id, text in items
        if (words := list(map(sys.intern, normalized_words(text))))
    ]
    match_long = _build_word_matcher(
        [item for item in tokenized if len(item[1]) >= rule.min_words], rule
    )
    match_short = _build_word_matcher(
        [item for item in tokenized if len(item[1]) < rule.min_words], rule
    )

    def match_text(text: str) -> list[tuple]:
        words = normalized_words(text)
        return match_long(words) + (
            match_short(words) if len(words) < rule.min_words else []
        )

    return match_text


def _build_word_matcher(
    items: list[tuple[Any, list[str]]], rule: LeakRule
) -> Callable[[list[str]], list[tuple]]:
    patterns = [words for _, words in items]
    index = SegmentIndex(
        patterns, [len(words) * rule.edit_percent // 100 for words in patterns]
    )

    def match_words(words: list[str]) -> list[tuple]:
        return [
            (items[i][0], hit.edits, hit.start, hit.end)
            for i, hit in index.search(words).items()
        ]

    return match_words
