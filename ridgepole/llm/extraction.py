"""Extract the main text of an HTML page using two-pass, rule-based block classification.

Based on Pomikalek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). Python is only used to split
the markup into blocks. Both passes are array expressions within a single row, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_prepend,
    array_remove,
    coalesce,
    exists,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from ridgepole.llm.html_blocks import BLOCK_TYPE, UNMARKED, cut_blocks
from ridgepole.llm.relational import let
from ridgepole.llm.texts import map_texts

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he i in is it not of on or she that the their they this to was
    we were which will with you
    als auch auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von wird zu
    au avec ce dans de du elle en est et il la le les ne par pas pour que qui sur un une
    al como con del el las lo los más no para por se su una y
    """.split())


@dataclass(frozen=True)
class BlockRules:
    """Context-free thresholds for classifying a block as good (content) or bad (boilerplate). Others are ambiguous.

    Attributes:
        short_chars: Shorter blocks are ambiguous, unless their link density makes them bad.
        good_stop_density: Minimum stop word density for a long block to be classified as good.
        bad_stop_density: Long blocks below this stop word density are bad, unless marked up as content.
        max_link_density: Blocks with a higher fraction of their characters in links are bad.
        max_content_link_density: The link density limit for blocks marked up as content.
    """

    short_chars: int = 100
    good_stop_density: float = 0.15
    bad_stop_density: float = 0.02
    max_link_density: float = 0.4
    max_content_link_density: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS


def main_text(html: Column | str, rules: BlockRules = BlockRules()) -> Column:
    """Return a page's good blocks in order, one per line, or an empty string if the page is null or has none.

    Scripts and styles are excluded, as are menus, headers, footers, sidebars, notices, ads, forms and comments,
    whether identified by markup or by a common phrase such as "3 comments". If the page has a non-empty article or
    main element, everything outside it is excluded too. Otherwise, extraction is limited to the headline's parent
    element, provided it contains most of the page's text.

    The first pass classifies blocks using `rules`. An unmarked page with no good blocks may be in a language with
    different stop words, so its longest block and the long blocks under the same parent are labelled good, unless they
    are mostly links. In the second pass, an ambiguous block inherits the label of the nearest classified blocks before
    and after it. If they disagree, the one closer in the element tree takes precedence. Boundaries of marked content
    count as good neighbours, and page boundaries count as bad ones.
    """

    def extract_texts(page: Column) -> Column:
        return let(
            _classify_blocks(_select_candidate_blocks(page), rules),
            partial(_resolve_ambiguous_blocks, places=size(page)),
        )

    blocks = map_texts(html, lambda: cut_blocks, f"array<{BLOCK_TYPE}>")
    return array_join(array_remove(let(blocks, extract_texts), ""), "\n")


def extract_main_text(
    pages: DataFrame,
    rules: BlockRules = BlockRules(),
    html: str = "html",
    text: str = "text",
) -> DataFrame:
    """Replace the HTML column with its `main_text` and add the text length as `n_chars`.

    Rows are processed independently, so duplicates and nulls in other columns are preserved. Existing columns with
    the same names as the two output columns are overwritten.
    """
    extracted_df = pages.withColumn(text, main_text(html, rules)).withColumn(
        "n_chars", length(text).cast("long")
    )
    return extracted_df if html == text else extracted_df.drop(html)


def _parent_contains(block: Column, other: Column) -> Column:
    """Return whether the parent element of `block` contains `other`."""
    return other["place"].between(block["first"], block["last"])


def _longest_block(blocks: Column) -> Column:
    return array_max(
        transform(
            blocks, lambda block: struct(length(block["text"]), block.alias("it"))
        )
    )["it"]


def _select_candidate_blocks(page: Column) -> Column:
    def count_non_link_chars(blocks: Column) -> Column:
        return aggregate(
            blocks,
            lit(0),
            lambda total, block: total + length(block["text"]) - block["link_chars"],
        )

    def select_headline_section(blocks: Column) -> Column:
        headline = _longest_block(
            F.filter(
                blocks, lambda block: block["headline"] & (block["mark"] == UNMARKED)
            )
        )
        return let(
            let(
                headline,
                lambda heading: F.filter(
                    blocks, lambda block: _parent_contains(heading, block)
                ),
            ),
            lambda section: when(
                (size(section) > 1)
                & (count_non_link_chars(section) > count_non_link_chars(blocks) / 2),
                section,
            ),
        )

    max_mark = greatest(
        array_max(F.filter(page, lambda block: block["text"] != "")["mark"]),
        lit(UNMARKED),
    )
    marked_blocks = let(
        max_mark, lambda mark: F.filter(page, lambda block: block["mark"] == mark)
    )
    return let(
        marked_blocks, lambda blocks: coalesce(select_headline_section(blocks), blocks)
    )


def _classify_blocks(blocks: Column, rules: BlockRules) -> Column:
    """Add a `good` field to each block: true for content, false for boilerplate, or null if ambiguous."""

    def stop_word_density(words: Column) -> Column:
        stop_words = F.filter(words, lambda word: word.isin(sorted(rules.stop_words)))
        return size(stop_words) / greatest(size(words), lit(1))

    def is_link_dense(block: Column) -> Column:
        limit = when(
            block["mark"] > UNMARKED, rules.max_content_link_density
        ).otherwise(rules.max_link_density)
        return block["link_chars"] > limit * length(block["text"])

    def classify(block: Column) -> Column:
        stop_word_label = let(
            let(
                regexp_extract_all(lower(block["text"]), lit(r"[\p{L}\p{N}]+"), 0),
                stop_word_density,
            ),
            lambda density: when(density >= rules.good_stop_density, True).when(
                (density < rules.bad_stop_density) & (block["mark"] == UNMARKED), False
            ),
        )
        is_good = (
            when(block["text"] == "", True)
            .when(is_link_dense(block), False)
            .when(length(block["text"]) >= rules.short_chars, stop_word_label)
        )
        return block.withField("good", is_good)

    def apply_fallback(candidates: Column) -> Column:
        def promote(longest: Column) -> Column:
            def relabel(block: Column) -> Column:
                is_long = (length(block["text"]) >= rules.short_chars) | (
                    block["place"] == longest["place"]
                )
                return when(
                    is_long & _parent_contains(longest, block) & ~is_link_dense(block),
                    True,
                ).otherwise(block["good"])

            return transform(
                candidates, lambda block: block.withField("good", relabel(block))
            )

        promoted = let(
            _longest_block(F.filter(candidates, lambda block: ~is_link_dense(block))),
            promote,
        )
        return when(
            exists(candidates, lambda block: block["good"]), candidates
        ).otherwise(promoted)

    return let(transform(blocks, classify), apply_fallback)


def _resolve_ambiguous_blocks(blocks: Column, places: Column) -> Column:
    """Label ambiguous blocks from their neighbours, visiting each run once, and return the texts of good blocks."""

    def proximity(block: Column, neighbour: Column) -> Column:
        """Return 3 for siblings, 2 if the neighbour is nested in the block's parent, 1 for the reverse, else 0."""
        spans_page = (block["first"] == 0) & (block["last"] == places - 1)
        score = 2 * _parent_contains(block, neighbour).cast("int") + _parent_contains(
            neighbour, block
        ).cast("int")
        return coalesce(score, 2 * spans_page.cast("int"))

    def is_closer_to_good(block: Column, good: Column, bad: Column) -> Column:
        return proximity(block, good) + _parent_contains(good, block).cast(
            "int"
        ) / 2 > proximity(block, bad)

    def resolve_run(start: Column, end: Column) -> Column:
        before = get(blocks, start)
        after = get(blocks, end)

        def is_good(block: Column) -> Column:
            inherited = (
                when(before["good"] & after["good"], True)
                .when(before["good"], is_closer_to_good(block, before, after))
                .when(after["good"], is_closer_to_good(block, after, before))
            )
            return coalesce(block["good"], inherited)

        run = transform(sequence(start + 1, end), lambda index: get(blocks, index))
        return F.filter(run, is_good)["text"]

    bounds = array_compact(
        transform(blocks, lambda block, index: when(block["good"].isNotNull(), index))
    )
    runs = let(
        bounds,
        lambda xs: zip_with(
            array_prepend(xs, -1), array_append(xs, size(blocks)), resolve_run
        ),
    )
    return flatten(runs)
