"""Synthetic text and sample tables for the text operator tests."""

import random
from functools import cache

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = "ba ko ri tu mel san dor vi len pa gru sto".split()
_FUNCTION_WORDS = "the of and to in is that with".split()


@cache
def _build_vocabulary():
    return [
        a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
    ]


def generate_text(seed, num_words=120):
    """Generate sentences that mix synthetic words with English function words. Deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        rng.choice(_FUNCTION_WORDS if rng.random() < 0.3 else _build_vocabulary())
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def make_documents_df(spark, texts, lang="en", source="web"):
    """Build a documents DataFrame from `(doc_id, text)` pairs."""
    rows = [
        (doc_id, text, lang, source, None if text is None else len(text))
        for doc_id, text in texts
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)


def with_extra_columns(df, *names):
    """Add placeholder columns with the given names, to test for collisions with an operator's own columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def collect_by_key(df):
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def write_edge_case_tables(spark, source_dir, output_dir, num_rows):
    """Write up to six rows per text table: two duplicates of a source row and four rows with nulls.

    Each table also gets extra columns whose names are likely to collide with those that operators use.
    """
    extra_cols = "key row text doc_id grade toxic size law shard slot path source link turn kept n_tokens count".split()
    for table in ("documents", "labels", "benchmark", "pages", "conversations"):
        source_df = spark.read.parquet(f"{source_dir}/{table}.parquet")
        first_row = [
            value[:90] if isinstance(value, str) else value
            for value in source_df.first()
        ]
        null_row = [None] * len(first_row)
        edge_cases = [
            first_row,
            first_row,
            null_row,
            null_row,
            [None, *first_row[1:]],
            [first_row[0], *null_row[1:]],
        ]
        df = spark.createDataFrame(edge_cases[:num_rows], source_df.schema).coalesce(1)
        output_df = with_extra_columns(
            df, *(name for name in extra_cols if name not in source_df.columns)
        )
        output_df.write.parquet(f"{output_dir}/{table}.parquet")
    return str(output_dir)
