"""Prepare training batches from raw documents: four filter stages followed by sequence packing.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Filter stages return
the retained rows with all input columns preserved, regardless of their names; empty input produces empty output.
"""

import argparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ridgepole.errors import RidgepoleError
from ridgepole.llm.decontamination import drop_contaminated
from ridgepole.llm.packing import plan_batches
from ridgepole.llm.quality import drop_low_quality
from ridgepole.llm.simhash import drop_near_duplicates
from ridgepole.llm.tokenizer import Tokenizer
from ridgepole.llm.toxicity import drop_toxic, fit_severity_from_flags
from ridgepole.session import build_session
from ridgepole.sources import files
from ridgepole.sources.dataset import Dataset
from ridgepole.sources.scratch import Scratch, temporary_work


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a severity model trained on the labelled documents in `sf_dir`.

    Scores depend only on the text, so duplicates are kept or dropped together. Null and empty texts are non-toxic.
    """
    dataset = Dataset(spark, sf_dir)
    return drop_toxic(
        docs, fit_severity_from_flags(dataset.read("documents"), dataset.read("labels"))
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive texts, as well as outliers within each language and source.

    A null language or source forms its own group. Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs, Scratch(spark))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per SimHash cluster (3-word shingles, linked at Hamming distance <= 3).

    Exact duplicate rows are deduplicated too, and texts without words form a single cluster. A null ID is kept only
    if its cluster has no non-null ID.
    """
    return drop_near_duplicates(docs, Scratch(spark))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item from `sf_dir`, allowing edits to up to a quarter of the item's words.

    Matching depends only on the text, so duplicates are kept or dropped together. Null and empty texts never match.
    """
    return drop_contaminated(
        docs, Dataset(spark, sf_dir).read("benchmark"), Scratch(spark)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' tokens into sequences and assign each a length bucket and a batch position.

    Every row is packed, regardless of its ID. A null or empty text yields a sequence containing only the end token.
    """
    return plan_batches(
        docs.select("doc_id", Tokenizer.from_file().count("text").alias("n_tokens")),
        Scratch(spark),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet for the next stage to read.

    Outputs are written to `folder`, which defaults to a new directory under the shared checkpoint directory. Each
    completed stage writes a `<stage>.json` manifest with its output location and row count. Rerunning with the same
    folder resumes after the last completed stage; a folder created from a different source raises an error. A stage's
    temporary tables are deleted once its output is written.
    """
    folder = folder or Scratch(spark).path("corpus")
    source = files.qualify_path(spark, sf_dir)
    docs = Dataset(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        manifest = files.read_json(spark, f"{folder}/{name}.json")
        if not manifest:
            output_name = f"{name}-{uuid4().hex}.parquet"
            with temporary_work(spark):
                stage(spark, docs, sf_dir).write.parquet(f"{folder}/{output_name}")
            manifest = {
                "source": source,
                "result": output_name,
                "rows": spark.read.parquet(f"{folder}/{output_name}").count(),
            }
            files.write_json(spark, f"{folder}/{name}.json", manifest)
        if manifest["source"] != source:
            raise RidgepoleError(
                f"{folder} holds results from {manifest['source']}, not from {source}"
            )
        docs = spark.read.parquet(f"{folder}/{manifest['result']}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "folder", help="gets the result of every stage; give it again to resume"
    )
    options = parser.parse_args()
    run(build_session(), options.tables, options.folder)
