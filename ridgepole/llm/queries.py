"""Queries that run the text operators with production settings, given a Spark session and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, length, lit, lower, lpad

from ridgepole.llm.decontamination import find_leaks
from ridgepole.llm.extraction import extract_main_text
from ridgepole.llm.packing import plan_batches
from ridgepole.llm.quality import evaluate_quality
from ridgepole.llm.relational import null_to_empty
from ridgepole.llm.sharding import ShardTree, assign_shards
from ridgepole.llm.simhash import near_duplicate_groups
from ridgepole.llm.tokenizer import Tokenizer
from ridgepole.llm.toxicity import fit_severity_from_flags, score_toxicity
from ridgepole.sources.dataset import Dataset
from ridgepole.sources.scratch import Scratch


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labeled documents, then return each document's expected severity (0 to 3) and toxicity flag."""
    dataset = Dataset(spark, data_dir)
    docs = dataset.read("documents")
    return score_toxicity(docs, fit_severity_from_flags(docs, dataset.read("labels")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matching items and their positions."""
    dataset = Dataset(spark, data_dir)
    return find_leaks(
        dataset.read("documents"), dataset.read("benchmark"), Scratch(spark)
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into token sequences and return each sequence's length bucket and batch position."""
    docs = Dataset(spark, data_dir).read("documents")
    return plan_batches(
        docs.select("doc_id", Tokenizer.from_file().count("text").alias("n_tokens")),
        Scratch(spark),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, distance from its language and source group, and `kept` flag."""
    evaluated = evaluate_quality(
        Dataset(spark, data_dir).read("documents"), Scratch(spark)
    )
    leading = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(*leading, *evaluated.drop(*leading).columns)


def hash_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest for 16 shards on 4 racks in 2 regions, plus each document's shard after adding a third region.

    `size` is the text length in bytes plus one for a separator. `law` indicates that sharding depends only on the key.
    """
    tree = ShardTree.regular(regions=2, racks_per_region=2, shards_per_rack=4)
    content = null_to_empty("text").cast("binary")
    size = (length(content).cast("long") + 1).alias("size")
    checksum = crc32(content).alias("text_crc32")
    manifest = (
        Dataset(spark, data_dir)
        .read("documents")
        .select("doc_id", size, checksum, lit("key").alias("law"))
    )
    rebalanced_shard = (
        tree.with_shard(region=2, rack=4, shard=16)
        .place("doc_id")["shard"]
        .alias("grown_shard")
    )
    assigned = assign_shards(manifest, tree, Scratch(spark))
    return assigned.select(
        *manifest.columns, "shard", "slot", rebalanced_shard, "region", "rack"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        Dataset(spark, data_dir).read("documents"), Scratch(spark)
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        Dataset(spark, data_dir).read("pages").select("page_id", "url", "html")
    )
