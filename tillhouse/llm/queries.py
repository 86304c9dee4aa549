"""Queries that run the operators with default settings on a directory of `<table>.parquet` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import encode_documents
from tillhouse.llm.corpus import held_out, read_table, repartition_small_input
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.language_model import score_language
from tillhouse.llm.main_text import extract_main_text, fit_extractor
from tillhouse.llm.near_duplicates import find_near_duplicates
from tillhouse.llm.page_examples import generate_synthetic_pages
from tillhouse.llm.quality import (
    THRESHOLD,
    document_statistics,
    fit_quality_model,
    score_quality,
)
from tillhouse.llm.repetition import check_repetition
from tillhouse.llm.secret_examples import generate_synthetic_findings
from tillhouse.llm.secret_scan import fit_secret_forest, scan_secrets
from tillhouse.llm.sharding import assign_shards, balance_shards, compute_record_sizes
from tillhouse.sources.scratch import materialise, new_scratch_path

# One in N documents is held out from each model's training data for evaluation.
QUALITY_HOLDOUT_MODULUS = 5
LANGUAGE_HOLDOUT_MODULUS = 10


def training_labels(spark: SparkSession, location: str) -> DataFrame:
    """Return the quality classifier's training labels, excluding the holdout set."""
    return read_table(spark, location, "labels").filter(
        ~held_out(QUALITY_HOLDOUT_MODULUS)
    )


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's probability of good quality, training on 80% of the labels."""
    statistics = materialise(
        document_statistics(read_table(spark, location, "documents"))
    )
    model = fit_quality_model(statistics, training_labels(spark, location))
    return score_quality(statistics, model).select(
        "doc_id",
        held_out(QUALITY_HOLDOUT_MODULUS).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def repetition_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's repetition metrics, repeated spans and `kept` flag."""
    return check_repetition(read_table(spark, location, "documents"))


def shard_assignment(
    spark: SparkSession, location: str, n_shards: int = 24
) -> DataFrame:
    """Assign each document a shard and a position (`slot`) in it, balancing shards by byte size."""
    records = compute_record_sizes(read_table(spark, location, "documents"))
    shard_map = balance_shards(records, new_scratch_path(spark, "shard-map"), n_shards)
    return assign_shards(records, shard_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(shard_map.version).alias("map_version"),
    )


def secret_findings(spark: SparkSession, location: str) -> DataFrame:
    """Return the spans of detected credentials and the redacted text for each document."""
    docs = repartition_small_input(read_table(spark, location, "documents"))
    return scan_secrets(
        docs, fit_secret_forest(generate_synthetic_findings(spark)), path="source"
    )


def page_main_texts(spark: SparkSession, location: str) -> DataFrame:
    """Extract each web page's main text, removing menus, notices, adverts, forms and comments."""
    model = fit_extractor(generate_synthetic_pages(spark))
    return extract_main_text(read_table(spark, location, "pages"), model)


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicates(read_table(spark, location, "documents"))


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Find exact and near-exact matches of benchmark items in each document."""
    docs, benchmark = (
        read_table(spark, location, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def tokens_with_digests(docs: DataFrame) -> DataFrame:
    """Return each document's packed `token_ids`, with digests of the ids and the decoded text."""
    return encode_documents(docs, packed=True, decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_chunks",
        "n_shared_chunks",
        "token_ids",
    )


def token_digests(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokens_with_digests(read_table(spark, location, "documents")).drop(
        "token_ids"
    )


def language_scores(spark: SparkSession, location: str) -> DataFrame:
    """Compute each document's probability and bits per byte, training on 90% of the corpus."""
    return score_language(
        read_table(spark, location, "documents"), held_out(LANGUAGE_HOLDOUT_MODULUS)
    )
