"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every
stage except the last preserves its input columns, including extra columns and their nulls. Texts
are never truncated, and null text is treated as empty. Empty input produces empty output, and
duplicate rows are deduplicated in the second stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import read_table, repartition_small_input
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import tokens_with_digests, training_labels
from tillhouse.llm.secret_examples import generate_synthetic_findings
from tillhouse.llm.secret_scan import (
    REDACTION_PLACEHOLDER,
    fit_secret_forest,
    redact_secrets,
)
from tillhouse.sources.scratch import materialise


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on `labels`. No-op without labels."""
    return drop_low_quality(docs, training_labels(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars` for redacted texts. No rows are dropped."""
    forest = fit_secret_forest(generate_synthetic_findings(spark))
    redacted_df = redact_secrets(repartition_small_input(docs), forest, path="source")
    n_chars = F.when(F.col("text").contains(REDACTION_PLACEHOLDER), F.length("text"))
    return redacted_df.withColumn("n_chars", F.coalesce(n_chars, "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with digests of the IDs and the decoded text."""
    return tokens_with_digests(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("secrets", hide_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
