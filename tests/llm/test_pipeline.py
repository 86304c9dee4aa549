"""Tests for the corpus pipeline. Low-quality texts, duplicates, leaks and secrets are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.samples import make_documents_df, prose, words
from tillhouse.sources.frames import create_local_dataframe
from tillhouse.sources.scratch import materialise


@pytest.fixture
def corpus_of(spark, tmp_path):
    def write_corpus(texts, doc_ids, labels, benchmark_items):
        metadata_columns = {"lang": F.lit("en"), "source": F.lit(None).cast("string")}
        docs = make_documents_df(spark, texts, doc_ids).withColumns(metadata_columns)
        tables = {
            "documents": docs.withColumn("n_chars", F.length("text").cast("bigint")),
            "labels": create_local_dataframe(
                spark, labels, "doc_id bigint, quality int"
            ),
            "benchmark": create_local_dataframe(
                spark, benchmark_items, "item_id bigint, text string"
            ),
        }
        for table_name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_only_expected_content(spark, corpus_of):
    rng = Random(0)
    benchmark_item = prose(rng, 30)
    secret = rng.randbytes(20).hex()
    texts = {doc_id: prose(rng, rng.randint(60, 300)) for doc_id in range(60)}
    texts |= {doc_id: "### ".join(words(rng, 80)) for doc_id in range(100, 120)}
    texts |= {
        200: f"{texts[1]} more",
        201: texts[2],
        300: f"{prose(rng, 90)} {benchmark_item}",
    }
    texts |= {400: f'{prose(rng, 90)} token = "{secret}"', 500: None, 501: ""}
    texts[502] = prose(rng, 100_000)
    labels = [(doc_id, int(doc_id < 100)) for doc_id in (*range(40), *range(100, 115))]
    labels += [(500, 1), (502, 1), (41, None)]
    corpus_dir = corpus_of(
        [*texts.values(), texts[3]],
        [*texts, 3],
        labels,
        [(1, benchmark_item), (2, None)],
    )

    docs = original_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_ids = sorted([*texts, 3])
    dropped_ids_by_stage = [range(100, 120), [3, 200, 201], [300], []]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs = materialise(stage(spark, docs, corpus_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs.dtypes == original_df.dtypes and collect_sorted_rows(
            docs, "doc_id"
        ) == list(zip(expected_ids))
    redacted_text = texts[400].replace(secret, "[SECRET]")
    assert collect_sorted_rows(docs.subtract(original_df), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]

    token_rows = sorted(corpus_pipeline.tokenize(spark, docs, corpus_dir).collect())
    assert [row.doc_id for row in token_rows] == expected_ids
    assert all(len(row.token_ids) == 4 * row.n_tokens for row in token_rows)
    assert [row.doc_id for row in token_rows if not row.n_tokens] == [500, 501]


def test_empty_input_returns_no_tokens(spark, corpus_of):
    assert corpus_pipeline.run(spark, corpus_of([], [], [], [])).collect() == []
