"""Tests that Python workers receive texts in small Arrow batches, using synthetic texts."""

from __future__ import annotations

import numpy as np
import pytest

from tillhouse.llm.bpe import encode_documents
from tillhouse.llm.corpus import filter_texts
from tillhouse.llm.quality import document_statistics

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_long_texts_df(spark, n_docs, n_words):
    text_expr = f"repeat(concat('word', id, ' '), {n_words}) AS text"
    return spark.range(n_docs, numPartitions=1).selectExpr("id AS doc_id", text_expr)


def keep_all(docs):
    return filter_texts(docs, lambda texts: np.ones(len(texts), bool))


@pytest.mark.parametrize("operator", [keep_all, document_statistics, encode_documents])
def test_arrow_batch_size_is_bounded(spark, monkeypatch, operator):
    docs = make_long_texts_df(spark.newSession(), 100, 8000)
    oversized_count = spark.sparkContext.accumulator(0)
    map_in_arrow = type(docs).mapInArrow

    def count_if_oversized(batch):
        oversized_count.add(int(batch.nbytes > 3 * 2**20))
        return batch

    def map_in_arrow_spy(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(count_if_oversized, batches)), schema
        )

    monkeypatch.setattr(type(docs), "mapInArrow", map_in_arrow_spy)
    assert operator(docs).count() == 100
    assert oversized_count.value == 0


def test_text_exceeding_batch_limit_is_preserved(spark):
    docs = make_long_texts_df(spark.newSession(), 3, 600_000)
    assert keep_all(docs).collect() == docs.collect()


def test_custom_session_batch_limit_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "16m")
    original_conf = session.conf.getAll
    assert keep_all(make_long_texts_df(session, 3, 10)).count() == 3
    assert session.conf.getAll == original_conf
