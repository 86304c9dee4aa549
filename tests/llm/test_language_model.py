"""Tests comparing language-model scores with reference context-tree weighting and SQL."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    make_documents_df,
    prose,
)
from tillhouse.llm.context_tree import compute_ngram_probabilities
from tillhouse.llm.corpus import read_table
from tillhouse.llm.language_model import score_language
from tillhouse.llm.queries import language_scores
from tillhouse.sources.frames import create_local_dataframe


def get_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse, bit) for each bit of text."""
    stream = b"\n" * depth + b" ".join((text or "").encode().lower().split()) + b"\n"
    for offset in range(depth, len(stream)):
        bits = f"{stream[offset]:08b}"
        yield from (
            (bits[:n], stream[offset - depth : offset][::-1], bits[n]) for n in range(8)
        )


def weighted(seen):
    """Return the weighted probability of a node's (context, bit) pairs as an exact fraction."""
    estimate = Fraction(1)
    counts = defaultdict(int)
    children = defaultdict(list)
    for i, (context, bit) in enumerate(seen):
        estimate *= Fraction(2 * counts[bit] + 1, 2 * i + 2)
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (estimate + math.prod(map(weighted, children.values()))) / 2
        if children
        else estimate
    )


@pytest.mark.parametrize("depth", [2, 4, 6])
def test_scores_match_reference_context_tree_weighting(spark, depth):
    train_texts = ["abab ABAB", "a b\tabé", "", "abab ABAB"]
    held_out_texts = ["baba zab", None, "é", "\x00"]
    trees = defaultdict(list)
    for text in train_texts:
        for prefix, context, bit in get_bit_contexts(text, depth):
            trees[prefix].append((context, bit))

    def compute_expected_score(text):
        steps = (
            (trees[prefix], step) for prefix, *step in get_bit_contexts(text, depth)
        )
        return sum(
            math.log10(weighted([*seen, step]) / weighted(seen)) for seen, step in steps
        )

    docs = make_documents_df(spark, train_texts + held_out_texts).coalesce(2)
    scores_df = score_language(docs, F.col("doc_id") >= len(train_texts), depth)
    assert_same_rows(
        collect_sorted_rows(scores_df, "doc_id", "score"),
        enumerate(map(compute_expected_score, train_texts + held_out_texts)),
    )


def test_next_byte_probabilities_sum_to_one_per_context(spark):
    rng = Random(0)
    contexts = {b"the": [0, 1, 500], b"she": [0, 2], b"and": [0, 0, 1], b"zzz": [0]}
    rows = [
        (int.from_bytes(context) << 8 | byte, rng.choice(counts))
        for context, counts in contexts.items()
        for byte in range(256)
    ]
    probabilities_df = compute_ngram_probabilities(
        create_local_dataframe(spark, rows, "gram long, count long"), 3, n_grams=10**6
    )
    totals_df = probabilities_df.groupBy(F.shiftright("gram", 8)).agg(
        F.sum(F.pow(10, "log10_chance"))
    )
    assert [total for _, total in totals_df.collect()] == pytest.approx([1] * 4)


def test_sample_corpus_matches_sql_and_held_out_texts_compress(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    docs = read_table(spark, sf_dir, "documents")
    rows = language_scores(spark, sf_dir).collect()
    held_out_df = docs.filter("crc32(string(doc_id)) % 10 = 0")
    expected = run_reference_sql(
        "word_count_scores", documents=docs, held_out_documents=held_out_df
    )
    assert_same_rows([row[:6] for row in rows], expected)
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 2.6


def test_edge_case_rows_match_sql_regardless_of_block_size(spark_at_scale):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(prose(Random(n_words), n_words) for n_words in (9, 99, 200_000)),
    ]
    docs = make_documents_df(spark_at_scale, texts)
    is_held_out = F.col("doc_id") % 3 == 0
    rows = score_language(docs, is_held_out).collect()
    expected = run_reference_sql(
        "word_count_scores", documents=docs, held_out_documents=docs.filter(is_held_out)
    )
    assert_same_rows([row[:6] for row in rows], expected)
    assert_same_rows(
        score_language(docs, is_held_out, block_bytes=100_000).collect(), rows
    )


def test_duplicate_rows_are_distributed_across_multi_block_partitions(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr("tillhouse.llm.language_model.MOST_TASKS", 4)
    text_col = F.lit(prose(Random(0), 20)).alias("text")
    docs = spark_at_scale.range(0, 1200, 1, 24).select(
        F.lit(7).alias("doc_id"), text_col
    )
    scores_df = score_language(docs, F.lit(False), block_bytes=10_000)
    rows = collect_sorted_rows(
        scores_df.withColumn("task", F.spark_partition_id()), "n_known", "score", "task"
    )
    known_counts, scores, partition_ids = map(set, zip(*rows))
    assert (len(rows), known_counts, len(scores), partition_ids) == (
        1200,
        {21},
        1,
        {0, 1, 2, 3},
    )


def test_shuffled_characters_score_below_prose(spark):
    rng = Random(0)
    texts = [prose(rng, 200) for _ in range(41)]
    texts.append("".join(rng.sample(texts[-1], len(texts[-1]))))
    scores_df = score_language(make_documents_df(spark, texts), F.col("doc_id") >= 40)
    *_, prose_row, shuffled_row = sorted(scores_df.collect())
    assert prose_row.bits_per_byte + 2 < shuffled_row.bits_per_byte


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    docs = make_documents_df(spark, ["a b", "a b", None], [1, 1, None])
    rows = score_language(docs, F.lit(None).cast("boolean")).collect()
    assert [(row.base_score, row.bits_per_byte) for row in rows] == [
        pytest.approx((0, 8))
    ] * 3
    assert score_language(make_documents_df(spark, []), F.lit(False)).collect() == []
