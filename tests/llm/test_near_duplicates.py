"""Tests comparing near-duplicate detection with all-pairs SQL, using synthetic duplicates."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    make_documents_df,
    words,
)
from tillhouse.llm import near_duplicates
from tillhouse.llm.components import connected_components
from tillhouse.llm.corpus import read_table
from tillhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tillhouse.llm.queries import near_duplicate_groups
from tillhouse.llm.shingles import compute_minhash_signatures
from tillhouse.sources.frames import create_local_dataframe


def make_edge_case_texts():
    rng = Random(0)
    base, passage, chain_words, threshold_words = (
        words(rng, n_words) for n_words in (120, 60, 400, 108)
    )
    texts = [
        [word if rng.random() < 0.98 else "edit" for word in base] for _ in range(80)
    ]
    # A shared passage causes bucket collisions, but only a text and its edited copy should match.
    for tokens in (passage + words(rng, 16) for _ in range(60)):
        texts += [tokens, tokens[:-8] + words(rng, 8)][: rng.randint(1, 2)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 10)]
    texts += [
        threshold_words[:79],
        threshold_words[:104],
        threshold_words[29:],
        words(rng, 200_000),
    ]
    rng.shuffle(texts)
    return [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(base).upper(),
    ]


def test_sample_corpus_matches_sql(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    expected = run_reference_sql(
        "near_duplicate_groups", documents=read_table(spark, sf_dir, "documents")
    )
    assert_same_rows(near_duplicate_groups(spark, sf_dir).collect(), expected)


def test_transitive_duplicates_bucket_collisions_and_edge_cases_match_sql(
    spark_at_scale,
):
    docs = make_documents_df(spark_at_scale, make_edge_case_texts())
    expected = run_reference_sql(
        "near_duplicate_groups", documents=docs.select("doc_id", "text")
    )
    assert_same_rows(find_near_duplicates(docs).collect(), expected)


def test_comparison_count_is_linear_for_large_groups(spark, monkeypatch):
    pair_counts = []
    original_similar = near_duplicates._similar

    def similar_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_similar(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_similar", similar_spy)
    rng = Random(0)
    base, template = words(rng, 100), words(rng, 60)
    texts = [base + [f"copy{i}"] for i in range(1500)]
    texts += [template + [f"own{i}", *words(rng, 12)] for i in range(1500)]
    groups_df = find_near_duplicates(make_documents_df(spark, map(" ".join, texts)))
    assert groups_df.filter("kept").count() == 1501
    assert sum(pair_counts) < 10 * len(texts)


@pytest.mark.parametrize("size", [8, 200, 40_000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    rng = np.random.default_rng(0)
    n_trials = 400 if size < 1000 else 20
    unions = rng.integers(2**64, size=(n_trials, size), dtype=np.uint64)
    left_sets = unions[:, size // 8 :]
    right_sets = unions[:, : -size // 8]
    matches = compute_minhash_signatures(
        list(left_sets), 240
    ) == compute_minhash_signatures(list(right_sets), 240)
    assert matches.mean() == pytest.approx(0.75, abs=0.02)
    assert matches.mean(axis=1).std() < 1.3 * np.sqrt(0.75 * 0.25 / 240)


def test_long_chain_and_large_star_each_form_one_component(spark_at_scale):
    chain = Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 2000)),
        (7000, 7000),
    ]
    Random(0).shuffle(edges)
    components_df = connected_components(
        create_local_dataframe(spark_at_scale, edges, "a long, b long")
    )
    expected = [
        *((node, 0) for node in range(1, 300)),
        *((n, 1000) for n in range(1001, 2000)),
    ]
    assert collect_sorted_rows(components_df) == [*expected, (5000, 1000)]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = ["a b c", "A  b c", "d e", "d e", "a b c", None, None]
    docs = make_documents_df(spark, texts, [-(2**40), 2, 3, 3, None, 4, 5])
    deduplicated_df = drop_near_duplicates(docs)
    assert collect_sorted_rows(deduplicated_df) == [
        row for row in collect_sorted_rows(docs.distinct()) if row[0] != 2
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
