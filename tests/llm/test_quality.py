"""Tests for the quality classifier. The low-quality texts are synthetic."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, prose, words
from tillhouse.llm import quality
from tillhouse.llm.corpus import read_table
from tillhouse.llm.quality import document_statistics, fit_quality_model, score_quality
from tillhouse.llm.queries import quality_scores, training_labels
from tillhouse.sources.frames import create_local_dataframe

RANDOM = Random(0)
HIGH_QUALITY_TEXTS = [prose(RANDOM, RANDOM.randint(20, 300)) for _ in range(80)]
LOW_QUALITY_TEXTS = [
    sep.join(words(RANDOM, 60)) for sep in ("### ", " | ", "!! ") for _ in range(12)
]
LABELS = [1] * len(HIGH_QUALITY_TEXTS) + [0] * len(LOW_QUALITY_TEXTS)


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, quality int")


def test_classifies_held_out_documents_accurately(spark, large_dir):
    scores_df = quality_scores(spark, large_dir)
    rows = scores_df.join(
        read_table(spark, large_dir, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == read_table(spark, large_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )

    held_out_rows = [row for row in rows if row.held_out and row.quality is not None]
    assert np.mean([row.predicted == row.quality for row in held_out_rows]) > 0.98
    assert np.mean([(row.score - row.quality) ** 2 for row in held_out_rows]) < 0.02
    training_ids = {row.doc_id for row in training_labels(spark, large_dir).collect()}
    assert training_ids.isdisjoint(row.doc_id for row in held_out_rows)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = quality.FourierFeatures.draw(np.full(3, 2.0), 20_000, seed=0)(points)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert np.allclose(features @ features.T, np.exp(-squared_distances / 8), atol=0.04)


def test_distributed_ridge_fit_matches_closed_form_solution(any_spark):
    stats_df = document_statistics(
        make_documents_df(any_spark, HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS)
    )
    model = fit_quality_model(
        stats_df, make_labels_df(any_spark, enumerate(LABELS)), penalty=0.5
    )
    features = model.features(
        quality.compute_text_statistics(
            pa.array(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS)
        )
    )
    gram = features.T @ features + 0.5 * np.eye(features.shape[1])
    assert np.allclose(
        model.weights, np.linalg.solve(gram, features.T @ (LABELS - np.mean(LABELS)))
    )
    assert (np.diff(model.chances) >= 0).all()


@pytest.mark.parametrize("seed", range(5))
def test_isotonic_regression_matches_max_min_formula(seed):
    rng = np.random.default_rng(seed)
    counts = rng.integers(1, 6, 12)
    sums = rng.binomial(counts, 0.5)

    def pooled_mean(first, last):
        return sums[first : last + 1].sum() / counts[first : last + 1].sum()

    expected = [
        max(min(pooled_mean(a, b) for b in range(n, 12)) for a in range(n + 1))
        for n in range(12)
    ]
    assert np.allclose(quality.fit_isotonic_regression(sums, counts), expected)


def test_statistics_are_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["a a", "a a", "a"]
    unbatched_stats = [
        quality.compute_text_statistics(pa.array([text]))[0] for text in texts
    ]
    assert np.array_equal(
        quality.compute_text_statistics(pa.array(texts)), unbatched_stats
    )


def test_scoring_handles_edge_case_rows_and_labels(spark):
    texts = [
        *HIGH_QUALITY_TEXTS,
        *LOW_QUALITY_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(RANDOM, 400_000),
        HIGH_QUALITY_TEXTS[0],
        HIGH_QUALITY_TEXTS[0],
    ]
    stats_df = document_statistics(
        make_documents_df(spark, texts, [*range(len(texts) - 2), 0, None])
    )
    labels_df = make_labels_df(
        spark, [*enumerate(LABELS), (0, 1), (1, 0), (2, None), (None, 0)]
    )
    scores = score_quality(stats_df, fit_quality_model(stats_df, labels_df)).collect()
    assert len(scores) == len(texts) and all(0 <= row.score <= 1 for row in scores)
    assert len({round(row.score, 9) for row in scores if not row.doc_id}) == 1


def test_filter_drops_low_quality_documents_and_preserves_columns(spark):
    docs_df = make_documents_df(spark, HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS)
    filtered_df = quality.drop_low_quality(
        docs_df, make_labels_df(spark, list(enumerate(LABELS))[::2])
    )
    assert (
        collect_sorted_rows(filtered_df)
        == collect_sorted_rows(docs_df)[: len(HIGH_QUALITY_TEXTS)]
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_scores_default_to_one_half_without_labels(spark, texts):
    stats_df = document_statistics(make_documents_df(spark, texts))
    model = fit_quality_model(stats_df, make_labels_df(spark, []))
    assert collect_sorted_rows(score_quality(stats_df, model), "score") == [
        (0.5,)
    ] * len(texts)
