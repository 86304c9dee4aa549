"""Test the repetition rules against SQL and brute-force references. Repetitive texts are synthetic."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations, pairwise
from os.path import commonprefix
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    make_documents_df,
    words,
)
from tillhouse.llm.corpus import read_table
from tillhouse.llm.queries import repetition_verdicts
from tillhouse.llm.repetition import check_repetition
from tillhouse.llm.suffix_array import find_maximal_repeats, build_suffix_array

sequences = st.lists(st.integers(1, 3), max_size=40).map(lambda symbols: [*symbols, 0])


def brute_force_repeats(symbols, shortest):
    """Map each maximal repeat of at least `shortest` symbols to all of its start positions."""
    starts_by_ngram = defaultdict(list)
    for start, stop in combinations(range(len(symbols) + 1), 2):
        starts_by_ngram[tuple(symbols[start:stop])].append(start)
    padded = [*symbols, "end", "start"]
    return {
        repeat: starts
        for repeat, starts in starts_by_ngram.items()
        if len(repeat) >= shortest
        and len({padded[pos - 1] for pos in starts}) > 1
        and len({padded[pos + len(repeat)] for pos in starts}) > 1
    }


def get_covered_positions(repeats):
    return {
        start + n
        for repeat, starts in repeats.items()
        for start in starts
        for n in range(len(repeat))
    }


@given(sequences)
@settings(database=None, deadline=None)
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_array]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    assert list(lcp) == [0, *(len(commonprefix(pair)) for pair in pairwise(suffixes))]


@given(sequences, st.integers(1, 4))
@settings(database=None, deadline=None)
def test_maximal_repeats_match_brute_force(symbols, shortest):
    actual = defaultdict(list)
    for start, length, _ in zip(*find_maximal_repeats(np.array(symbols), shortest)):
        actual[tuple(symbols[start : start + length])].append(start)
    expected = brute_force_repeats(symbols, shortest)
    assert actual.keys() == expected.keys() and get_covered_positions(
        actual
    ) == get_covered_positions(expected)


def test_base_metrics_match_reference_sql(spark, small_dir):
    edge_case_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    corpus_case = (
        repetition_verdicts(spark, small_dir),
        read_table(spark, small_dir, "documents"),
    )
    for result_df, docs_df in (
        corpus_case,
        (check_repetition(edge_case_df), edge_case_df),
    ):
        expected = run_reference_sql("repetition_measures", documents=docs_df)
        assert_same_rows([row[:7] for row in result_df.collect()], expected)


def test_spans_and_coverage_match_brute_force_per_document(spark):
    rng = Random(0)
    token_lists = [
        rng.choices(["a", "bb", "ccc"], k=rng.randrange(50)) for _ in range(60)
    ]
    docs_df = make_documents_df(spark, map(" ".join, token_lists)).coalesce(2)
    for tokens, row in zip(
        token_lists, sorted(check_repetition(docs_df, shortest_repeat=4).collect())
    ):
        repeats = brute_force_repeats(tokens, 4)
        covered = sorted(get_covered_positions(repeats))
        assert [n for span in row.repeat_spans for n in range(*span)] == covered
        assert row.n_maximal_repeats == len(repeats)
        assert row.longest_repeat == max(map(len, repeats), default=0)
        assert row.covered_fraction == sum(len(tokens[n]) for n in covered) / (
            row.word_chars or 1
        )


def test_coverage_and_length_limits_reject_documents_that_pass_base_rules(spark):
    tokens = words(Random(0), 3000)
    token_lists = [
        tokens[:100] + tokens[:9],
        tokens[:100] + tokens[:25],
        tokens + tokens[:201],
        tokens + tokens[:200],
    ]
    result_df = check_repetition(make_documents_df(spark, map(" ".join, token_lists)))
    expected = [
        (0, False, True),
        (1, False, False),
        (2, False, False),
        (3, False, True),
    ]
    assert collect_sorted_rows(result_df, "doc_id", "base_failed", "kept") == expected


def test_handles_long_texts_duplicate_rows_and_empty_input(spark):
    docs_df = make_documents_df(
        spark, ["la " * 500_000, "x", "x", None], [1, 2, 2, None]
    )
    metrics = collect_sorted_rows(
        check_repetition(docs_df), "doc_id", "n_words", "longest_repeat"
    )
    assert metrics == [(None, 0, 0), (1, 500_000, 499_999), (2, 1, 0), (2, 1, 0)]
    assert check_repetition(make_documents_df(spark, [])).collect() == []
