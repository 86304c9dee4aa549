"""Tests for benchmark decontamination, using synthetic items and edited copies."""

from __future__ import annotations

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, words
from tillhouse.llm.cgk import find_best_substring_match
from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import drop_contaminated, find_contamination
from tillhouse.llm.queries import benchmark_contamination
from tillhouse.sources.frames import create_local_dataframe

BENCHMARK_ITEM = "Which Straße runs from the old mill to the river, and who named it?"


def make_benchmark_df(spark, rows):
    return create_local_dataframe(spark, rows, "item_id bigint, text string")


def compute_edit_distances_by_end(item, text):
    """Return the minimum edit distance from `item` to a substring of `text`, per end offset."""
    row = [0] * (len(text) + 1)
    for item_token in item:
        prev_row, row = row, [row[0] + 1]
        for i, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (item_token != text_token),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def apply_random_edits(rng, item, n_edits):
    edited_item = list(item)
    for i in sorted(rng.sample(range(len(item)), n_edits), reverse=True):
        edited_item[i : i + 1] = rng.choice([[], ["other"], [edited_item[i], "more"]])
    return edited_item


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
@settings(database=None, deadline=None)
def test_bit_parallel_edit_distance_matches_dynamic_programming(item, text):
    distances = compute_edit_distances_by_end(item, text)
    assert find_best_substring_match(item, text) == (
        min(distances),
        distances.index(min(distances)),
    )


def test_fuzzy_matching_meets_target_recall_without_false_positives(spark):
    rng = Random(0)
    items = [
        words(rng, rng.choice([8, 11, 15, 24, 39, 59, 61, 130])) for _ in range(60)
    ]
    texts, expected = [], set()
    for doc_id in range(900):
        item = items[doc_id % 60]
        max_edits = len(item) // 5
        edited_item = apply_random_edits(
            rng,
            item,
            rng.choice([0, max_edits // 2, max_edits, max_edits, max_edits + 2]),
        )
        tokens = (
            words(rng, rng.randrange(30)) + edited_item + words(rng, rng.randrange(30))
        )
        texts.append(" ".join(tokens))
        if (distance := min(compute_edit_distances_by_end(item, tokens))) <= max_edits:
            expected.add((doc_id, doc_id % 60, distance))

    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    rows = find_contamination(make_documents_df(spark, texts), benchmark_df).collect()
    actual = {
        (row.doc_id, match.item_id, match.edits)
        for row in rows
        for match in row.matches
    }
    assert {match for match in expected if match[2] == 0} <= actual <= expected
    assert len(actual) >= 0.99 * len(expected)


def test_detects_standalone_item_with_one_word_deleted(spark):
    item = words(Random(0), 20)
    docs = make_documents_df(
        spark, [" ".join(item[:i] + item[i + 1 :]) for i in range(20)]
    )
    result_df = find_contamination(
        docs, make_benchmark_df(spark, [(1, " ".join(item))])
    )
    assert collect_sorted_rows(result_df, "contaminated") == [(True,)] * 20


def test_detects_verbatim_leaks_in_sample_corpus(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    docs, items = (
        collect_sorted_rows(read_table(spark, sf_dir, name))
        for name in ("documents", "benchmark")
    )
    leaks = {
        (d[0], i[0]) for d in docs for i in items if i[1].casefold() in d[1].casefold()
    }
    rows = benchmark_contamination(spark, sf_dir).collect()
    assert len(rows) == len(docs) and leaks
    assert {
        (row.doc_id, match.item_id) for row in rows for match in row.matches
    } == leaks


@pytest.mark.parametrize("block_chars", [10, 10_000])
def test_edge_case_matches_are_independent_of_block_size(spark, block_chars):
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, None),
        (3, ""),
        (4, "one"),
        (None, "文章には空白がありません"),
    ]
    quoted_text = (
        "so: “WHICH STRASSE runs\nfrom the old mill—to the river and who named it” " * 2
    )
    texts = [
        quoted_text,
        "the " * 400_000 + BENCHMARK_ITEM,
        BENCHMARK_ITEM[:30],
        BENCHMARK_ITEM[30:],
        *EDGE_CASE_TEXTS,
    ]
    docs = make_documents_df(spark, texts).coalesce(1)
    rows = find_contamination(
        docs, make_benchmark_df(spark, items), block_chars=block_chars
    ).collect()
    assert len(rows) == len(texts)
    assert {
        row.doc_id: list(map(tuple, row.matches)) for row in rows if row.contaminated
    } == {
        0: [(1, 0, 1, 15)],
        1: [(1, 0, 400_000, 400_014)],
        12: [(None, 0, 4, 16)],
    }


def test_drops_contaminated_rows_and_preserves_columns(spark):
    docs = make_documents_df(
        spark,
        [BENCHMARK_ITEM, BENCHMARK_ITEM, BENCHMARK_ITEM, "clean", "clean", None],
        [None, 1, 1, 2, 2, 3],
    )
    assert (
        collect_sorted_rows(
            drop_contaminated(docs, make_benchmark_df(spark, [(1, BENCHMARK_ITEM)]))
        )
        == collect_sorted_rows(docs)[3:]
    )
    assert collect_sorted_rows(
        drop_contaminated(docs, make_benchmark_df(spark, []))
    ) == collect_sorted_rows(docs)
    assert (
        drop_contaminated(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, BENCHMARK_ITEM)]),
        ).collect()
        == []
    )
