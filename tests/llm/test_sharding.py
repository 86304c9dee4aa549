"""Tests for sharding with virtual slots."""

from __future__ import annotations

import zlib
from collections import Counter
from random import Random

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, prose
from tillhouse.llm.corpus import read_table
from tillhouse.llm.queries import shard_assignment
from tillhouse.llm.sharding import (
    assign_shards,
    balance_shards,
    load_shard_map,
    compute_record_sizes,
    write_shards,
)

TEXTS = [prose(Random(seed), 5 + seed % 40) for seed in range(3000)]


def assert_balanced_and_gapless(assigned_df, num_shards, position_col="position"):
    rows = collect_sorted_rows(assigned_df, "shard", position_col, "size")
    row_counts, shard_sizes = Counter(), Counter()
    for shard, position, size in rows:
        assert position == row_counts[shard]
        row_counts[shard] += 1
        shard_sizes[shard] += size
    assert sorted(shard_sizes) == list(range(num_shards))
    assert max(shard_sizes.values()) < 1.02 * min(shard_sizes.values())


def test_shards_are_balanced_and_colocate_duplicate_texts(spark, large_dir):
    assigned_df = shard_assignment(spark, large_dir)
    docs_df = read_table(spark, large_dir, "documents")
    assert_balanced_and_gapless(assigned_df, 24, "slot")
    assert collect_sorted_rows(assigned_df, "doc_id") == collect_sorted_rows(
        docs_df, "doc_id"
    )
    non_skewed_df = (
        docs_df.groupBy("text").count().filter("count < 5 AND length(text) < 9999")
    )
    text_shards_df = (
        docs_df.join(non_skewed_df, "text")
        .join(assigned_df, "doc_id")
        .select("text", "shard")
        .distinct()
    )
    assert text_shards_df.count() == text_shards_df.select("text").distinct().count()


def test_hot_keys_are_spread_across_all_shards(any_spark, tmp_path):
    records_df = compute_record_sizes(
        make_documents_df(any_spark, TEXTS + [TEXTS[30]] * 1500 + [None] * 1500)
    )
    shard_map = balance_shards(records_df, str(tmp_path), 8)
    assert len(shard_map.scattered) == 2
    assert_balanced_and_gapless(assign_shards(records_df, shard_map), 8)


def test_rebalancing_updates_shard_map_incrementally_and_retains_versions(
    spark, tmp_path
):
    records_df = compute_record_sizes(make_documents_df(spark, TEXTS))
    map_dir = str(tmp_path)
    shard_maps = [
        balance_shards(records_df, map_dir, num_shards) for num_shards in (8, 8, 9, 5)
    ]
    assert [
        load_shard_map(spark, map_dir, version) for version in (1, 2, 3, None)
    ] == shard_maps
    assert shard_maps[0].shard_of == shard_maps[1].shard_of
    for shard_map in shard_maps[2:]:
        assert_balanced_and_gapless(
            assign_shards(records_df, shard_map), shard_map.shards
        )

    before, after = (
        collect_sorted_rows(assign_shards(records_df, m), "doc_id", "shard")
        for m in shard_maps[1:3]
    )
    assert len(set(after) - set(before)) < len(TEXTS) / 8


def test_edge_case_rows_are_sized_and_written_to_assigned_shards(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "long " * 500_000, "twice", "twice", "nameless"]
    docs_df = make_documents_df(spark, texts, [*range(len(texts) - 3), 77, 77, None])
    records_df = compute_record_sizes(docs_df)
    shard_map = balance_shards(records_df, str(tmp_path / "map"), 3)
    assigned_df = assign_shards(records_df, shard_map)
    payloads = [(text or "").encode() for text in texts]
    expected = sorted((len(payload) + 8, zlib.crc32(payload)) for payload in payloads)
    assert collect_sorted_rows(assigned_df, "size", "text_crc32") == expected

    write_shards(docs_df, shard_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, "doc_id", "shard") == collect_sorted_rows(
        assigned_df, "doc_id", "shard"
    )
    assert collect_sorted_rows(written_df.drop("shard")) == collect_sorted_rows(docs_df)


def test_empty_input_produces_usable_shard_map(spark, tmp_path):
    records_df = compute_record_sizes(make_documents_df(spark, []))
    shard_map = balance_shards(records_df, str(tmp_path), 4, slots=64)
    assert Counter(shard_map.shard_of) == dict.fromkeys(range(4), 16)
    assert assign_shards(records_df, shard_map).collect() == []
    with pytest.raises(ValueError, match="cannot fill"):
        balance_shards(records_df, str(tmp_path), 65)
