"""Detect documents that contain exact or near-duplicate copies of benchmark items.

Item-sized windows of each document are hashed with the CGK embedding and looked up in an index of
the items. Each candidate is then verified by exact edit distance. The benchmark is broadcast in
blocks of bounded size, so document text is never shuffled.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from tillhouse.llm.cgk import ItemIndex, find_best_substring_match
from tillhouse.llm.corpus import broadcast, map_texts
from tillhouse.operators.sieve import BloomFilter
from tillhouse.sources.scratch import materialise

# A block's index uses about ten times as much memory as its text.
BENCHMARK_BLOCK_CHARS = 4 * 2**20

ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

# Non-ASCII punctuation, and scripts written without spaces (Thai, kana and Han).
UNICODE_SEPARATOR_PATTERN = re.compile(
    "[\x80-\xbf\xd7\xf7\u060c\u061f\u0964\u2000-\u2bff\u3000-\u303f\ufeff]"
)
UNSPACED_SCRIPT_PATTERN = re.compile("[\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff]")


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    edit_percent: int = 20,
    recall: float = 0.99,
    min_item_words: int = 8,
    block_chars: int = BENCHMARK_BLOCK_CHARS,
    seed: int = 0,
) -> DataFrame:
    """Return one row per `doc_id` with a `contaminated` flag, `n_matches` and `matches`.

    A document matches an item in `benchmark` (`item_id`, `text`) if the word-level edit distance
    between the item and some span of the document is at most `edit_percent` of the item's length.
    Case, punctuation and whitespace are ignored. Each match holds the `item_id`, the minimum number
    of `edits`, and the word offsets [`start`, `stop`) of the first best-matching span.

    There are no false positives, and exact copies are always found. Hashing is repeated enough
    times to find at least `recall` of the copies at the maximum allowed edit distance.

    Null texts and null items never match, nor do items shorter than `min_item_words` words, which
    can occur in clean text by chance. Items are deduplicated. Rows with the same `doc_id`,
    including null, count as one document. Text is never truncated, other columns are ignored, and
    an empty benchmark flags no documents.
    """
    if not (0 <= edit_percent <= 33 and 0 < recall < 1):
        raise ValueError(
            "edit_percent must be from 0 to 33, and recall between 0 and 1"
        )
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    matches_ddl = f"matches array<struct<item_id: {id_type}, edits: int, start: bigint, stop: bigint>>"

    match_dfs = []
    for block in _iter_benchmark_blocks(benchmark, block_chars):
        word_hashes, offsets = hash_words(
            pa.array([row.text for row in block], pa.string())
        )
        valid_indices = np.flatnonzero(np.diff(offsets) >= max(min_item_words, 1))
        items = [word_hashes[offsets[i] : offsets[i + 1]] for i in valid_indices]
        index = ItemIndex(
            items, [len(item) * edit_percent // 100 for item in items], recall, seed
        )
        index_bc = broadcast(
            docs_df.sparkSession, (index, [block[i].item_id for i in valid_indices])
        )
        match_dfs.append(
            materialise(
                map_texts(
                    docs_df, partial(_find_benchmark_matches, index_bc), matches_ddl
                )
            )
        )
        index_bc.destroy()

    matches = F.array_sort(F.array_distinct(F.flatten(F.collect_set("matches"))))
    merged_df = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("doc_id")
        .agg(matches.alias("matches"))
    )
    n_matches = F.size("matches").cast("bigint")
    summary_cols = (n_matches > 0).alias("contaminated"), n_matches.alias("n_matches")
    return merged_df.select("doc_id", *summary_cols, "matches")


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop all rows of documents flagged by `find_contamination`, keeping the input columns."""
    matches_df = find_contamination(docs_df, benchmark, **options)
    flagged_df = materialise(matches_df.filter("contaminated").select("doc_id"))
    bloom_filter = BloomFilter(flagged_df)
    candidates_df = bloom_filter.passed(docs_df)
    false_positives_df = candidates_df.join(
        flagged_df,
        candidates_df["doc_id"].eqNullSafe(flagged_df["doc_id"]),
        "left_anti",
    )
    return bloom_filter.stopped(docs_df).unionByName(false_positives_df)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each case-folded word, and each text's offsets into those hashes.

    In scripts without spaces, each character is a word. Only distinct tokens are normalised.
    """
    raw_tokens = TokenizedTexts(pc.ascii_lower(texts), ASCII_SEPARATORS)
    vocabulary = "\n".join(raw_tokens.spellings.to_numpy(zero_copy_only=False))
    normalised = unicodedata.normalize("NFKC", vocabulary).casefold()
    spaced = UNSPACED_SCRIPT_PATTERN.sub(
        r" \g<0> ", UNICODE_SEPARATOR_PATTERN.sub(" ", normalised)
    )
    words = TokenizedTexts(
        pc.split_pattern(pa.array([spaced]), "\n").flatten(), ASCII_SEPARATORS
    )
    counts = words.counts[raw_tokens.codes]
    return words.hashes()[
        concat_ranges(words.offsets[raw_tokens.codes], counts)
    ], lengths_to_offsets(raw_tokens.sums(counts))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[Row]]:
    """Yield distinct items in blocks of up to `block_chars` characters, or one oversized item."""
    items_df = benchmark.select("item_id", "text").dropna(subset="text").distinct()
    block, size = [], 0
    for item in items_df.orderBy("item_id", "text").toLocalIterator(
        prefetchPartitions=True
    ):
        if block and size + len(item.text) > block_chars:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text) + 1
    yield block


def _find_benchmark_matches(shared: Broadcast, texts: pa.Array) -> list:
    index, item_ids = shared.value
    word_hashes, offsets = hash_words(texts)
    best_matches: list[dict] = [{} for _ in range(len(texts))]
    for doc_idx, item_idx, start, stop in index.candidates(
        word_hashes, lengths_to_segment_ids(np.diff(offsets))
    ):
        start = max(start, offsets[doc_idx])
        stop = min(stop, offsets[doc_idx + 1])
        item = index.items[item_idx].tolist()
        window = word_hashes[start:stop].tolist()
        edits, end = find_best_substring_match(item, window)
        if edits <= index.limits[item_idx]:
            _, length = find_best_substring_match(item[::-1], window[:end][::-1])
            stop = start + end - offsets[doc_idx]
            match = edits, stop - length, stop
            best_matches[doc_idx][item_idx] = min(
                match, best_matches[doc_idx].get(item_idx, match)
            )
    return [
        [
            [(item_ids[i], *match) for i, match in matches.items()]
            for matches in best_matches
        ]
    ]
