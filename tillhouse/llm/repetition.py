"""Quality rules for repetition within a document, measured with a word-level suffix array."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    TokenizedTexts,
    is_in_byte_set,
    to_list_array,
    count_per_segment,
    count_lines_and_duplicates,
    lengths_to_segment_ids,
    to_utf8_buffers,
)
from tillhouse.llm.corpus import map_texts
from tillhouse.llm.suffix_array import find_maximal_repeats

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3

METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    n_maximal_repeats bigint, longest_repeat bigint, covered_fraction double,
    repeat_spans array<struct<start: bigint, stop: bigint>>
"""


def check_repetition(
    docs: DataFrame,
    min_words: int = 50,
    shortest_repeat: int = 8,
    max_coverage: float = 0.3,
    max_repeat_length: int = 200,
) -> DataFrame:
    """Compute repetition metrics and a `kept` flag for each document independently.

    Words are split on ASCII whitespace and matched exactly. `base_failed` is set if a text has
    fewer than `min_words` words, or if more than half of them (`n_repeat_words`) are in repeated
    trigrams. Other texts are kept unless their maximal repeats of at least `shortest_repeat` words
    cover more than `max_coverage` of their word characters, or one such repeat exceeds
    `max_repeat_length` words. Occurrences may overlap, and the first occurrence also counts.

    `repeat_spans` is the union of those repeats, as zero-based word offsets with `stop` exclusive.
    Null or empty text has all-zero metrics and is not kept. Rows are not deduplicated, texts are
    never truncated, other columns are ignored, and empty input produces no rows.
    """
    metrics = map_texts(
        docs,
        partial(_compute_repetition_metrics, shortest=shortest_repeat),
        METRICS_SCHEMA,
    )
    base_failed = (F.col("n_words") < min_words) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    within_limits = (F.col("covered_fraction") <= max_coverage) & (
        F.col("longest_repeat") <= max_repeat_length
    )
    flags = base_failed.alias("base_failed"), (~base_failed & within_limits).alias(
        "kept"
    )
    insert_index = metrics.columns.index("n_maximal_repeats")
    return metrics.select(
        *metrics.columns[:insert_index], *flags, *metrics.columns[insert_index:]
    )


def _compute_repetition_metrics(texts: pa.Array, shortest: int) -> list:
    # Give each text a disjoint alphabet and its own sentinel so the batch can share one suffix array.
    words = TokenizedTexts(texts)
    doc_indices = lengths_to_segment_ids(words.counts + 1)
    doc_offsets = words.offsets + np.arange(len(texts) + 1)
    codes = np.insert(words.codes + 1, words.offsets[1:], 0)
    symbols = doc_indices * (len(words.spellings) + 1) + codes
    repeats = find_maximal_repeats(symbols, min(shortest, WINDOW_WORDS))

    def build_coverage_mask(repeat_mask: np.ndarray) -> np.ndarray:
        start_counts = np.bincount(repeats.start[repeat_mask], minlength=len(symbols))
        stop_counts = np.bincount(
            (repeats.start + repeats.length)[repeat_mask], minlength=len(symbols)
        )
        return np.cumsum(start_counts - stop_counts) > 0

    is_long = repeats.length >= shortest
    is_covered = build_coverage_mask(is_long)
    repeat_doc_indices = doc_indices[repeats.start[is_long]]
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, repeat_doc_indices, repeats.length[is_long])
    unique_repeat_indices = np.unique(repeats.interval[is_long], return_index=True)[1]

    starts, stops = np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
    doc_starts = doc_offsets[doc_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, stops - doc_starts], ["start", "stop"]
    )

    data, byte_offsets = to_utf8_buffers(texts)
    lengths = words.lengths()
    word_chars = words.sums(lengths)
    return [
        words.counts,
        word_chars,
        count_per_segment(is_in_byte_set(data, SYMBOLS), byte_offsets),
        count_lines_and_duplicates(texts)[1],
        count_per_segment(
            build_coverage_mask(repeats.length >= WINDOW_WORDS), doc_offsets
        ),
        np.bincount(repeat_doc_indices[unique_repeat_indices], minlength=len(texts)),
        longest_repeat,
        words.sums(lengths * is_covered[codes > 0]) / np.maximum(word_chars, 1),
        to_list_array(spans, np.searchsorted(starts, doc_offsets)),
    ]
