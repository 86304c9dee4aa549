"""Score texts with a context-tree weighting model of the corpus and a unigram baseline.

Both models reduce to a table with one value per event in the corpus, where an event is a byte
n-gram or a word. Counts are pre-aggregated before the shuffle, so even the most frequent event
costs one row per task. Events are not pruned, so the table grows with the corpus and is never
broadcast. Instead, each document block looks up its distinct events, as in Brants et al. (2007).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    is_run_start,
    lengths_to_offsets,
    to_utf8_buffers,
)
from tillhouse.llm.context_tree import (
    MAX_DEPTH,
    SPLIT_DEPTH,
    compute_ngram_probabilities,
)
from tillhouse.llm.corpus import Batches, iter_text_slices, repartition_small_input
from tillhouse.sources.scratch import materialise

SMOOTHING = 0.1

# N-grams have non-negative event ids, words have negative hashes, and END is the end-of-text token.
# The SIZE pseudo-event accumulates the byte size of all rows in the same pass.
END, SIZE = -2, -1
ROW_OVERHEAD = 64

# A task flushes its partial counts once it has buffered this many distinct events.
MAX_BUFFERED_EVENTS = 2**20

BLOCK_BYTES = 16 * 2**20

# Maximum number of scoring tasks. With more blocks than this, a task processes several in sequence.
MOST_TASKS = 2**16

SCORES_SCHEMA = """
    n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double,
    n_bytes bigint, bits_per_byte double
"""


def score_language(
    docs: DataFrame, held_out: Column, depth: int = 4, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on the rows where `held_out` is false, then score all rows.

    Each text is split on ASCII whitespace, lowercased (A-Z only), rejoined with single spaces and
    terminated with an end-of-text token. A null or empty text consists of that token alone. The
    output has `doc_id`, `held_out` and the following columns:

    - `score` is the log10 probability of the `n_bytes` normalised bytes, each conditioned on the
      previous `depth` bytes, and `bits_per_byte` is the corresponding code length. The model is
      not updated during scoring.
    - `base_score` is the log10 probability of the `n_tokens` tokens (including end-of-text) under a
      smoothed unigram model of the `train_tokens`; `n_known` of them were seen in training.

    Duplicate rows are trained on and scored once per occurrence. Rows where `held_out` is null are
    only scored. Texts are never truncated, other columns are ignored, and empty input gives empty
    output. `block_bytes` sets how much text a task holds in memory and does not affect the results.
    """
    if not SPLIT_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {SPLIT_DEPTH} to {MAX_DEPTH}")
    docs = docs.select(
        "doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "text"
    )
    partial_counts = repartition_small_input(docs).mapInArrow(
        lambda batches: _count_events(batches, depth), "event long, count long"
    )
    counts = materialise(
        partial_counts.groupBy("event").agg(F.sum("count").alias("count"))
    )
    n_grams, n_words, n_tokens, n_bytes = counts.selectExpr(
        "count_if(event >= 0)",
        f"count_if(event <= {END} AND count > 0)",
        f"zeroifnull(sum(count) FILTER (WHERE event <= {END}))",
        f"zeroifnull(sum(count) FILTER (WHERE event = {SIZE}))",
    ).first()

    ngram_probs = compute_ngram_probabilities(
        counts.where("event >= 0").toDF("gram", "count"), depth, n_grams
    )
    table = ngram_probs.toDF("event", "value").union(
        counts.where(f"event <= {END} AND count > 0")
    )
    n_blocks = max(
        n_bytes // block_bytes + 1, docs.sparkSession.sparkContext.defaultParallelism
    )
    return _score_in_blocks(docs, table, _Scorer(depth, n_tokens, n_words), n_blocks)


class _Events:
    """The byte n-grams and tokens of a batch of texts, with offsets marking the text boundaries."""

    def __init__(self, texts: pa.Array, depth: int) -> None:
        words = TokenizedTexts(pc.ascii_lower(texts))
        self.tokens = np.insert(
            (words.hashes() | 2**63).view(np.int64), words.offsets[1:], END
        )
        self.token_offsets = lengths_to_offsets(words.counts + 1)

        # Newlines never occur in a word, so they terminate each text and pad its initial context.
        word_lists = to_list_array(words.spellings.take(words.codes), words.offsets)
        data, offsets = to_utf8_buffers(
            pc.binary_join(word_lists, pa.scalar(" ", pa.large_string()))
        )
        self.gram_offsets = offsets + np.arange(len(offsets))
        stream = np.insert(
            data, np.append([0] * 7, offsets[1:].repeat(depth)), ord("\n")
        )
        windows = np.ndarray(len(stream) - 7, ">i8", stream, strides=1)
        is_scored = np.ones(self.gram_offsets[-1], bool)
        is_scored = np.insert(is_scored, self.gram_offsets[1:].repeat(depth - 1), False)
        self.grams = (windows & (256 ** (depth + 1) - 1))[is_scored]


@dataclass(frozen=True)
class _Scorer:
    depth: int
    train_tokens: int
    distinct_tokens: int

    def __call__(self, texts: pa.Array, keys: np.ndarray, values: np.ndarray) -> list:
        def lookup_values(events: np.ndarray) -> np.ndarray:
            encoded = pa.array(events).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            order = np.argsort(distinct)
            idx = np.empty_like(order)
            idx[order] = np.searchsorted(keys, distinct[order])
            return np.where(keys[idx] == distinct, values[idx], 0)[
                encoded.indices.to_numpy()
            ]

        events = _Events(texts, self.depth)
        counts = lookup_values(events.tokens)
        token_starts = events.token_offsets[:-1]
        smoothed_total = self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)
        score = np.add.reduceat(lookup_values(events.grams), events.gram_offsets[:-1])
        n_bytes = np.diff(events.gram_offsets)
        return [
            np.diff(events.token_offsets),
            np.add.reduceat(counts > 0, token_starts, dtype=np.int64),
            np.full(len(texts), self.train_tokens),
            np.add.reduceat(
                np.log10((counts + SMOOTHING) / smoothed_total), token_starts
            ),
            score,
            n_bytes,
            -score * np.log2(10) / n_bytes,
        ]


def _count_events(batches: Batches, depth: int) -> Batches:
    """Yield partial training counts for every event. Held-out occurrences count as zero."""
    events = counts = np.zeros(0, np.int64)
    for slice_events, slice_counts in _count_events_per_slice(batches, depth):
        events = np.append(events, slice_events)
        counts = np.append(counts, slice_counts)
        order = np.argsort(events, kind="stable")
        events = events[order]
        starts = np.flatnonzero(is_run_start(events))
        events = events[starts]
        counts = np.add.reduceat(counts[order], starts)
        if len(events) >= MAX_BUFFERED_EVENTS:
            yield pa.record_batch({"event": events, "count": counts})
            events = counts = np.zeros(0, np.int64)
    yield pa.record_batch({"event": events, "count": counts})


def _count_events_per_slice(
    batches: Batches, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch, texts in iter_text_slices(batches):
        event_counts = [([SIZE], [texts.nbytes + ROW_OVERHEAD * len(texts)])]
        for weight, mask in enumerate(
            (batch["held_out"], pc.invert(batch["held_out"]))
        ):
            events = _Events(texts.filter(mask), depth)
            distinct, counts = np.unique(
                np.append(events.tokens, events.grams), return_counts=True
            )
            event_counts.append((distinct, weight * counts))
        yield tuple(map(np.concatenate, zip(*event_counts)))


def _to_sorted_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    events = table["event"].to_numpy()
    order = np.argsort(events)
    return events[order], table["value"].to_numpy()[order]


def _score_in_blocks(
    docs: DataFrame, table: DataFrame, scorer: _Scorer, n_blocks: int
) -> DataFrame:
    """Partition the documents into blocks once, look up each block's events, then score it."""

    def group_by_block(df: DataFrame, block_col: str) -> GroupedData:
        return df.repartitionById(min(n_blocks, MOST_TASKS), block_col).groupBy(
            block_col
        )

    # Salt with the partition id to spread heavily duplicated rows. It is stable across retries.
    block_id = F.pmod(F.hash("doc_id", "text", F.spark_partition_id()), F.lit(n_blocks))
    blocks = group_by_block(docs.withColumn("block", block_id), "block")
    schema = StructType([*docs.schema[:2], *StructType.fromDDL(SCORES_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def build_requests(rows: pa.Table) -> pa.Table:
        events = pa.Table.from_batches(_count_events(rows.to_batches(), scorer.depth))[
            "event"
        ].unique()
        return pa.table(
            {"asker": pa.repeat(rows["block"][0], len(events)), "event": events}
        )

    def score_block(rows: pa.Table, event_values: pa.Table) -> pa.Table:
        lookup = _to_sorted_arrays(event_values)
        scored_batches = (
            pa.record_batch(
                [batch["doc_id"], batch["held_out"], *scorer(texts, *lookup)],
                arrow_schema,
            )
            for batch, texts in iter_text_slices(rows.to_batches())
        )
        return pa.Table.from_batches(scored_batches, arrow_schema)

    event_values = blocks.applyInArrow(build_requests, "asker int, event bigint").join(
        table.hint("merge"), "event"
    )
    return blocks.cogroup(group_by_block(event_values, "asker")).applyInArrow(
        score_block, schema
    )
