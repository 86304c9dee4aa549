"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) on Spark.

Each byte is modelled as eight binary decisions. Each decision, conditioned on the byte's earlier
bits, has a tree whose nodes at depth d represent the previous d bytes. A node computes a
Krichevsky-Trofimov (KT) estimate from its counts and mixes it with its children's, weighted by
their likelihood on the training text. A bit's probability is therefore a mixture over all depths
and, more generally, over all prunings of the tree.

An n-gram is packed into an integer: the lowest byte is the prediction target and the higher bytes
are its context, most recent first. Subtrees rooted at depth 2 are independent, and each is built by
one task. The top two levels have at most 257 * 255 nodes for any corpus, and are broadcast.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import broadcast

SPLIT_DEPTH = 2
MAX_DEPTH = 6

# Small subtrees are built together, in hash buckets of about this many n-grams.
GRAMS_PER_SET = 2**15


class TreeLevel(NamedTuple):
    """Per-node bit counts, log weighted probability and mixing weight of the KT estimate."""

    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    weight: np.ndarray

    def mix(
        self, node: np.ndarray, bit: np.ndarray, child_prob: np.ndarray | float
    ) -> np.ndarray:
        """Return each bit's probability, mixing its node's KT estimate with `child_prob`."""
        zeros = self.zeros[node]
        ones = self.ones[node]
        weight = self.weight[node]
        kt_estimate = (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1)
        return weight * kt_estimate + (1 - weight) * child_prob


def compute_ngram_probabilities(
    counts_df: DataFrame, depth: int, n_grams: int
) -> DataFrame:
    """Return each `gram` with its base-10 log probability, `log10_chance`.

    `counts_df` has `n_grams` rows of `gram` and training `count`, and is read twice. N-grams that
    only need scoring have a count of 0.
    """

    def compute_subtree_roots(bucket: pa.Table) -> pa.Table:
        grams = bucket["gram"].to_numpy()
        counts = bucket["count"].to_numpy()
        tables = []
        for bit_index in range(8):
            root, _, gram_index = _build_subtree_levels(
                grams, counts, bit_index, depth
            )[-1]
            parent = _get_context_keys(grams[gram_index], bit_index, SPLIT_DEPTH - 1)
            tables.append(
                pa.table([parent, *root[:3]], ["parent", "zeros", "ones", "weighted"])
            )
        return pa.concat_tables(tables)

    n_buckets = n_grams // GRAMS_PER_SET + 1
    subtree_key = F.shiftright("gram", 8) % 256**SPLIT_DEPTH
    grouped = counts_df.withColumn(
        "set", F.pmod(F.xxhash64(subtree_key), F.lit(n_buckets))
    ).groupBy("set")
    roots_df = grouped.applyInArrow(
        compute_subtree_roots,
        "parent bigint, zeros double, ones double, weighted double",
    )
    totals = roots_df.groupBy("parent").sum("zeros", "ones", "weighted").toArrow()
    parent, *child_stats = (column.to_numpy() for column in totals.columns)
    level_one = _aggregate_level(parent, 2**16, *child_stats)
    top_levels = level_one, _aggregate_level(
        np.arange(2**16) % 256, 256, *level_one[:3]
    )
    top_levels_bc = broadcast(counts_df.sparkSession, top_levels)

    def score_ngrams(bucket: pa.Table) -> pa.Table:
        grams = bucket["gram"].to_numpy()
        counts = bucket["count"].to_numpy()
        log_prob = np.zeros(len(grams))
        for bit_index in range(8):
            bit, prob = _extract_bits(grams, bit_index), 0.5
            for level, node, _ in _build_subtree_levels(
                grams, counts, bit_index, depth
            ):
                prob = level.mix(node, bit, prob)
            for level, level_depth in zip(top_levels_bc.value, (1, 0)):
                prob = level.mix(
                    _get_context_keys(grams, bit_index, level_depth), bit, prob
                )
            log_prob += np.log10(prob)
        return pa.table({"gram": grams, "log10_chance": log_prob})

    return grouped.applyInArrow(score_ngrams, "gram bigint, log10_chance double")


def _extract_bits(grams: np.ndarray, bit_index: int) -> np.ndarray:
    return grams >> (7 - bit_index) & 1


def _get_context_keys(grams: np.ndarray, bit_index: int, depth: int) -> np.ndarray:
    """Pack `depth` context bytes with a low byte holding a sentinel 1 and then the earlier bits."""
    return grams & (256 ** (depth + 1) - 256) | (grams & 255 | 256) >> (8 - bit_index)


def _build_subtree_levels(
    grams: np.ndarray, counts: np.ndarray, bit_index: int, depth: int
) -> list[tuple[TreeLevel, np.ndarray, np.ndarray]]:
    """Build one bit's levels bottom-up, with each n-gram's node and each node's first n-gram."""
    ones = counts * _extract_bits(grams, bit_index)
    child_stats = counts - ones, ones, None
    node = gram_index = np.arange(len(grams))
    levels = []
    for level_depth in range(depth, SPLIT_DEPTH - 1, -1):
        contexts = _get_context_keys(grams[gram_index], bit_index, level_depth)
        _, first_child, parent = np.unique(
            contexts, return_index=True, return_inverse=True
        )
        level = _aggregate_level(parent, len(first_child), *child_stats)
        child_stats = level[:3]
        node = parent[node]
        gram_index = gram_index[first_child]
        levels.append((level, node, gram_index))
    return levels


def _aggregate_level(
    parent: np.ndarray,
    size: int,
    zeros: np.ndarray,
    ones: np.ndarray,
    log_weighted: np.ndarray | None,
) -> TreeLevel:
    """Aggregate child statistics by parent. If `log_weighted` is None, the parents are leaves."""
    zeros = np.bincount(parent, zeros, size)
    ones = np.bincount(parent, ones, size)
    log_kt = (
        _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)
    )
    log_kt -= 2 * math.lgamma(0.5)
    if log_weighted is None:
        return TreeLevel(zeros, ones, log_kt, np.ones(size))
    log_total = np.logaddexp(log_kt, np.bincount(parent, log_weighted, size))
    return TreeLevel(zeros, ones, log_total - math.log(2), np.exp(log_kt - log_total))


def _log_gamma(values: np.ndarray) -> np.ndarray:
    encoded = pa.array(values).dictionary_encode()
    lookup = np.fromiter(map(math.lgamma, encoded.dictionary.to_numpy()), float)
    return lookup[encoded.indices.to_numpy()]
