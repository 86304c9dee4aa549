"""Suffix arrays and maximal repeats for batches of short sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import is_run_start


class Repeats(NamedTuple):
    """Occurrences of maximal repeats. Those with the same `interval` have the same content."""

    start: np.ndarray
    length: np.ndarray
    interval: np.ndarray


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its longest common prefix (LCP) array.

    Each LCP entry compares a suffix with its predecessor. The last symbol must be unique. Prefix
    doubling re-sorts only tied suffixes, so a text without long repeats needs few iterations.
    """
    size = len(symbols)
    sa = np.argsort(symbols)
    keys, tied = symbols[sa], np.arange(size)
    rank = np.empty(size, np.int32)
    ranks_by_level = []
    while len(tied):
        is_first = is_run_start(keys)
        rank[sa[tied]] = np.maximum.accumulate(np.where(is_first, tied, 0))
        tied = tied[~(is_first & np.append(is_first[1:], True))]
        suffixes = sa[tied]
        keys = (
            rank[suffixes] * np.int64(size) + rank[suffixes + 2 ** len(ranks_by_level)]
        )
        ranks_by_level.append(rank.copy())
        sort_order = np.argsort(keys)
        sa[tied], keys = suffixes[sort_order], keys[sort_order]

    # Adjacent suffixes tied at level k share a prefix of 2**k symbols. Each level narrows the ties.
    ties_by_level = [np.arange(1, size)]
    for rank in ranks_by_level:
        ties_by_level.append(
            ties_by_level[-1][
                rank[sa[ties_by_level[-1]]] == rank[sa[ties_by_level[-1] - 1]]
            ]
        )
    lcp = np.zeros(size, np.int32)
    for level, rank in reversed(list(enumerate(ranks_by_level))):
        idx = ties_by_level[level + 1]
        lcp[idx[rank[sa[idx] + lcp[idx]] == rank[sa[idx - 1] + lcp[idx]]]] += 2**level
    return sa, lcp


def find_maximal_repeats(symbols: np.ndarray, shortest: int) -> Repeats:
    """Find repeats of at least `shortest` symbols that cannot be extended left or right.

    Each LCP interval of the suffix array is a right-maximal repeat. It is also left-maximal if
    the symbols preceding its suffixes are not all equal. At least two occurrences of each maximal
    repeat are returned; any omitted occurrences lie within occurrences of longer repeats.
    """
    sa, lcp = build_suffix_array(symbols)
    lcp[lcp < shortest] = 0
    in_repeat = (lcp > 0) | (np.roll(lcp, -1) > 0)
    sa = sa[in_repeat]
    lcp = np.append(lcp[in_repeat], np.int32(0))

    lcp_indices = np.flatnonzero(lcp)
    last = _find_next_smaller(lcp, lcp_indices) - 1
    first = len(sa) - _find_next_smaller(lcp[::-1], len(sa) - lcp_indices)
    left_contexts = np.cumsum(is_run_start(symbols[sa - 1]))
    is_maximal = left_contexts[last] > left_contexts[first]

    lcp_indices = lcp_indices[is_maximal]
    interval = (first * len(sa) + last)[is_maximal]
    starts = np.concatenate([sa[lcp_indices - 1], sa[lcp_indices]])
    return Repeats(
        starts, np.tile(lcp[lcp_indices], 2).astype(np.int64), np.tile(interval, 2)
    )


def _find_next_smaller(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the index of the next smaller value for each of `indices`. One must exist."""
    minima = [values]
    while minima[-1].any():
        minima.append(
            np.minimum(minima[-1], np.roll(minima[-1], -(2 ** (len(minima) - 1))))
        )
    next_indices = indices.copy()
    thresholds = values[indices]
    for level, range_min in reversed(list(enumerate(minima))):
        next_indices[range_min[next_indices] >= thresholds] += 2**level
    return next_indices
