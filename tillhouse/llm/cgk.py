"""Approximate substring search over long symbol sequences using the CGK embedding.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step
emits the current symbol, and a random bit for that step and symbol decides whether to advance.
Walks over two similar sequences diverge at an edit and soon resynchronise, so a small edit distance
becomes a small Hamming distance. A few sampled steps form a locality-sensitive hash (LSH) key.
Repeating this with independent walks and samples raises the chance of a key collision to any
desired level.

Symbols are 64-bit hashes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import is_run_start, concat_ranges

SAMPLED_STEPS = 4

# Each item is embedded as a prefix and a suffix window of the largest size that fits. Items longer
# than the maximum size are first split into equal segments.
WINDOW_SIZES = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 20, 25, 30, 35, 40, 50, 60)

# Repetitions are added in sets until the target recall is met on this many randomly edited windows.
TRIALS = 400
REPETITIONS_PER_SET = 16

# Walks per batch, sized so that each step is one array operation that fits in the CPU cache.
WALK_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class RandomWalks:
    """Independent repetitions of embedding and sampling, as arrays of shape (steps, repetitions).

    Multiplying a symbol by the step's `coin` gives the random bit. `weight` is 0 for steps that
    are not sampled.
    """

    coin: np.ndarray
    weight: np.ndarray

    @classmethod
    def draw(cls, size: int, repetitions: int, rng: np.random.Generator) -> RandomWalks:
        """Generate walks for windows of `size` symbols, which take `2 * size` steps on average."""
        shape = 2 * size, repetitions
        is_sampled = rng.random(shape).argsort(axis=0) < SAMPLED_STEPS
        multipliers = rng.integers(2**32, size=shape, dtype=np.uint32) | 1
        return cls(multipliers, _random_symbols(shape, rng) * is_sampled)

    @classmethod
    def reaching(
        cls, recall: float, size: int, n_edits: int, rng: np.random.Generator
    ) -> RandomWalks:
        """Generate enough walks to reach `recall` on trial windows with `n_edits` random edits."""
        originals = _random_symbols((TRIALS, size), rng)
        edited = np.array(
            [_apply_random_edits(window, n_edits, rng) for window in originals]
        )
        walk_sets = []
        while not walk_sets or len(originals) > (1 - recall) * TRIALS:
            walk_sets.append(cls.draw(size, REPETITIONS_PER_SET, rng))
            missed = (walk_sets[-1].keys(originals) != walk_sets[-1].keys(edited)).all(
                axis=1
            )
            originals, edited = originals[missed], edited[missed]
        return cls(
            np.hstack([s.coin for s in walk_sets]),
            np.hstack([s.weight for s in walk_sets]),
        )

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Hash the sampled steps of each window's embedding into one key per repetition."""
        n_windows, size = windows.shape
        padded = np.zeros((n_windows, size + 1), np.uint32)
        padded[:, :size] = windows | 1
        positions = np.tile(np.arange(n_windows) * (size + 1), (self.coin.shape[1], 1))
        keys = np.tile(self.weight.sum(axis=0)[:, None], n_windows)
        for multiplier, weight in zip(self.coin, self.weight):
            emitted = padded.take(positions)
            sampled_idx = weight.nonzero()[0]
            keys[sampled_idx] += emitted[sampled_idx] * weight[sampled_idx, None]
            emitted *= multiplier[:, None]
            positions += emitted >> 31
        return keys.T


class ItemIndex:
    """An LSH index of item windows, for matching item i with up to `max_edits[i]` edits."""

    def __init__(
        self,
        items: Sequence[np.ndarray],
        max_edits: Sequence[int],
        recall: float,
        seed: int,
    ) -> None:
        self.items, self.limits = items, max_edits
        self._pair_bits = min(max(sum(map(len, items)).bit_length() + 6, 16), 26)
        self._known_pairs = np.zeros(2**self._pair_bits, bool)
        windows_by_size = defaultdict(list)
        for item_id, (item, edit_limit) in enumerate(zip(items, max_edits)):
            self._known_pairs[self._pair_codes(item)] = True
            # By the pigeonhole principle, some segment has at most edit_limit // n_segments edits.
            n_segments = math.ceil(len(item) / WINDOW_SIZES[-1])
            for start, stop in pairwise(
                len(item) * i // n_segments for i in range(n_segments + 1)
            ):
                size = max(size for size in WINDOW_SIZES if size <= stop - start)
                windows_by_size[size] += [
                    (item_id, offset, edit_limit // n_segments)
                    for offset in {start, stop - size}
                ]
        self._tables = [
            _WindowTable(items, size, *np.transpose(entries), recall, seed)
            for size, entries in windows_by_size.items()
        ]

    def candidates(self, symbols: np.ndarray, text_ids: np.ndarray) -> list[list[int]]:
        """Return spans (text_id, item_id, start, stop) where a window shares a key with the item.

        `text_ids` maps each symbol to its text. A span may extend beyond the bounds of its text.
        """
        padding = 0, WINDOW_SIZES[-1]
        symbols = np.pad(symbols, padding)
        text_ids = np.pad(text_ids, padding, constant_values=-1)
        is_known_bigram = self._known_pairs[self._pair_codes(symbols)]
        masks = is_known_bigram, is_known_bigram & (symbols[1:] != symbols[:-1])
        bigram_cumsums = [
            np.cumsum(np.append(False, mask), dtype=np.int32) for mask in masks
        ]
        hits = set()
        for table in self._tables:
            for start, item_id, offset in table.collisions(
                symbols, text_ids, bigram_cumsums
            ):
                hits.update(
                    zip(
                        text_ids[start].tolist(),
                        item_id.tolist(),
                        (start - offset).tolist(),
                    )
                )

        spans: list[list[int]] = []
        for text_id, item_id, item_start in sorted(hits):
            margin = 2 * self.limits[item_id]
            start = item_start - margin
            stop = item_start + len(self.items[item_id]) + margin
            if spans and spans[-1][:2] == [text_id, item_id] and start <= spans[-1][3]:
                spans[-1][3] = stop
            else:
                spans.append([text_id, item_id, start, stop])
        return spans

    def _pair_codes(self, symbols: np.ndarray) -> np.ndarray:
        bigram_hashes = symbols[:-1] * np.uint64(0x9E3779B97F4A7C15) + symbols[1:]
        return (bigram_hashes >> (64 - self._pair_bits)).view(np.int64)


class _WindowTable:
    """A sorted table of LSH keys for all item windows of one size."""

    def __init__(
        self,
        items: Sequence[np.ndarray],
        size: int,
        item_ids: np.ndarray,
        offsets: np.ndarray,
        max_edits: np.ndarray,
        recall: float,
        seed: int,
    ) -> None:
        self.size = size
        self.item = item_ids
        self.offset = offsets
        self.walks = RandomWalks.reaching(
            recall, size, max_edits.max(), np.random.default_rng([seed, size])
        )
        windows = np.array(
            [
                items[item_id][offset : offset + size]
                for item_id, offset in zip(item_ids, offsets)
            ]
        )
        keys = self.walks.keys(windows)
        order = np.argsort(keys, axis=None)
        self.keys = keys.ravel()[order]
        self.window = (order // keys.shape[1]).astype(np.int32)

        # Each edit removes at most two of an item's bigrams from a window. Bigrams of unequal
        # symbols are also counted separately, or any long run of one common symbol would qualify.
        n_transitions = (windows[:, 1:] != windows[:, :-1]).sum(axis=1)
        self.least_pairs = int(size - 1 - 2 * max_edits.max()), int(
            (n_transitions - 2 * max_edits).min()
        )

    def collisions(
        self,
        symbols: np.ndarray,
        text_ids: np.ndarray,
        bigram_cumsums: list[np.ndarray],
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield key collisions as arrays of text window starts, item IDs and item window offsets.

        A window starts at every symbol and is zero-padded past the end of its text. Embedding is
        skipped only for windows that share too few bigrams with the items to match any of them.
        """
        n_bigrams, (known_cumsum, transition_cumsum) = self.size - 1, bigram_cumsums
        starts = np.flatnonzero(
            known_cumsum[n_bigrams:] - known_cumsum[: len(known_cumsum) - n_bigrams]
            >= self.least_pairs[0]
        )
        starts = starts[
            transition_cumsum[starts + n_bigrams] - transition_cumsum[starts]
            >= self.least_pairs[1]
        ]
        starts = starts[text_ids[starts] >= 0]
        windows, window_text_ids = (
            sliding_window_view(values, self.size) for values in (symbols, text_ids)
        )

        repetitions = self.walks.coin.shape[1]
        batch_size = WALK_BATCH_SIZE // repetitions + 1
        for batch_starts in (
            starts[i : i + batch_size] for i in range(0, len(starts), batch_size)
        ):
            in_text = window_text_ids[batch_starts] == text_ids[batch_starts, None]
            keys = self.walks.keys(windows[batch_starts] * in_text).ravel()
            first_idx = np.searchsorted(self.keys, keys)
            hits = np.flatnonzero(self.keys.take(first_idx, mode="clip") == keys)
            counts = np.searchsorted(self.keys, keys[hits], "right") - first_idx[hits]
            window_idx = self.window[concat_ranges(first_idx[hits], counts)]
            packed_matches = np.sort(
                np.repeat(batch_starts[hits // repetitions], counts) * len(self.item)
                + window_idx
            )
            match_starts, window_idx = np.divmod(
                packed_matches[is_run_start(packed_matches)], len(self.item)
            )
            yield match_starts, self.item[window_idx], self.offset[window_idx]


def find_best_substring_match(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of `pattern` in `text`.

    Uses the bit-parallel form of the dynamic programming table (Myers, 1999): `vert_pos` and
    `vert_neg` mark the rows with positive and negative vertical deltas in the current column.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _random_symbols(shape: tuple[int, ...], rng: np.random.Generator) -> np.ndarray:
    return rng.integers(2**64, size=shape, dtype=np.uint64) | 1


def _apply_random_edits(
    window: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a randomly edited copy of `window`, truncated or randomly padded to the same size."""
    new_symbols = _random_symbols((2, n_edits), rng).tolist()
    text = window.tolist() + new_symbols[0]
    positions = sorted(rng.permutation(len(window))[:n_edits], reverse=True)
    for pos, edit_type, new_symbol in zip(
        positions, rng.integers(3, size=n_edits), new_symbols[1]
    ):
        text[pos : pos + 1] = ([], [new_symbol], [text[pos], new_symbol])[edit_type]
    return np.array(text[: len(window)], np.uint64)
