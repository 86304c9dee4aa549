"""Word shingling and circulant MinHash (C-MinHash) signatures.

Text is tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer words than the
shingle width yields a single shingle of all its words; a text without words yields none.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    TokenizedTexts,
    is_run_start,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

# Signatures are updated in batches of this many shingles, so each batch fits in the CPU cache.
SHINGLE_CACHE_SIZE = 2**15


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the unhashed shingles, for exact comparisons unaffected by hash collisions."""
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, deduplicated 64-bit shingle hashes of each text."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    windows = padded[:-width]
    for shift in range(1, width):
        windows = splitmix64(windows) + padded[shift : shift - width]

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_hashes = (
        np.sort(windows[start : start + count]) for start, count in zip(offsets, counts)
    )
    return [hashes[is_run_start(hashes)] for hashes in sorted_hashes]


def compute_minhash_signatures(
    hash_sets: list[np.ndarray], num_perm: int
) -> np.ndarray:
    """Compute a C-MinHash signature (Li and Li, 2022) per set, as a row of `num_perm` values.

    Shingle hashes are truncated to 32 bits and permuted once. Coordinate k is the minimum under a
    second permutation, circularly shifted by k. Both permutations are computed on the fly.
    """
    signatures = np.full((num_perm, len(hash_sets)), 2**32 - 1, np.uint32)
    offsets = lengths_to_offsets([len(hashes) for hashes in hash_sets])
    permuted = _permute_in_place(
        np.concatenate(hash_sets).astype(np.uint32), 0x85EBCA6B, 0xC2B2AE35
    )
    for start, stop in pairwise(
        [*range(0, len(permuted), SHINGLE_CACHE_SIZE), len(permuted)]
    ):
        bounds = offsets.clip(start, stop) - start
        active_sets = np.flatnonzero(np.diff(bounds))
        batch, starts = permuted[start:stop], bounds[active_sets]
        minima = [
            np.minimum.reduceat(
                _permute_in_place(batch - np.uint32(shift), 0x7FEB352D, 0x846CA68B),
                starts,
            )
            for shift in range(num_perm)
        ]
        signatures[:, active_sets] = np.minimum(signatures[:, active_sets], minima)
    return signatures.T


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit key, seeded with the band index."""
    keys = splitmix64(np.arange(1, bands + 1, dtype=np.uint64))
    for coordinates in np.split(signatures, signatures.shape[1] // bands, axis=1):
        keys = splitmix64(keys + coordinates)
    return keys.view(np.int64)


def _permute_in_place(
    values: np.ndarray, multiplier_a: int, multiplier_b: int
) -> np.ndarray:
    """Permute 32-bit values in place. Xorshifts and odd multipliers are both bijective."""
    values ^= values >> 16
    values *= np.uint32(multiplier_a)
    values ^= values >> 15
    values *= np.uint32(multiplier_b)
    return values
