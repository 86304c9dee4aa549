"""Helpers that represent batches of texts as flat NumPy arrays for vectorised processing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\v\f\r"


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in `byte_set`."""
    lookup = np.zeros(256, np.uint8)
    lookup[list(byte_set)] = 1
    return np.frombuffer(data.tobytes().translate(lookup.tobytes()), bool)


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values between each pair of consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(-1, width)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a fixed pseudorandom permutation of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TokenizedTexts:
    """A batch of texts split on ASCII `separators` into a flat, dictionary-encoded token array.

    `codes` holds each token's index into `spellings`, the vocabulary of distinct tokens. `counts`
    and `offsets` delimit each text's tokens, and `owners` holds each token's text index.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE) -> None:
        data, text_offsets = to_utf8_buffers(texts)
        in_token = ~is_in_byte_set(data, separators)
        after_boundary = np.concatenate([[True], ~in_token])
        after_boundary[text_offsets] = True
        is_token_start = in_token & after_boundary[:-1]
        self.counts = count_per_segment(is_token_start, text_offsets)
        self.offsets = lengths_to_offsets(self.counts)
        self.owners = lengths_to_segment_ids(self.counts)

        token_offsets = np.flatnonzero(np.append(is_token_start[in_token], True))
        buffers = [None, pa.py_buffer(token_offsets), pa.py_buffer(data[in_token])]
        encoded = pa.Array.from_buffers(
            pa.large_string(), len(token_offsets) - 1, buffers
        ).dictionary_encode()
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        self.spellings = encoded.dictionary

    def lengths(self) -> np.ndarray:
        """Return the length of each token in code points."""
        return pc.utf8_length(self.spellings).to_numpy()[self.codes]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token. Unlike `codes`, hashes are stable across tasks."""
        vocabulary = self.spellings.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            self.codes
        ]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token `values` for each text."""
        sums = np.bincount(self.owners, values, len(self.counts))
        return sums.astype(np.float64 if values.dtype.kind == "f" else np.int64)


def count_lines_and_duplicates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    lines = TokenizedTexts(texts, b"\n")
    is_non_blank = ~pc.ascii_is_space(lines.spellings).to_numpy(zero_copy_only=False)[
        lines.codes
    ]
    is_duplicate = is_non_blank.copy()
    is_duplicate[
        np.unique(lines.codes * len(texts) + lines.owners, return_index=True)[1]
    ] = False
    return lines.sums(is_non_blank), lines.sums(is_duplicate)
