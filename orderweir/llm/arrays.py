"""Flat NumPy views of Arrow batches for operators that run in Python workers.

Ragged data is stored as a flat array plus `offsets`: item `i` is `flat[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays can use up to 50 times as much memory as the input text.
SLICE_BYTES = 1 << 20

_HASH_BASE = 0x9E3779B97F4A7C15


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about `SLICE_BYTES` of `column` data."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        for start, end in iter_runs(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES):
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Release freed memory to the OS, since Arrow and glibc would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the start and exclusive end index of each run of equal values."""
    starts = run_starts(values).tolist()
    return zip(starts, [*starts[1:], len(values)])


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    starts = run_starts(values)
    return concat_ranges(np.zeros_like(starts), np.diff(starts, append=len(values)))


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string array, which must not contain nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary Arrow array from data and offset buffers; the inverse of `to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RangeHasher:
    """Position-independent polynomial hash of any slice of an integer array, in constant time."""

    def __init__(self, values: np.ndarray):
        num_prefixes = len(values) + 1
        powers = np.cumprod(np.full(num_prefixes, _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(num_prefixes, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(num_prefixes, np.uint64)
        terms = mix64(values.astype(np.uint64) + np.uint64(1)) * powers[:-1]
        np.cumsum(terms, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: `codes` index into `distinct`, and `offsets` delimit each text."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, *, keep_punctuation: bool) -> TokenizedTexts:
    """Lowercase and split texts on ASCII whitespace and, unless `keep_punctuation`, punctuation."""
    data, offsets = to_byte_buffers(pc.utf8_lower(texts))
    in_word = (
        ((data != 32) & ((data < 9) | (data > 13)))
        if keep_punctuation
        else _word_byte_mask(data)
    )
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = in_word[text_starts]

    word_bytes = data[in_word]
    word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    words = from_byte_buffers(word_bytes, word_offsets).dictionary_encode()
    text_offsets = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), text_offsets)


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of lowercase UTF-8 bytes that are neither whitespace nor common punctuation."""
    in_word = (
        (data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57))
    )
    # UTF-8 prefixes: C2 for Latin-1 symbols, E2 80 for general and E3 80 for CJK punctuation.
    in_word[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
    lead_indices = np.flatnonzero((data | 1) == 0xE3)
    in_word[lead_indices[data[lead_indices + 1] == 0x80][:, None] + np.arange(3)] = (
        False
    )
    return in_word


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 32-bit hash of each lowercased, whitespace-delimited word, and per-text offsets."""
    words = split_words(texts, keep_punctuation=True)
    data, offsets = to_byte_buffers(words.distinct)
    hashes = RangeHasher(data)(offsets[:-1], offsets[1:]).astype(np.uint32)
    return hashes[words.codes], words.offsets


def hash_shingles(
    words: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each shingle of `shingle_size` words, and per-text offsets.

    A text with fewer words, including an empty text, produces a single shingle.
    """
    shingle_counts = np.maximum(np.diff(offsets) - shingle_size + 1, 1)
    starts = concat_ranges(offsets[:-1], shingle_counts)
    ends = np.minimum(starts + shingle_size, np.repeat(offsets[1:], shingle_counts))
    return RangeHasher(words)(starts, ends), lengths_to_offsets(shingle_counts)
