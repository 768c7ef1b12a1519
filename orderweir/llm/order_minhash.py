"""Order MinHash sketches (Marçais et al., 2019) and banded alignment to verify candidate pairs."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np

from orderweir.llm import arrays

# Floating-point tolerance, so a similarity exactly at the threshold is not rejected.
SLACK = 1e-9
ROWS_PER_BLOCK = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Texts are sequences of shingles of `shingle_words` lower-cased words. Similarity is the number
    of shingles an alignment can match divided by the size of their union: an order-sensitive
    multiset Jaccard index. A pair with similarity `s` collides in a sketch with probability about
    `s ** sketch_size`, so the defaults have a false negative rate of about 3 in 100,000 for pairs
    at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketches: int = 20
    sketch_size: int = 4


def hash_occurrences(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its occurrence index within its document."""
    doc_indices = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets)
    )
    doc_shingle_keys = shingles + doc_indices
    order = np.argsort(doc_shingle_keys, kind="stable")
    occurrences = np.empty(len(shingles), np.uint64)
    occurrences[order] = arrays.positions_in_runs(doc_shingle_keys[order])
    return arrays.mix64(shingles + occurrences)


def sketch(
    occurrence_hashes: np.ndarray, offsets: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Return one key per document and hash function: a hash of its bottom-k shingles in text order."""
    counts = np.diff(offsets)
    doc_indices = np.repeat(np.arange(len(counts)), counts)
    # The bottom-k hashes are almost certainly below the cutoff, so prefilter to avoid a full sort.
    fractions = np.minimum((2 * config.sketch_size + 20) / counts, 1)
    cutoffs = np.repeat((fractions * 2.0**63).astype(np.uint64), counts)
    seeds = arrays.mix64(
        np.arange(1, config.sketches + 1, dtype=np.uint64)
    ) | np.uint64(1)

    keys = np.repeat(seeds[:, None], len(counts), axis=1)
    for seed, key in zip(seeds, keys):
        hashes = (occurrence_hashes * seed) >> np.uint64(1)
        candidates = np.flatnonzero(hashes < cutoffs)
        candidates = candidates[
            np.lexsort((hashes[candidates], doc_indices[candidates]))
        ]
        bottom_k = np.sort(
            candidates[
                arrays.positions_in_runs(doc_indices[candidates]) < config.sketch_size
            ]
        )
        positions = arrays.positions_in_runs(doc_indices[bottom_k]).astype(np.uint64)
        np.add.at(
            key,
            doc_indices[bottom_k],
            arrays.mix64(occurrence_hashes[bottom_k] + positions),
        )
    return keys.T


def are_similar(one: np.ndarray, other: np.ndarray, threshold: float) -> bool:
    """Return whether two shingle sequences meet the similarity threshold. The result is exact.

    The threshold limits the number of unmatched shingles on each side, which bounds how far the
    alignment can deviate from the diagonal.
    """
    min_matches = math.ceil(
        (len(one) + len(other)) * threshold / (1 + threshold) - SLACK
    )
    if min_matches > min(len(one), len(other)):
        return False
    return (
        banded_lcs_length(one, other, len(one) - min_matches, len(other) - min_matches)
        >= min_matches
    )


def banded_lcs_length(
    rows: np.ndarray, columns: np.ndarray, lower_bandwidth: int, upper_bandwidth: int
) -> int:
    """Return the longest common subsequence length, or a lower bound if the LCS leaves the band.

    Uses the bit-parallel recurrence of Crochemore et al. (2001), in which a zero bit marks a column
    where the length increases. The bit vector covers a window sliding along the band block by block.
    """
    matches = window_start = width = bits = 0
    for start in range(0, len(rows), ROWS_PER_BLOCK):
        block = rows[start : start + ROWS_PER_BLOCK]
        shift = min(max(0, start - lower_bandwidth) - window_start, width)
        matches += shift - (bits & ((1 << shift) - 1)).bit_count()
        window_start += shift
        window = columns[window_start : start + len(block) + upper_bandwidth]
        window_mask = (1 << len(window)) - 1
        bits = (bits >> shift) | (window_mask >> (width - shift) << (width - shift))
        width = len(window)

        sorted_block = np.sort(block)
        match_indices = np.flatnonzero(
            sorted_block.take(sorted_block.searchsorted(window), mode="clip") == window
        )
        masks = defaultdict(int)
        for column, shingle in zip(
            match_indices.tolist(), window[match_indices].tolist()
        ):
            masks[shingle] |= 1 << column
        for mask in filter(None, map(masks.get, block.tolist())):
            match_bits = bits & mask
            bits = ((bits + match_bits) | (bits - match_bits)) & window_mask
    return matches + width - bits.bit_count()
