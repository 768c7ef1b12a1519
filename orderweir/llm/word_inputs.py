"""Word-level and character-level input features for the toxicity network.

Each word is represented by a learned word embedding, the mean of its character embeddings, and
log-odds features (`evidence`) that measure how much more likely the word and its character n-grams
are in toxic texts than in clean ones. Log-odds let a few hundred labelled texts replace pre-trained
embeddings, and the n-grams generalise to unseen inflections and spellings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from orderweir.llm import arrays

EVIDENCE_BUCKETS = 1 << 22
WORD_BUCKETS = 1 << 13
CHARACTER_BUCKETS = 32
PREFIX_BYTES = (3, 4, 5, 6, 7, 8)
NGRAM_BYTES = 6
EVIDENCE_CHANNELS = 4

# Additive smoothing: shrink log-odds as if each feature also appeared in this many neutral texts.
PRIOR_TEXTS = 12


@dataclass(frozen=True)
class WordInputs:
    """The hash bucket, character counts and log-odds channels of each distinct word."""

    buckets: np.ndarray
    characters: np.ndarray
    evidence: np.ndarray

    @classmethod
    def joined(cls, parts: list[WordInputs]) -> WordInputs:
        """Concatenate the inputs in order."""
        return cls(*map(np.concatenate, zip(*(vars(part).values() for part in parts))))

    def take(self, words: np.ndarray | slice) -> WordInputs:
        """Return the inputs at the given word indices."""
        return WordInputs(
            self.buckets[words], self.characters[words], self.evidence[words]
        )

    def character_shares(self) -> np.ndarray:
        """Return each word's normalised character counts, used to average character embeddings."""
        return self.characters / self.characters.sum(
            axis=-1, keepdims=True, dtype=np.float32
        )


class HashedWordFeatures:
    """Hashed whole-word, prefix and character n-gram features for a vocabulary."""

    def __init__(self, words: pa.Array):
        self.data, offsets = arrays.to_byte_buffers(words)
        self.starts, ends = offsets[:-1], offsets[1:]
        self.lengths = ends - self.starts
        hasher = arrays.RangeHasher(self.data)

        def hash_to_buckets(
            salt: int, starts: np.ndarray, ends: np.ndarray
        ) -> np.ndarray:
            return ((hasher(starts, ends) + np.uint64(salt)) % EVIDENCE_BUCKETS).astype(
                np.int32
            )

        self.wholes = hash_to_buckets(0, self.starts, ends)
        self.stems = np.stack(
            [
                hash_to_buckets(n, self.starts, np.minimum(self.starts + n, ends))
                for n in PREFIX_BYTES
            ]
        )
        ngram_starts = np.arange(len(self.data))
        ngram_ends = np.minimum(
            ngram_starts + NGRAM_BYTES, np.repeat(ends, self.lengths)
        )
        self.grams = hash_to_buckets(1, ngram_starts, ngram_ends)

    def tally(self, totals: np.ndarray, counts: np.ndarray) -> None:
        """Add each word's per-class counts to all of its feature buckets in `totals`, in place."""
        for class_totals, word_counts in zip(totals, counts):
            for features in (self.wholes, *self.stems):
                np.add.at(class_totals, features, word_counts)
            np.add.at(class_totals, self.grams, np.repeat(word_counts, self.lengths))

    def inputs(self, log_odds: np.ndarray) -> WordInputs:
        """Build network inputs by looking up each word's features in a `compute_log_odds` table."""
        num_words = len(self.starts)
        prefix_log_odds = log_odds[self.stems].astype(np.float32)
        channels = [
            log_odds[self.wholes],
            *(group.max(axis=0) for group in np.split(prefix_log_odds, 2)),
            np.maximum.reduceat(log_odds[self.grams].astype(np.float32), self.starts),
        ]
        char_counts = np.zeros((num_words, CHARACTER_BUCKETS), np.uint8)
        word_indices = np.repeat(np.arange(num_words), self.lengths)
        char_buckets = self.data % CHARACTER_BUCKETS
        for bucket, column in enumerate(char_counts.T):
            column[:] = np.minimum(
                np.bincount(word_indices[char_buckets == bucket], None, num_words), 255
            )
        word_log_odds = np.stack(channels, axis=1, dtype=log_odds.dtype)
        return WordInputs(self.wholes % WORD_BUCKETS, char_counts, word_log_odds)


def compute_log_odds(totals: np.ndarray) -> np.ndarray:
    """Return each feature's smoothed toxic-to-clean log-odds, relative to the overall base rate.

    `totals` has two rows: feature counts in clean texts, then in toxic texts.
    """
    class_sizes = totals.sum(axis=1, keepdims=True) + 1
    smoothed = (
        chunk * (class_sizes.sum() / class_sizes) + PRIOR_TEXTS
        for chunk in np.hsplit(totals, 64)
    )
    return np.concatenate(
        [np.log(toxic / clean).astype(np.float16) for clean, toxic in smoothed]
    )
