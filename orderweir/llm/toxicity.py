"""Toxicity scoring with a bidirectional GRU and attention over sliding windows of text.

The network is trained on the Spark driver from a bounded sample of labelled documents, then
serialised to the executors, which score texts without a shuffle. A document's score is the maximum
over its windows, so one abusive passage is not diluted by a long surrounding text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from orderweir.llm import arrays, recurrent, word_inputs
from orderweir.llm.frames import limit_arrow_batches, text_or_empty
from orderweir.llm.recurrent import Weights
from orderweir.llm.word_inputs import HashedWordFeatures, WordInputs

TOXICITY_THRESHOLD = 0.3
WINDOW_WORDS, WINDOW_STRIDE = 128, 96
WINDOWS_AT_ONCE, WORDS_AT_ONCE = 512, 1 << 15
EMBEDDING_DIM = 8

NUM_FOLDS = 8
PHASES, STEPS_PER_PHASE = 6, 25
TRAIN_BATCH_SIZE = 64
LEARNING_RATE = 0.03
# Fraction of toxic labels assumed to be unexplained by the text. The network need not fit these.
LABEL_NOISE = 0.03
# Word and character embeddings can overfit a small sample, so they use lower learning rates.
LEARNING_RATE_MULTIPLIERS = {"word_vectors": 0.02, "character_vectors": 0.1}


@dataclass(frozen=True)
class ToxicityModel:
    """Trained weights and the log-odds table (`evidence`), about 9 MB regardless of corpus size."""

    weights: Weights
    evidence: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum toxicity probability over its windows, or 0 if it has no words."""
        words = arrays.split_words(texts, keep_punctuation=False)
        windows = _SlidingWindows.over(words.codes, words.offsets)
        logits = windows.logits(
            self.weights, HashedWordFeatures(words.distinct).inputs(self.evidence)
        )
        scores = np.zeros(len(texts))
        np.maximum.at(
            scores, windows.texts, recurrent.sigmoid(logits.astype(np.float64))
        )
        return scores


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 8000,
    max_bytes: int = 24 << 20,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train a model on labelled documents, sampled deterministically by a hash of the id.

    The sample holds whole texts and is capped at `max_rows` and `max_bytes`. Texts larger than an
    eighth of `max_bytes` are skipped. Null ids and labels are dropped, and an id with several labels
    takes the maximum. With fewer than two classes, every text containing words gets the same score:
    the smoothed fraction of toxic labels.
    """
    labels_df = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    texts_df = docs.select(
        col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    sampled_labels_df = (
        labels_df.dropna()
        .groupBy("id")
        .agg((F.max("label") > 0).alias("is_toxic"))
        .join(texts_df, "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(max_rows)
    )
    cumulative_window = Window.orderBy(xxhash64("id"), "id", "text")
    sample_df = (
        texts_df.join(broadcast(sampled_labels_df), "id")
        .filter(octet_length("text") <= max_bytes // 8)
        .distinct()
        .withColumn("bytes", F.sum(octet_length("text") + 1).over(cumulative_window))
        .filter(col("bytes") <= max_bytes)
    )
    model = fit(*_collect_sample(sample_df))
    arrays.release_memory()
    return model


def _collect_sample(sample_df: DataFrame) -> tuple[pa.Array, np.ndarray]:
    table = sample_df.toArrow()
    return table["text"].combine_chunks(), np.array(table["is_toxic"].to_pylist(), bool)


def toxicity_score(model: ToxicityModel, text_col: str = "text") -> Column:
    """Return a toxicity score from 0 to 1, computed solely from the row's full text.

    Texts that are null, empty or contain no words score 0.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = arrays.slice_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([[], *(model.score(batch["text"]) for batch in batches)])
        )

    return score(text_or_empty(text_col))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows scoring below `threshold` unchanged, regardless of ids or other columns."""
    limit_arrow_batches(docs.sparkSession)
    return docs.filter(toxicity_score(model, text_col) < threshold)


def fit(texts: pa.Array, is_toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Train a model on in-memory texts."""
    rng = np.random.default_rng(seed)
    log_odds, inputs, windows = _cross_fit(texts, is_toxic)
    weights = recurrent.init_weights(EMBEDDING_DIM, rng) | {
        "evidence_vectors": np.eye(
            word_inputs.EVIDENCE_CHANNELS, EMBEDDING_DIM, dtype=np.float32
        )
        / 2,
        "character_vectors": np.zeros(
            (word_inputs.CHARACTER_BUCKETS, EMBEDDING_DIM), np.float32
        ),
        "word_vectors": np.zeros((word_inputs.WORD_BUCKETS, EMBEDDING_DIM), np.float32),
    }
    labels = is_toxic[np.unique(windows.texts)]
    if 0 < labels.sum() < len(labels):
        _train(weights, inputs, windows, labels, rng)
    # Training uses balanced class weights, so adjust the bias to restore the class prior.
    weights["output_bias"] += np.log((labels.sum() + 0.1) / ((~labels).sum() + 0.9))
    return ToxicityModel(weights, log_odds)


@dataclass(frozen=True)
class _SlidingWindows:
    """Overlapping windows covering every word. Each text's last window is aligned to its end."""

    codes: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def over(cls, codes: np.ndarray, offsets: np.ndarray) -> _SlidingWindows:
        sizes = np.diff(offsets)
        max_shifts = np.maximum(sizes - WINDOW_WORDS, 0)
        window_counts = (sizes > 0) + (max_shifts + WINDOW_STRIDE - 1) // WINDOW_STRIDE
        text_ids = np.repeat(np.arange(len(sizes)), window_counts)
        shifts = np.minimum(
            arrays.positions_in_runs(text_ids) * WINDOW_STRIDE, max_shifts[text_ids]
        )
        return cls(
            codes,
            text_ids,
            offsets[text_ids] + shifts,
            np.minimum(sizes[text_ids], WINDOW_WORDS),
        )

    def worst(self, scores: np.ndarray) -> _SlidingWindows:
        """Return the highest-scoring window of each text."""
        indices = np.lexsort((-scores, self.texts))[arrays.run_starts(self.texts)]
        return _SlidingWindows(
            self.codes, self.texts[indices], self.starts[indices], self.lengths[indices]
        )

    def padded(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected windows' padded word codes and validity mask, shaped (step, window)."""
        steps = np.arange(self.lengths[indices].max())[:, None]
        codes = self.codes.take(self.starts[indices] + steps, mode="clip")
        return codes, steps < self.lengths[indices]

    def logits(self, weights: Weights, inputs: WordInputs) -> np.ndarray:
        embeddings = np.empty((len(inputs.buckets), EMBEDDING_DIM), np.float32)
        for start in range(0, len(embeddings), WORDS_AT_ONCE):
            batch_slice = slice(start, start + WORDS_AT_ONCE)
            embeddings[batch_slice] = _embed_words(weights, inputs.take(batch_slice))
        return self._scored(
            lambda codes, mask: recurrent.ForwardPass(
                weights, embeddings.take(codes, axis=0), mask
            ).logits
        )

    def evidence(self, inputs: WordInputs) -> np.ndarray:
        word_scores = inputs.evidence.astype(np.float32).max(axis=1, initial=0) ** 4
        return self._scored(lambda codes, mask: (word_scores[codes] * mask).sum(axis=0))

    def _scored(
        self, score_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Score all windows in bounded batches, grouping windows of similar length."""
        scores = np.zeros(len(self.texts), np.float32)
        length_order = np.argsort(self.lengths)
        for start in range(0, len(scores), WINDOWS_AT_ONCE):
            indices = length_order[start : start + WINDOWS_AT_ONCE]
            scores[indices] = score_fn(*self.padded(indices))
        return scores


def _embed_words(weights: Weights, inputs: WordInputs) -> np.ndarray:
    return (
        weights["word_vectors"][inputs.buckets]
        + inputs.character_shares() @ weights["character_vectors"]
        + inputs.evidence @ weights["evidence_vectors"]
    )


def _train(
    weights: Weights,
    inputs: WordInputs,
    windows: _SlidingWindows,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Fit `weights` in place.

    Labels apply to whole texts, so each text is represented by its highest-scoring window. Windows
    are ranked by log-odds features for the first half of training and by network logits after that.
    Most texts quickly become easy examples, so importance sampling by error, with reweighting to
    correct the bias, removes most of the gradient variance.
    """
    optimiser = recurrent.Adam(weights)
    scores = windows.evidence(inputs)
    class_weights = 0.5 / np.where(labels, labels.sum(), (~labels).sum())
    for phase in range(PHASES):
        if phase == PHASES // 2:
            scores = windows.logits(weights, inputs)
        top_windows = windows.worst(scores)
        probs = class_weights * np.abs(
            _loss_gradients(top_windows.logits(weights, inputs), labels)
        )
        probs = (probs + class_weights * (probs.sum() + 1e-6) / 2).astype(np.float64)
        probs /= probs.sum()
        for batch in rng.choice(
            len(labels), (STEPS_PER_PHASE, TRAIN_BATCH_SIZE), p=probs
        ):
            _train_step(
                optimiser,
                inputs,
                *top_windows.padded(batch),
                labels[batch],
                (class_weights / probs)[batch],
            )


def _loss_gradients(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the cross-entropy gradient with respect to each logit, adjusted for `LABEL_NOISE`."""
    probs = recurrent.sigmoid(logits)
    return np.where(labels, (probs - 1) * probs / (probs + LABEL_NOISE), probs)


def _train_step(
    optimiser: recurrent.Adam,
    inputs: WordInputs,
    codes: np.ndarray,
    mask: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> None:
    """Run one gradient descent step on a batch of padded windows."""
    batch_inputs = inputs.take(codes.ravel())
    embeddings = _embed_words(optimiser.weights, batch_inputs).reshape(
        *codes.shape, EMBEDDING_DIM
    )
    forward_pass = recurrent.ForwardPass(
        optimiser.weights, embeddings, mask, keep_gates=True
    )
    d_logits = (sample_weights * _loss_gradients(forward_pass.logits, labels)).astype(
        np.float32
    )

    gradients, d_embeddings = forward_pass.backward(d_logits / TRAIN_BATCH_SIZE)
    d_embeddings = d_embeddings.reshape(-1, EMBEDDING_DIM)
    gradients["evidence_vectors"] = batch_inputs.evidence.T @ d_embeddings
    gradients["character_vectors"] = batch_inputs.character_shares().T @ d_embeddings
    gradients["word_vectors"] = np.stack(
        [
            np.bincount(batch_inputs.buckets, column, word_inputs.WORD_BUCKETS)
            for column in d_embeddings.T
        ],
        1,
    )
    lr = LEARNING_RATE * min(1, 3 * (1 - optimiser.steps / (PHASES * STEPS_PER_PHASE)))
    optimiser.step(
        gradients,
        {name: lr * LEARNING_RATE_MULTIPLIERS.get(name, 1) for name in gradients},
    )


def _cross_fit(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[np.ndarray, WordInputs, _SlidingWindows]:
    """Return the log-odds table for all texts, out-of-fold word inputs and sliding windows.

    Out-of-fold log-odds prevent target leakage, so the network learns how reliable they are on
    unseen text. Near-duplicates share a fold and are weighted to count as one text.
    """
    _, group_ids, group_sizes = np.unique(
        _minhash_signatures(texts), return_inverse=True, return_counts=True
    )
    text_weights = np.stack([~is_toxic, is_toxic]) / group_sizes[group_ids]
    totals = np.zeros((2, word_inputs.EVIDENCE_BUCKETS), np.float32)
    folds = []
    codes = [np.zeros(0, np.int32)] * (len(texts) + 1)
    vocab_offset = 0
    for fold in range(NUM_FOLDS):
        text_ids = np.flatnonzero(group_ids % NUM_FOLDS == fold)
        words = arrays.split_words(texts.take(text_ids), keep_punctuation=False)
        counts = np.zeros((2, len(words.distinct)), np.float32)
        for text_id, text_codes in zip(
            text_ids, np.split(words.codes, words.offsets[1:])
        ):
            # Fancy-indexed assignment counts a repeated word only once per text.
            counts[:, text_codes] += text_weights[:, [text_id]]
            codes[text_id] = text_codes + vocab_offset
        HashedWordFeatures(words.distinct).tally(totals, counts)
        folds.append((words.distinct, counts))
        vocab_offset += len(words.distinct)

    arrays.release_memory()
    log_odds = word_inputs.compute_log_odds(totals)
    fold_inputs = []
    for vocab, counts in folds:
        features = HashedWordFeatures(vocab)
        features.tally(totals, -counts)
        fold_inputs.append(features.inputs(word_inputs.compute_log_odds(totals)))
        features.tally(totals, counts)
    windows = _SlidingWindows.over(
        np.concatenate(codes), arrays.lengths_to_offsets(list(map(len, codes)))
    )
    return log_odds, WordInputs.joined(fold_inputs), windows


def _minhash_signatures(texts: pa.Array) -> np.ndarray:
    """Return each text's minimum four-word shingle hash, which near-duplicates tend to share."""
    signatures = []
    for batch in arrays.slice_batches([pa.record_batch({"text": texts})]):
        shingles, offsets = arrays.hash_shingles(*arrays.word_hashes(batch["text"]), 4)
        signatures += np.minimum.reduceat(shingles, offsets[:-1]).tolist()
    return np.array(signatures, np.uint64)
