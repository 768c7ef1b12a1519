"""Tests for toxicity model gradients, held-out accuracy and edge cases. Insults are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from orderweir.llm import recurrent
from orderweir.llm.queries import toxicity_scores
from orderweir.llm.toxicity import drop_toxic, fit, toxicity_score, train_toxicity
from tests.llm.corpus import (
    documents,
    prose,
    stored,
    with_conflicting_columns,
    random_words,
)
from tests.support import records, rows

# Synthetic words that stand in for toxic terms.
INSULTS = ["zorblat", "zorblats", "zorblatty", "quixnard", "quixnards"]


def insulting(count, seed, insults=INSULTS):
    rng = random.Random(seed)
    words = random_words(count, seed)
    for _ in range(3):
        words.insert(rng.randrange(count), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    texts = [(prose if n % 5 else insulting)(20 + n % 150, n) for n in range(400)]
    return fit(pa.array(texts), np.arange(400) % 5 == 0)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_weights = recurrent.init_weights(3, rng)
    weights = {
        name: rng.normal(0, 0.5, value.shape) for name, value in initial_weights.items()
    }
    inputs = rng.normal(size=(6, 4, 3))
    mask = np.arange(6)[:, None] < np.array([6, 1, 3, 5])
    d_logits = rng.normal(size=4)
    gradients, d_inputs = recurrent.ForwardPass(
        weights, inputs, mask, keep_gates=True
    ).backward(d_logits)

    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        perturbation = 1e-6 * rng.normal(size=values.shape)
        before = d_logits @ recurrent.ForwardPass(weights, inputs, mask).logits
        values += perturbation
        after = d_logits @ recurrent.ForwardPass(weights, inputs, mask).logits
        values -= perturbation
        assert after - before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
    assert not d_inputs[~mask].any()


def test_held_out_f1_score_exceeds_threshold(spark, sample_dir):
    scored = {row["doc_id"]: row for row in records(toxicity_scores(spark, sample_dir))}
    assert len(scored) == len(stored(sample_dir, "documents"))
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    held_out = [
        row for row in stored(sample_dir, "labels") if scored[row["doc_id"]]["held_out"]
    ]
    outcomes = [(row["toxic"], scored[row["doc_id"]]["predicted"]) for row in held_out]
    true_pos = outcomes.count((1, 1))
    assert (
        2 * true_pos / (2 * true_pos + outcomes.count((0, 1)) + outcomes.count((1, 0)))
        > 0.8
    )


def test_detects_toxicity_anywhere_in_long_text_and_in_unseen_word_forms(model):
    clean_text = prose(30_000, 1000)
    toxic = insulting(20, 1001)
    texts = [
        f"{toxic} {clean_text}",
        f"{clean_text} {toxic} {clean_text}",
        f"{clean_text} {toxic}",
    ]
    texts += [insulting(60, 1002, ["“ZORBLATTING!”"]), clean_text]
    assert (model.score(pa.array(texts)) >= 0.3).tolist() == [True] * 4 + [False]


def test_edge_case_scores_depend_only_on_text(spark, model):
    clean = [
        (None, prose(50, 1003)),
        (1, None),
        (2, ""),
        (3, " … !"),
        (4, "ba"),
        (4, "ba"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean, (4, insulting(50, 1004))]), "score"
    )
    assert rows(drop_toxic(docs, model), "doc_id", "text") == clean
    no_word_scores_df = docs.filter("doc_id < 4").select(toxicity_score(model))
    assert rows(no_word_scores_df) == [(0.0,)] * 3
    assert drop_toxic(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "known", [[], [(1, None), (None, 1), (2, 0), (2, 0), (3, 0), (9, 1)]]
)
def test_drops_no_rows_when_trained_without_toxic_examples(spark, known):
    docs = documents(spark, [(1, "ba de"), (2, "fi go"), (3, None)])
    classifier = train_toxicity(
        docs, spark.createDataFrame(known, "doc_id long, toxic int")
    )
    assert drop_toxic(docs, classifier).count() == 3
