"""Tests for near-duplicate detection against brute-force pairwise alignment."""

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderweir.llm import near_duplicates, order_minhash
from orderweir.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from orderweir.llm.order_minhash import SimilarityConfig
from tests.llm.corpus import documents, prose, with_conflicting_columns, random_words
from tests.support import rows

SEQUENCES = st.lists(st.integers(0, 2), min_size=1, max_size=40)


def reference_similarity(left, right):
    lcs = [0] * (len(right) + 1)
    for left_item in left:
        prev_row = lcs.copy()
        for i, right_item in enumerate(right):
            lcs[i + 1] = max(
                prev_row[i] + (left_item == right_item), prev_row[i + 1], lcs[i]
            )
    return lcs[-1] / (len(left) + len(right) - lcs[-1])


def brute_force_classes(entries):
    shingles = {}
    for doc_id, text in entries:
        words = (text or "").lower().split()
        shingles[doc_id] = [
            hash(tuple(words[i : i + 5])) for i in range(max(1, len(words) - 4))
        ]
    roots, sets = {n: n for n in shingles}, {
        n: set(hashes) for n, hashes in shingles.items()
    }
    for left, right in combinations(shingles, 2):
        is_candidate = roots[left] != roots[right] and len(
            sets[left] & sets[right]
        ) >= 0.78 * len(sets[left] | sets[right])
        if (
            is_candidate
            and reference_similarity(shingles[left], shingles[right]) >= 0.8
        ):
            low, high = sorted([roots[left], roots[right]])
            roots = {n: low if root == high else root for n, root in roots.items()}
    return sorted((n, root, n == root) for n, root in roots.items())


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_words(
            rng.randint(0, 1), rng.random()
        )
    return words


@settings(max_examples=500, deadline=None)
@given(SEQUENCES, SEQUENCES, st.sampled_from([0.3, 0.5, 0.8, 1.0]), st.integers(1, 9))
def test_banded_alignment_matches_full_alignment(left, right, threshold, block_size):
    with mock.patch.object(order_minhash, "ROWS_PER_BLOCK", block_size):
        actual = order_minhash.are_similar(np.array(left), np.array(right), threshold)
    assert actual == (reference_similarity(left, right) >= threshold)


def test_sketches_depend_on_order_and_repetition():
    base = np.random.default_rng(1).integers(1 << 62, size=300).astype(np.uint64)
    sequences = [base, base, base[::-1], np.tile(base, 4)]
    offsets = np.cumsum([0, *map(len, sequences)])
    hashes = order_minhash.hash_occurrences(np.concatenate(sequences), offsets)
    keys = order_minhash.sketch(hashes, offsets, SimilarityConfig())
    assert (keys == keys[0]).sum(axis=1).tolist() == [20, 20, 0, 0]


def test_clusters_match_brute_force_for_variants_chains_and_shared_passages(spark):
    rng = random.Random(2)
    base = random_words(100, 1)
    passage = random_words(80, 2)
    texts = [apply_random_edits(base, rng.randint(1, 4), rng) for _ in range(150)]
    texts += [passage + random_words(rng.randint(6, 40), 100 + n) for n in range(100)]
    texts += [apply_random_edits(text, 1, rng) for text in rng.sample(texts, 80)]
    texts.append(random_words(120, 3))
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [base[50:] + base[:50], *[random_words(30, 4)] * 200]
    rng.shuffle(texts)
    entries = [(n, " ".join(text)) for n, text in enumerate(texts)]
    assert rows(
        cluster_near_duplicates(documents(spark, entries))
    ) == brute_force_classes(entries)


def test_keeps_one_row_per_cluster_for_edge_cases(spark):
    words = random_words(60_000, 5)
    kept = [
        (None, "no id"),
        (None, "no id"),
        (1, None),
        (4, "Few words"),
        (6, "few other words"),
    ]
    kept += [
        (7, " ".join(words)),
        (9, " ".join(words[:30_000]) + " " + prose(30_000, 6)),
    ]
    duplicates = [(2, ""), (3, " \n"), (4, "Few words"), (5, "few\tWORDS ")]
    duplicates += [(8, " ".join(apply_random_edits(words, 900, random.Random(3))))]
    docs = with_conflicting_columns(
        documents(spark, duplicates + kept), "id", "key", "node", "content"
    )
    deduped_df = drop_near_duplicates(docs)
    assert (
        deduped_df.columns == docs.columns
        and rows(deduped_df, "doc_id", "text") == kept
    )


@pytest.mark.parametrize("broadcasts", [True, False], ids=["broadcast", "shuffled"])
def test_keeps_one_row_per_id_with_broadcast_or_shuffle_join(
    spark, monkeypatch, broadcasts
):
    session = spark.newSession()
    if not broadcasts:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        monkeypatch.setattr(
            near_duplicates, "broadcast_if_small", lambda lookup: lookup
        )
    entries = [
        (1, prose(40, 1)),
        (1, prose(40, 2)),
        (2, prose(40, 3)),
        (None, prose(40, 3)),
    ]
    entries += [(3, prose(40, 3))] * 2 + [(4, prose(40, 4))] * 3
    deduped_df = drop_near_duplicates(documents(session, entries))
    assert rows(deduped_df, "doc_id") == [(None,), (1,), (2,), (4,)]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
