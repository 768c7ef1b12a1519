"""Tests for encoding and decoding, using the sentencepiece library as the reference."""

import hashlib
import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from orderweir.llm import pieces
from orderweir.llm.piece_model import load_piece_model
from orderweir.llm.queries import piece_round_trip
from tests.llm.corpus import documents, prose, stored, with_conflicting_columns
from tests.support import rows

FRAGMENTS = st.sampled_from(
    [" ", "  ", "▁", "a", "the", "=", "\n", "\r", "é", "😀", "<s>", "\0"]
)
TEXTS = st.text() | st.lists(FRAGMENTS, max_size=60).map("".join)


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def model(model_path):
    return load_piece_model(model_path)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, max_size=6))
def test_encoding_matches_sentencepiece(model, library, texts):
    encoded = pieces.encode_texts(model, pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [library.encode(text) for text in texts]


@settings(max_examples=300, deadline=None)
@given(
    lists=st.lists(st.lists(st.integers(0, 300) | st.integers(0, 31_999)), max_size=5)
)
def test_decoding_matches_sentencepiece(model, library, lists):
    decoded = pieces.decode_ids(model, pa.array(lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) if ids else "" for ids in lists]


def test_control_token_splits_multibyte_character(model, library):
    # Synthetic input: byte-fallback sequences with a control token inserted at each position.
    byte_sequences = [
        model.byte_ids[list(text.encode())].tolist() for text in ("\x80", "漢", "é😀é")
    ]
    id_lists = [
        [*ids[:pos], control_id, *ids[pos:]]
        for ids in byte_sequences
        for pos in range(len(ids) + 1)
        for control_id in (library.bos_id(), library.eos_id())
    ]
    decoded = pieces.decode_ids(model, pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_sample_digests_match_sentencepiece(spark, sample_dir, library):
    expected = []
    for doc in stored(sample_dir, "documents"):
        ids = library.encode(doc["text"])
        ids_csv = ",".join(map(str, ids))
        expected.append(
            (doc["doc_id"], len(ids), digest(ids_csv), digest(library.decode(ids)))
        )
    assert rows(piece_round_trip(spark, sample_dir)) == sorted(expected)


def test_edge_cases_and_long_words_round_trip(spark, library):
    texts = [None, "", " " * 20_001, "ab" * 10_000, "漢字" * 50_000, prose(200_000, 1)]
    texts.append(prose(5000, 2).replace(" ", ""))
    entries = [(None, "no id"), *enumerate(texts), (9, "twice"), (9, "twice")]
    encoded_df = pieces.encode_documents(
        with_conflicting_columns(documents(spark, entries), "ids", "id")
    )
    assert rows(encoded_df) == [(n, library.encode(text or "")) for n, text in entries]
    assert rows(pieces.decode_documents(encoded_df)) == [
        (n, text or "") for n, text in entries
    ]
    assert pieces.encode_documents(documents(spark, []), with_decoded=True).count() == 0


def test_decoding_skips_nulls_and_rejects_out_of_range_ids(spark, model, library):
    entries = [(1, None), (2, [None, *library.encode("hi")])]
    encoded_df = spark.createDataFrame(entries, "doc_id long, ids array<int>")
    assert rows(pieces.decode_documents(encoded_df)) == [(1, ""), (2, "hi")]
    with pytest.raises(ValueError, match="piece ids"):
        pieces.decode_ids(model, pa.array([[model.size]], pa.list_(pa.int32())))


def test_rejects_non_bpe_model(tmp_path):
    (tmp_path / "other.model").write_bytes(b"")
    with pytest.raises(ValueError, match="byte-pair"):
        load_piece_model(str(tmp_path / "other.model"))
