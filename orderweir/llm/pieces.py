"""SentencePiece encoding and decoding using vectorised merge rounds, with no shuffle.

Each task processes a megabyte of text at a time and flattens its distinct words into one symbol
array. Each round finds every word's best-ranked pair with a segmented minimum, merges the leftmost
such pair in all words at once, and compacts the array, removing words with no mergeable pair.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from pyspark.sql.types import StructType

from orderweir.llm import arrays
from orderweir.llm.frames import limit_arrow_batches, text_or_empty
from orderweir.llm.piece_model import NO_MERGE, SPACE_MARK, PieceModel, load_piece_model

MODEL_FILE = "piece_bpe_32k.model"

# A word needs one round per merge, so a very long word would take quadratic time. After this many
# rounds, remaining words fall back to a heap, which applies the same merges in the same order.
MAX_MERGE_ROUNDS = 128


def encode_documents(
    docs: DataFrame,
    model_path: str | None = None,
    *,
    with_decoded: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id of every input row and its piece `ids`, without BOS or EOS tokens.

    `with_decoded` adds `decoded`, the text that these ids decode to. The model defaults to
    `MODEL_FILE` under `$TOKENIZER_DIR`, and the file is only needed on the driver.

    Texts are never truncated; a null or empty text yields no ids. Null ids and duplicate rows
    pass through, empty input returns no rows, and other columns are ignored.
    """
    model = _load_model(model_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            columns = {"id": batch["id"], "ids": encode_texts(model, batch["text"])}
            if with_decoded:
                columns["decoded"] = decode_ids(model, columns["ids"])
            yield pa.record_batch(columns)

    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    output_fields = StructType.fromDDL(
        "ids array<int>" + ", decoded string" * with_decoded
    )
    encoded = texts.mapInArrow(
        encode_batches, StructType([texts.schema["id"], *output_fields])
    )
    return encoded.withColumnRenamed("id", id_col)


def decode_documents(
    encoded: DataFrame,
    model_path: str | None = None,
    *,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Return the id of every input row and the text `decoded` from its piece ids.

    Null lists, null pieces and control pieces decode to an empty string, and each invalid UTF-8
    byte to U+FFFD. An out-of-vocabulary piece id fails the job.
    """
    model = _load_model(model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = decode_ids(model, batch["ids"])
            yield pa.record_batch({"id": batch["id"], "decoded": decoded})

    limit_arrow_batches(encoded.sparkSession)
    ids = coalesce(array_compact(ids_col), array()).cast("array<int>")
    id_lists = encoded.select(col(id_col).alias("id"), ids.alias("ids"))
    schema = StructType([id_lists.schema["id"]]).add("decoded", "string")
    return id_lists.mapInArrow(decode_batches, schema).withColumnRenamed("id", id_col)


def encode_texts(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Encode a batch of texts, splitting them into words at the start of each run of spaces."""
    data, offsets = arrays.to_byte_buffers(pc.replace_substring(texts, SPACE_MARK, " "))
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
    offsets = offsets + arrays.lengths_to_offsets(is_nonempty)

    is_word_start = data == ord(" ")
    is_word_start[1:] &= data[:-1] != ord(" ")
    is_word_start[offsets[:-1][is_nonempty]] = True
    word_offsets = np.append(np.flatnonzero(is_word_start), len(data))
    words = arrays.from_byte_buffers(data, word_offsets).dictionary_encode()

    encoded = _encode_words(model, words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(
        encoded.offsets.take(np.searchsorted(word_offsets, offsets)), encoded.values
    )


def decode_ids(model: PieceModel, id_lists: pa.ListArray) -> pa.Array:
    """Decode a batch of id lists, stripping the leading space added during encoding."""
    ids = id_lists.flatten().to_numpy().copy()
    if len(ids) and not 0 <= ids.min() <= ids.max() < model.size:
        raise ValueError(f"piece ids must be from 0 to {model.size - 1}")
    offsets = arrays.lengths_to_offsets(id_lists.value_lengths().to_numpy())
    is_visible = pc.binary_length(model.surfaces).to_numpy() > 0

    # A character cannot span a control piece, so map a continuation byte after one to invalid 0xFF.
    after_control = np.flatnonzero(~is_visible[ids[:-1]]) + 1
    is_continuation = np.isin(ids[after_control], model.byte_ids[0x80:0xC0])
    ids[after_control[is_continuation]] = model.byte_ids[0xFF]

    visible_idx = np.append(np.flatnonzero(is_visible[ids]), len(ids))
    first_visible_idx = visible_idx[np.searchsorted(visible_idx, offsets[:-1])]
    ids[first_visible_idx[first_visible_idx < offsets[1:]]] += model.size

    data, piece_offsets = arrays.to_byte_buffers(model.surfaces.take(ids))
    texts = arrays.from_byte_buffers(data, piece_offsets[offsets])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (text.decode(errors="surrogateescape") for text in texts.to_pylist())
        return pa.array([re.sub(r"[\udc80-\udcff]", "�", text) for text in escaped])


def _load_model(model_path: str | None) -> PieceModel:
    return load_piece_model(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )


def _encode_words(model: PieceModel, words: pa.Array) -> pa.ListArray:
    """Encode words by writing each piece's id at its starting byte position."""
    data, offsets = arrays.to_byte_buffers(words)
    positions = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.int32)

    # Also split between characters that are never adjacent in a piece, as no merge can span them.
    is_word_start = np.zeros(len(data), bool)
    is_word_start[offsets[:-1]] = True
    is_segment_start = is_word_start[positions]
    is_segment_start[1:] |= ~model.can_touch(code_points[:-1], code_points[1:])
    lengths = np.diff(np.flatnonzero(is_segment_start), append=len(positions))

    ids = np.full(len(data), -1, np.int32)
    symbols = model.symbols_of(code_points)
    is_oov = symbols >= model.size
    oov_idx = arrays.concat_ranges(
        positions[is_oov], np.diff(positions, append=len(data))[is_oov]
    )
    for done_positions, done_symbols in _run_merge_rounds(
        model, symbols, positions, lengths
    ):
        ids[done_positions] = done_symbols
    ids[oov_idx] = model.byte_ids[data[oov_idx]]
    id_offsets = arrays.lengths_to_offsets(ids >= 0)[offsets].astype(np.int32)
    return pa.ListArray.from_arrays(id_offsets, ids[ids >= 0])


def _run_merge_rounds(
    model: PieceModel, symbols: np.ndarray, positions: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply BPE merges, yielding the byte positions and symbols of words once fully merged.

    `ranks[i]` and `pair_ids[i]` describe the merge of symbol `i` with the next one in its word.
    """
    ranks, pair_ids = model.merges_of(symbols, np.roll(symbols, -1))
    for _ in range(MAX_MERGE_ROUNDS):
        if not len(lengths):
            return
        offsets = arrays.lengths_to_offsets(lengths)
        ranks[offsets[1:] - 1] = NO_MERGE
        packed_keys = (ranks.astype(np.int64) << 32) | np.arange(len(ranks))
        best_keys = np.minimum.reduceat(packed_keys, offsets[:-1])
        has_merge = (best_keys >> 32) != NO_MERGE
        keep_mask = np.repeat(has_merge, lengths)
        done_idx = np.flatnonzero(~keep_mask)
        yield positions[done_idx], symbols[done_idx]

        merge_idx = best_keys[has_merge] & 0xFFFFFFFF
        symbols[merge_idx] = pair_ids[merge_idx]
        keep_mask[merge_idx + 1] = False
        keep_idx = np.flatnonzero(keep_mask)
        symbols = symbols[keep_idx]
        positions = positions[keep_idx]
        ranks = ranks[keep_idx]
        pair_ids = pair_ids[keep_idx]
        lengths = lengths[has_merge] - 1
        new_idx = (
            merge_idx
            - offsets[:-1][has_merge]
            + arrays.lengths_to_offsets(lengths)[:-1]
        )
        for left in (new_idx - 1, new_idx):
            next_symbols = symbols.take(left + 1, mode="wrap")
            ranks[left], pair_ids[left] = model.merges_of(symbols[left], next_symbols)

    for start, length in zip(arrays.lengths_to_offsets(lengths), lengths):
        word_slice = slice(start, start + length)
        yield positions[word_slice], _merge_from_heap(
            model, symbols[word_slice].tolist()
        )


def _merge_from_heap(model: PieceModel, symbols: list[int]) -> list[int]:
    """Apply one word's remaining merges, leaving -1 where a symbol merged into its predecessor."""
    num_symbols = len(symbols)
    prev_idx = list(range(-1, num_symbols))
    next_idx = list(range(1, num_symbols + 1))
    heap = []

    def push_candidate(left: int) -> None:
        if left >= 0 and next_idx[left] < num_symbols:
            pair = symbols[left], symbols[next_idx[left]]
            if merge := model.merge_of(*pair):
                heapq.heappush(heap, (merge[0], left, next_idx[left], pair, merge[1]))

    for left in range(num_symbols):
        push_candidate(left)
    while heap:
        _, left, right, pair, merged_id = heapq.heappop(heap)
        if (symbols[left], symbols[right]) == pair:
            symbols[left], symbols[right] = merged_id, -1
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            push_candidate(prev_idx[left])
            push_candidate(left)
    return symbols
