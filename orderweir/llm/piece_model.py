"""Load a SentencePiece BPE model file into lookup tables for encoding."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

SPACE_MARK = "▁"
NO_MERGE = np.iinfo(np.int32).max

# Field numbers and enum values from the model file's protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """An array-backed vocabulary. Its size is fixed by the model file, so it can be broadcast.

    A symbol is a piece id, or `size` plus the code point for an out-of-vocabulary character.
    """

    size: int
    characters: pd.Index
    character_ids: np.ndarray
    neighbours: pd.Index
    pairs: pd.Index
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.Array

    def symbols_of(self, code_points: np.ndarray) -> np.ndarray:
        """Map each code point to its symbol."""
        indices = self.characters.get_indexer(code_points)
        return np.where(
            indices < 0, self.size + code_points, self.character_ids[indices]
        )

    def can_touch(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of characters is adjacent in any piece."""
        return self.neighbours.get_indexer(_pair_key(left.astype(np.int64), right)) >= 0

    def merges_of(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol pair's rank (lowest merges first, or `NO_MERGE`) and merged id."""
        indices = self.pairs.get_indexer(_pair_key(left.astype(np.int64), right))
        return self.pair_ranks[indices], self.pair_ids[indices]

    def merge_of(self, left: int, right: int) -> tuple[int, int] | None:
        """Return the rank and merged id of a single pair, or None if it cannot be merged."""
        if _pair_key(left, right) not in self.pairs:
            return None
        index = self.pairs.get_loc(_pair_key(left, right))
        return int(self.pair_ranks[index]), int(self.pair_ids[index])


def load_piece_model(path: str) -> PieceModel:
    """Load a local model file, raising ValueError if this encoder does not support its settings."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    pieces = [
        dict(_iter_protobuf_fields(value))
        for number, value in fields
        if number == _PIECE
    ]
    trainer = dict(_iter_protobuf_fields(dict(fields).get(_TRAINER, b"")))
    texts = [piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces]
    types = [piece.get(_TYPE, _NORMAL) for piece in pieces]
    vocab = {
        text: piece_id
        for piece_id, text in enumerate(texts)
        if types[piece_id] == _NORMAL
    }
    _validate_model(
        trainer,
        dict(_iter_protobuf_fields(dict(fields).get(_NORMALIZER, b""))),
        types,
        vocab,
    )

    scores = np.array(
        [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
    )
    ranks = np.unique(-scores, return_inverse=True)[1]
    merges = {
        _pair_key(vocab[text[:split]], vocab[text[split:]]): piece_id
        for text, piece_id in vocab.items()
        for split in range(1, len(text))
        if text[:split] in vocab and text[split:] in vocab
    }
    bigrams = {
        _pair_key(ord(a), ord(b)) for text in vocab for a, b in zip(text, text[1:])
    }
    char_ids = {
        ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
    }
    byte_ids = {
        int(texts[i][1:-1], 16): i for i, kind in enumerate(types) if kind == _BYTE
    }
    return PieceModel(
        size=len(pieces),
        characters=pd.Index(list(char_ids), dtype=np.int32),
        character_ids=np.array(list(char_ids.values()), np.int32),
        neighbours=pd.Index(sorted(bigrams), dtype=np.int64),
        pairs=pd.Index(list(merges), dtype=np.int64),
        pair_ranks=np.append(ranks[list(merges.values())], NO_MERGE).astype(np.int32),
        pair_ids=np.array([*merges.values(), -1], np.int32),
        byte_ids=np.array([byte_ids[byte] for byte in range(256)], np.int32),
        surfaces=_build_decode_table(
            texts, types, trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        ),
    )


def _pair_key(left, right):
    return (left << 24) + right


def _build_decode_table(
    texts: list[str], types: list[int], unknown_surface: bytes
) -> pa.Array:
    """Build the id-to-bytes table. The second half holds the variants for a text's first piece."""

    def decode_piece(text: str, kind: int) -> bytes:
        if kind == _BYTE:
            return bytes([int(text[1:-1], 16)])
        return {_NORMAL: text.encode(), _UNKNOWN: unknown_surface, _CONTROL: b""}[kind]

    variants = [*texts, *(text.removeprefix(" ") for text in texts)]
    return pa.array(map(decode_piece, variants, types * 2), pa.large_binary())


def _validate_model(
    trainer: dict, normalizer: dict, types: list[int], vocab: dict[str, int]
) -> None:
    requirements = {
        "byte-pair encoding": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
        "byte fallback": trainer.get(_BYTE_FALLBACK),
        "no normalisation": not normalizer.get(_CHARACTER_MAP),
        "all spaces kept": not normalizer.get(_SQUEEZE_SPACES, True),
        "marked spaces": normalizer.get(_ESCAPE_SPACES, True),
        "a leading space": normalizer.get(_DUMMY_PREFIX, 1)
        and not trainer.get(_SPACE_AS_SUFFIX),
        "no user-defined or unused pieces": set(types)
        <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
        "no pieces across words": not any(" " in text.lstrip(" ") for text in vocab),
        "a piece for each character of a piece": set("".join(vocab)) <= vocab.keys(),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model must have: {', '.join(unmet)}")


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield a message's (field number, value) pairs: varints as ints, anything else as bytes."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            value |= (message[offset] & 127) << shift
            offset, shift = offset + 1, shift + 7
            if message[offset - 1] < 128:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += length
            yield field_number, message[offset - length : offset]
