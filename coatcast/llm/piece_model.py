"""Parse the vocabulary and settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Marker that represents a space in pieces.
SPACE = "▁"

# Enum values for piece types and model types in the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
_UNIGRAM, _BPE = 1, 2


class PieceModel(NamedTuple):
    pieces: list[str]
    scores: np.ndarray
    kinds: np.ndarray
    is_bpe: bool
    adds_leading_space: bool

    def ids_of_kind(self, kind: int) -> np.ndarray:
        return np.flatnonzero(self.kinds == kind)


def parse_model(model_proto: bytes) -> PieceModel:
    """Parse a unigram or BPE model.

    Raises ValueError for other model types, unused pieces, or user-defined pieces in a unigram model.
    """
    fields = list(_fields(model_proto))
    entries = [dict(_fields(value)) for number, value in fields if number == 1]
    trainer, normaliser = (
        dict(_fields(b"".join(value for n, value in fields if n == number)))
        for number in (2, 3)
    )
    model = PieceModel(
        pieces=[entry[1].decode() for entry in entries],
        scores=np.array(
            [struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries]
        ),
        kinds=np.array([entry.get(3, NORMAL) for entry in entries]),
        is_bpe=trainer.get(3) == _BPE,
        adds_leading_space=bool(normaliser.get(3, 1)),
    )
    if trainer.get(3, _UNIGRAM) not in (_UNIGRAM, _BPE) or UNUSED in model.kinds:
        raise ValueError(
            "Only unigram and BPE models without unused pieces are supported."
        )
    if USER_DEFINED in model.kinds and not model.is_bpe:
        raise ValueError("User-defined pieces are supported in BPE models only.")
    return model


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while (byte := message[offset]) & 0x80:
            value, shift, offset = value | (byte & 0x7F) << shift, shift + 7, offset + 1
        offset += 1
        return value | byte << shift

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
