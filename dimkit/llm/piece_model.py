"""Parse a SentencePiece model file into its pieces, scores and normalisation settings."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from typing import NamedTuple

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECE = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_SPELLING, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_TRIMS_SPACES = 4
_MARKS_SPACES = 5
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. ``surface`` holds the bytes that the piece decodes to."""

    surface: bytes
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model.

    A piece's id is its index in ``pieces``. The algorithm is BPE if ``merges`` is true, and unigram otherwise.
    """

    pieces: tuple[Piece, ...]
    merges: bool
    character_map: bytes
    adds_space: bool
    trims_spaces: bool

    @classmethod
    def from_bytes(cls, content: bytes) -> PieceModel:
        """Parse a serialised model. Raises ``ValueError`` if it uses a feature the transducer does not support."""
        model_fields = list(_iter_protobuf_fields(content))
        specs = (
            dict(model_fields).get(number, b"")
            for number in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        trainer, normaliser, denormaliser = (
            dict(_iter_protobuf_fields(spec)) for spec in specs
        )
        unk_surface = trainer.get(
            _UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
        )
        pieces = tuple(
            _parse_piece(dict(_iter_protobuf_fields(value)), unk_surface)
            for number, value in model_fields
            if number == _PIECE
        )
        algorithm = trainer.get(_ALGORITHM, _UNIGRAM)
        unsupported_features = {
            "an algorithm other than BPE or unigram": algorithm not in (_UNIGRAM, _BPE),
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "unmarked spaces": not normaliser.get(_MARKS_SPACES, True),
            "a character map for decoding": denormaliser.get(_CHARACTER_MAP),
            "user-defined or unused pieces": any(
                piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED)
                for piece in pieces
            ),
        }
        if found := [
            feature for feature, present in unsupported_features.items() if present
        ]:
            raise ValueError(f"cannot compile a model with {', '.join(found)}")
        adds_space, trims_spaces = (
            bool(normaliser.get(flag, True)) for flag in (_ADDS_SPACE, _TRIMS_SPACES)
        )
        return cls(
            pieces,
            algorithm == _BPE,
            normaliser.get(_CHARACTER_MAP, b""),
            adds_space,
            trims_spaces,
        )


def _parse_piece(fields: dict[int, int | bytes], unk_surface: bytes) -> Piece:
    kind = PieceType(fields.get(_KIND, PieceType.NORMAL))
    raw_piece = fields[_SPELLING]
    if kind is PieceType.BYTE:
        surface = bytes([int(raw_piece.strip(b"<>"), 16)])
    else:
        surface = {PieceType.UNKNOWN: unk_surface, PieceType.CONTROL: b""}.get(
            kind, raw_piece.replace(SPACE_MARK.encode(), b" ")
        )
    return Piece(surface, struct.unpack("<f", fields.get(_SCORE, bytes(4)))[0], kind)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
            if wire_type
            else read_varint()
        )
