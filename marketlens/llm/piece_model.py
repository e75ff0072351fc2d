"""Read the pieces and settings from a SentencePiece BPE model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}"

# Protobuf field numbers of the model, piece, trainer and normalizer messages, in that order.
_PIECE, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_BPE_MODEL_TYPE = 2


class PieceKind(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceKind


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, where a piece's id is its index in ``pieces``.

    If ``leading_space`` is set, a space is prepended to each text.
    """

    pieces: tuple[Piece, ...]
    leading_space: bool
    unknown_surface: str

    def mergeable(self) -> dict[str, tuple[int, float]]:
        """Map the text of each normal piece to its id and score."""
        return {
            piece.text.replace(SPACE_SYMBOL, " "): (piece_id, piece.score)
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == PieceKind.NORMAL and " " not in piece.text
        }

    def user_defined(self) -> dict[str, int]:
        """Map the text of each user-defined piece to its id. These are never split or merged."""
        return {
            piece.text.replace(SPACE_SYMBOL, " "): piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == PieceKind.USER_DEFINED and " " not in piece.text
        }

    def byte_ids(self) -> dict[int, int]:
        """Map each byte value to the id of its byte fallback piece."""
        pieces = enumerate(self.pieces)
        return {
            _parse_byte_piece(piece): piece_id
            for piece_id, piece in pieces
            if piece.kind == PieceKind.BYTE
        }

    def surface(self, piece: Piece) -> bytes:
        """Return the bytes that a piece decodes to."""
        match piece.kind:
            case PieceKind.BYTE:
                return bytes([_parse_byte_piece(piece)])
            case PieceKind.CONTROL:
                return b""
            case PieceKind.UNKNOWN:
                return self.unknown_surface.encode()
        return piece.text.replace(SPACE_SYMBOL, " ").encode()


def read_piece_model(path: str) -> PieceModel:
    """Load a BPE model with byte fallback and identity normalization, as used by most LLMs.

    Raises ``ValueError`` for any other model, since encoding would produce incorrect ids.
    """
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    specs = (
        dict(fields).get(field_number, b"")
        for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    trainer, normalizer, denormalizer = (
        dict(_iter_protobuf_fields(spec)) for spec in specs
    )
    pieces = tuple(
        _piece(value) for field_number, value in fields if field_number == _PIECE
    )
    unsupported_checks = {
        "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "ends its words with the space": trainer.get(_SPACE_AS_SUFFIX),
        "rewrites characters": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "squeezes white space": normalizer.get(_SQUEEZE_SPACES, True),
        "does not mark spaces": not normalizer.get(_ESCAPE_SPACES, True),
        "has unused pieces": any(piece.kind == PieceKind.UNUSED for piece in pieces),
    }
    if errors := [
        reason
        for reason, is_unsupported in unsupported_checks.items()
        if is_unsupported
    ]:
        raise ValueError(f"the model {path} {' and '.join(errors)}")
    unknown_surface = trainer.get(
        _UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
    )
    return PieceModel(
        pieces, bool(normalizer.get(_DUMMY_PREFIX, True)), unknown_surface.decode()
    )


def _piece(message: bytes) -> Piece:
    fields = dict(_iter_protobuf_fields(message))
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceKind(fields.get(_KIND, PieceKind.NORMAL))
    )


def _parse_byte_piece(piece: Piece) -> int:
    return int(piece.text.strip("<>"), 16)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each protobuf field's number and value: an integer for varints, otherwise raw bytes."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] >= 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += size
            yield field_number, message[offset - size : offset]
