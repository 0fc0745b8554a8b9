"""Parse the pieces, scores and normalisation rules from a SentencePiece ``.model`` file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

from sentencepiece import SentencePieceNormalizer

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Enum values and field numbers from the model file's protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
PIECE, TRAINER, NORMALISER = 1, 2, 3
TEXT, SCORE, KIND = 1, 2, 3
ALGORITHM, SPACE_AS_SUFFIX = 3, 24
CHARACTER_MAP = 2
LEADING_SPACE = 3
SQUEEZE_SPACES = 4


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model.

    ``pieces``, ``scores`` and ``kinds`` are indexed by token id. ``rules`` are string replacements applied before
    tokenisation.
    """

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    rules: dict[str, str]
    adds_leading_space: bool
    squeezes_spaces: bool
    space_ends_words: bool

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        content = Path(path).read_bytes()
        sections = list(_fields(content))
        entries = [
            dict(_fields(body))
            for field_number, body in sections
            if field_number == PIECE
        ]
        trainer, normaliser = (
            dict(_fields(dict(sections).get(field_number, b"")))
            for field_number in (TRAINER, NORMALISER)
        )
        has_rules = bool(normaliser.get(CHARACTER_MAP))
        return cls(
            pieces=[entry[TEXT].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(KIND, NORMAL) for entry in entries],
            algorithm=trainer.get(ALGORITHM, UNIGRAM),
            rules=(
                dict(SentencePieceNormalizer(model_proto=content).decompile())
                if has_rules
                else {}
            ),
            adds_leading_space=bool(normaliser.get(LEADING_SPACE, True)),
            squeezes_spaces=bool(normaliser.get(SQUEEZE_SPACES, True)),
            space_ends_words=bool(trainer.get(SPACE_AS_SUFFIX, False)),
        )

    def ids_of(self, kind: int) -> list[int]:
        return [
            piece_id
            for piece_id, piece_kind in enumerate(self.kinds)
            if piece_kind == kind
        ]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else (byte & 0x7F) | (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            yield field_number, stream.read(
                read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            )
