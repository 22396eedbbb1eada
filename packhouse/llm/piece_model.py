"""Parse a SentencePiece model protobuf and convert it for use with the tokenizers library."""

import enum
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers

SPACE_MARKER = "\u2581"

# Field numbers from the public sentencepiece_model.proto schema, grouped by message.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE = 3
_WHITESPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACE = 4
_ESCAPE_WHITESPACE = 5
_UNIGRAM, _BPE = 1, 2

# Protobuf wire types, and the sizes in bytes of the fixed-width types.
_VARINT, _LENGTH_DELIMITED = 0, 2
_WIRE_TYPE_WIDTHS = {1: 8, 5: 4}


class PieceType(enum.IntEnum):
    """The type of a SentencePiece vocabulary entry."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings needed to encode and decode with a unigram or BPE model."""

    pieces: tuple[Piece, ...]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_whitespace: bool

    @classmethod
    def parse(cls, proto: bytes) -> "PieceModel":
        """Parse a serialised model. Raise ValueError if it cannot be converted exactly."""
        fields = list(_fields(proto))
        trainer, normalizer = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        pieces = tuple(
            _piece(dict(_fields(value)))
            for field_number, value in fields
            if field_number == _PIECES
        )
        if not pieces or trainer.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE):
            raise ValueError(
                "only unigram and byte-pair SentencePiece models are supported"
            )
        if trainer.get(_WHITESPACE_AS_SUFFIX) or not normalizer.get(
            _ESCAPE_WHITESPACE, True
        ):
            raise ValueError(
                "only models that mark a space before its word are supported"
            )
        if any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        return cls(
            pieces=pieces,
            is_unigram=trainer.get(_MODEL_TYPE, _UNIGRAM) == _UNIGRAM,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " \u2047 ".encode()).decode(),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            add_dummy_prefix=bool(normalizer.get(_ADD_DUMMY_PREFIX, True)),
            remove_extra_whitespace=bool(
                normalizer.get(_REMOVE_EXTRA_WHITESPACE, True)
            ),
        )

    @property
    def words_are_independent(self) -> bool:
        """Whether text can be split at the space after any word and the segments encoded independently."""
        spans_words = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        return (
            self.add_dummy_prefix
            and not spans_words
            and (self.remove_extra_whitespace or not self.character_map)
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that produces this model's token ids. Control piece names are treated as plain text."""
        tokenizer = Tokenizer(
            self._unigram() if self.is_unigram else self._byte_pairs()
        )
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.remove_extra_whitespace:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {SPACE_MARKER}]+\z"), "")
            )
        if self.add_dummy_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        tokenizer.normalizer = normalizers.Sequence(
            [*steps, normalizers.Replace(" ", SPACE_MARKER)]
        )
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        special = {PieceType.CONTROL: "", PieceType.UNKNOWN: self.unknown_surface}
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == PieceType.BYTE
                else special.get(kind, text.replace(SPACE_MARKER, " ")).encode()
            )
            for text, _, kind in self.pieces
        ]

    @property
    def unknown_id(self) -> int:
        """The token id used for out-of-vocabulary input."""
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    def _unigram(self) -> models.Unigram:
        # The normaliser replaces every space, so a name prefixed with one can never match. Byte pieces must keep
        # their names, so they are scored below the character-by-character tokenisation of those names.
        min_score = 8 * min(-1.0, *(piece.score for piece in self.pieces))
        vocabulary = [
            (
                (text, score)
                if kind == PieceType.NORMAL
                else (text if kind == PieceType.BYTE else f" {text}", min_score)
            )
            for text, score, kind in self.pieces
        ]
        return models.Unigram(vocabulary, self.unknown_id, self.byte_fallback)

    def _byte_pairs(self) -> models.BPE:
        """Build a BPE model that merges any two pieces forming a third, by highest score, then longest left piece."""
        scores = {
            text: score for text, score, kind in self.pieces if kind == PieceType.NORMAL
        }
        splits = (
            (text[:pos], text[pos:]) for text in scores for pos in range(1, len(text))
        )
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
        vocabulary = {
            piece.text: token_id for token_id, piece in enumerate(self.pieces)
        }
        unk_token = self.pieces[self.unknown_id].text
        return models.BPE(
            vocabulary,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    return Piece(
        fields[_PIECE_TEXT].decode(),
        score,
        PieceType(fields.get(_PIECE_KIND, PieceType.NORMAL)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == _VARINT:
            value, pos = _read_varint(message, pos)
        elif tag & 7 == _LENGTH_DELIMITED or tag & 7 in _WIRE_TYPE_WIDTHS:
            size, pos = (
                (_WIRE_TYPE_WIDTHS[tag & 7], pos)
                if tag & 7 in _WIRE_TYPE_WIDTHS
                else _read_varint(message, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        else:
            raise ValueError("not a SentencePiece model file")
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[pos : pos + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, pos + i + 1
    raise ValueError("not a SentencePiece model file")
