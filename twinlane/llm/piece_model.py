"""SentencePiece model file parser, with the normaliser implemented as a deterministic transducer."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_MARKER = "▁"


class PieceType(IntEnum):
    """Piece types, with the enum values used in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class Normaliser:
    """Text normaliser that applies the model's rewrite rules, then its whitespace handling.

    It is deterministic, so composing it with an input is equivalent to running it on that input.

    ``rules`` is a byte-level double-array trie of rule patterns, whose final states point into the NUL-terminated
    ``replacements``. As in ``Piece.text``, the output represents the space marker as a plain space.
    """

    rules: list[int]
    replacements: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise an array of non-null UTF-8 texts."""
        if self.rules:
            texts = pa.array(map(self._rewrite, texts.to_pylist()), pa.large_binary())
        texts = texts.cast(pa.large_string())
        if self.squeezes_spaces:
            texts = pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        texts = pc.replace_substring(texts, SPACE_MARKER, " ")
        if self.squeezes_spaces:
            texts = pc.utf8_rtrim(texts, " ")
        if self.adds_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return texts

    def _rewrite(self, text: bytes) -> bytes:
        """Apply the rewrite rules using leftmost-longest matching."""
        output, offset = bytearray(), 0
        while offset < len(text):
            end = offset + 1
            replacement = text[offset : offset + 1]
            state = self._arcs_of(0)
            for position in range(offset, len(text)):
                state ^= text[position]
                unit = self.rules[state]
                if not text[position] or unit & 0x800000FF != text[position]:
                    break
                state = self._arcs_of(state)
                if unit & 0x100:
                    start = self.rules[state] & 0x7FFFFFFF
                    end = position + 1
                    replacement = self.replacements[
                        start : self.replacements.index(0, start)
                    ]
            output += replacement
            offset = end
        return bytes(output)

    def _arcs_of(self, state: int) -> int:
        unit = self.rules[state]
        return state ^ (unit >> 10 << (8 if unit & 0x200 else 0))


@dataclass(frozen=True)
class PieceModel:
    pieces: list[Piece]
    merges_pairs: bool
    unknown_surface: str
    normaliser: Normaliser


def read_model(path: str) -> PieceModel:
    """Read a unigram or BPE model. Raises ValueError for variants that the transducer does not support."""
    # Field numbers follow SentencePiece's published protobuf schema.
    fields = list(_parse_protobuf_fields(Path(path).read_bytes()))
    trainer_spec, normaliser_spec = (
        dict(
            _parse_protobuf_fields(
                b"".join(value for n, value in fields if n == field_number)
            )
        )
        for field_number in (2, 3)
    )
    entries = (
        dict(_parse_protobuf_fields(value))
        for field_number, value in fields
        if field_number == 1
    )
    pieces = [
        Piece(
            entry[1].decode().replace(SPACE_MARKER, " "),
            entry.get(2, 0.0),
            PieceType(entry.get(3, PieceType.NORMAL)),
        )
        for entry in entries
    ]
    algorithm = {1: "unigram", 2: "bpe"}.get(trainer_spec.get(3, 1))
    if algorithm is None or any(
        piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
    ):
        raise ValueError(
            "only unigram and BPE models without user-defined or unused pieces are supported"
        )
    if trainer_spec.get(24) or any(
        " " in piece.text.lstrip(" ")
        for piece in pieces
        if piece.kind == PieceType.NORMAL
    ):
        raise ValueError("pieces must not go on from a word into the space after it")

    rule_table = normaliser_spec.get(2, b"")
    rules_end = 4 + int.from_bytes(rule_table[:4], "little")
    return PieceModel(
        pieces,
        merges_pairs=algorithm == "bpe",
        unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
        normaliser=Normaliser(
            rules=np.frombuffer(rule_table[4:rules_end], "<u4").tolist(),
            replacements=rule_table[rules_end:],
            adds_prefix=bool(normaliser_spec.get(3, True)),
            squeezes_spaces=bool(normaliser_spec.get(4, True)),
        ),
    )


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield ``(field_number, value)`` pairs from a protobuf message of varint, float and length-delimited fields."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        elif tag & 7 == 2:
            size, offset = _read_varint(message, offset)
            value = message[offset : offset + size]
            offset = offset + size
        elif tag & 7 == 5:
            value = struct.unpack_from("<f", message, offset)[0]
            offset = offset + 4
        else:
            raise ValueError("not a SentencePiece model")
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
