"""SentencePiece encoding and decoding of a corpus. See ``piece_transducer`` for the algorithm."""

import re
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from twinlane.llm.columns import with_struct_fields
from twinlane.llm.piece_model import PieceType, Piece, PieceModel, read_model
from twinlane.llm.piece_transducer import PieceTransducer
from twinlane.llm.tasks import map_batches, to_valid_utf8

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add a ``piece_ids`` column by encoding each text with the model at ``model_path``, without BOS or EOS tokens.

    Null and empty texts encode to an empty list. Time and memory are linear in the text length. Rows are encoded
    independently, without a shuffle. Duplicate rows are preserved and any existing ``piece_ids`` is overwritten.
    """
    ids = map_batches(
        docs.sparkSession,
        _compile_transducer(model_path).encode_batch,
        to_valid_utf8(text),
        "array<int>",
    )
    return with_struct_fields(docs, struct(ids.alias("piece_ids")))


def decode_pieces(
    docs: DataFrame, model_path: str, piece_ids_col: str = "piece_ids"
) -> DataFrame:
    """Add a ``decoded`` column by decoding each list of ids to the normalised form of the original text.

    An empty list decodes to an empty string. A null list, or one containing a null or out-of-range id, decodes to
    null. Control pieces are skipped, and each byte piece outside a valid UTF-8 sequence decodes to U+FFFD.
    """
    decoder = PieceDecoder(read_model(model_path))
    decoded = map_batches(
        docs.sparkSession, decoder.decode_batch, col(piece_ids_col), "string"
    )
    return with_struct_fields(docs, struct(decoded.alias("decoded")))


def round_trip_pieces(
    docs: DataFrame, model_path: str, text: str = "text"
) -> DataFrame:
    """Equivalent to ``encode_pieces`` followed by ``decode_pieces``, with one Python worker per task instead of two."""
    round_trip_fn = partial(
        _encode_and_decode,
        _compile_transducer(model_path),
        PieceDecoder(read_model(model_path)),
    )
    return with_struct_fields(
        docs,
        map_batches(
            docs.sparkSession,
            round_trip_fn,
            to_valid_utf8(text),
            "piece_ids array<int>, decoded string",
        ),
    )


def _encode_and_decode(
    transducer: PieceTransducer, decoder: "PieceDecoder", texts: pa.Array
) -> pa.Array:
    ids = transducer.encode_batch(texts)
    return pa.StructArray.from_arrays(
        [ids, decoder.decode_batch(ids)], ["piece_ids", "decoded"]
    )


@lru_cache(maxsize=4)
def _compile_transducer(model_path: str) -> PieceTransducer:
    return PieceTransducer(read_model(model_path))


class PieceDecoder:
    """Two-state transducer from piece ids to text. The start state strips the prefix space added by the normaliser."""

    def __init__(self, model: PieceModel):
        def get_surface(piece: Piece) -> bytes:
            if piece.kind == PieceType.BYTE:
                return bytes.fromhex(piece.text[3:5])
            return (
                {PieceType.CONTROL: "", PieceType.UNKNOWN: model.unknown_surface}
                .get(piece.kind, piece.text)
                .encode()
            )

        normaliser = model.normaliser
        prefix = b" " if normaliser.adds_prefix or normaliser.squeezes_spaces else b""
        surfaces = [get_surface(piece) for piece in model.pieces]
        start_surfaces = [
            surface.removeprefix(prefix) if piece.kind == PieceType.NORMAL else surface
            for piece, surface in zip(model.pieces, surfaces)
        ]
        self._size = len(surfaces)
        self._surfaces = pa.array([*surfaces, None, *start_surfaces, None], pa.binary())
        self._leaves_start = np.array(
            [
                *map(bool, start_surfaces if normaliser.squeezes_spaces else surfaces),
                True,
            ]
        )

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._size)
        offsets = np.concatenate(
            [[0], np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())]
        )
        positions, ends = offsets[:-1], offsets[1:]
        while len(positions):
            positions, ends = positions[positions < ends], ends[positions < ends]
            in_start_state = ~self._leaves_start[ids[positions]]
            ids[positions] += self._size + 1
            positions = positions[in_start_state] + 1
            ends = ends[in_start_state]
        surface_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self._surfaces.take(ids), mask=id_lists.is_null()
        )
        texts = pc.binary_join(surface_lists, b"").to_pylist()
        return pa.array(
            [None if text is None else _decode_utf8(text) for text in texts],
            pa.string(),
        )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))
