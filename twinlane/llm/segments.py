"""Split a batch of texts into deduplicated word-like segments, so that each is tokenized only once."""

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SPACE = ord(" ")


class Segments(NamedTuple):
    """Dictionary-encoded segments. Text ``i`` is the concatenation of ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_segments(texts: pa.Array) -> Segments:
    """Split each text before every space that follows a visible character. Segments are never empty.

    In UTF-8, non-ASCII whitespace and the SentencePiece space marker start with byte C2, E1, E2 or E3. Texts are never
    split after a character with one of these lead bytes, which at worst leaves adjacent words in the same segment.
    """
    data, offsets = flatten_to_bytes(texts)
    space_offsets = np.flatnonzero(data == _SPACE)
    prev1, prev2, prev3 = (
        data.take(space_offsets - distance, mode="clip") for distance in (1, 2, 3)
    )
    after_visible = (
        (prev1 > _SPACE) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets[after_visible]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    encoded = segments.dictionary_encode()
    return Segments(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )
