"""Exact intersection and union sizes for the shingle sets of a bounded number of texts.

Words and shingles are dictionary-encoded rather than hashed, so their IDs never collide.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class ShingleSets:
    """Shingle sets for UTF-8 ``texts``, each of which must contain at least one word.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``width`` words has one shingle.
    """

    def __init__(self, texts: pa.Array, width: int):
        lowercased = pa.array(
            [text.lower().strip() for text in texts.to_pylist()], pa.large_string()
        )
        words = pc.ascii_split_whitespace(lowercased)
        text_offsets = words.offsets.to_numpy()

        # Zero-pad each text so that the single shingle of a short text cannot equal a longer shingle.
        padded_ids = np.insert(
            _numbered(words.values) + 1, text_offsets[1:].repeat(width - 1), 0
        )
        self._shingles = padded_ids[: len(padded_ids) - width + 1]
        for offset in range(1, width):
            packed_ids = (
                self._shingles.astype(np.int64) << 32
                | padded_ids[offset : offset + len(self._shingles)]
            )
            self._shingles = _numbered(pa.array(packed_ids))

        self._starts = text_offsets[:-1] + np.arange(len(words)) * (width - 1)
        self._ends = self._starts + np.maximum(np.diff(text_offsets) - width + 1, 1)
        self._sets: dict[int, np.ndarray] = {}
        self._marks, self._marked = (
            np.zeros(self._shingles.max() + 1, bool),
            self._shingles[:0],
        )

    def overlap(self, left: int, right: int) -> tuple[int, int]:
        """Return the intersection and union sizes for two rows. Fastest when consecutive calls share ``left``."""
        left_set = self._set(left)
        right_set = self._set(right)
        if self._marked is not left_set:
            self._marks.put(self._marked, False)
            self._marks.put(left_set, True)
            self._marked = left_set
        intersection_size = int(np.count_nonzero(self._marks.take(right_set)))
        return intersection_size, len(left_set) + len(right_set) - intersection_size

    def _set(self, row: int) -> np.ndarray:
        if row not in self._sets:
            sorted_ids = np.sort(self._shingles[self._starts[row] : self._ends[row]])
            self._sets[row] = sorted_ids[
                np.append(True, sorted_ids[1:] != sorted_ids[:-1])
            ]
        return self._sets[row]


def _numbered(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()
