"""A Bloom filter of benchmark n-grams, used in a single pass to rule out texts that cannot contain any of them."""

from collections.abc import Collection, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, shiftright
from xxhash import xxh3_64_intdigest

from twinlane.llm.suffix_automaton import normalised_words
from twinlane.llm.tasks import map_values

# Capped because the filter is broadcast. A fuller filter has more false positives, but never false negatives.
MAX_FILTER_BYTES = 128 << 20

# About 100 bits per n-gram. A text needs one lookup per word and n-gram size, so the false positive rate must be tiny.
_FILTER_BYTES_PER_ITEM_BYTE = 2
_NUM_HASHES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NgramBloomFilter:
    """A Bloom filter of the n-grams in ``items``. ``item_bytes`` is the total UTF-8 size of their ``text`` column.

    The bit array is built with an aggregation, so the items are never collected to the driver.
    """

    def __init__(self, items: DataFrame, item_bytes: int, window_words: int):
        spark, text = items.sparkSession, col("text")
        self._cells = np.zeros(
            min(item_bytes * _FILTER_BYTES_PER_ITEM_BYTE, MAX_FILTER_BYTES) // 8 + 1,
            np.uint64,
        )

        ngram_size = map_values(
            spark, partial(_get_ngram_size, window_words), text, "int"
        ).alias("width")
        self._widths = {
            row.width for row in items.select(ngram_size).distinct().collect()
        } - {0}

        bit_positions = map_values(
            spark,
            partial(_get_item_bit_positions, window_words, 64 * len(self._cells)),
            text,
            "array<bigint>",
        )
        bits_by_cell = items.select(explode(bit_positions).alias("bit")).groupBy(
            shiftright("bit", 6).alias("cell")
        )
        cell_masks = bits_by_cell.agg(
            expr("bit_or(shiftleft(1L, int(bit & 63))) AS mask")
        ).toArrow()
        self._cells[cell_masks["cell"].to_numpy()] = (
            cell_masks["mask"].to_numpy().view(np.uint64)
        )

    def screen(self, text: bytes) -> tuple[int, bool]:
        """Return the text's word count and whether it might contain a benchmark n-gram."""
        words = normalised_words(text)
        ngram_hashes = _hash_ngrams(words, self._widths)
        for hash_index in range(_NUM_HASHES):
            if not len(ngram_hashes):
                break
            bit_positions = _get_bit_positions(
                ngram_hashes, hash_index, 64 * len(self._cells)
            )
            ngram_hashes = ngram_hashes[
                self._cells[bit_positions >> 6] >> (bit_positions & 63) & 1 == 1
            ]
        return len(words), len(ngram_hashes) > 0


def _get_ngram_size(window_words: int, item: bytes) -> int:
    return min(len(normalised_words(item)), window_words)


def _get_item_bit_positions(window_words: int, size: int, item: bytes) -> np.ndarray:
    words = normalised_words(item)
    ngram_hashes = _hash_ngrams(words, [min(len(words), window_words)])
    return np.concatenate(
        [
            _get_bit_positions(ngram_hashes, hash_index, size)
            for hash_index in range(_NUM_HASHES)
        ]
    ).astype(np.int64)


def _hash_ngrams(words: Sequence[bytes], ngram_sizes: Collection[int]) -> np.ndarray:
    """Return a hash for every word n-gram whose length is in ``ngram_sizes``."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    ngram_hashes = np.zeros(len(words) + 1, np.uint64)
    hash_arrays = [word_hashes[:0]]
    for n in range(1, min(max(ngram_sizes, default=0), len(words)) + 1):
        ngram_hashes = (
            ngram_hashes[:-1] ^ ngram_hashes[:-1] >> 32 ^ word_hashes[n - 1 :]
        ) * _HASH_MULTIPLIER
        if n in ngram_sizes:
            hash_arrays.append(ngram_hashes)
    return np.concatenate(hash_arrays)


def _get_bit_positions(
    ngram_hashes: np.ndarray, hash_index: int, size: int
) -> np.ndarray:
    return (ngram_hashes + (ngram_hashes >> 32) * hash_index) % size
