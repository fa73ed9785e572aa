"""MinHash signatures over word shingles, with a sequential Bayesian test for pruning candidate pairs.

The test follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search"
(VLDB 2012), using the variant that verifies the remaining candidates with an exact comparison.
"""

import math
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

HASHES_PER_BATCH = 32

_BAND_ROWS = range(4, 17)
_SHINGLES_PER_STEP = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


class MinHash:
    """MinHash LSH scheme whose false negative rate for pairs at ``threshold`` is at most ``miss_probability``.

    The error budget is split evenly between banding and pruning. Bands use as many rows as ``max_hashes`` allows,
    since longer bands produce fewer false positive candidates. Signatures store one byte per minimum hash value.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        miss_probability: float = 1e-6,
        max_hashes: int = 320,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < miss_probability < 1:
            raise ValueError(
                "need shingle_words >= 1, 0 < threshold <= 1 and 0 < miss_probability < 1"
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        capped_threshold = min(threshold, 0.99)

        log_miss = math.log(miss_probability / 2)
        band_configs = [
            (rows, math.ceil(log_miss / math.log1p(-(capped_threshold**rows))))
            for rows in _BAND_ROWS
        ]
        valid_configs = [
            (rows, bands) for rows, bands in band_configs if rows * bands <= max_hashes
        ]
        if not valid_configs:
            raise ValueError(
                f"this threshold and miss probability need max_hashes >= {math.prod(band_configs[0])}"
            )
        self.rows, self.bands = valid_configs[-1]

        n_batches = math.ceil(self.rows * self.bands / HASHES_PER_BATCH)
        seeds = (
            xxh3_64_intdigest(hash_index.to_bytes(4))
            for hash_index in range(n_batches * HASHES_PER_BATCH)
        )
        self._multipliers = np.array([seed >> 32 | 1 for seed in seeds], np.uint32)

        # One-byte hashes also collide by chance. The factor 1 - match_rate turns a posterior bound into a miss rate bound.
        match_rate = capped_threshold + (1 - capped_threshold) / 256
        min_posterior = miss_probability / 2 / n_batches * (1 - match_rate)
        self.least_matches = [
            _min_required_matches(
                HASHES_PER_BATCH * (batch_index + 1), match_rate, min_posterior
            )
            for batch_index in range(n_batches)
        ]

    def sketch(self, text: bytes) -> tuple[int, bytes]:
        """Return the distinct shingle count and the MinHash signature of ``text``.

        Text with fewer than ``shingle_words`` words forms a single shingle. Text with no words yields ``(0, b"")``.
        """
        words = split_words(text)
        if not words:
            return 0, b""
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        shingle_size = min(self.shingle_words, len(words))
        shingles = np.zeros(len(words) - shingle_size + 1, np.uint64)
        for offset in range(shingle_size):
            shingles = (
                shingles ^ shingles >> 32 ^ word_hashes[offset : offset + len(shingles)]
            ) * _HASH_MULTIPLIER
        shingles.sort()
        distinct_shingles = shingles[np.append(True, shingles[1:] != shingles[:-1])]

        keys = (distinct_shingles >> 32).astype(np.uint32) | 1
        min_hashes = np.full(len(self._multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(keys), _SHINGLES_PER_STEP):
            permuted = np.multiply.outer(
                keys[start : start + _SHINGLES_PER_STEP], self._multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return (
            len(distinct_shingles),
            (min_hashes * _HASH_MULTIPLIER >> 56).astype(np.uint8).tobytes(),
        )

    def reaches_threshold(self, intersection_size, union_size):
        """Return whether the Jaccard similarity is at least the threshold. Accepts integers or integer arrays."""
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def prune(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the ``pairs`` (row indices into ``signatures``) that pass the Bayesian test after every hash batch."""
        match_counts = np.zeros(len(pairs), np.uint64)
        for batch_index, min_matches in enumerate(self.least_matches):
            if not len(pairs):
                break
            batch = signatures[
                :, batch_index * HASHES_PER_BATCH : (batch_index + 1) * HASHES_PER_BATCH
            ]
            match_counts += _count_true_per_row(np.equal(*batch.take(pairs.T, axis=0)))
            keep_mask = match_counts >= min_matches
            if not keep_mask.all():
                pairs = pairs.compress(keep_mask, axis=0)
                match_counts = match_counts.compress(keep_mask)
        return pairs

    def first_met_in(
        self, bands: np.ndarray, signatures: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Deduplicate ``pairs`` by dropping those that match in an earlier band. ``bands`` holds each row's current band."""
        max_band = int(bands.max())
        if not max_band or not len(pairs):
            return pairs
        prefix_buffer = pa.py_buffer(signatures[:, : max_band * self.rows].tobytes())
        band_keys = pa.Array.from_buffers(
            pa.binary(self.rows), len(signatures) * max_band, [None, prefix_buffer]
        )
        for band, buckets in enumerate(
            band_keys.dictionary_encode().indices.to_numpy().reshape(-1, max_band).T
        ):
            pairs = pairs.compress(
                np.not_equal(*buckets.take(pairs).T)
                | (bands.take(pairs[:, 0]) <= band),
                axis=0,
            )
        return pairs


def _count_true_per_row(flags: np.ndarray) -> np.ndarray:
    """Count the true values in each row of ``HASHES_PER_BATCH`` flags, eight at a time.

    The multiplication sums the bytes of a uint64 into its most significant byte.
    """
    return sum(flags.view(np.uint64).T) * np.uint64(0x0101010101010101) >> 56


def _min_required_matches(
    n_hashes: int, match_rate: float, min_posterior: float
) -> int:
    """Return the smallest match count for which P(true rate >= ``match_rate``) is at least ``min_posterior``.

    With a uniform prior, ``m`` matches give the posterior Beta(m + 1, n_hashes - m + 1). Its mass above
    ``match_rate`` equals the probability of at most ``m`` successes in ``n_hashes + 1`` trials at that rate.
    """
    trials = n_hashes + 1
    binomial_pmf = (
        math.exp(
            math.log(math.comb(trials, m))
            + m * math.log(match_rate)
            + (trials - m) * math.log1p(-match_rate)
        )
        for m in range(trials)
    )
    return sum(posterior < min_posterior for posterior in accumulate(binomial_pmf))
