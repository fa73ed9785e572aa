"""Count byte-level BPE tokens without materializing them."""

import json
import re
import sys
from functools import cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from tokenizers import Regex, pre_tokenizers

from twinlane.llm.columns import with_struct_fields
from twinlane.llm.segments import split_segments
from twinlane.llm.tasks import map_batches, to_valid_utf8

# Entry and word length (in characters) limits keep each worker's token count cache to about 100 MB.
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 32


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the token count of each text under the ``tokenizers`` JSON file at ``tokenizer_path``.

    No special tokens are added, and each one already in the text counts as one token. Null or empty text has 0 tokens.
    A word of ``n`` bytes takes ``O(n log n)`` time, so very long texts are safe even without spaces. Rows are
    processed independently, without a shuffle. Duplicate rows are kept, and an existing ``n_tokens`` is overwritten.
    """
    counts = map_batches(
        docs.sparkSession,
        TokenCounter(tokenizer_path).count_batch,
        to_valid_utf8(text),
        "bigint",
    )
    return with_struct_fields(docs, struct(counts.alias("n_tokens")))


class TokenCounter:
    """Counts tokens using a tokenizer's merge ranks and pre-tokenization rules."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_bytes())
        _validate_byte_level_bpe(config)
        vocabulary = config["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._byte_symbols = [vocabulary[char] for char in _build_byte_alphabet()]
        self._merges = [{} for _ in range(max(vocabulary.values()) + 1)]
        for rank, (left, right) in enumerate(pairs):
            self._merges[vocabulary[left]][vocabulary[right]] = (
                rank,
                vocabulary[left + right],
            )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._word = _build_word_pattern()
        self._known: dict[str, int] = {}

    def count_batch(self, texts: pa.Array) -> pa.Array:
        segments = split_segments(texts)
        distinct_segments = segments.distinct.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        counts = np.fromiter(
            map(self._count_segment, distinct_segments),
            np.int64,
            len(distinct_segments),
        )
        cumulative_counts = np.concatenate([[0], np.cumsum(counts[segments.codes])])
        return pa.array(np.diff(cumulative_counts[segments.bounds]))

    def _count_segment(self, segment: str) -> int:
        parts = self._special.split(segment)
        cached_counts = self._known
        total = len(parts) - 1
        for part in parts:
            for word in self._word.findall(part):
                total += cached_counts.get(word) or self._count_word(word)
        return total

    def _count_word(self, word: str) -> int:
        word_bytes = word.encode()
        count = len(word_bytes) - self._count_merges(word_bytes)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self._known) >= _MAX_CACHED_WORDS:
                self._known.clear()
            self._known[word] = count
        return count

    def _count_merges(self, word_bytes: bytes) -> int:
        """Repeatedly merge the lowest-ranked adjacent pair, leftmost first, and return the number of merges.

        The symbols form a doubly linked list with a shared None sentinel at both ends. Each heap entry
        records its two symbols and is skipped as stale if either has since been merged.
        """
        merges, size = self._merges, len(word_bytes)
        symbols = [*map(self._byte_symbols.__getitem__, word_bytes), None]
        next_links = list(range(1, size + 2))
        prev_links = list(range(-1, size))
        heap = [
            (merge[0], pos, left, right, merge[1])
            for pos, left, right in zip(range(size), symbols, symbols[1:])
            if (merge := merges[left].get(right))
        ]
        heapify(heap)
        num_merges = 0
        while heap:
            _, pos, left, right, merged = heappop(heap)
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            num_merges += 1
            symbols[pos], symbols[right_pos] = merged, None
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if merge := merges[merged].get(right := symbols[next_pos]):
                heappush(heap, (merge[0], pos, merged, right, merge[1]))
            if (left := symbols[prev_pos]) is not None and (
                merge := merges[left].get(merged)
            ):
                heappush(heap, (merge[0], prev_pos, left, merged, merge[1]))
        return num_merges


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
        *(" " in token["content"] for token in config["added_tokens"]),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer, affixes or dropout can be counted"
        )


def _build_byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte. Visible bytes map to themselves, the rest to U+0100 onwards."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


@cache
def _build_word_pattern() -> re.Pattern:
    """Build the byte-level split regex, with character classes from the Unicode version ``tokenizers`` uses."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))

    def expand_char_class(char_class: str) -> str:
        runs = pre_tokenizers.Split(
            Regex(f"[^{char_class}]+"), "removed"
        ).pre_tokenize_str(all_chars)
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run, _ in runs)

    letter, digit, whitespace = map(expand_char_class, (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{whitespace}{letter}{digit}]+"
        f"|[{whitespace}]+(?![^{whitespace}])|[{whitespace}]+"
    )
