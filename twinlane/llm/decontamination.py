"""Detect and remove benchmark passages in training documents using a suffix automaton."""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from twinlane.llm.columns import text_or_empty, unwrap_row, with_struct_fields
from twinlane.llm.suffix_automaton import WORD, SuffixAutomaton, normalised_words
from twinlane.llm.tasks import map_values, to_valid_utf8
from twinlane.llm.window_filter import NgramBloomFilter
from twinlane.operators.joins import null_safe_left_join
from twinlane.sources.scratch import materialize

# A benchmark block of this size produces an automaton of about 150 MB in each Python worker.
BLOCK_BYTES = 2 << 20

_RESULT_SCHEMA = """
    n_words bigint, n_hit bigint, longest_match bigint, spans array<array<bigint>>, item_ids array<string>,
    clean_text string"""


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    max_coverage: float = 0.05,
    block_bytes: int = BLOCK_BYTES,
    with_longest_match: bool = True,
) -> DataFrame:
    """Match each ``text`` in ``docs`` against the ``(item_id, text)`` items in ``benchmark``.

    Matching ignores ASCII case and ASCII punctuation. A word is a hit if it is part of an n-gram of ``ngram_size``
    words shared with an item, or of a complete match of a shorter item. The following columns are added:

    * ``n_words``, ``n_hit``: word and hit counts; ``longest_match``: the most consecutive words shared with one item
    * ``spans``: the hits as disjoint word ranges ``[start, end)``; ``item_ids``: matched item IDs, as sorted strings
    * ``clean_text``: the text with its spans removed
    * ``contaminated``: whether there is at least one hit and the hit fraction is at least ``max_coverage``

    The automaton is broadcast to avoid shuffling documents. A benchmark larger than ``block_bytes`` is instead
    matched in one pass per block, and the results are joined to the documents. Only ``longest_match`` requires this
    for every document. Without it, an ``NgramBloomFilter`` selects the candidates, and the remaining documents are
    read twice but never shuffled, regardless of benchmark size.

    Null and empty texts have no words and are returned unchanged. Items without words match nothing, duplicate items
    count once, and items with a null ID match but are omitted from ``item_ids``. Duplicate documents are preserved,
    and result columns overwrite input columns of the same name.
    """
    return unwrap_row(
        _compute_contamination(
            docs, benchmark, ngram_size, max_coverage, block_bytes, with_longest_match
        )
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    max_coverage: float = 0.05,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows flagged by ``mark_contamination`` and remove matched spans from the remaining rows' ``text``."""
    result_df = _compute_contamination(
        docs, benchmark, ngram_size, max_coverage, block_bytes, with_longest_match=False
    )
    cleaned_row = col("row").withField("text", col("clean_text"))
    return (
        result_df.filter(~col("contaminated"))
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def _compute_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int,
    max_coverage: float,
    block_bytes: int,
    with_longest_match: bool,
) -> DataFrame:
    """Return the contamination result columns, with each input document nested in the ``row`` struct."""
    if ngram_size < 1:
        raise ValueError("a window needs at least one word")
    items_df = benchmark.select(
        col("item_id").cast("string"), to_valid_utf8("text").alias("text")
    ).distinct()
    total_bytes = (
        items_df.agg(
            F.sum(octet_length("text") + octet_length(text_or_empty("item_id")))
        ).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)

    def scan_block(df: DataFrame, block_id: int, *prior_matches: Column) -> DataFrame:
        block_items = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).collect()
        scan_func = partial(_scan_document, SuffixAutomaton(block_items, ngram_size))
        scan_input = struct(to_valid_utf8("row.text").alias("text"), *prior_matches)
        return with_struct_fields(
            df, map_values(docs.sparkSession, scan_func, scan_input, _RESULT_SCHEMA)
        )

    def scan_all_blocks(df: DataFrame) -> DataFrame:
        df = df.withColumn("digest", sha2(to_valid_utf8("row.text"), 256))
        matches_df = reduce(
            DataFrame.union,
            (_materialize_matches(scan_block(df, i)) for i in range(1, num_blocks)),
        )
        # Materialize so that adaptive query execution can split the join when a heavily duplicated text causes skew.
        prior_df = materialize(
            matches_df.groupBy("digest").agg(collect_set("matches").alias("earlier")),
            "matches",
        )
        return scan_block(
            null_safe_left_join(df, prior_df, ["digest"]), 0, col("earlier")
        ).drop("digest", "earlier")

    df = docs.select(struct("*").alias("row"))
    if num_blocks == 1:
        result_df = scan_block(df, 0)
    elif with_longest_match:
        result_df = scan_all_blocks(df)
    else:
        candidates_df, clean_df = _prefilter_candidates(
            df, NgramBloomFilter(items_df, total_bytes, ngram_size)
        )
        result_df = scan_all_blocks(candidates_df).unionByName(
            clean_df, allowMissingColumns=True
        )

    threshold = Fraction(max_coverage).limit_denominator()
    hits = col("n_hit")
    return (
        result_df if with_longest_match else result_df.drop("longest_match")
    ).withColumns(
        {
            "clean_text": coalesce("clean_text", "row.text"),
            "contaminated": (hits > 0)
            & (hits * threshold.denominator >= col("n_words") * threshold.numerator),
        }
    )


def _prefilter_candidates(
    df: DataFrame, bloom: NgramBloomFilter
) -> tuple[DataFrame, DataFrame]:
    """Split rows into materialized candidates that may match the benchmark and clean rows with zero-hit results."""
    result = map_values(
        df.sparkSession,
        bloom.screen,
        to_valid_utf8("row.text"),
        "n_words bigint, suspect boolean",
    )
    flagged_df = with_struct_fields(df, result)
    no_hits = {"n_hit": lit(0), "spans": array(), "item_ids": array()}
    candidates_df = materialize(flagged_df.filter("suspect").select("row"), "suspects")
    return candidates_df, flagged_df.filter("NOT suspect").drop("suspect").withColumns(
        no_hits
    )


def _materialize_matches(result_df: DataFrame) -> DataFrame:
    matches = struct("spans", "item_ids", "longest_match").alias("matches")
    return materialize(result_df.select("digest", matches).distinct(), "matches")


def _scan_document(automaton: SuffixAutomaton, given: dict) -> tuple:
    """Scan one ``text`` and merge in the ``earlier`` matches from other blocks. The clean text is None if unchanged."""
    text = given["text"]
    words = normalised_words(text)
    spans, item_ids, longest_match = automaton.match(words)
    for matches in given.get("earlier") or ():
        spans += matches["spans"]
        item_ids.update(matches["item_ids"])
        longest_match = max(longest_match, matches["longest_match"])
    spans = _merged(spans)
    clean_text = (
        b"".join(_iter_text_outside_spans(spans, text)).decode() if spans else None
    )
    return (
        len(words),
        sum(end - start for start, end in spans),
        longest_match,
        spans,
        sorted(item_ids),
        clean_text,
    )


def _merged(spans: list[list[int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _iter_text_outside_spans(spans: list[list[int]], text: bytes) -> Iterator[bytes]:
    first_positions = {start for start, _ in spans}
    last_positions = {end - 1 for _, end in spans}
    segment_start = 0
    for position, word in enumerate(WORD.finditer(text)):
        if position in first_positions:
            yield text[segment_start : word.start()]
        if position in last_positions:
            segment_start = word.end()
    yield text[segment_start:]
