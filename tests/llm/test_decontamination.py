import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import create_map, lit

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_column,
    make_documents_df,
    prose,
)
from twinlane.llm import queries, window_filter
from twinlane.llm.decontamination import decontaminate, mark_contamination
from twinlane.llm.suffix_automaton import SuffixAutomaton, normalised_words

BENCHMARK_ITEM = " ".join(f"w{i}" for i in range(13))
WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def brute_force_matches(words, items, ngram_size):
    hit_positions, matched_ids = set(), set()
    for item_id, item in items:
        width = min(ngram_size, len(item))
        ngrams = (
            {tuple(item[i : i + width]) for i in range(len(item) - width + 1)}
            if item
            else set()
        )
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return hit_positions, matched_ids - {None}


@settings(deadline=None, max_examples=600)
@given(WORD_LISTS, st.lists(WORD_LISTS, max_size=5), st.integers(1, 5))
def test_automaton_finds_all_matching_ngrams_and_longest_match(
    words, items, ngram_size
):
    items_with_ids = [(str(i), item) for i, item in enumerate(items)]
    matches = SuffixAutomaton(
        [(item_id, b" ".join(item)) for item_id, item in items_with_ids], ngram_size
    ).match(words)
    hit_positions = {i for start, end in matches.spans for i in range(start, end)}
    assert (hit_positions, matches.items) == brute_force_matches(
        words, items_with_ids, ngram_size
    )
    ngrams = [
        b"".join(words[start:end])
        for end in range(len(words) + 1)
        for start in range(end)
    ]
    assert matches.longest == max(
        (
            len(ngram)
            for ngram in ngrams
            if any(ngram in b"".join(item) for item in items)
        ),
        default=0,
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_edge_cases_match_brute_force_with_single_or_multiple_blocks(
    spark, block_bytes
):
    rng = random.Random(0)
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM.upper()),
        (2, "ONE"),
        (3, None),
        (4, "?!"),
        (None, "two spaces"),
    ]
    items += [(9, "ärger"), *((20 + seed, prose(seed, 30)) for seed in range(6))]
    texts = [
        *EDGE_CASE_TEXTS,
        BENCHMARK_ITEM,
        BENCHMARK_ITEM,
        BENCHMARK_ITEM.replace(" ", "-_"),
        BENCHMARK_ITEM[3:],
        f"{prose(9, 50_000)} {BENCHMARK_ITEM}",
    ]
    texts += [
        " ".join(prose(rng.randrange(8), rng.randrange(40)) for _ in range(4))
        for _ in range(20)
    ]
    result = mark_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, items),
        block_bytes=block_bytes,
    )
    tokenized_items = [
        (item_id and str(item_id), normalised_words((text or "").encode()))
        for item_id, text in items
    ]
    for doc_id, row in collect_by_id(result).items():
        words = normalised_words((texts[doc_id] or "").encode())
        hit_positions, matched_ids = brute_force_matches(words, tokenized_items, 13)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(words),
            len(hit_positions),
            sorted(matched_ids),
        )
        clean_words = [word for i, word in enumerate(words) if i not in hit_positions]
        assert (
            normalised_words(row["clean_text"].encode()) == clean_words
            if hit_positions
            else row["clean_text"] == texts[doc_id]
        )


def test_prefiltering_multi_block_benchmark_does_not_change_results(spark):
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (2, "ONE"),
            (3, None),
            (None, "two spaces"),
            (4, prose(4, 30)),
            (5, prose(5)),
        ],
    )
    texts = [
        *EDGE_CASE_TEXTS,
        BENCHMARK_ITEM,
        BENCHMARK_ITEM[3:],
        f"{prose(9, 50_000)} {BENCHMARK_ITEM} {prose(4, 20)}",
        *map(prose, range(8)),
    ]
    docs = make_documents_df(spark, texts).withColumn(
        "suspect", create_map(lit("mine"), lit(1))
    )
    docs = docs.union(docs).coalesce(2)
    expected = mark_contamination(docs, benchmark_df).drop("longest_match")
    result = mark_contamination(
        docs, benchmark_df, block_bytes=300, with_longest_match=False
    )
    assert result.dtypes == expected.dtypes
    assert sorted(map(str, result.collect())) == sorted(map(str, expected.collect()))


@pytest.mark.parametrize(
    "max_bytes, false_alarms", [(window_filter.MAX_FILTER_BYTES, 0), (16, 200)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_bytes, false_alarms
):
    monkeypatch.setattr(window_filter, "MAX_FILTER_BYTES", max_bytes)
    texts = [prose(seed, 5 + seed).encode() for seed in range(60)]
    benchmark_df = spark.createDataFrame(
        [(text,) for text in [*texts, b""]], "text binary"
    ).coalesce(2)
    bloom_filter = window_filter.NgramBloomFilter(
        benchmark_df, sum(map(len, texts)), 13
    )
    assert all(
        bloom_filter.screen(b"before " + b"-".join(text.upper().split()[-13:]))[1]
        for text in texts
    )
    assert (
        sum(bloom_filter.screen(prose(seed).encode())[1] for seed in range(100, 300))
        == false_alarms
    )
    assert bloom_filter.screen(b"") == (0, False)


def test_drops_documents_at_coverage_threshold_and_removes_spans_below_it(spark):
    texts = [
        f"{prose(1, 247)} {BENCHMARK_ITEM}",
        f"{prose(1, 247)} ({BENCHMARK_ITEM}) énd",
        prose(2),
        None,
    ]
    result = decontaminate(
        make_documents_df(spark, texts), make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    )
    assert result.columns == ["doc_id", "text"]
    assert collect_column(result, "text") == [f"{prose(1, 247)} () énd", prose(2), None]


def test_empty_benchmark_produces_no_matches(spark):
    assert collect_column(
        mark_contamination(
            make_documents_df(spark, [BENCHMARK_ITEM]), make_benchmark_df(spark, [])
        ),
        "n_hit",
    ) == [0]
