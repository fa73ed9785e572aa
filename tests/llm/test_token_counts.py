import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_column,
    make_documents_df,
    prose,
)
from twinlane.llm import queries
from twinlane.llm.segments import get_tokenizer_path
from twinlane.llm.token_counts import TokenCounter, count_tokens

TOKENIZER_PATH = get_tokenizer_path(queries.BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    "　",
    "\x1c",
    "'s",
    "'",
    "ll",
    "a",
    "é",
    "7",
    "!",
    "<|endoftext|>",
    "\U00011de0",
]


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(TOKENIZER_PATH)


def expected_token_counts(texts):
    return [
        len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False))
        for text in texts
    ]


def test_token_counts_query_matches_reference_tokenizer(spark, corpus_dir, corpus):
    result = collect_by_id(queries.token_counts(spark, corpus_dir))
    assert result == {
        doc_id: {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_tokens": count,
            "over_limit": count > 1024,
        }
        for (doc_id, text), count in zip(
            corpus.items(), expected_token_counts(corpus.values())
        )
    }


def test_counts_tokens_in_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 100_000),
        "a" * 100_001,
        " " * 50_000,
        "=" * 777,
    ]
    assert collect_column(
        count_tokens(make_documents_df(spark, texts), TOKENIZER_PATH), "n_tokens"
    ) == expected_token_counts(texts)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=6)
)
def test_count_batch_matches_reference_tokenizer(counter, texts):
    batch = pa.array([text.encode() for text in texts], pa.binary())
    assert counter.count_batch(batch).to_pylist() == expected_token_counts(texts)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(get_tokenizer_path("word_bpe_49k.json"))
