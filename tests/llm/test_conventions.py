"""Contract tests for operators that add columns: passthrough columns, duplicate rows, invalid UTF-8 and empty input."""

import pytest
from pyspark.sql.functions import col, create_map, lit

from tests.llm.samples import prose
from twinlane.llm.byte_network import ByteNetwork
from twinlane.llm.decontamination import mark_contamination
from twinlane.llm.html_text import extract_text
from twinlane.llm.quality_classifier import score_quality
from twinlane.llm.quality_rules import apply_quality_rules
from twinlane.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from twinlane.llm.segments import get_tokenizer_path
from twinlane.llm.sentence_pieces import encode_pieces
from twinlane.llm.sharding import assign_shards, build_uniform_tree
from twinlane.llm.token_counts import count_tokens
from twinlane.llm.toxicity import score_toxicity
from twinlane.llm.url_filter import filter_urls

OPERATORS = {
    "piece_ids": lambda df: encode_pieces(df, get_tokenizer_path(PIECE_MODEL)),
    "n_tokens": lambda df: count_tokens(df, get_tokenizer_path(BYTE_TOKENIZER)),
    "text": extract_text,
    "kept": apply_quality_rules,
    "score": lambda df: score_quality(df, ByteNetwork()),
    "worst_clause": score_toxicity,
    "n_hit": lambda df: mark_contamination(
        df, df.selectExpr("doc_id AS item_id", "text")
    ),
    "verdict": lambda df: filter_urls(df, df.selectExpr("url", "true AS bad")),
    "shard": lambda df: assign_shards(df, build_uniform_tree(8)),
}
INTERNAL_COLUMN_NAMES = ["row", "_result", "digest", "site", "col", "a.b c"]


@pytest.fixture(scope="module")
def rows(spark):
    # The last text is deliberately invalid UTF-8.
    values = [
        (1, prose(1).encode()),
        (1, prose(1).encode()),
        (None, None),
        (2, b"bad \xff\xc3 bytes"),
    ]
    binary_df = spark.createDataFrame(values, "doc_id bigint, bytes binary").coalesce(1)
    return binary_df.select(
        "doc_id",
        *[col("bytes").cast("string").alias(name) for name in ("text", "html", "url")]
    )


@pytest.mark.parametrize("added", OPERATORS)
def test_overwrites_output_columns_and_preserves_other_columns_and_rows(rows, added):
    sentinel = create_map(lit("mine"), lit(1))
    conflicting_columns = (
        INTERNAL_COLUMN_NAMES
        if added == "text"
        else [*INTERNAL_COLUMN_NAMES, added.upper()]
    )
    result = OPERATORS[added](
        rows.withColumns(dict.fromkeys(conflicting_columns, sentinel))
    )
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    output_rows = result.drop(
        "url", "html", *({"text"} - {added}), "clean_text"
    ).collect()
    assert sorted(row.doc_id or 0 for row in output_rows) == [0, 1, 1, 2]
    assert all(
        row[name] == {"mine": 1} != row[added]
        for row in output_rows
        for name in INTERNAL_COLUMN_NAMES
    )
    first, second = (row for row in output_rows if row.doc_id == 1)
    assert first == second


@pytest.mark.parametrize("added", OPERATORS)
def test_empty_input_returns_empty_output(rows, added):
    result = OPERATORS[added](rows.filter("doc_id < 0"))
    assert added in result.columns and result.collect() == []
