"""Queries that run each corpus operator on full tables with production settings. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from twinlane.llm.byte_network import ByteNetwork
from twinlane.llm.columns import text_or_empty
from twinlane.llm.decontamination import mark_contamination
from twinlane.llm.examples import in_fold
from twinlane.llm.html_text import extract_text
from twinlane.llm.minhash import MinHash
from twinlane.llm.near_duplicates import find_near_duplicates
from twinlane.llm.quality_classifier import score_quality, train_quality_classifier
from twinlane.llm.quality_rules import BASE_RULES, apply_quality_rules
from twinlane.llm.segments import get_tokenizer_path
from twinlane.llm.sentence_pieces import round_trip_pieces
from twinlane.llm.sharding import (
    build_uniform_tree,
    build_shard_manifest,
    shard_for_key,
)
from twinlane.llm.tables import load
from twinlane.llm.token_counts import count_tokens
from twinlane.llm.toxicity import score_toxicity, train_toxicity_model
from twinlane.llm.url_filter import UrlRule, filter_urls, label_pages

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
MIN_QUALITY_SCORE = 0.3
MIN_TOXIC_SCORE = 0.7
SHARDS = 8
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, the decoded text and whether it matches the original."""
    return round_trip_pieces(
        _load_document_texts(spark, data_dir), get_tokenizer_path(PIECE_MODEL)
    ).select(
        "doc_id",
        size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        "decoded",
        (col("decoded") == text_or_empty("text")).alias("round_trip"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs that share at least 80% of their two-word shingles."""
    return find_near_duplicates(
        _load_document_texts(spark, data_dir), MinHash(shingle_words=2)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving block, list and table layout."""
    extracted_df = extract_text(load(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and quality rule results.

    ``base_failed`` flags documents with fewer than ten words or more than 20% of their words in repeated passages.
    """
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results_df = apply_quality_rules(_load_document_texts(spark, data_dir))
    return results_df.select(
        "doc_id", *stat_cols, base_failed.alias("base_failed"), "kept", "failed_rules"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to the reputation of its host and domain."""
    pages = load(spark, data_dir, "pages")
    return filter_urls(
        pages.select("page_id", "url"), label_pages(pages), URL_RULES
    ).drop("url")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One third of the documents are ``held_out`` from training."""
    docs = _load_document_texts(spark, data_dir)
    held_out = in_fold(3, 1)
    model = train_toxicity_model(
        docs, load(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_toxicity(docs, model), held_out, MIN_TOXIC_SCORE)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages and a digest of the matched item ids."""
    benchmark = load(spark, data_dir, "benchmark")
    return mark_contamination(
        _load_document_texts(spark, data_dir), benchmark, with_longest_match=False
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, flagging those over the 1,024-token context limit."""
    return count_tokens(
        _load_document_texts(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER)
    ).select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the quality classifier. One fifth of the documents are ``held_out`` from training."""
    scored_df = score_quality(
        _load_document_texts(spark, data_dir), fit_quality_network(spark, data_dir)
    )
    return _select_predictions(scored_df, _in_quality_holdout(), MIN_QUALITY_SCORE)


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, sharding on ``doc_id`` across 2 regions x 2 racks x 2 shards.

    ``grown_shard`` is the assignment after adding a ninth shard. Rows only ever move to the new shard.
    """
    return build_shard_manifest(
        _load_document_texts(spark, data_dir), build_uniform_tree(SHARDS)
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(col("doc_id"), build_uniform_tree(SHARDS + 1)).alias(
            "grown_shard"
        ),
    )


def fit_quality_network(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the production quality model on the labelled documents, excluding the holdout set."""
    return train_quality_classifier(
        _load_document_texts(spark, data_dir),
        load(spark, data_dir, "labels").filter(~_in_quality_holdout()),
    )


def _in_quality_holdout() -> Column:
    return in_fold(5, 0)


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _load_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents").select("doc_id", "text")
