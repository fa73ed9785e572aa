"""Corpus preprocessing pipeline: quality filtering, near-duplicate removal, decontamination and tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but
the last return the retained documents with their input columns. The quality rules drop null, empty and very short
texts, the near-duplicate stage also deduplicates rows by id, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from twinlane.llm.decontamination import decontaminate
from twinlane.llm.near_duplicates import drop_near_duplicates
from twinlane.llm.quality_classifier import drop_low_quality
from twinlane.llm.quality_rules import drop_rule_failures
from twinlane.llm.queries import MIN_QUALITY_SCORE, PIECE_MODEL, fit_quality_network
from twinlane.llm.segments import get_tokenizer_path
from twinlane.llm.sentence_pieces import encode_pieces
from twinlane.llm.tables import load
from twinlane.sources.scratch import materialize


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all those with null or empty text."""
    return drop_rule_failures(docs)


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string.

    The classifier is trained on the unfiltered table because the rules leave very few negative examples in ``docs``.
    """
    return drop_low_quality(docs, fit_quality_network(spark, sf_dir), MIN_QUALITY_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Documents with no words or a null id are retained."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and remove the matching spans from the rest.

    ``n_chars`` is recomputed, and is null for null text.
    """
    return decontaminate(docs, load(spark, sf_dir, "benchmark")).withColumn(
        "n_chars", length("text").cast("long")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids (``piece_ids``) and token count (``n_pieces``). Null or empty text yields no tokens."""
    encoded_df = encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))
    return encoded_df.withColumn("n_pieces", size("piece_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
