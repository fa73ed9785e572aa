"""Labelled examples for the classifiers: holdout fold assignment and size-limited training samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, isnotnull, xxhash64

from twinlane.llm.tasks import to_valid_utf8


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the decimal ``doc_id`` modulo ``num_folds`` equals ``fold``. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct labelled documents as ``(doc_id, label, text)``, with text as bytes.

    Sampling uses a hash of the ID, so it is independent of row order. Labels other than 0 and 1 are ignored, as are
    documents with conflicting labels. The size limit allows the sampled labels to be broadcast.
    """
    labels_by_doc = labels.filter(
        isnotnull("doc_id") & col(label_col).isin(0, 1)
    ).groupBy("doc_id")
    consistent_df = labels_by_doc.agg(avg(label_col).alias("label")).filter(
        col("label").isin(0, 1)
    )
    sampled_df = consistent_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    df = docs.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
    return df.groupBy("doc_id", col("label").cast("int").alias("label")).agg(
        F.max(to_valid_utf8("text")).alias("text")
    )
