"""Quality classifier: train a ``ByteNetwork`` on a bounded sample, then score the full text of every document."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from twinlane.llm.byte_network import CHUNK_BYTES, ByteNetwork, split_into_chunks
from twinlane.llm.columns import with_struct_fields
from twinlane.llm.examples import sample_training_examples
from twinlane.llm.tasks import map_values, to_valid_utf8


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 10_000,
    chunks_per_example: int = 16,
    steps: int = 500,
) -> ByteNetwork:
    """Train the network on the 0/1 column ``label_col`` of ``labels``, joined to ``docs`` on ``doc_id``.

    Training uses at most ``max_examples`` documents (see ``sample_training_examples``) and at most
    ``chunks_per_example`` chunks spread across each document, or 20 MB by default. The weights are deterministic for
    the same input rows. If there are no usable labels, every text scores 0.5.
    """
    packed_chunks = map_values(
        docs.sparkSession,
        partial(_pack_chunks, chunks_per_example),
        col("text"),
        "binary",
    )
    sample_df = sample_training_examples(docs, labels, label_col, max_examples).select(
        "doc_id", "label", packed_chunks.alias("chunks")
    )
    examples = sorted(sample_df.collect())
    network = ByteNetwork()
    network.fit(
        [
            np.frombuffer(example.chunks, np.uint8).reshape(-1, CHUNK_BYTES)
            for example in examples
        ],
        np.array([example.label for example in examples]),
        steps,
    )
    return network


def score_quality(
    docs: DataFrame, network: ByteNetwork, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, predicted from the text's bytes only.

    All chunks of a text are processed, in fixed-size batches. Null and empty texts are scored as one padding chunk.
    Identical texts get identical scores. Runs without a shuffle, preserves duplicate rows and overwrites any existing
    ``score`` column.
    """
    score = map_values(
        docs.sparkSession, network.probability, to_valid_utf8(text), "double"
    )
    return with_struct_fields(docs, struct(score.alias("score")))


def drop_low_quality(
    docs: DataFrame, network: ByteNetwork, min_score: float, text: str = "text"
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving the input schema."""
    wrapped_df = docs.select(struct("*").alias("row"), col(text).alias("text"))
    return (
        score_quality(wrapped_df, network)
        .filter(col("score") >= min_score)
        .select("row.*")
    )


def _pack_chunks(at_most: int, text: bytes) -> bytes:
    return split_into_chunks(text, at_most).tobytes()
