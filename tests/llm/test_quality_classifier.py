import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_column,
    make_documents_df,
    prose,
)
from twinlane.llm import queries
from twinlane.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteNetwork,
    split_into_chunks,
)
from twinlane.llm.examples import sample_training_examples
from twinlane.llm.quality_classifier import (
    drop_low_quality,
    score_quality,
    train_quality_classifier,
)
from twinlane.llm.tables import load


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def make_corrupted_text(seed, words=80):
    """Generate deliberately corrupted text."""
    return prose(seed, words).replace(" ", " ~~ ")


@pytest.fixture(scope="module")
def network(spark):
    docs = make_documents_df(
        spark, [make_corrupted_text(n) if n % 3 == 0 else prose(n) for n in range(90)]
    )
    return train_quality_classifier(
        docs, make_labels_df(spark, [(n, int(n % 3 > 0)) for n in range(90)]), steps=60
    )


@pytest.mark.parametrize(
    "query, label, folds, fold",
    [(queries.quality_classifier, "quality", 5, 0), (queries.toxicity, "toxic", 3, 1)],
)
def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, data_root, tmp_path, query, label, folds, fold
):
    data_dir = str(data_root / "sf0.001")
    is_held_out = crc32(col("doc_id").cast("string")) % folds == fold
    flipped_labels_df = load(spark, data_dir, "labels").withColumn(
        label, F.abs(col(label) - is_held_out.cast("int"))
    )
    flipped_labels_df.repartition(3).write.parquet(f"{tmp_path}/labels.parquet")
    load(spark, data_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_by_id(query(spark, str(tmp_path))) == collect_by_id(
        query(spark, data_dir)
    )


def test_scores_edge_cases_and_detects_corruption_late_in_long_text(spark, network):
    clean_prefix = prose(100, 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        clean_prefix,
        clean_prefix,
        f"{clean_prefix} {make_corrupted_text(101, 100_000)}",
    ]
    scores = collect_column(
        score_quality(make_documents_df(spark, texts), network), "score"
    )
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert scores[-3] == scores[-2] > 0.9 and scores[-1] < 0.1


def test_filter_keeps_high_quality_rows_unchanged(spark, network):
    docs = make_documents_df(spark, [prose(200), make_corrupted_text(201)]).withColumn(
        "score", lit("mine")
    )
    assert drop_low_quality(docs, network, 0.3).collect() == docs.take(1)


def test_scores_default_to_one_half_without_labels(spark):
    docs = make_documents_df(spark, [prose(1), None])
    assert collect_column(
        score_quality(docs, train_quality_classifier(docs, make_labels_df(spark, []))),
        "score",
    ) == [0.5, 0.5]


def test_training_sample_respects_limit_and_skips_invalid_labels(spark):
    docs = make_documents_df(spark, ["a", "b", "c", "d", None, "f"])
    labels_df = make_labels_df(
        spark,
        [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (3, 7), (4, 0), (5, 1), (None, 1)],
    )
    sample_df = sample_training_examples(docs.union(docs), labels_df, "quality", 100)
    assert sorted(sample_df.collect()) == [(0, 1, b"a"), (4, 0, b""), (5, 1, b"f")]
    assert sample_training_examples(docs, labels_df, "quality", 2).count() == 2


@pytest.mark.parametrize("size", [4, 127, 128, 129, 248, 249, 5000])
def test_chunks_cover_every_filter_window(size):
    text = np.random.default_rng(size).bytes(size)
    chunks = [chunk.tobytes() for chunk in split_into_chunks(text)]
    assert all(
        any(text[i : i + FILTER_BYTES] in chunk for chunk in chunks)
        for i in range(size - FILTER_BYTES + 1)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork()
    network.weights = {
        name: rng.normal(0, 0.2, weight.shape)
        for name, weight in network.weights.items()
    }
    texts = [rng.bytes(2 * CHUNK_BYTES) for _ in range(3)]
    targets = np.array([0, 1, 1])
    gradients = network.gradients(
        np.array([split_into_chunks(text) for text in texts]), targets
    )

    def compute_loss(name, weight):
        network.weights[name] = weight
        return -np.mean(
            np.log(
                np.abs(
                    1
                    - targets
                    - np.array([network.probability(text) for text in texts])
                )
            )
        )

    for name, weight in list(network.weights.items()):
        step = rng.normal(0, 1e-7, weight.shape)
        central_difference = (
            compute_loss(name, weight + step) - compute_loss(name, weight - step)
        ) / 2
        assert central_difference == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-3, abs=0
        )
