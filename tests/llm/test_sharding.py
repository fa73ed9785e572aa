import re
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, get_executed_plan
from twinlane.llm import queries, sharding
from twinlane.llm.sharding import (
    Shard,
    build_uniform_tree,
    build_shard_manifest,
    shard_for_key,
    write_shards,
)

NUM_KEYS = 90_000


def count_shard_moves(spark, old_tree, new_tree):
    """Return the number of keys for each (old shard, new shard) pair."""
    counts_df = (
        spark.range(NUM_KEYS)
        .groupBy(shard_for_key(col("id"), old_tree), shard_for_key(col("id"), new_tree))
        .count()
    )
    return {(old, new): count for old, new, count in counts_df.collect()}


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_layout_assigns_every_document_without_python_udfs(
    spark, corpus_dir, corpus
):
    result_df = queries.shard_layout(spark, corpus_dir)
    assert not re.search("Python|Arrow|SinglePartition", get_executed_plan(result_df))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    rows = result_df.collect()
    assert_contiguous_slots(rows)
    assert sorted(row[:4] for row in rows) == sorted(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in corpus.items()
    )
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}


def test_adding_shard_moves_keys_evenly_from_existing_shards(spark):
    move_counts = count_shard_moves(spark, build_uniform_tree(8), build_uniform_tree(9))
    moved = {
        (old, new): count for (old, new), count in move_counts.items() if old != new
    }
    assert moved == {
        (old, 8): pytest.approx(NUM_KEYS / 72, rel=0.12) for old in range(8)
    }


def test_shard_sizes_follow_weights_and_keys_move_only_to_upweighted_subtrees(spark):
    old_tree = build_uniform_tree(12, shards_per_rack=3)
    new_tree = [
        replace(shard, weight=4.0) if shard.number == 0 else shard
        for shard in reversed(old_tree)
    ]
    move_counts = count_shard_moves(spark, old_tree, new_tree)
    shard_sizes = Counter()
    for (old, new), count in move_counts.items():
        shard_sizes[new] += count
        changed_subtree_size = next(
            (size for size in (6, 3, 1) if old // size != new // size), None
        )
        assert changed_subtree_size is None or new // changed_subtree_size == 0
    assert shard_sizes == {
        shard_id: pytest.approx(NUM_KEYS * (1 if shard_id else 4) / 15, rel=0.05)
        for shard_id in range(12)
    }


def test_slots_are_deterministic_for_edge_case_long_and_duplicate_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "_COPIES_PER_RUN", 7)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 500_000]),
        *[(3, "copy")] * 50,
        (None, "a"),
        (None, "a"),
        (None, None),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns(
        {"slot": lit(9), "count": lit(9)}
    )
    manifest_rows = build_shard_manifest(docs_df, build_uniform_tree(3)).collect()
    assert_contiguous_slots(manifest_rows)
    assert Counter((row.doc_id, row.size) for row in manifest_rows) == Counter(
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in rows
    )
    assert set(manifest_rows) == set(
        build_shard_manifest(
            docs_df.repartition(5), build_uniform_tree(3), slice_bits=1
        ).collect()
    )


def test_write_shards_partitions_rows_by_assigned_shard(spark, tmp_path):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS * 5)
    tree = [Shard(0, "a", "a", weight=0), Shard(5, "a", "b"), Shard(7, "b", "a")]
    write_shards(docs_df, tree, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(written_df.drop("shard").collect()) == docs_df.collect()
    assert written_df.filter(
        col("shard") != shard_for_key(col("doc_id"), tree)
    ).isEmpty()
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=5",
        "shard=7",
    ]


@pytest.mark.parametrize(
    "tree",
    [[], [Shard(0, "a", "a", weight=-1)], [Shard(0, "a", "a"), Shard(0, "b", "b")]],
)
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(lit(1), tree)


def test_empty_input_returns_empty_manifest(spark):
    assert (
        build_shard_manifest(
            make_documents_df(spark, []), build_uniform_tree(8)
        ).collect()
        == []
    )
