"""Test tables on shared storage: atomic writes, idempotency labels, upserts and catalog registration."""

import uuid
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, md5
from pyspark.sql.types import StructType

from tests.compare import assert_rows_equal
from tests.samples import make_df
from twinlane.sources import folder_table, scratch, storage
from twinlane.sources.catalog import CatalogTable, create_table, query_table
from twinlane.sources.folder_table import FolderTable
from twinlane.sources.keyed_table import KeyedTable

SCHEMA = "key int, version int, title string"


def test_read_returns_latest_replacement_and_subsequent_appends(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path / "with space"))
    first_write = table.append(spark.range(2))
    table.replace(spark.range(10, 12))
    table.append(spark.range(20, 21))
    assert_rows_equal(FolderTable(spark, table.path).read(), [(10,), (11,), (20,)])
    assert [Path(path).name for path in table.superseded()] == [first_write.folder]


def test_replace_allows_schema_change(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    table.replace(make_df(spark, [(1, 2, "a")], SCHEMA))
    assert_rows_equal(table.read(), [(1, 2, "a")])


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path))
    for label in ("monday", "monday", "tuesday", "monday"):
        table.append(spark.range(1), label)
    assert table.read().count() == 2
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_read_ignores_uncommitted_writes(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path))
    table.append(spark.range(1))
    with pytest.raises(PySparkException, match="made-up failure"):
        table.replace(
            spark.range(9).filter(
                assert_true(col("id") < 8, "made-up failure").isNull()
            ),
            "retried",
        )
    writer_without_marker = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(f"{tmp_path}/write-0000000001-cutoff")
    assert_rows_equal(table.read(), [(0,)])

    table.append(spark.range(1, 2), "retried")
    table.append(spark.range(2, 3))
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])


def test_reading_missing_table_requires_schema(spark, tmp_path):
    assert FolderTable(spark, str(tmp_path / "none"), SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        FolderTable(spark, str(tmp_path / "none")).read()


@pytest.mark.parametrize("compact_every", [None, 2, 100])
def test_upsert_keeps_latest_version(spark, tmp_path, compact_every):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["version"], compact_every)
    for batch in (
        [(1, 5, "first"), (1, 4, "older")],
        [(1, 6, None), (2, 1, "new")],
        [(1, 2, "late")],
        [(2, 1, "new")],
    ):
        table.upsert(make_df(spark, batch, SCHEMA).coalesce(1))
    assert_rows_equal(table.read(), [(1, 6, None), (2, 1, "new")])


@pytest.mark.parametrize("compact_every", [None, 100])
def test_last_write_wins_without_version_columns(spark, tmp_path, compact_every):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=compact_every)
    table.create(make_df(spark, [(1, 9, "stored"), (2, 9, "kept")], SCHEMA))
    table.upsert(make_df(spark, [(1, 1, None)], SCHEMA))
    table.create(make_df(spark, [(3, 3, "ignored")], SCHEMA))
    assert_rows_equal(table.read(), [(1, 1, None), (2, 9, "kept")])


def test_full_compaction_is_deferred_until_upserts_exceed_base_size(spark, tmp_path):
    def make_batch(count):
        return spark.range(count).select(
            col("id").alias("key"), md5(col("id").cast("string")).alias("title")
        )

    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=2)
    for count in (20_000, 1, 1, 30_000):
        table.upsert(make_batch(count))
    assert len(table.files.live_writes()) == 4
    table.upsert(make_batch(1))
    assert len(table.files.live_writes()) == 1
    assert table.read().count() == 30_000


@pytest.mark.parametrize("named", [False, True])
def test_upsert_enforces_unique_non_null_keys(spark, tmp_path, named):
    if named:
        table = create_table(
            spark,
            f"posts_{uuid.uuid4().hex}",
            StructType.fromDDL(SCHEMA),
            ["key"],
            str(tmp_path),
        )
    else:
        table = KeyedTable(
            spark, str(tmp_path), ["key"], schema=StructType.fromDDL(SCHEMA)
        )
    expected = []
    for key in (1, 2):
        batch_df = make_df(
            spark,
            [(key, 2, None), (key, 1, "a"), (key, 2, None), *[(None, key, "n")] * 2],
            SCHEMA,
        )
        with pytest.raises(ValueError, match="repeats a key"):
            table.upsert(batch_df)
        assert_rows_equal(table.read(), expected)
        table.upsert(batch_df, order_by=["version"])
        expected.append((key, 2, None))
        assert_rows_equal(table.read(), expected)
    table.upsert(
        make_df(spark, [(1, 0, "last"), (None, 3, "n"), (None, 3, "n")], SCHEMA)
    )
    assert_rows_equal(table.read(), [(1, 0, "last"), (2, 2, None)])
    assert_rows_equal(
        table.keyless.read(), [(None, version, "n") for version in (1, 2, 3)] * 2
    )


def test_small_upserts_do_not_rewrite_or_shuffle_large_table_by_default(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.create(
        spark.range(50_000).selectExpr("id AS key", "md5(string(id)) AS title")
    )
    [base_write] = table.files.live_writes()
    for i in range(6):
        table.upsert(make_df(spark, [(i % 2, str(i))], "key int, title string"))
    live_writes = table.files.live_writes()
    result = table.read()
    assert live_writes[0] == base_write and len(live_writes) <= 4
    assert "BroadcastHashJoin" in result._jdf.queryExecution().executedPlan().toString()
    assert_rows_equal(result.filter("key < 2"), [(0, "4"), (1, "5")])
    assert result.count() == 50_000


def test_file_operations_per_write_do_not_grow_with_history(
    spark, tmp_path, monkeypatch
):
    op_counts = Counter()
    original_locate = storage._locate
    original_glob = storage.glob

    def spy_locate(spark, path):
        op_counts["accessed"] += 1
        return original_locate(spark, path)

    def spy_glob(spark, pattern):
        op_counts["listed"] += len(list(Path(pattern).parent.glob("*")))
        return original_glob(spark, pattern)

    def count_file_ops(history_size):
        """Yield the file operation counts for the first and second write to a newly opened table."""
        table_dir = tmp_path / str(history_size)
        FolderTable(spark, str(table_dir)).replace(spark.range(1))
        log_entry = (table_dir / "_log" / "0000000000.json").read_text()
        for write_id in range(1, history_size):
            (table_dir / f"write-{write_id:010d}-replaced").mkdir()
            (table_dir / "_log" / f"{write_id:010d}.json").write_text(
                log_entry.replace('[[0, ""', f'[[{write_id}, ""')
            )
        table = FolderTable(spark, str(table_dir))
        for label in ("stream.1", "stream.2"):
            op_counts.clear()
            table.append(spark.range(1), label)
            yield op_counts.total()
        assert (
            table.read().count() == 3
            and table.find("stream.2").number == history_size + 1
        )

    monkeypatch.setattr(storage, "_locate", spy_locate)
    monkeypatch.setattr(storage, "glob", spy_glob)
    (cold_ops_small, warm_ops_small), (cold_ops_large, warm_ops_large) = count_file_ops(
        100
    ), count_file_ops(20_000)
    assert warm_ops_large == warm_ops_small and cold_ops_large <= cold_ops_small + 20


def test_compaction_merges_appends_and_preserves_labels(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folder_table, "_WRITES_PER_RECORD", 2)
    for batch_id in (*range(9), 0, 4):
        table = FolderTable(spark, str(tmp_path), compact_every=4)
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch.{batch_id}"
        )
        assert len(table.live_writes()) <= 4
    assert_rows_equal(table.read(), spark.range(9))


def test_rewrite_rejects_stale_snapshot(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path))
    snapshot = [table.append(spark.range(1))]
    FolderTable(spark, str(tmp_path)).append(spark.range(1, 2))
    with pytest.raises(ValueError, match="newest"):
        table.rewrite(snapshot, table.read(snapshot))
    assert_rows_equal(table.read(), spark.range(2))


def test_expire_deletes_only_superseded_writes_from_same_instance(spark, tmp_path):
    external_write = FolderTable(spark, str(tmp_path)).append(spark.range(1))
    table = FolderTable(spark, str(tmp_path))
    table.append(spark.range(1))
    table.replace(spark.range(5))
    table.expire(timedelta(hours=1))
    assert len(table.superseded()) == 2
    table.expire()
    assert (
        table.superseded() == [table.location(external_write)]
        and table.read().count() == 5
    )


def test_recreating_catalog_table_preserves_rows(spark, tmp_path):
    name = f"posts_{uuid.uuid4().hex}"
    path = str(tmp_path / "it's here")
    schema = StructType.fromDDL(SCHEMA)
    table = create_table(spark, name, schema, ["key"], path)
    assert spark.table(name).collect() == []
    table.upsert(make_df(spark, [(1, 1, "a"), (2, 1, "b")], SCHEMA))
    create_table(spark, name, schema, ["key"], path)
    CatalogTable(spark, name).upsert(
        make_df(spark, [("c", 2, 2)], "title string, key int, version int")
    )
    statement = "SELECT title FROM IDENTIFIER(:name) WHERE key >= :low"
    assert_rows_equal(
        query_table(spark, statement, {"name": name, "low": 1}), [("a",), ("c",)]
    )

    create_table(spark, f"{name}_in_a_new_catalog", schema, ["key"], path)
    assert spark.table(f"{name}_in_a_new_catalog").count() == 2


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        scratch.get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in files
    )


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.twinlane.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.get_checkpoint_dir(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.get_checkpoint_dir(spark)


def test_move_fails_if_destination_exists(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "b").mkdir()
    with pytest.raises(FileExistsError):
        storage.move(spark, f"{tmp_path}/a", f"{tmp_path}/b")


def test_create_temp_dir_returns_unique_directories(spark, tmp_path):
    temp_dirs = {
        storage.create_temp_dir(spark, str(tmp_path), "work-") for _ in range(2)
    }
    assert (
        temp_dirs == {str(path) for path in tmp_path.iterdir()} and len(temp_dirs) == 2
    )
