"""Tests for batch jobs under failures, retries and reruns. The corrupted payloads are synthetic."""

import os
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, collect_list

from tests.compare import assert_rows_equal
from tests.samples import at, make_df, make_payload, make_post
from twinlane.jobs import archive
from twinlane.jobs.archive import (
    DailyPartitionedArchive,
    VersionedPostsTable,
    append_by_week,
    open_weekly_posts_table,
)
from twinlane.jobs.batch import preview, run_batch_lane, run_daily_batch
from twinlane.jobs.compaction import compact_lake
from twinlane.jobs.ingest import ingest_requests, replay_range
from twinlane.jobs.landing import Landing, land_first_batch, read_first_batch
from twinlane.plans.statements import load_sql_statements
from twinlane.sources.datasets import load
from twinlane.sources.folder_table import FolderTable
from twinlane.sources.keyed_table import KeyedTable
from twinlane.sources.lake import Lake, LakeLayout, read_json_lake
from twinlane.sources.topic import LogTopic

SQL = load_sql_statements()


class SimulatedFailure(Exception):
    pass


def stop(*_):
    raise SimulatedFailure


def test_requests_are_published_or_quarantined_once_per_label(spark, tmp_path):
    bodies = [make_payload(n) for n in range(20)] + [None, make_payload(title=None)]
    request_rows = [
        (n, at("2024-01-01", minutes=7 * n), body) for n, body in enumerate(bodies)
    ]
    requests_df = make_df(spark, request_rows, "post_requests")
    topic = LogTopic(spark, f"{tmp_path}/topic", partitions=2)
    quarantine = FolderTable(spark, f"{tmp_path}/bad")
    for label in ("first", "first", "second"):
        ingest_requests(requests_df, topic, quarantine, label)

    expected_rejects = [
        (20, None, ["body:malformed"]),
        (21, bodies[21], ["title:missing"]),
    ]
    assert_rows_equal(
        quarantine.read().select("request_id", "body", "errors"), expected_rejects * 2
    )
    assert_rows_equal(
        topic.read().select("msg_key", "msg_value"),
        [(None, body.encode()) for body in bodies[:20]] * 2,
    )
    for partition in range(2):
        messages = (
            topic.read()
            .filter(col("msg_partition") == partition)
            .orderBy("msg_offset")
            .collect()
        )
        assert [row.msg_offset for row in messages] == list(range(len(messages)))
        assert [row.msg_sequence for row in messages] == sorted(
            {row.msg_sequence for row in messages}
        ) * 2


def test_landing_raises_on_missing_topic(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Landing(
            LogTopic(spark, f"{tmp_path}/mistyped"), Lake(spark, f"{tmp_path}/lake")
        ).run()


@pytest.mark.parametrize("partitions", [2, 200])
def test_publishing_and_landing_skip_completed_segments_and_do_not_cache(
    spark, tmp_path, monkeypatch, partitions
):
    def ingest_and_land(start_id, count):
        request_rows = [
            (n, at("2024-01-01"), make_payload(n))
            for n in range(start_id, start_id + count)
        ]
        topic = LogTopic(spark, f"{tmp_path}/topic", partitions=partitions)
        ingest_requests(
            make_df(spark, request_rows, "post_requests"),
            topic,
            FolderTable(spark, f"{tmp_path}/bad"),
        )
        Landing(topic, lake).run()

    lake = Lake(spark, f"{tmp_path}/lake")
    monkeypatch.setattr(type(spark.range(0)), "persist", stop)
    ingest_and_land(0, 300)
    for segment_file in tmp_path.glob("topic/segment-*/*.parquet"):
        segment_file.write_text("deliberately corrupted, so that opening it fails")
    ingest_and_land(300, 600)
    assert_rows_equal(lake.read().select("msg_sequence"), spark.range(900))
    for _, offsets in (
        lake.read().groupBy("msg_partition").agg(collect_list("msg_offset")).collect()
    ):
        assert sorted(offsets) == list(range(len(offsets)))


def test_daily_batch_reads_file_per_record_lake(spark, tmp_path):
    files = {
        "a/9.json": (make_payload(1, title="newest"), 20),
        "a/10.json": (make_payload(1, title="tied"), 20),
    }
    files |= {
        "b/1.json": (make_payload(1, title="older"), 10),
        "b/2.json": ('{"index": 2', 10),
        "b/3.json": ("{}", 10),
    }
    for name, (content, mtime) in files.items():
        path = tmp_path / "lake" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
        os.utime(path, (mtime, mtime))
    lake = Lake(spark, f"{tmp_path}/lake", LakeLayout.FILES)
    table = KeyedTable(spark, f"{tmp_path}/table", ["id_index"])
    rejects = FolderTable(spark, f"{tmp_path}/rejects")
    run_daily_batch(lake, table, rejects)

    assert_rows_equal(table.read().select("id_index", "title"), [(1, "newest")])
    assert_rows_equal(
        rejects.read().select("reason", "content"),
        [("corrupt", '{"index": 2'), ("no_key", "{}")],
    )
    assert preview(lake, 2).count() == 2
    assert dict(read_json_lake(spark, f"{tmp_path}/lake/a").dtypes)["index"] == "bigint"


def test_backfill_does_not_rewrite_other_partitions(spark, tmp_path):
    def make_records_df(*id_day_pairs):
        return make_df(
            spark,
            [
                dict(make_post(), record_id=n, sent_at=at(f"2024-01-0{day}"))
                for n, day in id_day_pairs
            ],
            "raw_posts",
        )

    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("sent_day=*/*.parquet")
        }

    table = DailyPartitionedArchive(spark, str(tmp_path))
    table.add(make_records_df((1, 1), (1, 1), (2, 2)))
    mtimes_before = get_file_mtimes()
    late_df = make_records_df((2, 2), (3, 2), (4, 3))
    report_df = table.backfill(late_df).drop("sent_day", "posts_after")
    assert_rows_equal(
        report_df, [(1, 1, "untouched"), (1, 2, "backfilled"), (0, 1, "created")]
    )
    mtimes_after = get_file_mtimes()
    assert mtimes_before.items() <= mtimes_after.items()
    assert {
        path.parent.name for path in mtimes_after.keys() - mtimes_before.keys()
    } == {"sent_day=2024-01-02", "sent_day=2024-01-03"}
    table.add(late_df)
    assert get_file_mtimes() == mtimes_after


def make_raw_posts_df(spark, id_day_pairs):
    rows = [
        dict(make_post(title=None), record_id=n, sent_at=day and at(f"2024-01-0{day}"))
        for n, day in id_day_pairs
    ]
    return make_df(spark, rows, "raw_posts")


@pytest.mark.parametrize(
    "first, second, ids",
    [
        pytest.param([], [(1, 1), (1, 1)], [1], id="empty first load"),
        pytest.param([(1, 1)], [], [1], id="empty second load"),
        pytest.param(
            [(1, 1), (1, 2)], [(2, 1), (2, None)], [1, 2], id="one id on two days"
        ),
        pytest.param(
            [(1, 1)],
            [(1, 2), (2, 1)],
            [1, 2],
            id="id stored under another day of the load",
        ),
        pytest.param(
            [(None, 1), (None, 1)],
            [(None, 1), (None, 2)],
            [None, None],
            id="one null id for each load",
        ),
        pytest.param([(1, None), (1, None)], [(2, 1)], [1, 2], id="no time of sending"),
    ],
)
def test_archive_load_deduplicates_edge_case_rows_by_record_id(
    spark, tmp_path, first, second, ids
):
    table = DailyPartitionedArchive(spark, f"{tmp_path}/records")
    for id_day_pairs in (first, second):
        table.add(make_raw_posts_df(spark, id_day_pairs))
    assert_rows_equal(
        table.read().select("record_id", "title"), [(n, None) for n in ids]
    )


def test_archive_load_splits_skewed_partition_and_limits_file_count(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_days = 9
    DailyPartitionedArchive(spark, str(tmp_path)).add(
        make_raw_posts_df(
            spark, [(n, 1 if n % 2 else 1 + n % n_days) for n in range(900)]
        )
    )
    assert len(list(tmp_path.glob("sent_day=2024-01-01/*.parquet"))) >= n_tasks // 2
    assert len(list(tmp_path.glob("sent_day=*/*.parquet"))) < n_tasks + n_days


def test_heavy_duplication_triggers_deduplication_by_id_before_shuffle(spark):
    empty_archive_df = make_df(spark, [], "record_id bigint")
    assert not archive._must_match_by_id(
        make_raw_posts_df(spark, [(1, 1)] * 3), empty_archive_df
    )
    assert archive._must_match_by_id(
        make_raw_posts_df(spark, [(1, 1)] * 3000), empty_archive_df
    )


@pytest.mark.parametrize("records_per_file, n_files", [(1000, 1), (4, 3)])
def test_compaction_limits_files_per_day_and_is_idempotent(
    spark, tmp_path, records_per_file, n_files
):
    uploads_df = make_df(
        spark,
        [(f"{n}.json", at("2024-01-22", hours=n), " \n" * n) for n in range(10)],
        "lake_files",
    )
    compact_lake(uploads_df, str(tmp_path), records_per_file)
    compacted_df = compact_lake(uploads_df, str(tmp_path), records_per_file).read()
    assert_rows_equal(compacted_df.drop("lake_day"), uploads_df)
    assert ["lake_day=2024-01-22" in path for path in compacted_df.inputFiles()] == [
        True
    ] * n_files
