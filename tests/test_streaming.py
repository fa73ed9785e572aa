"""Test streaming jobs under crashes, replays and out-of-order arrival."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from tests.compare import assert_rows_equal
from tests.samples import at, make_df, make_message, make_payload
from twinlane.plans.statements import load_sql_statements
from twinlane.plans.streams import queries
from twinlane.sources.datasets import load
from twinlane.sources.folder_table import FolderTable
from twinlane.sources.lake import Lake, LakeLayout
from twinlane.sources.topic import EARLIEST, LogTopic
from twinlane.streaming import landing_delay, speed, windows
from twinlane.streaming.landing_delay import LandingTracker
from twinlane.streaming.repeats import build_deduplication_job
from twinlane.streaming.replay import Replay

SQL = load_sql_statements()


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: FolderTable(spark, f"{tmp_path}/{name}")


def run_with_crash_and_restart(job_factory, replay, *other_replays):
    """Fail the second micro-batch after its writes, then resume from the checkpoint with a new job instance."""
    job = job_factory()

    def write_and_crash(batch_df, batch_id):
        job.action(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("made-up crash")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        replay.run(replace(job, action=write_and_crash), other_replays)
    job = job_factory()
    job.catch_up(replay.checkpoint)
    replay.run(job, other_replays)


def publish(topic, *indexes, time=at("2024-01-22")):
    messages = [(time, index, make_payload(index).encode()) for index in indexes]
    topic.publish(
        make_df(
            topic.spark,
            messages,
            "msg_time timestamp, msg_sequence bigint, msg_value binary",
        )
    )


@pytest.mark.parametrize(
    "mode, expected", [("overwrite", [5, 6]), ("append", range(7))]
)
def test_write_modes_with_nonempty_and_empty_micro_batches(
    spark, tmp_path, table, mode, expected
):
    topic = LogTopic(spark, f"{tmp_path}/topic")
    for indexes in (range(5), (5, 6), (), None):
        if indexes is not None:
            publish(topic, *indexes)
        speed.start_speed_lane(
            topic, table("speed"), mode, f"{tmp_path}/checkpoint", EARLIEST
        ).awaitTermination()
    assert_rows_equal(
        table("speed").read().select("id_index"), [(index,) for index in expected]
    )


def test_stream_skips_initial_backlog_but_reads_messages_sent_during_downtime(
    spark, tmp_path, table
):
    topic = LogTopic(spark, f"{tmp_path}/topic")
    checkpoint = f"{tmp_path}/checkpoint"
    publish(topic, 1, 2)
    query = speed.start_speed_lane(
        topic, table("speed"), "append", checkpoint, interval="100 milliseconds"
    )
    publish(topic, 3)
    query.processAllAvailable()
    query.stop()
    publish(topic, 4, time=at("2020-01-01"))
    speed.start_speed_lane(
        topic, table("speed"), "append", checkpoint
    ).awaitTermination()
    assert_rows_equal(table("speed").read().select("id_index"), [(3,), (4,)])


@pytest.mark.parametrize("partitions", [128, 1000])
def test_stream_skips_initial_backlog_with_many_partitions(
    spark, tmp_path, table, partitions
):
    topic = LogTopic(spark, f"{tmp_path}/topic", partitions=partitions)
    for indexes in (range(500), range(500, 900)):
        publish(topic, *indexes)
        speed.start_speed_lane(
            topic, table("speed"), "append", f"{tmp_path}/checkpoint"
        ).awaitTermination()
    assert_rows_equal(
        table("speed").read().select("id_index"),
        [(index,) for index in range(500, 900)],
    )


def test_new_checkpoint_is_not_treated_as_replay(spark, tmp_path, table):
    for index in (1, 2):
        topic = LogTopic(spark, f"{tmp_path}/topic{index}")
        publish(topic, index)
        speed.start_speed_lane(
            topic, table("speed"), "append", f"{tmp_path}/at{index}", EARLIEST
        ).awaitTermination()
    assert table("speed").read().count() == 2


def test_watermark_drops_late_messages_in_aggregation_and_deduplication(
    spark, tmp_path, table
):
    days = ["2024-01-01", "2024-01-20", "2024-01-21", "2024-01-02"]
    messages = make_df(
        spark,
        [make_message(n, make_payload(n), time=at(day)) for n, day in enumerate(days)],
        "topic_messages",
    )
    counts_replay, dedup_replay = [
        Replay(messages, col("msg_offset"), f"{tmp_path}/{name}") for name in "ab"
    ]
    hourly_counts = windows.build_hourly_category_counts(
        counts_replay.stream(), f"{tmp_path}/figures", horizon="7 days"
    )
    counts_replay.run(hourly_counts.job)
    dedup_replay.run(
        build_deduplication_job(dedup_replay.stream(), table("kept"), horizon="7 days")
    )
    on_time_rows = [(at(day),) for day in days[:3]]
    assert_rows_equal(hourly_counts.table.read().select("hour_start"), on_time_rows)
    assert_rows_equal(table("kept").read().select("msg_time"), on_time_rows)


def test_micro_batch_joins_only_affected_uploads(spark, tmp_path, monkeypatch):
    upload_counts = []
    original_first_match = landing_delay.first_match

    def spy_first_match(messages, uploads, *args, **kwargs):
        upload_counts.append(uploads.count())
        return original_first_match(messages, uploads, *args, **kwargs)

    monkeypatch.setattr(landing_delay, "first_match", spy_first_match)
    files = make_df(
        spark,
        [(f"{n}.json", at("2024-01-22", hours=1), make_payload(n)) for n in range(50)],
        "lake_files",
    )
    uploads_replay = Replay(files, lit(0), f"{tmp_path}/uploads")
    sent_messages = make_df(spark, [make_message(0, make_payload(7))], "topic_messages")
    messages_replay = Replay(
        sent_messages, lit(1), f"{tmp_path}/messages", opening_wave=0
    )
    tracker = LandingTracker(spark, f"{tmp_path}/state")
    messages_replay.run(
        tracker.job(messages_replay.stream(), uploads_replay.stream()), [uploads_replay]
    )
    assert upload_counts == [50, 1]
    assert_rows_equal(tracker.read(), [(0, 0, "7.json", 3600.0)])


def test_new_files_are_ingested_exactly_once(spark, tmp_path, table):
    job = speed.build_lake_ingestion_job(
        Lake(spark, f"{tmp_path}/lake", LakeLayout.FILES).stream(),
        table("posts"),
        table("bad"),
    )
    # The truncated upload is synthetic test data.
    for name, text in [
        ("0.json", make_payload("4")),
        ("1.json", '{"index": 5'),
        ("2.json", make_payload("4")),
    ]:
        (tmp_path / "lake" / name).write_text(text)
        job.catch_up(f"{tmp_path}/checkpoint")
    assert_rows_equal(table("posts").read().select("id_index"), [(4,), (4,)])
    assert_rows_equal(
        table("bad").read().select("reason", "content"), [("corrupt", '{"index": 5')]
    )
