"""Queries that replay historical input through each streaming job, restarting it between micro-batches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from twinlane.jobs import upkeep
from twinlane.operators.joins import skew_aware_left_join
from twinlane.operators.messages import POSITION_COLUMNS, get_payload_size
from twinlane.record import SERVING_COLUMNS, SERVING_KEY, SERVING_SCHEMA
from twinlane.sources.datasets import load, table_path
from twinlane.sources.folder_table import FolderTable
from twinlane.sources.lake import Lake, LakeLayout
from twinlane.sources.scratch import materialize, create_scratch_dir
from twinlane.sources.topic import LATEST, LogTopic
from twinlane.streaming import speed, windows
from twinlane.streaming.edit_sessions import EditSessions
from twinlane.streaming.landing_delay import LandingTracker
from twinlane.streaming.lateness import LateRecordRouter
from twinlane.streaming.progress import ProgressLog
from twinlane.streaming.repeats import build_deduplication_job
from twinlane.streaming.replay import (
    Replay,
    assign_daily_batches,
    assign_equal_interval_batches,
)
from twinlane.streaming.table_counters import TableCounters

# Number of micro-batches for jobs whose result does not depend on batch boundaries.
_NUM_REPLAY_BATCHES = 3


def _create_replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    time: str,
    file_format: str = "parquet",
) -> Replay:
    df = load(spark, data_dir, table)
    return Replay(
        df,
        assign_equal_interval_batches(df, time, _NUM_REPLAY_BATCHES),
        create_scratch_dir(spark, "stream"),
        file_format,
    )


def _create_daily_replay(
    spark: SparkSession, data_dir: str, table: str, time: str
) -> Replay:
    return Replay(
        load(spark, data_dir, table),
        assign_daily_batches(time),
        create_scratch_dir(spark, "stream"),
    )


def _get_output_table(replay: Replay, name: str) -> FolderTable:
    return FolderTable(replay.spark, f"{replay.folder}/{name}")


def _run_speed_lane(replay: Replay, mode: str) -> DataFrame:
    table = FolderTable(replay.spark, f"{replay.folder}/speed", SERVING_SCHEMA)
    replay.run(
        speed.build_speed_lane(
            LogTopic(replay.spark, replay.inbox).stream(replay.checkpoint), table, mode
        )
    )
    return table.read()


def stream_overwrite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic in daily micro-batches that each overwrite the output table, and return that table.

    The table holds only the latest messages, like a live view.
    """
    return _run_speed_lane(
        _create_daily_replay(spark, data_dir, "topic_messages", "msg_time"), "overwrite"
    )


def stream_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table, appending one cleaned row per message, and return that table.

    Restarts between micro-batches neither lose nor duplicate rows.
    """
    return _run_speed_lane(
        _create_replay(spark, data_dir, "topic_messages", "msg_time"), "append"
    )


def stream_from_latest_job(
    spark: SparkSession, data_dir: str, first_start: str = "2024-01-27"
) -> DataFrame:
    """Start the stream from the latest offsets as of ``first_start`` and return its output.

    Earlier messages are left to the batch lane. The stream catches up on messages that arrive during downtime.
    """
    source_topic = LogTopic(spark, table_path(data_dir, "topic_messages"))
    offset_ranges_df = materialize(
        source_topic.ranges_for_times(first_start), "start-offsets"
    )
    offset = col("msg_offset")
    start = col("start_offset")
    end = col("end_offset")
    batch_id = (
        when(offset < start, 0).when(offset - start < end - offset, 1).otherwise(2)
    )
    messages_df = skew_aware_left_join(
        source_topic.read(),
        offset_ranges_df,
        ["msg_partition"],
        spread_by=POSITION_COLUMNS,
    )
    replay = Replay(
        messages_df, batch_id, create_scratch_dir(spark, "stream"), opening_wave=0
    )

    topic = LogTopic(spark, replay.inbox)
    table = _get_output_table(replay, "speed")
    while replay.deliver():
        speed.start_speed_lane(
            topic, table, "append", replay.checkpoint, LATEST, keep=POSITION_COLUMNS
        ).awaitTermination()
    return table.read()


def speed_table_upkeep_job(
    spark: SparkSession, data_dir: str, expire: bool = False
) -> DataFrame:
    """Stream the topic into the speed table with maintenance during and after the run, and return the table.

    Only messages not yet covered by the serving table remain. ``expire`` also deletes superseded files.
    """
    replay = _create_replay(spark, data_dir, "topic_messages", "msg_time")
    serving_df = load(spark, data_dir, "serving_posts")
    table = _get_output_table(replay, "speed")
    expire_after = timedelta(0) if expire else None
    replay.run(
        upkeep.build_speed_lane_with_maintenance(
            replay.stream(),
            table,
            lambda: serving_df,
            _NUM_REPLAY_BATCHES - 1,
            expire_after,
        )
    )
    upkeep.maintain_speed_table(table, serving_df, expire_after)
    return table.read()


def stream_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offsets, volume and running total for each daily micro-batch and partition.

    Shows which micro-batch processed a message and how throughput was distributed.
    """
    replay = _create_daily_replay(spark, data_dir, "topic_messages", "msg_time")
    progress_log = ProgressLog(spark, f"{replay.folder}/log")
    replay.run(progress_log.job(replay.stream()))
    return progress_log.read()


def stream_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stream and return each message's destination (accepted or quarantine) and the reason.

    Producers that bypass ingestion would otherwise fill the speed table with nulls.
    """
    replay = _create_replay(spark, data_dir, "topic_messages", "msg_time")
    accepted_table = _get_output_table(replay, "accepted")
    quarantine_table = _get_output_table(replay, "quarantine")
    replay.run(
        speed.build_validation_job(replay.stream(), accepted_table, quarantine_table)
    )
    return (
        accepted_table.read()
        .withColumn("destination", lit("accepted"))
        .unionByName(
            quarantine_table.read().withColumn("destination", lit("quarantine")),
            allowMissingColumns=True,
        )
        .select(*POSITION_COLUMNS, "destination", "reason", SERVING_KEY)
    )


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic stream into a keyed table and return the latest version of each post.

    Serves up-to-date posts without waiting for the daily batch.
    """
    replay = _create_replay(spark, data_dir, "topic_messages", "msg_time")
    posts_table = speed.get_live_posts_table(spark, f"{replay.folder}/posts")
    replay.run(
        speed.build_post_upsert_job(
            replay.stream(), posts_table, _get_output_table(replay, "rejects")
        )
    )
    return posts_table.read().select(*SERVING_COLUMNS, "msg_time")


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by timestamp and payload and return one row per distinct message.

    Producers retry when an acknowledgement is lost, which would inflate every downstream count.
    """
    replay = _create_replay(spark, data_dir, "topic_messages", "msg_time")
    table = _get_output_table(replay, "messages")
    replay.run(build_deduplication_job(replay.stream(), table))
    return table.read().select(
        "msg_time",
        "digest",
        get_payload_size().alias("payload_bytes"),
        *POSITION_COLUMNS,
    )


def stream_lake_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest lake files incrementally and return one cleaned post per valid file.

    Cost scales with the new files, whereas the daily batch scales with the size of the lake.
    """
    replay = _create_replay(spark, data_dir, "lake_files", "modified_at", "json")
    table = _get_output_table(replay, "posts")
    uploads_df = Lake(spark, replay.inbox, LakeLayout.PACKED).stream()
    replay.run(
        speed.build_lake_ingestion_job(
            uploads_df, table, _get_output_table(replay, "rejects")
        )
    )
    return table.read()


def stream_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each record arrived behind the stream's watermark, and by how many seconds.

    Late records are routed to a separate table that can be used to correct real-time metrics.
    """
    replay = _create_daily_replay(spark, data_dir, "raw_posts", "landed_at")
    router = LateRecordRouter(spark, f"{replay.folder}/routed")
    replay.run(router.job(replay.stream()))
    return router.read().select("record_id", "destination", "seconds_late")


def stream_hourly_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream into message and video counts per hour and category.

    Feeds a real-time traffic chart.
    """
    replay = _create_replay(spark, data_dir, "topic_messages", "msg_time")
    aggregation = windows.build_hourly_category_counts(
        replay.stream(), f"{replay.folder}/figures"
    )
    replay.run(aggregation.job)
    return aggregation.table.read()


def stream_sliding_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of records containing a placeholder per six-hour window, sliding hourly.

    An increase indicates that a producer's upstream source has started to fail.
    """
    replay = _create_replay(spark, data_dir, "raw_posts", "landed_at")
    aggregation = windows.build_sliding_quality_metrics(
        replay.stream(), f"{replay.folder}/figures"
    )
    replay.run(aggregation.job)
    return aggregation.table.read()


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each post's records with a 30-minute inactivity gap and return one row per session.

    Collapses a burst of saves into a single edit.
    """
    replay = _create_replay(spark, data_dir, "raw_posts", "landed_at")
    sessions = EditSessions(spark, f"{replay.folder}/sessions")
    replay.run(sessions.job(replay.stream()))
    return sessions.read()


def stream_serving_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each message's key is new to the serving table or belongs to the same or a different post.

    If the key belongs to a different post, the next load would overwrite that post.
    """
    replay = _create_replay(spark, data_dir, "topic_messages", "msg_time")
    table = _get_output_table(replay, "enriched")
    replay.run(
        speed.build_serving_lookup_job(
            replay.stream(), load(spark, data_dir, "serving_posts"), table
        )
    )
    return table.read()


def stream_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with the first lake file that matches its payload within a day, and the landing delay.

    Measures data freshness in the lake.
    """
    messages_replay = _create_replay(spark, data_dir, "topic_messages", "msg_time")
    uploads_replay = _create_replay(spark, data_dir, "lake_files", "modified_at")
    tracker = LandingTracker(spark, f"{messages_replay.folder}/landings")
    messages_replay.run(
        tracker.job(messages_replay.stream(), uploads_replay.stream()),
        alongside=[uploads_replay],
    )
    return tracker.read()


def stream_table_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream into write counters and dead row counts per database table.

    Provides the write metrics of ``table_activity`` without rescanning the full log each time.
    """
    replay = _create_replay(spark, data_dir, "table_ops", "ts")
    counters = TableCounters(spark, f"{replay.folder}/counters")
    replay.run(counters.job(replay.stream()))
    return counters.read()
