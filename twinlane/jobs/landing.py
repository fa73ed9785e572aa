"""Ingest a topic into the raw data lake. Payloads are written as is, without applying a schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    greatest,
    least,
    regexp_replace,
    substring_index,
    when,
)

from twinlane.functions.times import compute_time_bounds
from twinlane.operators.messages import (
    MESSAGE_ORDER,
    POSITION_COLUMNS,
    decode_payload_text,
)
from twinlane.operators.parsing import with_is_json_object
from twinlane.operators.ranking import get_latest_by_key, take_batch
from twinlane.sources import storage
from twinlane.sources.folder_table import QUARANTINE, FolderTable
from twinlane.sources.lake import Lake, LakeLayout
from twinlane.sources.topic import Topic

FIRST_BATCH_SIZE = 20

_CANDIDATES_PER_OBJECT = 4


def get_committed_offsets(commits_df: DataFrame, consumer_group: str) -> DataFrame:
    """Return the group's latest committed ``(msg_partition, next_offset)`` per partition, even after a rewind."""
    group_commits_df = commits_df.filter(col("consumer_group") == consumer_group)
    latest_df = get_latest_by_key(
        group_commits_df, ["msg_partition"], ["committed_at", "commit_id"]
    )
    return latest_df.select("msg_partition", "next_offset")


class Landing:
    """Incrementally ingests a topic with exactly-once semantics.

    Each run records the offset ranges it will read, writes its files, and then commits the new offsets. All three
    steps are labelled with the run number, so the next call resumes an interrupted run with the same ranges.
    Payloads that are not UTF-8 JSON objects are quarantined in ``unreadable`` as raw bytes.
    A run reads and parses only the messages in its ranges, and only once.

    ``start`` holds the initial ``(msg_partition, next_offset)`` rows, used until offsets have been committed.
    A partition without an offset starts from its earliest one.
    """

    def __init__(
        self,
        topic: Topic,
        lake: Lake,
        start: DataFrame | None = None,
        records_per_file: int = 0,
    ):
        spark = lake.spark
        self.topic = topic
        self.start = start
        self.files = lake.runs(records_per_file)
        self.unreadable = FolderTable(spark, f"{lake.path}/unreadable")
        self.ranges = FolderTable(spark, f"{lake.path}/ranges")
        self.positions = FolderTable(
            spark, f"{lake.path}/positions", "msg_partition bigint, next_offset bigint"
        )

    def backlog(self) -> DataFrame:
        """Return the pending offset range for each partition, including empty ranges."""
        offsets_df = (
            self.positions.read()
            if self.start is None or self.positions.exists()
            else self.start
        )
        start = greatest("next_offset", "start_offset")
        return offsets_df.join(self.topic.extent(), "msg_partition", "full").select(
            "msg_partition",
            start.alias("start_offset"),
            greatest(start, "end_offset").alias("end_offset"),
        )

    def run(self, max_offsets: int | None = None) -> None:
        """Ingest the backlog. If set, ``max_offsets`` caps each partition and defers the rest to later runs."""
        last_commit = next(self.positions.history(), None)
        label = f"run-{last_commit.number + 1 if last_commit else 0}"
        pending_df = self.backlog()
        if max_offsets is not None:
            pending_df = pending_df.withColumn(
                "end_offset", least("end_offset", col("start_offset") + max_offsets)
            )
        ranges_df = self.ranges.read([self.ranges.replace(pending_df, label)])

        self._land(self.topic.read(ranges_df), label)
        self.positions.replace(
            ranges_df.select("msg_partition", col("end_offset").alias("next_offset")),
            label,
        )

    def _land(self, messages_df: DataFrame, label: str) -> None:
        metadata_cols = [*POSITION_COLUMNS, "msg_time", "msg_sequence"]
        is_object = col("is_object")
        flagged_df = with_is_json_object(
            messages_df.select(*metadata_cols, "msg_value"), decode_payload_text()
        ).select(
            *metadata_cols,
            when(is_object, col("msg_value").cast("string")).alias("content"),
            when(~is_object, col("msg_value")).alias("msg_value"),
            (~is_object).alias(QUARANTINE),
        )
        self.files.append(
            flagged_df,
            label,
            lambda df: self.unreadable.append(df.drop("content"), label),
        )


def land_first_batch(topic: Topic, folder: str, size: int = FIRST_BATCH_SIZE) -> None:
    """Write the topic's first ``size`` JSON objects, or all if there are fewer, as ``0.json``, ``1.json``, ...

    One file per message is meant for inspecting a sample; use ``Landing`` for bulk ingestion. The first call for a
    folder persists the batch. Later calls only write its missing files, even if the topic has changed.
    """
    spark = topic.spark
    batch_table = _open_batch_table(topic.spark, folder)
    if not batch_table.exists():
        batch_table.replace(_take_first_json_objects(topic.read(), size))
    with storage.temporary_folder(spark, folder, "_staging-") as staging_dir:
        batch_table.read().select("place", "content").write.partitionBy("place").text(
            f"{staging_dir}/files"
        )
        for part_file in storage.glob(spark, f"{staging_dir}/files/place=*/part-*"):
            target_path = (
                f"{folder}/{part_file.split('/')[-2].removeprefix('place=')}.json"
            )
            if not storage.exists(spark, target_path):
                storage.move(spark, part_file, target_path)


def _take_first_json_objects(messages_df: DataFrame, size: int) -> DataFrame:
    """Take the first ``size`` JSON objects, parsing later messages only if the earliest ones yield too few."""
    earliest_df = (
        messages_df.select("msg_time")
        .orderBy("msg_time")
        .limit(max(size, 0) * _CANDIDATES_PER_OBJECT)
    )
    _, cutoff_time = compute_time_bounds(earliest_df, "msg_time")
    objects_df = with_is_json_object(messages_df, decode_payload_text()).filter(
        "is_object"
    )
    objects_df = objects_df.select(
        *MESSAGE_ORDER, col("msg_value").cast("string").alias("content")
    )
    candidates_df = objects_df.filter(col("msg_time") <= cutoff_time)
    return take_batch(
        candidates_df if candidates_df.count() >= size else objects_df,
        size,
        MESSAGE_ORDER,
    )


def read_first_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files written by ``land_first_batch``, each joined to the position of its source message."""
    files_df = Lake(spark, folder, LakeLayout.FILES).read()
    contents_df = files_df.select(
        substring_index("file_path", "/", -1).alias("file_name"),
        regexp_replace("content", r"\n\z", "").alias("content"),
    )
    file_name = format_string("%d.json", "place").alias("file_name")
    return (
        _open_batch_table(spark, folder)
        .read()
        .select(file_name, *POSITION_COLUMNS)
        .join(contents_df, "file_name")
    )


def _open_batch_table(spark: SparkSession, folder: str) -> FolderTable:
    return FolderTable(spark, f"{folder}/_batch")
