"""A topic backed by a Parquet log on shared storage, and the interface that it shares with Kafka.

Offset ranges are DataFrames with ``RANGE_SCHEMA`` and an exclusive end offset. They have one row per topic
partition, so, like Kafka's own offsets, they are small enough to hold in memory.
"""

import json
import uuid
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from twinlane.functions.times import timestamp_literal
from twinlane.operators.sequences import (
    BucketedWindowSpec,
    window_by_offset,
    window_by_time,
    with_running_aggregates,
)
from twinlane.sources import storage
from twinlane.sources.commit_log import CommitLog
from twinlane.sources.datasets import SCHEMAS
from twinlane.sources.folder_table import FolderTable

EARLIEST, LATEST = "earliest", "latest"
DEFAULT_PARTITIONS = 8

# msg_sequence is the producer-assigned sequence number. It breaks timestamp ties across partitions.
MESSAGE_SCHEMA = SCHEMAS["topic_messages"] + ", msg_sequence bigint"

RANGE_SCHEMA = "msg_partition bigint, start_offset bigint, end_offset bigint"

# Maximum number of ranges to push down to the scan as a predicate. Above this, a broadcast join is used.
_MAX_PUSHDOWN_RANGES = 128
_RANGE_FILTER = "msg_partition = {} AND msg_offset >= {} AND msg_offset < {}"
_SEGMENT = "segment-{:010d}"
_SEGMENT_RECORD = "_offsets.json"

OffsetRange = Sequence[int]


class Topic(ABC):
    """A partitioned log of messages with the columns of ``MESSAGE_SCHEMA``."""

    spark: SparkSession
    address: str

    @abstractmethod
    def read(self, ranges_df: DataFrame | None = None) -> DataFrame:
        """Read the messages within ``ranges_df``, or from the earliest to the latest offsets if omitted."""

    @abstractmethod
    def stream(self, checkpoint_dir: str, start_position: str = EARLIEST) -> DataFrame:
        """Stream the messages. ``LATEST`` skips those already present when ``checkpoint_dir`` is first used."""

    @abstractmethod
    def publish(self, messages_df: DataFrame, label: str = "") -> None:
        """Append unkeyed messages ``(msg_time, msg_sequence, msg_value)``, distributed across partitions.

        Implementations that track labels use ``label`` as an idempotency key and skip a batch already published.
        """

    @abstractmethod
    def copy_in(self, messages_df: DataFrame, label: str = "") -> None:
        """Append another topic's messages, preserving partitions and order. Source offsets become ``msg_sequence``."""

    def extent(self) -> DataFrame:
        """Return the offset range of each non-empty partition."""
        return _get_offset_ranges(self.read())

    def ranges_for_times(
        self, start_time: datetime | str, end_time: datetime | str | None = None
    ) -> DataFrame:
        """Return offset ranges, resolving each timestamp to the first offset at or after it, or else the end offset."""

        def offset_for_time(ts: datetime | str) -> Column:
            return coalesce(
                F.min(
                    when(col("msg_time") >= timestamp_literal(ts), col("msg_offset"))
                ),
                _end_offset_expr(),
            )

        end_offset = (
            _end_offset_expr()
            if end_time is None
            else offset_for_time(end_time).alias("end_offset")
        )
        return (
            self.read()
            .groupBy("msg_partition")
            .agg(offset_for_time(start_time).alias("start_offset"), end_offset)
        )


def _get_offset_ranges(messages_df: DataFrame) -> DataFrame:
    return messages_df.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("start_offset"), _end_offset_expr()
    )


def _end_offset_expr() -> Column:
    return (F.max("msg_offset") + 1).alias("end_offset")


def validate_start_position(start_position: str) -> str:
    if start_position not in (EARLIEST, LATEST):
        raise ValueError(
            f"start must be {EARLIEST!r} or {LATEST!r}, not {start_position!r}"
        )
    return start_position


def create_offset_ranges_df(
    spark: SparkSession, ranges: Iterable[OffsetRange]
) -> DataFrame:
    values_sql = ", ".join("({:d}L, {:d}L, {:d}L)".format(*row) for row in ranges)
    df = spark.sql(
        f"VALUES {values_sql}" if values_sql else "VALUES (0L, 0L, 0L) LIMIT 0"
    )
    return df.toDF("msg_partition", "start_offset", "end_offset")


def _collect_non_empty_ranges(ranges_df: DataFrame) -> list[OffsetRange]:
    return (
        ranges_df.select("msg_partition", "start_offset", "end_offset")
        .filter("start_offset < end_offset")
        .collect()
    )


def _filter_by_offset_ranges(
    messages_df: DataFrame, ranges: Sequence[OffsetRange], inside: bool
) -> DataFrame:
    """Return the messages within ``ranges``, or those outside them if ``inside`` is false."""
    if len(ranges) <= _MAX_PUSHDOWN_RANGES:
        in_range = expr(
            " OR ".join(_RANGE_FILTER.format(*row) for row in ranges) or "false"
        )
        return messages_df.filter(in_range if inside else ~in_range)
    ranges_df = create_offset_ranges_df(
        messages_df.sparkSession, ranges
    ).withColumnRenamed("msg_partition", "of_partition")
    in_range = expr(_RANGE_FILTER.format(*ranges_df.columns))
    return messages_df.join(
        broadcast(ranges_df), in_range, "semi" if inside else "anti"
    )


def _exceeds_any_start_offset(
    topic_ranges: Iterable[OffsetRange], requested_ranges: Iterable[OffsetRange]
) -> bool:
    end_offsets = {partition: end for partition, _, end in topic_ranges}
    return any(
        start < end_offsets.get(partition, start)
        for partition, start, _ in requested_ranges
    )


def _covers_all_end_offsets(
    topic_ranges: Iterable[OffsetRange], requested_ranges: Iterable[OffsetRange]
) -> bool:
    end_offsets = {partition: end for partition, _, end in topic_ranges}
    return all(
        end <= end_offsets.get(partition, start)
        for partition, start, end in requested_ranges
    )


class LogTopic(Topic):
    """A topic backed by a Parquet file or directory. Supports only one producer at a time.

    Each write creates a numbered segment whose metadata holds the topic's offset ranges after that write. Publishing
    and offset lookups therefore scan no existing messages, and range reads open only the relevant segments. Files
    that predate the first segment are also part of the topic and are scanned until their offset ranges are recorded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str = "posts",
        partitions: int = DEFAULT_PARTITIONS,
    ):
        self.spark = spark
        self.path = self.address = path
        self.name = name
        self.partitions = partitions
        self._segments = CommitLog(spark, path, f"{_SEGMENT}/{_SEGMENT_RECORD}")

    def extent(self) -> DataFrame:
        latest_commit = self._segments.newest()
        return (
            create_offset_ranges_df(self.spark, latest_commit["extent"])
            if latest_commit
            else super().extent()
        )

    def read(self, ranges_df: DataFrame | None = None) -> DataFrame:
        if ranges_df is None:
            return self._load([self.path])
        requested_ranges = _collect_non_empty_ranges(ranges_df)
        return _filter_by_offset_ranges(
            self._load(self._paths_for(requested_ranges)), requested_ranges, inside=True
        )

    def stream(self, checkpoint_dir: str, start_position: str = EARLIEST) -> DataFrame:
        storage.make_dirs(self.spark, self.path)
        messages_df = self.spark.readStream.load(
            self.path, "parquet", MESSAGE_SCHEMA, recursiveFileLookup="true"
        )
        if validate_start_position(start_position) == EARLIEST:
            return messages_df
        backlog_table = FolderTable(self.spark, f"{checkpoint_dir}/backlog")
        if not backlog_table.exists():
            backlog_table.replace(self.extent())
        return _filter_by_offset_ranges(
            messages_df, _collect_non_empty_ranges(backlog_table.read()), inside=False
        )

    def publish(self, messages_df: DataFrame, label: str = "") -> None:
        partitioned_df = messages_df.withColumn(
            "msg_partition", pmod(xxhash64("msg_sequence"), lit(self.partitions))
        )
        self._append(
            partitioned_df,
            window_by_time(["msg_partition"], "msg_time", ties=["msg_sequence"]),
            label,
        )

    def copy_in(self, messages_df: DataFrame, label: str = "") -> None:
        source_df = messages_df.select(
            "msg_partition",
            "msg_time",
            "msg_value",
            col("msg_offset").alias("msg_sequence"),
        )
        self._append(
            source_df, window_by_offset(["msg_partition"], "msg_sequence"), label
        )

    def _load(self, paths: list[str]) -> DataFrame:
        return self.spark.read.load(
            paths, "parquet", MESSAGE_SCHEMA, recursiveFileLookup="true"
        )

    def _segment_path(self, segment_id: int) -> str:
        return f"{self.path}/{_SEGMENT.format(segment_id)}"

    def _paths_for(self, ranges: Sequence[OffsetRange]) -> list[str]:
        """Return the paths to scan for ``ranges``. End offsets never decrease, so segments are pruned by binary search."""
        segment_ids = range(self._segments.size())
        read_commit = self._segments.record
        if not segment_ids or _exceeds_any_start_offset(
            read_commit(segment_ids[-1])["adopted"], ranges
        ):
            return [self.path]
        first = bisect_left(
            segment_ids,
            True,
            key=lambda i: _exceeds_any_start_offset(read_commit(i)["extent"], ranges),
        )
        last = bisect_left(
            segment_ids,
            True,
            first,
            key=lambda i: _covers_all_end_offsets(read_commit(i)["extent"], ranges),
        )
        return [
            self._segment_path(segment_id)
            for segment_id in segment_ids[first : last + 1]
        ]

    def _append(
        self, messages_df: DataFrame, window: BucketedWindowSpec, label: str
    ) -> None:
        if self._segments.find(label):
            return
        segment_id = self._segments.size()
        if segment_id:
            previous_commit = self._segments.record(segment_id - 1)
        else:
            existing_ranges = (
                _collect_non_empty_ranges(super().extent())
                if storage.exists(self.spark, self.path)
                else []
            )
            previous_commit = {"adopted": existing_ranges, "extent": existing_ranges}

        # Readers ignore underscore-prefixed directories, so staging here makes the segment appear atomically.
        staging_dir = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        self._with_offsets(
            messages_df, window, previous_commit["extent"]
        ).write.parquet(staging_dir)
        topic_ranges = {row[0]: row for row in previous_commit["extent"]}
        for partition, start, end in _get_offset_ranges(
            self._load([staging_dir])
        ).collect():
            topic_ranges[partition] = (
                partition,
                topic_ranges[partition][1] if partition in topic_ranges else start,
                end,
            )
        commit = {
            "label": label,
            "adopted": previous_commit["adopted"],
            "extent": list(topic_ranges.values()),
        }
        storage.write_text_file(
            self.spark, f"{staging_dir}/{_SEGMENT_RECORD}", json.dumps(commit)
        )
        self._segments.announce(segment_id, label)
        storage.move(self.spark, staging_dir, self._segment_path(segment_id))

    def _with_offsets(
        self,
        messages_df: DataFrame,
        window: BucketedWindowSpec,
        topic_ranges: Sequence[OffsetRange],
    ) -> DataFrame:
        numbered_df = with_running_aggregates(
            messages_df, window, place=("sum", lit(1))
        )
        offset = col("place")
        if topic_ranges:
            numbered_df = numbered_df.join(
                broadcast(create_offset_ranges_df(self.spark, topic_ranges)),
                "msg_partition",
                "left",
            )
            offset += zeroifnull("end_offset")
        return numbered_df.select(
            offset.alias("msg_offset"),
            "msg_partition",
            lit(self.name).alias("topic"),
            "msg_time",
            lit(0).alias("msg_time_type"),
            lit(None).cast("binary").alias("msg_key"),
            "msg_value",
            "msg_sequence",
        )
