"""Track whether and when each message landed in the lake."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, length, sha2, unhex

from twinlane.functions.times import (
    DAY,
    seconds_between,
    shift_timestamp,
    compute_time_bounds,
)
from twinlane.operators.joins import filter_by_keys, first_match
from twinlane.operators.messages import POSITION_COLUMNS
from twinlane.sources.folder_table import FolderTable
from twinlane.sources.keyed_table import KeyedTable
from twinlane.sources.scratch import materialized
from twinlane.streaming.runner import COMPACTION_INTERVAL, StreamJob, get_batch_label

_MESSAGE_COLUMNS = (*POSITION_COLUMNS, "digest", "msg_time")
_UPLOAD_ORDER = ("modified_at", "file_path")


def _hash_payload(payload_col: str) -> Column:
    return unhex(sha2(payload_col, 256)).alias("digest")


class LandingTracker:
    """Matches each message to the first upload with an identical payload at most ``within`` later.

    A stream-stream join would be many-to-many on duplicate payloads and would need a watermark to emit
    unmatched messages. Instead, both streams are stored with payload digests. Each micro-batch uses an as-of
    join to match its own messages and any stored messages that its uploads could affect. Only stored rows
    whose digest appears in the micro-batch are shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        within: timedelta = DAY,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self.within = within
        self.uploads = FolderTable(spark, f"{path}/uploads", compact_every=None)
        self.outcomes = KeyedTable(
            spark,
            f"{path}/outcomes",
            POSITION_COLUMNS,
            compact_every=compact_every,
            null_keys=True,
        )

    def job(self, messages_df: DataFrame, uploads_df: DataFrame) -> StreamJob:
        sent_df = messages_df.filter(length("msg_value") > 0).select(
            *POSITION_COLUMNS, "msg_time", _hash_payload("msg_value")
        )
        landed_df = uploads_df.select(*_UPLOAD_ORDER, _hash_payload("content"))
        events_df = sent_df.unionByName(landed_df, allowMissingColumns=True)
        return StreamJob(
            events_df.withColumn("at", coalesce("msg_time", "modified_at")), self._match
        )

    def read(self) -> DataFrame:
        delay = seconds_between("msg_time", "modified_at").alias("delay_seconds")
        return self.outcomes.read().select(*POSITION_COLUMNS, "file_path", delay)

    def _match(self, batch_df: DataFrame, number: int) -> None:
        label = get_batch_label(batch_df, number)
        with materialized(batch_df, self.uploads.spark) as events_df:
            min_time, max_time = compute_time_bounds(events_df, "at")
            lower_bound = shift_timestamp(min_time, -self.within)
            upper_bound = shift_timestamp(max_time, self.within)
            new_uploads_df = events_df.filter(isnotnull("file_path")).select(
                "digest", *_UPLOAD_ORDER
            )
            self.uploads.append(new_uploads_df, label)

            def filter_affected_outcomes(outcomes_df: DataFrame) -> DataFrame:
                recent_df = outcomes_df.filter(
                    col("msg_time").between(lower_bound, max_time)
                )
                return filter_by_keys(recent_df, new_uploads_df, ["digest"])

            messages_df = events_df.filter(isnull("file_path")).select(
                *_MESSAGE_COLUMNS
            )
            if self.outcomes.exists():
                messages_df = messages_df.unionByName(
                    self.outcomes.read(filter_affected_outcomes).select(
                        *_MESSAGE_COLUMNS
                    )
                )
            stored_uploads_df = self.uploads.read().filter(
                col("modified_at").between(lower_bound, upper_bound)
            )
            self._decide(
                messages_df,
                filter_by_keys(stored_uploads_df, events_df, ["digest"]),
                label,
            )
        if writes_to_compact := self.uploads.writes_to_merge(
            self.outcomes.compact_every
        ):
            self.uploads.rewrite(
                writes_to_compact,
                self.uploads.read(writes_to_compact).orderBy(*_UPLOAD_ORDER),
            )

    def _decide(
        self, messages_df: DataFrame, uploads_df: DataFrame, label: str
    ) -> None:
        with materialized(
            messages_df.unionByName(uploads_df, allowMissingColumns=True),
            self.uploads.spark,
        ) as events_df:
            pending_df = events_df.filter(isnull("file_path")).select(*_MESSAGE_COLUMNS)
            candidates_df = events_df.filter(isnotnull("file_path"))
            matched_df = first_match(
                pending_df,
                candidates_df,
                "digest",
                "msg_time",
                _UPLOAD_ORDER,
                within=self.within,
            )
            self.outcomes.upsert(matched_df, label, order_by=["msg_time"])
