"""Sessionize edits per post, with exact results for late-arriving data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from twinlane.functions.times import MINUTE, shift_timestamp, compute_time_bounds
from twinlane.operators.joins import filter_by_keys
from twinlane.operators.sessions import merge_sessions, events_to_sessions
from twinlane.record import SERVING_KEY
from twinlane.sources.keyed_table import KeyedTable
from twinlane.streaming.repeats import deduplicate_stream
from twinlane.streaming.runner import COMPACTION_INTERVAL, StreamJob, get_batch_label


class EditSessions:
    """A table of edit sessions, including open ones, that each micro-batch extends and merges.

    Spark's session windows require a watermark, which would drop late records, and process each post in one task.
    Instead, each micro-batch is merged with only the stored sessions it can affect. A session that is merged into
    an earlier one is soft-deleted by setting its record count to zero.
    """

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = 30 * MINUTE):
        self.gap = gap
        self.table = KeyedTable(
            spark,
            path,
            [SERVING_KEY, "first_at"],
            compact_every=COMPACTION_INTERVAL,
            null_keys=True,
        )

    def job(
        self, records_df: DataFrame, watermark_delay: str | None = None
    ) -> StreamJob:
        edits_df = records_df.filter(isnotnull("index")).select(
            "record_id", "sent_at", col("index").alias(SERVING_KEY)
        )
        return StreamJob(
            deduplicate_stream(edits_df, ["record_id"], "sent_at", watermark_delay),
            self._extend,
            stateful=True,
        )

    def read(self) -> DataFrame:
        return self.table.read().filter(col("n_records") > 0)

    def _extend(self, edits_df: DataFrame, batch_id: int) -> None:
        new_df = events_to_sessions(edits_df, SERVING_KEY, "sent_at")
        existing_df = (
            self._within_reach(edits_df) if self.table.exists() else new_df.limit(0)
        )
        merged_df = merge_sessions(
            new_df.unionByName(existing_df), SERVING_KEY, self.gap
        )
        tombstones_df = existing_df.withColumn("n_records", lit(0))
        self.table.upsert(
            merged_df.unionByName(tombstones_df),
            get_batch_label(edits_df, batch_id),
            order_by=["n_records"],
        )

    def _within_reach(self, edits_df: DataFrame) -> DataFrame:
        min_sent_at, _ = compute_time_bounds(edits_df, "sent_at")

        def filter_merge_candidates(sessions_df: DataFrame) -> DataFrame:
            # A session's end time never decreases, so its latest version passes this filter whenever an older one does.
            recent_df = sessions_df.filter(
                col("last_at") >= shift_timestamp(min_sent_at, -self.gap)
            )
            return filter_by_keys(recent_df, edits_df, [SERVING_KEY])

        return self.table.read(filter_merge_candidates).filter(col("n_records") > 0)
