"""Retain late-arriving records that a watermark would drop."""

import json
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, isnotnull, isnull, lit, unix_micros, when

from twinlane.functions.times import HOUR, to_micros
from twinlane.sources import storage
from twinlane.sources.folder_table import FolderTable
from twinlane.streaming.runner import StreamJob, get_batch_label, run_concurrently


class LateRecordRouter:
    """Routes archived records to the ``on_time`` or ``late`` table.

    A record is late if it was sent more than ``allowed_lateness`` before the maximum ``sent_at`` of all previous
    micro-batches. That maximum is persisted with each write, so it survives a restart. Duplicates of a record land
    at the same time, so they are deduplicated within their micro-batch.
    """

    def __init__(
        self, spark: SparkSession, path: str, allowed_lateness: timedelta = HOUR
    ):
        self.spark = spark
        self.allowance = allowed_lateness
        self.on_time = FolderTable(spark, f"{path}/on_time")
        self.late = FolderTable(spark, f"{path}/late")
        self.notes = f"{path}/newest_sent"

    def job(self, records_df: DataFrame) -> StreamJob:
        return StreamJob(records_df, self.route)

    def route(self, batch_df: DataFrame, batch_id: int) -> None:
        label = get_batch_label(batch_df, batch_id)
        if storage.exists(self.spark, f"{self.notes}/{label}"):
            return
        # Unlike integers, decimal literals are not inlined by codegen, so micro-batches can reuse the generated code.
        max_sent_micros = lit(self._newest_sent()).cast("decimal(19, 0)")
        sent_micros = unix_micros("sent_at")
        micros_late = (max_sent_micros - sent_micros).cast("bigint") - to_micros(
            self.allowance
        )
        classified_df = batch_df.distinct().withColumn(
            "seconds_late", when(micros_late > 0, micros_late / 1e6)
        )
        new_max_sent_micros, *_ = run_concurrently(
            self.spark,
            lambda: batch_df.agg(
                greatest(F.max(sent_micros), max_sent_micros).cast("bigint")
            ).first()[0],
            lambda: self.on_time.append(
                classified_df.filter(isnull("seconds_late")), label
            ),
            lambda: self.late.append(
                classified_df.filter(isnotnull("seconds_late")), label
            ),
        )
        storage.write_text_file(
            self.spark, f"{self.notes}/{label}", json.dumps(new_max_sent_micros)
        )

    def _newest_sent(self) -> int | None:
        """Return the maximum ``sent_at``, in epoch microseconds, persisted by the last completed micro-batch."""
        labels = (commit.label for commit in self.on_time.history() if commit.label)
        saved_states = (
            storage.read_text_file(self.spark, f"{self.notes}/{label}")
            for label in labels
        )
        return json.loads(next(filter(None, saved_states), "null"))

    def read(self) -> DataFrame:
        """Return the union of both tables, with a ``destination`` column identifying each row's table."""
        on_time_df = self.on_time.read().withColumn("destination", lit("on_time"))
        return on_time_df.unionByName(
            self.late.read().withColumn("destination", lit("late"))
        )
