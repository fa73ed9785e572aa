"""Log the offsets and message counts consumed by a stream."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from twinlane.functions.times import to_utc_date
from twinlane.operators.messages import POSITION_COLUMNS, get_payload_size
from twinlane.sources.folder_table import FolderTable
from twinlane.streaming.runner import StreamJob, get_batch_label

_SCHEMA = """
    batch_no bigint, batch_day date, msg_partition bigint, first_offset bigint, last_offset bigint,
    n_messages bigint, payload_bytes bigint, total_messages bigint"""


class ProgressLog:
    """Stores one row per micro-batch and partition, with the partition's cumulative message count."""

    def __init__(self, spark: SparkSession, path: str):
        self.entries = FolderTable(spark, path, _SCHEMA)

    def job(self, messages_df: DataFrame) -> StreamJob:
        return StreamJob(
            messages_df.select(
                *POSITION_COLUMNS, "msg_time", get_payload_size().alias("size")
            ),
            self.record,
        )

    def record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Log a micro-batch. Totals for idle partitions are carried forward, so only the previous entry is read."""
        batch_stats_df = batch_df.groupBy("msg_partition").agg(
            to_utc_date(F.max("msg_time")).alias("batch_day"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count("*").alias("n_messages"),
            F.sum("size").alias("payload_bytes"),
        )
        previous_df = self.entries.read(
            list(
                islice((commit for commit in self.entries.history() if commit.label), 1)
            )
        )
        entry_df = (
            batch_stats_df.join(
                previous_df.select("msg_partition", "total_messages"),
                "msg_partition",
                "full",
            )
            .fillna(0, ["n_messages", "payload_bytes", "total_messages"])
            .withColumn("total_messages", col("total_messages") + col("n_messages"))
            .withColumn("batch_no", lit(batch_id).cast("bigint"))
        )
        self.entries.append(
            entry_df.select(*previous_df.columns), get_batch_label(batch_df, batch_id)
        )

    def read(self) -> DataFrame:
        return self.entries.read().filter(col("n_messages") > 0)
