"""Batch loads from the archive of decoded records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    isnull,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from twinlane.functions.times import timestamp_literal, to_utc_date, week_start
from twinlane.operators.cleaning import cast_columns, clean
from twinlane.operators.posts import (
    get_posts_with_valid_key,
    get_records_with_invalid_key,
    get_latest_posts,
)
from twinlane.operators.ranking import top_n_per_group
from twinlane.record import SERVING_COLUMNS, SERVING_KEY, SERVING_SCHEMA
from twinlane.sources import storage
from twinlane.sources.datasets import SCHEMAS
from twinlane.sources.folder_table import FolderTable
from twinlane.sources.keyed_table import KeyedTable, Upsertable
from twinlane.sources.scratch import materialize

# All duplicates of a record are shuffled to one task. Above this count, deduplicate before the shuffle to avoid skew.
_MAX_SHUFFLED_DUPLICATES = 1_000


def upsert_latest_records(
    records_df: DataFrame,
    table: Upsertable,
    rejects_table: FolderTable,
    label: str = "",
) -> None:
    """Upsert the latest record per post, overwriting any existing row, and reject records without a valid key."""
    rejects_table.append(get_records_with_invalid_key(records_df), label)
    table.upsert(get_latest_posts(records_df), label)


def open_weekly_posts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the target table of ``append_by_week``, which tracks the record and weekly load that last wrote each post."""
    schema = (
        StructType(list(SERVING_SCHEMA))
        .add("record_id", "long")
        .add("load_week", "date")
    )
    return KeyedTable(spark, path, [SERVING_KEY], schema=schema)


def append_by_week(records_df: DataFrame, table: KeyedTable) -> None:
    """Clean and upsert records in one batch per UTC week of ``landed_at``, oldest first.

    Deduplication is left to the table, which keeps the last write per key and rejects null keys. Within a batch,
    the highest ``record_id`` is written last. Weeks already loaded are skipped, so rerunning resumes an interrupted
    run, and a week should only be loaded once it has ended.
    """
    weeks = records_df.select(week_start(to_utc_date("landed_at"))).distinct().collect()
    for (load_week,) in sorted(weeks):
        start, end = (
            timestamp_literal(day.isoformat())
            for day in (load_week, load_week + timedelta(weeks=1))
        )
        week_df = records_df.filter(
            (col("landed_at") >= start) & (col("landed_at") < end)
        )
        cleaned_df = clean(
            week_df, keep=["record_id", lit(load_week).alias("load_week")]
        )
        table.upsert(cleaned_df, label=f"week-{load_week}", order_by=["record_id"])


class VersionedPostsTable:
    """A serving table versioned by send time, so loads are idempotent and can arrive out of order."""

    def __init__(self, spark: SparkSession, path: str, compact_every: int | None = 8):
        # A record replaces an adopted row only if it is strictly newer, so adopted rows win timestamp ties.
        version_cols = ["version_at", "is_adopted", "record_id"]
        self.table = KeyedTable(
            spark, f"{path}/posts", [SERVING_KEY], version_cols, compact_every
        )
        self.rejects = FolderTable(spark, f"{path}/rejects")

    def adopt(self, existing_df: DataFrame) -> None:
        """Bootstrap from an existing serving table, using ``written_at`` as each row's version timestamp."""
        version_exprs = {
            "version_at": col("written_at"),
            "record_id": lit(None).cast("bigint"),
        }
        posts_df = cast_columns(existing_df, {SERVING_KEY: "bigint"}).withColumns(
            version_exprs
        )
        self.table.create(self._rows(posts_df, is_adopted=True))

    def merge(self, records_df: DataFrame, label: str = "") -> None:
        self.rejects.append(get_records_with_invalid_key(records_df), label)
        posts_df = get_posts_with_valid_key(records_df, "bigint").withColumnRenamed(
            "sent_at", "version_at"
        )
        self.table.upsert(self._rows(posts_df, is_adopted=False), label)

    def read(self) -> DataFrame:
        return self.table.read().select(*SERVING_COLUMNS, "version_at")

    @staticmethod
    def _rows(posts_df: DataFrame, is_adopted: bool) -> DataFrame:
        return posts_df.select(
            *SERVING_COLUMNS,
            "version_at",
            lit(is_adopted).alias("is_adopted"),
            "record_id",
        )


class DailyPartitionedArchive:
    """A deduplicated copy of the archive, partitioned by the UTC date of ``sent_at``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        return self.spark.read.schema(f"{SCHEMAS['raw_posts']}, sent_day date").parquet(
            self.path
        )

    def add(self, records_df: DataFrame) -> None:
        """Append new records to their daily partitions, no matter how late they arrive.

        Existing files are never rewritten, and only the IDs in affected partitions are read. Retrying a load adds
        only the records a failed attempt missed. Full records are shuffled once, unless they must be deduplicated
        by ID before being partitioned by day.
        """
        incoming_df = records_df.withColumn("sent_day", to_utc_date("sent_at"))
        existing_ids_df = self._stored_ids(incoming_df)
        if _must_match_by_id(records_df, existing_ids_df):
            new_df = (
                incoming_df.dropDuplicates(["record_id"])
                .join(existing_ids_df, "record_id", "anti")
                .hint("rebalance", "sent_day")
            )
        else:
            # Range partitioning co-locates duplicates and keeps files per day low, but spreads large days across tasks.
            key_cols = ["sent_day", "record_id"]
            new_df = top_n_per_group(
                incoming_df.repartitionByRange(*key_cols), key_cols, ["record_id"], 1
            ).drop("place")
        new_df.write.mode("append").partitionBy("sent_day").parquet(self.path)

    def backfill(self, records_df: DataFrame) -> DataFrame:
        """Append records with ``add`` and return per-day counts and outcomes, computed from the stored table."""
        counts_before_df = materialize(
            self.read().groupBy("sent_day").agg(count("*").alias("rows_before")),
            "day-counts",
        )
        self.add(records_df)
        grouped_after = self.read().groupBy("sent_day")
        rows_before = zeroifnull("rows_before")
        outcome = when(rows_before == 0, "created").when(
            rows_before == col("rows_after"), "untouched"
        )
        return (
            grouped_after.agg(
                count("*").alias("rows_after"),
                count_distinct("index").alias("posts_after"),
            )
            .join(counts_before_df, "sent_day", "left")
            .select(
                "sent_day",
                rows_before.alias("rows_before"),
                "rows_after",
                "posts_after",
            )
            .withColumn("outcome", outcome.otherwise("backfilled"))
        )

    def _stored_ids(self, incoming_df: DataFrame) -> DataFrame:
        if not storage.exists(self.spark, self.path):
            return incoming_df.select("record_id").limit(0)
        affected_days = incoming_df.agg(collect_set("sent_day")).first()[0]
        return (
            self.read().filter(col("sent_day").isin(affected_days)).select("record_id")
        )


def _must_match_by_id(records_df: DataFrame, existing_ids_df: DataFrame) -> bool:
    """Check whether any incoming ID already exists, has a null or conflicting ``sent_at``, or has too many duplicates."""
    incoming_df = records_df.select("record_id", "sent_at", lit(True).alias("in_load"))
    id_stats_df = (
        incoming_df.unionByName(existing_ids_df, allowMissingColumns=True)
        .groupBy("record_id")
        .agg(
            count("in_load").alias("copies"),
            bool_or(isnull("sent_at")).alias("stored_or_undated"),
            (F.min("sent_at") != F.max("sent_at")).alias("times_differ"),
        )
    )
    needs_id_match = (
        col("stored_or_undated")
        | col("times_differ")
        | (col("copies") > _MAX_SHUFFLED_DUPLICATES)
    )
    return id_stats_df.filter((col("copies") > 0) & needs_id_match).count() > 0
