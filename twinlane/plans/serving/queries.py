"""Queries that clean posts, load them into the keyed serving table, and audit that table."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from twinlane.functions.times import timestamp_literal
from twinlane.jobs import archive, batch
from twinlane.operators import posts
from twinlane.operators.cleaning import clean
from twinlane.record import SERVING_COLUMNS, SERVING_KEY, SERVING_SCHEMA
from twinlane.reports import serving
from twinlane.sources.catalog import create_table, query_table
from twinlane.sources.datasets import load
from twinlane.sources.folder_table import FolderTable
from twinlane.sources.keyed_table import KeyedTable
from twinlane.sources.lake import pack_uploads
from twinlane.sources.scratch import create_scratch_dir


def _generate_table_name() -> str:
    return f"serving_posts_{uuid.uuid4().hex}"


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each archived row and conform it to the serving table's column names, types and order.

    Both the batch and speed lanes apply this step before writing.
    """
    return clean(load(spark, data_dir, "raw_posts"))


def newest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record for each post.

    Previews the result of loading the archive without writing a table.
    """
    return posts.get_latest_posts(load(spark, data_dir, "raw_posts"))


def daily_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily batch over the lake, starting from the stored posts, and return the serving table.

    Each post is upserted from its latest file. Posts that are not in the lake remain unchanged.
    """
    scratch_dir = create_scratch_dir(spark, "daily-batch")
    lake = pack_uploads(load(spark, data_dir, "lake_files"), f"{scratch_dir}/lake")
    table = KeyedTable(spark, f"{scratch_dir}/serving", [SERVING_KEY])
    table.create(load(spark, data_dir, "serving_posts").select(*SERVING_COLUMNS))
    batch.run_daily_batch(lake, table, FolderTable(spark, f"{scratch_dir}/rejects"))
    return table.read()


def requests_to_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, landing and the daily batch in sequence and query the result with SQL.

    Builds a serving table from the request log alone.
    """
    table_name = _generate_table_name()
    batch.run_batch_lane(
        load(spark, data_dir, "post_requests"),
        create_scratch_dir(spark, "batch-lane"),
        table_name,
    )
    return query_table(spark, "SELECT * FROM IDENTIFIER(:name)", {"name": table_name})


def serving_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a keyed table in the catalog, load the archive into it and read it by name.

    This is the initial load for a new serving table.
    """
    scratch_dir = create_scratch_dir(spark, "first-load")
    table = create_table(
        spark,
        _generate_table_name(),
        SERVING_SCHEMA,
        [SERVING_KEY],
        f"{scratch_dir}/serving",
    )
    archive.upsert_latest_records(
        load(spark, data_dir, "raw_posts"),
        table,
        FolderTable(spark, f"{scratch_dir}/rejects"),
    )
    return spark.table(table.name)


def keyed_table_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the archive in weekly batches to a table that enforces key uniqueness, and return that table.

    As in a primary-key store, the last write wins regardless of event time, and loads need no preprocessing.
    """
    table = archive.open_weekly_posts_table(spark, create_scratch_dir(spark, "weekly"))
    archive.append_by_week(load(spark, data_dir, "raw_posts"), table)
    return table.read()


def serving_versioned_upsert(
    spark: SparkSession, data_dir: str, second_load_from: str = "2024-01-08"
) -> DataFrame:
    """Upsert the archive into the stored posts in two loads and return each row with its ``version_at``.

    Unlike the daily batch, this resolves conflicts by event time, so late data cannot overwrite a newer edit.
    """
    table = archive.VersionedPostsTable(spark, create_scratch_dir(spark, "versioned"))
    table.adopt(load(spark, data_dir, "serving_posts"))
    records_df = load(spark, data_dir, "raw_posts")
    in_first_load = col("landed_at") < timestamp_literal(second_load_from)
    table.merge(records_df.filter(in_first_load))
    table.merge(records_df.filter(~in_first_load))
    return table.read()


def merged_serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each post across the batch table and the topic.

    Gives readers up-to-date data between daily runs.
    """
    return serving.build_merged_view(
        load(spark, data_dir, "serving_posts"), load(spark, data_dir, "topic_messages")
    )


def batch_speed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key with the lanes that contain it and, if both do, the columns that differ.

    Measures drift between the batch and speed lanes.
    """
    return serving.reconcile_layers(
        load(spark, data_dir, "serving_posts"), load(spark, data_dir, "topic_messages")
    )


def serving_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values for each key and column that loading the archive would change.

    This is a dry run, used to approve a load or propagate its changes downstream.
    """
    return serving.build_change_feed(
        load(spark, data_dir, "raw_posts"), load(spark, data_dir, "serving_posts")
    )


def key_overflow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived key that overflows 32 bits, with its wrapped value and the post it would collide with.

    Shows which records cleaning rejects and which posts an unchecked cast would have overwritten.
    """
    return serving.find_key_overflows(
        load(spark, data_dir, "raw_posts"), load(spark, data_dir, "serving_posts")
    )
