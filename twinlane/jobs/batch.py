"""Batch jobs that load the raw lake into the keyed serving table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, struct, when

from twinlane.jobs.ingest import ingest_requests
from twinlane.jobs.landing import Landing
from twinlane.operators.posts import validate_payloads, split_valid_and_rejected
from twinlane.operators.ranking import get_latest_by_key
from twinlane.record import SERVING_COLUMNS, SERVING_KEY, SERVING_SCHEMA
from twinlane.sources.catalog import create_table
from twinlane.sources.folder_table import FolderTable
from twinlane.sources.keyed_table import Upsertable
from twinlane.sources.lake import Lake
from twinlane.sources.scratch import materialized
from twinlane.sources.topic import DEFAULT_PARTITIONS, LogTopic

PREVIEW_ROWS = 20


def preview(lake: Lake, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return a sample of cleaned posts to inspect before a load, reading only as many files as needed."""
    posts_df, _ = split_valid_and_rejected(validate_payloads(lake.read(), keep=[]))
    return posts_df.limit(num_rows)


def run_daily_batch(lake: Lake, table: Upsertable, rejects_table: FolderTable) -> None:
    """Upsert the latest version of every post in the lake and overwrite ``rejects_table`` with the invalid payloads.

    The job is idempotent because its output depends only on the lake. The lake is read once, and only the latest
    versions and the rejects are materialized for the two writes.
    """
    # Give each payload with a null key its own group so deduplication does not drop it.
    null_key_group = when(isnull(SERVING_KEY), struct(*lake.version))
    validated_df = validate_payloads(lake.read(), keep=lake.version).withColumn(
        "own_group", null_key_group
    )
    latest_df = get_latest_by_key(
        validated_df, [SERVING_KEY, "own_group"], lake.version
    ).drop("own_group")
    with materialized(latest_df, lake.spark) as materialized_df:
        posts_df, rejected_df = split_valid_and_rejected(materialized_df)
        rejects_table.replace(rejected_df)
        table.upsert(posts_df.select(*SERVING_COLUMNS))


def run_batch_lane(
    requests_df: DataFrame,
    root: str,
    table_name: str,
    label: str = "",
    num_partitions: int = DEFAULT_PARTITIONS,
) -> None:
    """Load requests into the catalog table ``table_name`` via the topic and the lake, all stored under ``root``.

    Each stage reads only the output of the previous stage.
    """
    spark = requests_df.sparkSession
    topic = LogTopic(spark, f"{root}/topic", partitions=num_partitions)
    lake = Lake(spark, f"{root}/lake")
    ingest_requests(requests_df, topic, FolderTable(spark, f"{root}/quarantine"), label)
    Landing(topic, lake).run()
    table = create_table(
        spark, table_name, SERVING_SCHEMA, [SERVING_KEY], f"{root}/serving"
    )
    run_daily_batch(lake, table, FolderTable(spark, f"{root}/rejects"))
