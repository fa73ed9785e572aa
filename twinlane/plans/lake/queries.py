"""Queries that load, read and compact the raw data lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from twinlane.jobs import compaction, landing
from twinlane.operators.messages import POSITION_COLUMNS
from twinlane.reports import delivery, schemas
from twinlane.sources.datasets import load, table_path
from twinlane.sources.lake import Lake, pack_uploads, read_json_lake
from twinlane.sources.scratch import create_scratch_dir
from twinlane.sources.topic import LogTopic

# Columns that downstream readers depend on: three original post fields and four that producers added later.
_EXPECTED_COLUMNS = {
    "index": "string",
    "title": "string",
    "tag_list": "string",
    "board": "string",
    "width": "bigint",
    "score": "double",
    "promoted": "boolean",
}


def _open_topic(spark: SparkSession, data_dir: str) -> LogTopic:
    return LogTopic(spark, table_path(data_dir, "topic_messages"))


def landing_first_batch_job(
    spark: SparkSession, data_dir: str, size: int = landing.FIRST_BATCH_SIZE
) -> DataFrame:
    """Write the topic's oldest ``size`` JSON objects as ``0.json``, ``1.json``, ... and return the files.

    Provides a small sample for manual inspection.
    """
    output_dir = create_scratch_dir(spark, "first-batch")
    landing.land_first_batch(_open_topic(spark, data_dir), output_dir, size)
    return landing.read_first_batch(spark, output_dir)


def landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the entire topic in a new lake and return the post fields of each landed message as raw strings.

    The lake stores payloads unmodified, so cleaning rules can change later without data loss.
    """
    lake = Lake(spark, create_scratch_dir(spark, "lake"))
    landing.Landing(_open_topic(spark, data_dir), lake).run()
    return schemas.read_as_text(lake.read(), keep=[*POSITION_COLUMNS, "msg_time"])


def landing_resume_job(
    spark: SparkSession, data_dir: str, group: str = "landing"
) -> DataFrame:
    """Land messages from the committed offsets of consumer ``group`` onward, in two runs, and return the payloads.

    The second run resumes from the offsets checkpointed by the first, simulating a restart.
    """
    lake = Lake(spark, create_scratch_dir(spark, "lake"))
    start_offsets = landing.get_committed_offsets(
        load(spark, data_dir, "consumer_commits"), group
    )
    job = landing.Landing(_open_topic(spark, data_dir), lake, start_offsets)
    max_lag = (
        job.backlog().agg(F.max(col("end_offset") - col("start_offset"))).first()[0]
        or 0
    )
    job.run(max_offsets=max_lag // 2)
    job.run()
    return lake.read().select(*POSITION_COLUMNS, "msg_time", "content")


def lake_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic, read the lake back with an inferred schema, and return one row per landed message.

    Each row reports its number of populated columns, showing that fields added by schema evolution are preserved.
    """
    lake = Lake(spark, create_scratch_dir(spark, "lake"))
    landing.Landing(_open_topic(spark, data_dir), lake).run()
    return schemas.profile_column_completeness(
        read_json_lake(spark, lake.path), POSITION_COLUMNS, _EXPECTED_COLUMNS
    )


def lake_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field name in the lake with an inferred type compatible with all its values.

    Scans every file, since a single inconsistent file can break a typed read.
    """
    lake = pack_uploads(
        load(spark, data_dir, "lake_files"),
        f"{create_scratch_dir(spark, 'lake')}/uploads",
    )
    return schemas.infer_fields(lake.read())


def lake_declared_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each lake file with the post schema and return it with a ``status`` of ok, mismatch or corrupt.

    Files that do not match the schema retain their raw text, so they can be repaired as well as counted.
    """
    return schemas.read_with_schema(load(spark, data_dir, "lake_files"))


def lake_compaction(
    spark: SparkSession,
    data_dir: str,
    records_per_file: int = compaction.RECORDS_PER_FILE,
) -> DataFrame:
    """Compact the lake's small files into large daily files and return the compacted rows.

    Listing and opening one file per message costs far more than reading its contents.
    """
    uploads_df = load(spark, data_dir, "lake_files")
    compacted = compaction.compact_lake(
        uploads_df, create_scratch_dir(spark, "compacted"), records_per_file
    )
    return compacted.read().select("file_path", "lake_day", "modified_at", "content")


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload whose lake file count differs from its message count.

    An empty result means that the lake reconciles with the topic.
    """
    return delivery.landing_audit(
        load(spark, data_dir, "topic_messages"), load(spark, data_dir, "lake_files")
    )
