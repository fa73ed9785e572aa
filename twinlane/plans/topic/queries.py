"""Queries for request ingestion and topic monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from twinlane.jobs import ingest
from twinlane.operators import messages
from twinlane.record import POST_FIELDS
from twinlane.reports import delivery, schemas, topic_health
from twinlane.sources.datasets import load, table_path
from twinlane.sources.folder_table import FolderTable
from twinlane.sources.scratch import create_scratch_dir
from twinlane.sources.topic import LogTopic


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest requests into a new topic and return one decoded post per message.

    Only requests with all 11 fields correctly typed are published, so consumers can rely on the schema. Invalid
    requests are quarantined with their errors. Values are not cleaned at this stage.
    """
    scratch_dir = create_scratch_dir(spark, "ingest")
    topic = LogTopic(spark, f"{scratch_dir}/topic")
    ingest.ingest_requests(
        load(spark, data_dir, "post_requests"),
        topic,
        FolderTable(spark, f"{scratch_dir}/quarantine"),
    )
    return messages.decode_messages(topic.read()).select(*POST_FIELDS)


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per request with its validation result and errors.

    All errors are reported together, so senders can fix them in a single retry.
    """
    return delivery.get_request_validation_results(
        load(spark, data_dir, "post_requests")
    )


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected request count and an example request per day and validation error.

    Check this report first when the quarantine table grows.
    """
    return delivery.rejection_reasons(load(spark, data_dir, "post_requests"))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per archived record with its payload serialized in the producers' wire format.

    Payloads are byte-identical to producer output, so republished records are detected as resends and match in audits.
    """
    records = (
        load(spark, data_dir, "raw_posts").select("record_id", *POST_FIELDS).distinct()
    )
    encoded = messages.encode_messages(records, keep=["record_id"])
    return encoded.select("record_id", col("msg_value").cast("string").alias("payload"))


def decode_without_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per message and top-level JSON field, with the type inferred from its value.

    This exposes new fields, type mismatches and malformed payloads that the declared schema would hide.
    """
    return messages.explode_fields(load(spark, data_dir, "topic_messages"))


def topic_range_replay(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-24",
    end: str = "2024-01-27",
) -> DataFrame:
    """Replay a time range into a new topic and return each message with its original and new offset.

    Consumers can then reprocess the range without resetting their offsets on the live topic.
    """
    target_topic = LogTopic(spark, f"{create_scratch_dir(spark, 'replay')}/topic")
    ingest.replay_range(
        LogTopic(spark, table_path(data_dir, "topic_messages")),
        target_topic,
        start,
        end,
    )
    replayed = (
        target_topic.read()
        .withColumnRenamed("msg_offset", "new_offset")
        .withColumnRenamed("msg_sequence", "msg_offset")
    )
    return replayed.select(
        "msg_partition", "msg_offset", "new_offset", "msg_time", "msg_value"
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day, field and type of schema drift: unknown field, missing field or type mismatch.

    ``is_new`` flags the day the drift first appeared, which usually coincides with a sender's release.
    """
    return schemas.schema_drift(load(spark, data_dir, "topic_messages"))


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per partition with its traffic share, offset gaps and out-of-order messages.

    These indicate producer skew, message loss and excessive sender buffering, respectively.
    """
    return topic_health.partition_health(load(spark, data_dir, "topic_messages"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per consumer group and partition with its committed offset, rewinds and lag.

    Lag is computed by counting unread messages rather than subtracting offsets, because offsets have gaps.
    """
    return topic_health.consumer_lag(
        load(spark, data_dir, "consumer_commits"),
        load(spark, data_dir, "topic_messages"),
    )


def request_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid request with its matching message, if one was published within a minute.

    An unmatched request was acknowledged to its sender and then lost.
    """
    return delivery.match_requests_to_messages(
        load(spark, data_dir, "post_requests"), load(spark, data_dir, "topic_messages")
    )


def rejected_request_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per invalid request with its first valid retry, if any.

    Rows without a valid retry identify posts that are still missing downstream.
    """
    return delivery.rejected_request_recovery(load(spark, data_dir, "post_requests"))
