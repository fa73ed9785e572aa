"""Ingestion of raw requests into the topic."""

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from twinlane.operators.messages import encode_messages
from twinlane.operators.validation import validate_records
from twinlane.sources.folder_table import FolderTable
from twinlane.sources.scratch import materialized
from twinlane.sources.topic import Topic


def ingest_requests(
    requests_df: DataFrame, topic: Topic, quarantine_table: FolderTable, label: str = ""
) -> None:
    """Publish each valid request as one message and quarantine invalid requests with their body and errors.

    Messages contain only the declared fields, uncleaned, and carry the request's timestamp and ID so downstream
    stages can identify the latest version of a post. Pass a ``label`` to make retries idempotent.
    """
    validated_df = validate_records(requests_df, col("body"))
    rejected_body = when(~col("is_valid"), col("body")).alias("body")
    encoded_df = encode_messages(
        validated_df,
        keep=["request_id", "received_at", "is_valid", "errors", rejected_body],
    )
    # Materialize the rows partitioned by validity, so each request is parsed only once without caching.
    with materialized(
        encoded_df, topic.spark, partition_by=["is_valid"]
    ) as materialized_df:
        quarantine_table.append(
            materialized_df.filter("NOT is_valid").drop("is_valid", "msg_value"), label
        )
        messages_df = materialized_df.filter("is_valid").select(
            col("received_at").alias("msg_time"),
            col("request_id").alias("msg_sequence"),
            "msg_value",
        )
        topic.publish(messages_df, label)


def replay_range(
    source: Topic,
    target: Topic,
    start: datetime | str,
    end: datetime | str,
    label: str = "",
) -> None:
    """Resolve ``start`` and ``end`` to offsets and copy that range to another topic for reprocessing.

    The range is bounded by offset, not timestamp, so every message between the two offsets is copied. Replays
    into a topic log are idempotent; pass a new ``label`` to copy the same range again.
    """
    label = (
        label
        or f"replay-{hashlib.sha256(f'{source.address} {start} {end}'.encode()).hexdigest()[:24]}"
    )
    target.copy_in(source.read(source.ranges_for_times(start, end)), label)
