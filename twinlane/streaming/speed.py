"""Streaming jobs that load cleaned posts into tables from the topic or from incoming lake files."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from twinlane.functions import json_tokens as tokens
from twinlane.operators.cleaning import clean
from twinlane.operators.joins import filter_by_keys, skew_aware_left_join
from twinlane.operators.messages import (
    MESSAGE_ORDER,
    POSITION_COLUMNS,
    decode_and_clean_posts,
    decode_payload_text,
)
from twinlane.operators.parsing import FIELDS_COL, with_json_fields
from twinlane.operators.posts import validate_payloads, split_valid_and_rejected
from twinlane.operators.validation import get_primary_reason, validate_records
from twinlane.record import SERVING_COLUMNS, SERVING_KEY
from twinlane.sources.folder_table import FolderTable
from twinlane.sources.keyed_table import KeyedTable
from twinlane.sources.scratch import cached, materialized
from twinlane.sources.topic import LATEST, Topic
from twinlane.streaming.runner import COMPACTION_INTERVAL, StreamJob, get_batch_label

WRITE_MODES = ("append", "overwrite")


class MicroBatchSink(Protocol):
    """A sink for micro-batch writes, such as a ``FolderTable`` or a ``JdbcTable``."""

    def append(self, df: DataFrame, label: str = "") -> object: ...

    def replace(self, df: DataFrame, label: str = "") -> object: ...


class ConsoleSink:
    """A debugging sink that prints the first rows of each micro-batch instead of storing it."""

    def append(self, df: DataFrame, label: str = "") -> None:
        df.show()

    replace = append


def write_stream(stream_df: DataFrame, sink: MicroBatchSink, mode: str) -> StreamJob:
    """Build a job that appends each micro-batch to ``sink``, or overwrites it with each non-empty micro-batch."""
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if mode == "append":
            sink.append(batch_df, get_batch_label(batch_df, batch_id))
        elif not batch_df.isEmpty():
            sink.replace(batch_df, get_batch_label(batch_df, batch_id))

    return StreamJob(stream_df, write_batch)


def build_speed_lane(
    messages_df: DataFrame, sink: MicroBatchSink, mode: str, keep: Sequence[str] = ()
) -> StreamJob:
    """Build a job that writes decoded, cleaned messages to ``sink``, with the message columns in ``keep`` first.

    A malformed payload produces a row of nulls; ``build_validation_job`` quarantines such messages instead.
    """
    return write_stream(decode_and_clean_posts(messages_df, keep), sink, mode)


def start_speed_lane(
    topic: Topic,
    sink: MicroBatchSink,
    mode: str,
    checkpoint: str,
    start: str = LATEST,
    interval: str | None = None,
    keep: Sequence[str] = (),
) -> StreamingQuery:
    """Start the speed lane on a topic. ``start`` applies only the first time ``checkpoint`` is used."""
    return build_speed_lane(topic.stream(checkpoint, start), sink, mode, keep).start(
        checkpoint, interval
    )


def build_validation_job(
    messages_df: DataFrame, valid_table: FolderTable, quarantine_table: FolderTable
) -> StreamJob:
    """Build a job that appends cleaned valid messages and quarantines the rest with their raw payload and reason."""
    reason = get_primary_reason(col("errors")).alias("reason")
    rejected_payload = when(~col("is_valid"), col("msg_value")).alias("msg_value")
    validated_df = clean(
        validate_records(messages_df, decode_payload_text()),
        keep=[*POSITION_COLUMNS, reason, "errors", rejected_payload],
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = get_batch_label(batch_df, batch_id)
        with cached(batch_df):
            valid_table.append(
                batch_df.filter(isnull("reason")).select(
                    *POSITION_COLUMNS, *SERVING_COLUMNS
                ),
                label,
            )
            quarantine_table.append(
                batch_df.filter(isnotnull("reason")).drop(*SERVING_COLUMNS), label
            )

    return StreamJob(validated_df, route_batch)


def get_live_posts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target of ``build_post_upsert_job``: each post with the time and position of its latest message."""
    return KeyedTable(spark, path, [SERVING_KEY], MESSAGE_ORDER, COMPACTION_INTERVAL)


def build_post_upsert_job(
    messages_df: DataFrame, posts_table: KeyedTable, rejects_table: FolderTable
) -> StreamJob:
    """Build a job that upserts messages into the live posts table.

    A late message never overwrites a newer one. Messages with a null key go to ``rejects_table``.
    """
    is_key_null = isnull(SERVING_KEY)
    decoded_df = decode_and_clean_posts(
        messages_df,
        keep=[*MESSAGE_ORDER, when(is_key_null, col("msg_value")).alias("msg_value")],
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = get_batch_label(batch_df, batch_id)
        with cached(batch_df):
            rejects_table.append(
                batch_df.filter(is_key_null).drop(*SERVING_COLUMNS), label
            )
            posts_table.upsert(batch_df.filter(~is_key_null).drop("msg_value"), label)

    return StreamJob(decoded_df, upsert_batch)


def build_lake_ingestion_job(
    uploads_df: DataFrame, posts_table: FolderTable, rejects_table: FolderTable
) -> StreamJob:
    """Build a job that cleans each lake file once on arrival, avoiding a daily full scan of the lake."""

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = get_batch_label(batch_df, batch_id)
        with cached(batch_df):
            valid_df, rejected_df = split_valid_and_rejected(batch_df)
            posts_table.append(valid_df, label)
            rejects_table.append(rejected_df, label)

    return StreamJob(validate_payloads(uploads_df, keep=["file_path"]), route_batch)


def build_serving_lookup_job(
    messages_df: DataFrame, serving_df: DataFrame, output_table: FolderTable
) -> StreamJob:
    """Build a job that classifies each message key as missing, new, matching its stored post or conflicting with another."""
    fields = col(FIELDS_COL)
    keys_df = with_json_fields(
        messages_df, decode_payload_text(), ["index", "unique_id"]
    ).select(
        *POSITION_COLUMNS,
        tokens.integer_value(fields["index"]).cast("bigint").alias(SERVING_KEY),
        tokens.string_value(fields["unique_id"]).alias("unique_id"),
    )
    lookup_df = serving_df.select(
        col(SERVING_KEY).cast("bigint"),
        struct("unique_id", "category", "written_at").alias("stored"),
    )
    status = (
        when(isnull(SERVING_KEY), "no_key")
        .when(isnull("stored"), "new")
        .when(col("unique_id") == col("stored.unique_id"), "same_post")
        .otherwise("other_post")
    )

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df, serving_df.sparkSession) as batch_keys_df:
            # Filter the lookup table to this micro-batch's keys before the join.
            filtered_lookup_df = filter_by_keys(lookup_df, batch_keys_df, [SERVING_KEY])
            enriched_df = skew_aware_left_join(
                batch_keys_df,
                filtered_lookup_df,
                [SERVING_KEY],
                spread_by=POSITION_COLUMNS,
            ).select(
                *POSITION_COLUMNS,
                col(SERVING_KEY).cast("int"),
                status.alias("status"),
                col("stored.category").alias("stored_category"),
                col("stored.written_at").alias("stored_written_at"),
            )
            output_table.append(enriched_df, get_batch_label(batch_df, batch_id))

    return StreamJob(keys_df, enrich_batch)
