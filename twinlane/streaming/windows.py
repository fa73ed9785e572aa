"""Streaming aggregations over event-time windows.

``horizon`` is the watermark delay. Without it, a row is counted in its window no matter how late it arrives.
When it is set, e.g. to ``"7 days"``, older windows are closed and their state is evicted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    count,
    count_if,
    lit,
    window,
)

from twinlane.functions import json_tokens as tokens
from twinlane.functions.posts import null_if_placeholder
from twinlane.operators.messages import decode_payload_text
from twinlane.operators.parsing import FIELDS_COL, with_json_fields
from twinlane.record import PLACEHOLDERS, TEXT_FIELDS
from twinlane.sources.keyed_table import KeyedTable
from twinlane.streaming.repeats import deduplicate_stream
from twinlane.streaming.runner import COMPACTION_INTERVAL, StreamJob, get_batch_label


class StreamingAggregate:
    """A streaming aggregation and the keyed table its results are upserted into after each micro-batch."""

    def __init__(self, aggregated_df: DataFrame, key: Sequence[str], path: str):
        self.table = KeyedTable(
            aggregated_df.sparkSession,
            path,
            key,
            compact_every=COMPACTION_INTERVAL,
            null_keys=True,
        )
        self.job = StreamJob(aggregated_df, self._upsert, stateful=True)

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(updates_df, get_batch_label(updates_df, batch_id))


def build_hourly_category_counts(
    messages_df: DataFrame, path: str, horizon: str | None = None
) -> StreamingAggregate:
    """Count messages and videos per hour and category, ignoring payloads that are not JSON objects."""
    fields = col(FIELDS_COL)
    parsed_df = with_json_fields(
        messages_df, decode_payload_text(), ["category", "is_image_or_video"]
    ).filter(fields.isNotNull())
    if horizon:
        parsed_df = parsed_df.withWatermark("msg_time", horizon)
    category = null_if_placeholder(tokens.string_value(fields["category"]))
    counts_df = parsed_df.groupBy(
        window("msg_time", "1 hour"), category.alias("category")
    ).agg(
        count("*").alias("n_messages"),
        count_if(tokens.string_value(fields["is_image_or_video"]) == "video").alias(
            "n_videos"
        ),
    )
    metrics_df = counts_df.select(
        col("window.start").alias("hour_start"), "category", "n_messages", "n_videos"
    )
    return StreamingAggregate(metrics_df, ["hour_start", "category"], path)


def build_sliding_quality_metrics(
    records_df: DataFrame,
    path: str,
    window_duration: str = "6 hours",
    slide_duration: str = "1 hour",
    horizon: str | None = None,
) -> StreamingAggregate:
    """Compute the fraction of deduplicated records with a placeholder in any text field, per sliding window."""
    has_placeholder = arrays_overlap(array(*TEXT_FIELDS), lit(list(PLACEHOLDERS)))
    flagged_df = records_df.select(
        "record_id", "sent_at", has_placeholder.alias("is_flawed")
    )
    metrics_df = (
        deduplicate_stream(flagged_df, ["record_id"], "sent_at", horizon)
        .groupBy(window("sent_at", window_duration, slide_duration))
        .agg(count("*").alias("n_records"), count_if("is_flawed").alias("n_flawed"))
        .select(col("window.start").alias("window_start"), "n_records", "n_flawed")
        .withColumn("flawed_share", col("n_flawed") / col("n_records"))
    )
    return StreamingAggregate(metrics_df, ["window_start"], path)
