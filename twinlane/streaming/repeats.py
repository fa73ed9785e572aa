"""Deduplicate streaming rows across micro-batches and restarts."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2

from twinlane.operators.messages import POSITION_COLUMNS
from twinlane.sources.folder_table import FolderTable
from twinlane.streaming.runner import StreamJob, get_batch_label


def deduplicate_stream(
    stream_df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    horizon: str | None = None,
) -> DataFrame:
    """Deduplicate a stream on ``key_cols`` and ``time_col``.

    ``horizon`` is the watermark delay, such as ``"7 days"``. If set, state stays bounded and rows behind the
    watermark are dropped. Otherwise, keys are retained indefinitely and no row is dropped as late.

    Streaming deduplication has no map-side combine, so a heavily duplicated key would overload a single task.
    Each Arrow batch is therefore deduplicated before the shuffle, which is far cheaper than a second, salted state store.
    """
    dedup_cols = [*key_cols, time_col]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(dedup_cols)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(
                dedup_cols, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_indices["_row_min"].combine_chunks())

    pre_deduped_df = stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
    return (
        pre_deduped_df.withWatermark(time_col, horizon) if horizon else pre_deduped_df
    ).dropDuplicates(dedup_cols)


def build_deduplication_job(
    messages_df: DataFrame, table: FolderTable, horizon: str | None = None
) -> StreamJob:
    """Build a job that appends messages to ``table``, deduplicated by timestamp and payload across partitions."""
    hashed_df = messages_df.select(
        *POSITION_COLUMNS,
        "msg_time",
        "msg_value",
        sha2("msg_value", 256).alias("digest")
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_df, get_batch_label(batch_df, batch_id))

    return StreamJob(
        deduplicate_stream(hashed_df, ["digest"], "msg_time", horizon),
        append_batch,
        stateful=True,
    )
