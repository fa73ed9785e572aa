"""Prune and compact the append-mode speed table, retaining only rows the batch lane has not yet processed."""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from twinlane.operators.joins import filter_by_keys, skew_aware_left_join
from twinlane.operators.messages import POSITION_COLUMNS
from twinlane.record import SERVING_KEY
from twinlane.sources.folder_table import FolderTable
from twinlane.streaming.runner import StreamJob
from twinlane.streaming.speed import build_speed_lane

# Message columns required for speed table maintenance.
MAINTENANCE_COLUMNS = (*POSITION_COLUMNS, "msg_time")


def maintain_speed_table(
    table: FolderTable, serving_df: DataFrame, expire_after: timedelta | None = None
) -> None:
    """Delete rows whose post was written to ``serving_df`` at or after their ``msg_time``, and compact the rest.

    Rows with a null key are always retained. The rewrite is a single atomic commit, so an interrupted run leaves
    either the old rows or the new ones and is safe to retry. With ``expire_after``, files that this run wrote and
    replaced at least that long ago are deleted; ``FolderTable.superseded`` lists those from other runs.
    """
    writes = table.live_writes()
    if not writes:
        return
    df = table.read(writes)
    written_df = serving_df.select(SERVING_KEY, "written_at").filter(
        isnotnull(SERVING_KEY)
    )
    key = col(SERVING_KEY).try_cast(df.schema[SERVING_KEY].dataType).alias(SERVING_KEY)
    latest_df = (
        filter_by_keys(written_df, df, [SERVING_KEY])
        .groupBy(key)
        .agg(F.max("written_at").alias("written_at"))
    )
    is_superseded = (col("written_at") >= col("msg_time")).eqNullSafe(True)
    retained_df = skew_aware_left_join(
        df, latest_df, [SERVING_KEY], spread_by=POSITION_COLUMNS
    ).filter(~is_superseded)
    table.rewrite(writes, retained_df.drop("written_at").hint("rebalance"))
    if expire_after is not None:
        table.expire(expire_after)


def build_speed_lane_with_maintenance(
    messages_df: DataFrame,
    table: FolderTable,
    read_serving: Callable[[], DataFrame],
    every_n_batches: int,
    expire_after: timedelta | None = None,
) -> StreamJob:
    """Build an append-mode speed lane that runs maintenance ``every_n_batches`` against a fresh ``read_serving()``."""
    job = build_speed_lane(messages_df, table, "append", keep=MAINTENANCE_COLUMNS)

    def append_and_maintain(batch_df: DataFrame, batch_id: int) -> None:
        job.action(batch_df, batch_id)
        if (batch_id + 1) % every_n_batches == 0:
            maintain_speed_table(table, read_serving(), expire_after)

    return replace(job, action=append_and_maintain)
