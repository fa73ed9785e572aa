"""Shared utilities for defining and running streaming jobs."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from twinlane.session import is_local
from twinlane.sources.scratch import materialized

# Number of micro-batches between compaction checks on a keyed table.
COMPACTION_INTERVAL = 16

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_FS_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the ``action`` to call with each micro-batch and its batch ID.

    A micro-batch may be retried after a failure; use ``get_batch_label`` to make the action's writes idempotent.
    A ``stateful`` stream emits only new or updated rows.
    """

    stream: DataFrame
    action: Callable[[DataFrame, int], object]
    stateful: bool = False

    def start(
        self, checkpoint_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger_interval``, it processes all available data and stops."""
        writer = self.stream.writeStream.option("checkpointLocation", checkpoint_dir)
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        writer = writer.outputMode("update").foreachBatch(
            self._advance_and_act if self.stateful else self.action
        )
        with _apply_stream_defaults(self.stream.sparkSession):
            return writer.start()

    def catch_up(self, checkpoint_dir: str) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start(checkpoint_dir).awaitTermination()

    def _advance_and_act(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state store. Materialize it so this happens once, however often it is read.
        with materialized(batch_df, self.stream.sparkSession) as materialized_df:
            self.action(materialized_df, batch_id)


def get_batch_label(batch_df: DataFrame, batch_id: int) -> str:
    """Return an idempotency key that is stable across retries of this micro-batch and unique to its checkpoint."""
    return f"{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}.{batch_id}"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that a micro-batch takes only as long as its slowest action."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A streaming query copies them when it starts."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    if is_local(spark):
        # On a local disk, the default checkpoint file manager spawns several shell commands for every file it writes.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            _FS_CHECKPOINT_MANAGER
        )
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
