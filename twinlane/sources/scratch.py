"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from twinlane.session import is_local
from twinlane.sources import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    return storage.create_temp_dir(
        spark, get_checkpoint_dir(spark), f"twinlane-{purpose}-"
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` to shared storage to truncate lineage and give the planner accurate size statistics."""
    return _materialize_to_parquet(
        rows, create_scratch_dir(rows.sparkSession, purpose), rows.sparkSession
    )


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like ``materialize``, but read the result with ``spark`` and delete the files when the context exits."""
    with storage.temporary_folder(
        spark, get_checkpoint_dir(spark), "twinlane-batch-"
    ) as temp_dir:
        yield _materialize_to_parquet(rows, temp_dir, spark, partition_by)


def _materialize_to_parquet(
    rows: DataFrame, folder: str, spark: SparkSession, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.options(**storage.NO_SUCCESS_MARKER_OPTIONS).parquet(
        f"{folder}/rows", partitionBy=list(partition_by) or None
    )
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions within the context. Blocks lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
