"""Helpers for applying Python functions to a column as Arrow UDFs with bounded batch sizes."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from twinlane.llm.columns import text_or_empty
from twinlane.sources import storage
from twinlane.sources.scratch import create_scratch_dir

SLICE_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_library = weakref.WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it does not have to be installed on them."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        scratch_dir = create_scratch_dir(spark, "code")
        zip_path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
        storage.write_file(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
    _contexts_with_library.add(spark.sparkContext)


def map_batches(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    values: Column,
    result_type: str,
) -> Column:
    """Apply ``function`` to ``values`` in slices of at most ``SLICE_BYTES``. An oversized value gets its own slice.

    The function is broadcast with any model bound to it, so each worker loads the model once and reuses its caches.
    Also sets the session's Arrow batch size limit to ``SLICE_BYTES`` if unset, as a task holds several batches at once.
    """
    distribute_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    broadcast_function = spark.sparkContext.broadcast(function)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_function.value, _split_batch(batch))

    return arrow_udf(apply_to_slices, result_type)(values)


def map_values(
    spark: SparkSession,
    function: Callable[[Any], Any],
    values: Column,
    result_type: str,
) -> Column:
    """Like ``map_batches``, but apply ``function`` to one Python value at a time."""
    batch_function = partial(
        _apply_to_each, function, to_arrow_type(DataType.fromDDL(result_type))
    )
    return map_batches(spark, batch_function, values, result_type)


def to_valid_utf8(text_col: str) -> Column:
    """Convert a column to valid UTF-8 bytes. Nulls become empty, and invalid byte sequences become U+FFFD."""
    return make_valid_utf8(text_or_empty(text_col)).cast("binary")


def _apply_to_each(
    function: Callable[[Any], Any], result_type: pa.DataType, values: pa.Array
) -> pa.Array:
    return pa.array([function(value) for value in values.to_pylist()], result_type)


def _split_batch(batch: pa.Array) -> Iterator[pa.Array]:
    if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
        yield from _split_batch(batch[: len(batch) // 2])
        yield from _split_batch(batch[len(batch) // 2 :])
    else:
        yield batch
