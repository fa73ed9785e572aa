"""A Parquet table with one row per key."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, substring_index
from pyspark.sql.types import StructType

from twinlane.operators.joins import filter_by_keys
from twinlane.operators.ranking import get_latest_by_key
from twinlane.sources.folder_table import FolderTable, WriteEntry

_WRITE_NUMBER_COL = "_write_number"


class Upsertable(Protocol):
    """A store in which writing a row replaces any existing row with the same key."""

    def upsert(self, rows: DataFrame, label: str = "") -> None: ...


class KeyedTable:
    """A table that supports upserts on top of a ``FolderTable``, enforcing key uniqueness on every write.

    For each key, the row with the highest ``version_columns`` wins, and ties go to the latest write. The entire row
    is replaced, including with nulls. Rows with a null key column go to the ``keyless`` table, unless ``null_keys``
    allows null as a key value. Batches are conformed to ``schema``, which defaults to the schema of the first batch.

    Upserts are merge-on-read: each writes only its own rows, and small writes are compacted every ``compact_every``
    upserts. With ``compact_every=None``, every upsert rewrites the table, so reads are plain scans of one folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        version_columns: Sequence[str] = (),
        compact_every: int | None = 4,
        schema: StructType | None = None,
        null_keys: bool = False,
    ):
        self.spark = spark
        self.files = FolderTable(spark, path, schema, compact_every=None)
        self.keyless = FolderTable(spark, f"{path}/keyless")
        self.key = list(key)
        self.version = list(version_columns)
        self.compact_every = compact_every
        self.null_keys = null_keys

    def exists(self) -> bool:
        return self.files.exists()

    def create(self, rows: DataFrame) -> None:
        """Create the table with ``rows`` as its initial load. Do nothing if it already exists."""
        if not self.exists():
            self.upsert(rows)

    def upsert(
        self, rows: DataFrame, label: str = "", order_by: Sequence[str] = ()
    ) -> None:
        """Upsert a batch. Among its rows with the same key and version, keep the one with the highest ``order_by``.

        Without version columns or ``order_by``, duplicate keys raise ValueError and leave the table unchanged.
        """
        if self.files.find(label):
            return
        updates = self._one_per_key(rows, label, [*self.version, *order_by])
        updates = updates.to(self.files.schema() or updates.schema)
        interval = self.compact_every
        to_compact = (
            self.files.writes_to_merge(interval)
            if interval
            else self.files.live_writes()
        )
        if not to_compact:
            self.files.append(updates, label)
        elif self.version:
            numbered_df = updates.withColumn(
                _WRITE_NUMBER_COL, lit(to_compact[-1].number + 1)
            )
            self.files.rewrite(
                to_compact,
                self._winners(self._numbered(to_compact).unionByName(numbered_df)),
                label,
            )
        else:
            self.files.rewrite(
                to_compact, self._overlaid(self._merged(to_compact), updates), label
            )

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the table. ``key_filter`` runs before the merge and must keep or drop all versions of a key together."""
        live = self.files.live_writes()
        if key_filter is None:
            return self._merged(live)
        return (
            self._winners(key_filter(self._numbered(live)))
            if len(live) > 1
            else key_filter(self.files.read(live))
        )

    def _one_per_key(
        self, rows: DataFrame, label: str, order_by: Sequence[str]
    ) -> DataFrame:
        is_null_key = (
            lit(False) if self.null_keys else reduce(or_, map(isnull, self.key))
        )
        if order_by:
            has_invalid_keys = (
                not self.null_keys and not rows.filter(is_null_key).isEmpty()
            )
        else:
            invalid_keys = (
                rows.groupBy(*self.key)
                .agg(count("*").alias("_uses"))
                .filter(is_null_key | (col("_uses") > 1))
            )
            has_invalid_keys = not invalid_keys.isEmpty()
            if has_invalid_keys and not invalid_keys.filter(~is_null_key).isEmpty():
                raise ValueError(
                    f"the load repeats a key of {self.files.path}; pass order_by to say which row is last"
                )
        if has_invalid_keys:
            self.keyless.append(rows.filter(is_null_key), label)
        return (
            get_latest_by_key(rows.filter(~is_null_key), self.key, order_by)
            if order_by
            else rows.filter(~is_null_key)
        )

    def _merged(self, writes: list[WriteEntry]) -> DataFrame:
        if len(writes) <= 1:
            return self.files.read(writes)
        if self.version:
            return self._winners(self._numbered(writes))
        updates = (
            self.files.read(writes[1:])
            if len(writes) == 2
            else self._winners(self._numbered(writes[1:]))
        )
        return self._overlaid(self.files.read(writes[:1]), updates)

    def _overlaid(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        """Upsert ``updates`` into ``base``. Joining only their keys avoids shuffling ``base`` for small updates."""
        return filter_by_keys(base, updates, self.key, "anti").unionByName(updates)

    def _numbered(self, writes: list[WriteEntry]) -> DataFrame:
        relative_path = substring_index("_metadata.file_path", "/", -2)
        write_number = substring_index(substring_index(relative_path, "-", 2), "-", -1)
        return self.files.read(writes).withColumn(
            _WRITE_NUMBER_COL, write_number.cast("bigint")
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        return get_latest_by_key(
            rows, self.key, [*self.version, _WRITE_NUMBER_COL]
        ).drop(_WRITE_NUMBER_COL)
