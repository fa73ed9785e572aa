"""A table on shared storage with atomic, idempotent writes."""

import time
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from twinlane.sources import storage
from twinlane.sources.commit_log import CommitLog

QUARANTINE = "set_aside"

_FOLDER_PREFIX = "write-"
_WRITES_PER_RECORD = 64


class WriteEntry(NamedTuple):
    """Metadata for one write.

    ``folder`` is relative to the table path and starts with ``write-<number>-``. ``size`` is in bytes.
    """

    number: int
    label: str
    folder: str
    size: int


class FolderTable:
    """A table that stores each write in a new folder, which becomes visible once a commit record lists it as live.

    Readers never see partial writes, and failed writes leave the table unchanged. A write whose ``label`` is already
    committed is skipped, giving exactly-once output for retried jobs and replayed micro-batches. Writes never list
    earlier folders, and small writes are compacted every ``compact_every`` appends, so write cost does not grow with
    the table's history. Only one writer is supported at a time; if two overlap, the later commit fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        compact_every: int | None = 32,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format
        self.options = dict(options or {})
        self.compact_every = compact_every
        self._declared = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._log = CommitLog(spark, self.path)
        self._own_live: dict[int, storage.ManagedDirectory] = {}
        self._own_replaced: deque[tuple[float, storage.ManagedDirectory]] = deque()

    def exists(self) -> bool:
        return self._log.size() > 0

    def schema(self) -> StructType | None:
        """Return the declared schema, falling back to the schema of the latest write."""
        record = None if self._declared else self._log.newest()
        return StructType.fromJson(record["schema"]) if record else self._declared

    def find(self, label: str) -> WriteEntry | None:
        record = self._log.find(label)
        return record and WriteEntry(*record["writes"][-1])

    def history(self) -> Iterator[WriteEntry]:
        """Iterate lazily over all writes, including superseded ones, newest first."""
        return (
            WriteEntry(*self._log.record(number)["writes"][-1])
            for number in reversed(range(self._log.size()))
        )

    def live_writes(self) -> list[WriteEntry]:
        """Return the writes in the current snapshot, oldest first."""
        newest_first, record = [], self._log.newest()
        while record:
            newest_first += reversed(record["writes"])
            record = (
                None
                if record["earlier"] is None
                else self._log.record(record["earlier"])
            )
        return [WriteEntry(*write) for write in reversed(newest_first)]

    def location(self, write: WriteEntry) -> str:
        return f"{self.path}/{write.folder}"

    def read(self, writes: Sequence[WriteEntry] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given ``writes``."""
        writes, schema = self.live_writes() if writes is None else writes, self.schema()
        if schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self._load([self.location(write) for write in writes], schema)

    def append(
        self,
        rows: DataFrame,
        label: str = "",
        on_quarantine: Callable[[DataFrame], object] | None = None,
    ) -> WriteEntry:
        """Append rows. If ``on_quarantine`` is given, rows whose ``QUARANTINE`` column is true go to it instead.

        Valid and quarantined rows are written in one pass, so ``rows`` is computed once and need not be cached.
        """
        if existing_write := self.find(label):
            return existing_write
        if self.compact_every and (
            small_writes := self.writes_to_merge(self.compact_every)
        ):
            self.rewrite(small_writes, self.read(small_writes).hint("rebalance"))
        return self._write(
            rows, label, next(self.history(), None), self._log.size(), (), on_quarantine
        )

    def replace(
        self, rows: DataFrame, label: str = "", partition_by: Sequence[str] = ()
    ) -> WriteEntry:
        return self.find(label) or self._write(
            rows, label, None, self._log.size(), partition_by
        )

    def rewrite(
        self, writes: Sequence[WriteEntry], rows: DataFrame, label: str = ""
    ) -> WriteEntry:
        """Replace ``writes``, which must still be the latest live writes, with ``rows``."""
        live = self.live_writes()
        retained = live[: len(live) - len(writes)]
        if not writes or retained + list(writes) != live:
            raise ValueError(f"these are not the newest writes of {self.path}")
        return self._write(
            rows, label, retained[-1] if retained else None, live[-1].number + 1
        )

    def writes_to_merge(self, every: int) -> list[WriteEntry]:
        """Select writes to compact when the number of live writes is a multiple of ``every``.

        The result is the longest suffix of the live writes whose first write is at most half of the suffix's total
        size. A large write is skipped until later writes add up to its size, so a row is rewritten only when the
        folder containing it doubles in size.
        """
        live = self.live_writes()
        if len(live) % every == 0:
            remaining_bytes = sum(write.size for write in live)
            for index, write in enumerate(live[:-1]):
                if 2 * write.size <= remaining_bytes:
                    return live[index:]
                remaining_bytes -= write.size
        return []

    def superseded(self) -> list[str]:
        """Return the folders of replaced and failed writes for retention cleanup. Lists the whole table directory."""
        live = self.live_writes()
        live_folders = {write.folder.partition("/")[0] for write in live}
        names = (
            path.rpartition("/")[2]
            for path in storage.glob(self.spark, f"{self.path}/{_FOLDER_PREFIX}*")
        )
        candidates = (
            name
            for name in names
            if live and int(name.split("-")[1]) <= live[-1].number
        )
        return [
            f"{self.path}/{name}" for name in candidates if name not in live_folders
        ]

    def expire(self, retention: timedelta = timedelta(0)) -> None:
        """Delete the folders that this instance wrote and then replaced at least ``retention`` ago.

        ``retention`` should exceed the longest read. Folders from other runs are never deleted; see ``superseded``.
        """
        while (
            self._own_replaced
            and time.monotonic() - self._own_replaced[0][0] >= retention.total_seconds()
        ):
            self._own_replaced.popleft()[1].remove()

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.load(paths, self.file_format, schema, **self.options)

    def _write(
        self,
        rows: DataFrame,
        label: str,
        parent: WriteEntry | None,
        number: int,
        partition_by: Sequence[str] = (),
        on_quarantine: Callable[[DataFrame], object] | None = None,
    ) -> WriteEntry:
        """Write and commit ``rows`` as write ``number``, retaining the live writes up to and including ``parent``."""
        folder = storage.ManagedDirectory(
            self.spark, self.path, f"{_FOLDER_PREFIX}{number:010d}-"
        )
        partition_columns = [QUARANTINE] if on_quarantine else list(partition_by)
        writer = rows.write.options(**storage.NO_SUCCESS_MARKER_OPTIONS, **self.options)
        writer.save(
            folder.path, self.file_format, partitionBy=partition_columns or None
        )
        location = folder.path
        schema = (rows.drop(QUARANTINE) if on_quarantine else rows).schema.toNullable()
        if on_quarantine:
            on_quarantine(
                self._load(
                    storage.glob(self.spark, f"{folder.path}/{QUARANTINE}=true"), schema
                )
            )
            location = f"{folder.path}/{QUARANTINE}=false"
            storage.make_dirs(self.spark, location)
        size = storage.get_size_bytes(self.spark, location)
        write = WriteEntry(number, label, location.removeprefix(f"{self.path}/"), size)
        self._log.commit(
            number,
            {
                "label": label,
                "schema": schema.jsonValue(),
                **self._chain(parent, write),
            },
        )

        while self._own_live and (
            parent is None or next(reversed(self._own_live)) > parent.number
        ):
            self._own_replaced.append((time.monotonic(), self._own_live.popitem()[1]))
        self._own_live[number] = folder
        return write

    def _chain(self, parent: WriteEntry | None, write: WriteEntry) -> dict:
        """Build a commit record's bounded list of live ``writes`` and its link to the rest in an ``earlier`` record."""
        if parent is None:
            return {"earlier": None, "writes": [write]}
        parent_record = self._log.record(parent.number)
        if len(parent_record["writes"]) >= _WRITES_PER_RECORD:
            return {"earlier": parent.number, "writes": [write]}
        return {
            "earlier": parent_record["earlier"],
            "writes": [*parent_record["writes"], write],
        }
