"""A commit log for a table or topic. Latest-commit and label lookups do not list the whole log."""

import json
import re
from bisect import bisect_left
from functools import lru_cache

from pyspark.sql import SparkSession

from twinlane.sources import storage


def validate_label(label: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9.-]*", label):
        raise ValueError(
            f"a label may hold only letters, digits, points and hyphens: {label!r}"
        )
    return label


class CommitLog:
    """A log of small, immutable JSON records, numbered consecutively from 0, each with a ``label``.

    Record ``n`` is stored at ``record_template.format(n)`` under ``path`` and is committed once that file exists.
    """

    def __init__(
        self, spark: SparkSession, path: str, record_template: str = "_log/{:010d}.json"
    ):
        self.spark = spark
        self.path = path
        self.record = lru_cache(maxsize=32)(self._read)
        self._record_name = record_template
        self._known = 0

    def record_path(self, number: int) -> str:
        return f"{self.path}/{self._record_name.format(number)}"

    def size(self) -> int:
        """Return the record count, using one existence check if nothing is new and exponential search otherwise."""
        step = 1
        while not self._is_missing(self._known + step - 1):
            self._known, step = self._known + step, step * 2
        self._known += bisect_left(
            range(self._known, self._known + step - 1), True, key=self._is_missing
        )
        return self._known

    def newest(self) -> dict | None:
        size = self.size()
        return self.record(size - 1) if size else None

    def find(self, label: str) -> dict | None:
        """Return the committed record with this label, or None if there is none."""
        markers = storage.glob(self.spark, f"{self._marks(label)}/*") if label else []
        numbers = [int(marker.rpartition("/")[2]) for marker in markers]
        records = (self.record(number) for number in numbers if number < self.size())
        return next((record for record in records if record["label"] == label), None)

    def announce(self, number: int, label: str) -> None:
        """Write a label marker for ``find`` before committing. Markers left by failed attempts are harmless."""
        if label:
            storage.make_dirs(self.spark, f"{self._marks(label)}/{number}")

    def commit(self, number: int, record: dict) -> None:
        """Commit ``record``, raising FileExistsError if another writer has already committed ``number``."""
        self.announce(number, record["label"])
        storage.write_text_file(
            self.spark, self.record_path(number), json.dumps(record)
        )

    def _marks(self, label: str) -> str:
        return f"{self.path}/_labels/of-{validate_label(label)}"

    def _is_missing(self, number: int) -> bool:
        return not storage.exists(self.spark, self.record_path(number))

    def _read(self, number: int) -> dict:
        return json.loads(storage.read_text_file(self.spark, self.record_path(number)))
