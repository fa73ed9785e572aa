"""Replay stored rows through a streaming job to backfill its tables or rebuild them from history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, unix_date, unix_seconds

from twinlane.functions.times import to_utc_date
from twinlane.sources import storage
from twinlane.sources.lake import JSON_OPTIONS
from twinlane.streaming.runner import StreamJob

_REPLAY_BATCH_COL = "wave"


def assign_daily_batches(time_col: str) -> Column:
    """Assign one replay batch per UTC day of ``time_col``."""
    return unix_date(to_utc_date(time_col))


def assign_equal_interval_batches(
    rows: DataFrame, time_col: str, num_batches: int
) -> Column:
    """Assign replay batches by splitting the range of ``time_col`` into ``num_batches`` equal intervals."""
    seconds = unix_seconds(time_col)
    min_seconds, max_seconds = rows.agg(F.min(seconds), F.max(seconds)).first()
    return (
        lit(0)
        if min_seconds is None
        else floor(
            (seconds - min_seconds) * num_batches / (max_seconds - min_seconds + 1)
        )
    )


class Replay:
    """Stages ``rows`` under ``folder`` and moves them into ``inbox`` in batches, ordered by the integer ``batch_col``.

    The job runs to completion after each batch, so each becomes exactly one micro-batch, regardless of its file
    count or whether directory renames are atomic. The batch numbered ``opening_wave`` is delivered even if it is
    empty, and an empty input still produces one batch, so that the job can create its outputs.
    """

    def __init__(
        self,
        rows: DataFrame,
        batch_col: Column,
        folder: str,
        file_format: str = "parquet",
        opening_wave: int | None = None,
    ):
        self.spark = rows.sparkSession
        self.schema = rows.schema
        self.folder = folder
        self.inbox = f"{folder}/inbox"
        self.checkpoint = f"{folder}/checkpoint"
        self.file_format = file_format
        self.options = JSON_OPTIONS if file_format == "json" else {}

        staging_dir = f"{folder}/staging"
        rows.withColumn(_REPLAY_BATCH_COL, batch_col).write.options(
            **self.options
        ).save(staging_dir, file_format, partitionBy=_REPLAY_BATCH_COL)
        batch_paths = set(
            storage.glob(self.spark, f"{staging_dir}/{_REPLAY_BATCH_COL}=*")
        )
        if opening_wave is not None or not batch_paths:
            initial_batch_path = (
                f"{staging_dir}/{_REPLAY_BATCH_COL}={opening_wave or 0}"
            )
            rows.limit(0).write.save(initial_batch_path, file_format, mode="ignore")
            batch_paths.update(storage.glob(self.spark, initial_batch_path))
        self.waves = sorted(batch_paths, key=_parse_batch_number)
        storage.make_dirs(self.spark, self.inbox)

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.options(
            recursiveFileLookup="true", **self.options
        )
        return reader.load(self.inbox, self.file_format, self.schema)

    def run(self, job: StreamJob, alongside: Sequence["Replay"] = ()) -> None:
        """Deliver one batch per input at a time, resuming the job and running it to completion after each round."""
        while any([replay.deliver() for replay in (self, *alongside)]):
            job.catch_up(self.checkpoint)

    def deliver(self) -> bool:
        """Move the next batch into ``inbox``. Return ``False`` if no batches remain."""
        if not self.waves:
            return False
        batch_path = self.waves.pop(0)
        storage.move(
            self.spark,
            batch_path,
            f"{self.inbox}/{_REPLAY_BATCH_COL}-{_parse_batch_number(batch_path)}",
        )
        return True


def _parse_batch_number(path: str) -> int:
    return int(path.rpartition("=")[2])
