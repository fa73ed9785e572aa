"""Live write counters and dead-row estimates per monitored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when, zeroifnull

from twinlane.functions.times import coalesce_to_epoch, compute_time_bounds
from twinlane.operators.joins import (
    filter_by_keys,
    null_safe_left_join,
    skew_aware_left_join,
)
from twinlane.reports.operations import (
    DEADENING,
    TABLE,
    VACUUMS,
    after,
    last_time,
    live_rows,
    write_counters,
)
from twinlane.sources.folder_table import FolderTable, WriteEntry
from twinlane.sources.keyed_table import KeyedTable
from twinlane.sources.scratch import cached
from twinlane.streaming.repeats import deduplicate_stream
from twinlane.streaming.runner import COMPACTION_INTERVAL, StreamJob, get_batch_label

_COUNTER_COLUMNS = ("n_tup_ins", "n_tup_upd", "n_tup_del")


class TableCounters:
    """Per-table counters, updated incrementally for the tables in each micro-batch of operations.

    A vacuum event can arrive after changes with a later event time, so updates and deletes are also stored in
    ``changes``. They are re-read only when a table's last vacuum time advances, and only from that time on.
    Changes that have already been vacuumed are dropped whenever ``changes`` is compacted.
    """

    def __init__(
        self, spark: SparkSession, path: str, compact_every: int = COMPACTION_INTERVAL
    ):
        self.counters = KeyedTable(
            spark,
            f"{path}/counters",
            TABLE,
            compact_every=compact_every,
            null_keys=True,
        )
        self.changes = FolderTable(spark, f"{path}/changes", compact_every=None)

    def job(self, ops_df: DataFrame, horizon: str | None = None) -> StreamJob:
        deduplicated_df = deduplicate_stream(
            ops_df.select("op_id", "ts", *TABLE, "op", "n_rows"),
            ["op_id"],
            "ts",
            horizon,
        )
        return StreamJob(deduplicated_df, self._update, stateful=True)

    def read(self) -> DataFrame:
        vacuumed_at = coalesce_to_epoch("vacuumed_at").alias("last_vacuumed_at")
        return self.counters.read().select(
            *TABLE, *_COUNTER_COLUMNS, live_rows(), "n_dead_tup", vacuumed_at
        )

    def _update(self, ops_df: DataFrame, batch_id: int) -> None:
        label = get_batch_label(ops_df, batch_id)
        if self.counters.files.find(label):
            return
        current_write = self.changes.append(
            ops_df.filter(col("op").isin(*DEADENING)).drop("op"), label
        )
        previous_changes_df = self.changes.read(
            [
                write
                for write in self.changes.live_writes()
                if write.number < current_write.number
            ]
        )
        with cached(self._totals(ops_df)) as totals_df:
            recount_from, _ = compute_time_bounds(
                totals_df.filter("vacuum_moved"), "vacuumed_at"
            )
            changes_df = (
                self.changes.read([current_write])
                .withColumn("is_new", lit(True))
                .unionByName(
                    previous_changes_df.filter(col("ts") > recount_from).withColumn(
                        "is_new", lit(False)
                    )
                )
            )
            dead_counts_df = (
                skew_aware_left_join(
                    changes_df,
                    totals_df.select(*TABLE, "vacuumed_at", "vacuum_moved"),
                    TABLE,
                    spread_by=["op_id"],
                )
                .filter((col("is_new") | col("vacuum_moved")) & after("vacuumed_at"))
                .groupBy(*TABLE)
                .agg(F.sum("n_rows").alias("newly_dead"))
            )
            retained_dead_count = when(~col("vacuum_moved"), col("n_dead_tup"))
            total_dead_count = (
                zeroifnull(retained_dead_count) + zeroifnull("newly_dead")
            ).alias("n_dead_tup")
            updated_df = null_safe_left_join(totals_df, dead_counts_df, TABLE).select(
                *TABLE, *_COUNTER_COLUMNS, "vacuumed_at", total_dead_count
            )
            self.counters.upsert(updated_df, label, order_by=_COUNTER_COLUMNS)
        if writes_to_compact := self.changes.writes_to_merge(
            self.counters.compact_every
        ):
            self._merge_changes(writes_to_compact)

    def _merge_changes(self, writes: list[WriteEntry]) -> None:
        vacuum_times_df = self.counters.read().select(*TABLE, "vacuumed_at")
        unvacuumed_df = skew_aware_left_join(
            self.changes.read(writes), vacuum_times_df, TABLE, spread_by=["op_id"]
        ).filter(after("vacuumed_at"))
        self.changes.rewrite(
            writes, unvacuumed_df.drop("vacuumed_at").orderBy("ts", "op_id")
        )

    def _totals(self, ops_df: DataFrame) -> DataFrame:
        """Return the updated counters and last vacuum time of each table in ``ops_df``, with its stored dead-row count."""
        increments_df = ops_df.groupBy(*TABLE).agg(
            *write_counters(), last_time(VACUUMS).alias("vacuumed_at")
        )
        if self.counters.exists():
            stored_df = self.counters.read(lambda df: filter_by_keys(df, ops_df, TABLE))
        else:
            stored_df = increments_df.withColumn("n_dead_tup", lit(0)).limit(0)
        previous_state = struct(*_COUNTER_COLUMNS, "vacuumed_at", "n_dead_tup").alias(
            "before"
        )
        vacuumed_at = greatest("vacuumed_at", "before.vacuumed_at")
        return null_safe_left_join(
            increments_df, stored_df.select(*TABLE, previous_state), TABLE
        ).select(
            *TABLE,
            *[
                (col(name) + zeroifnull(f"before.{name}")).alias(name)
                for name in _COUNTER_COLUMNS
            ],
            vacuumed_at.alias("vacuumed_at"),
            (~vacuumed_at.eqNullSafe(col("before.vacuumed_at"))).alias("vacuum_moved"),
            "before.n_dead_tup",
        )
