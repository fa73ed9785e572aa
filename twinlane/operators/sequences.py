"""Skew-resistant window functions for groups that may be too large for a single task.

A standard window sends an entire group to one task, and a single post, server or topic partition can account
for a large share of all rows. This module splits each group into ordered buckets. Windows run within each
bucket, and only one or two rows per bucket are brought together to propagate values across bucket boundaries.
The results are identical to those of a standard window.

Time buckets are cheap to compute, but a traffic spike can make one arbitrarily large. Bucket sizes are therefore
checked first, and if any bucket is skewed, the rows are range-partitioned into buckets of similar size instead.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    left,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from twinlane.functions.times import MINUTE, period_start
from twinlane.sources.scratch import materialize

ROWS_PER_BUCKET = 50_000

_BUCKET_COL = "_slice"
# A bucket counts as skewed only above this fraction of all rows, which caps the number of range partitions.
_SKEWED_BUCKET_FRACTION = 1 / 5_000
# Range partitions target this fraction of the row limit, since their boundaries are estimated from a sample.
_BUCKET_FILL_FACTOR = 0.2

_RUNNING_AGGREGATES = {
    "sum": (
        F.sum,
        lambda prefix, local: coalesce(prefix + local, prefix, local, lit(0)),
    ),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


@dataclass(frozen=True, eq=False)
class BucketedWindowSpec:
    """A window partitioned by ``group``, sorted by ``order_by`` and bucketed by ``slice_of``.

    ``slice_of`` must be non-decreasing in ``order_by``. Set ``may_crowd`` if bucket sizes are unbounded.
    """

    group: Sequence[str]
    order_by: Sequence[str]
    slice_of: Column
    descending: bool = False
    may_crowd: bool = False

    def sliced(self, df: DataFrame) -> DataFrame:
        """Assign each row to a bucket. Only rows with equal ``group`` and ``order_by`` values cannot be split up."""
        bucketed_df = df.withColumn(_BUCKET_COL, self.slice_of)
        if not self.may_crowd:
            return bucketed_df
        sizes_df = bucketed_df.groupBy(*self.group, _BUCKET_COL).agg(
            count("*").alias("_rows")
        )
        if sizes_df.filter(col("_rows") > ROWS_PER_BUCKET).isEmpty():
            return bucketed_df
        max_bucket_rows, total_rows = sizes_df.agg(
            F.max("_rows"), F.sum("_rows")
        ).first()
        row_limit = max(ROWS_PER_BUCKET, total_rows * _SKEWED_BUCKET_FRACTION)
        if max_bucket_rows <= row_limit:
            return bucketed_df
        repartitioned_df = df.repartitionByRange(
            math.ceil(total_rows / row_limit / _BUCKET_FILL_FACTOR),
            *self.group,
            *self.order_by,
        )
        return materialize(
            repartitioned_df.withColumn(_BUCKET_COL, spark_partition_id()), "slices"
        )

    def window(
        self, partition_by: Sequence[Column | str], order_by: Sequence[str]
    ) -> WindowSpec:
        direction = desc if self.descending else asc
        return Window.partitionBy(*partition_by).orderBy(
            *[direction(name) for name in order_by]
        )


def window_by_time(
    group_cols: Sequence[str],
    time_col: str,
    ties: Sequence[str] = (),
    bucket_width: timedelta = 10 * MINUTE,
    descending: bool = False,
) -> BucketedWindowSpec:
    """Build a window ordered by timestamp, with ``ties`` as tiebreakers and buckets of ``bucket_width``."""
    return BucketedWindowSpec(
        group_cols,
        [time_col, *ties],
        period_start(time_col, bucket_width),
        descending,
        may_crowd=True,
    )


def window_by_text(text_col: str) -> BucketedWindowSpec:
    """Build a global window over a string column in code point order, bucketed by its first two characters."""
    return BucketedWindowSpec([], [text_col], left(text_col, lit(2)), may_crowd=True)


def window_by_offset(
    group_cols: Sequence[str], offset_col: str, bucket_bits: int = 16
) -> BucketedWindowSpec:
    """Build a window ordered by an integer unique per group, in buckets of at most ``2 ** bucket_bits`` rows."""
    return BucketedWindowSpec(
        group_cols, [offset_col], shiftright(offset_col, bucket_bits)
    )


def with_previous_row(
    df: DataFrame, spec: BucketedWindowSpec, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``columns`` that is null for the first row of a group."""
    row_struct = struct(*columns)
    bucket_window = spec.window([*spec.group, _BUCKET_COL], spec.order_by)
    bucketed_df = spec.sliced(df).withColumns(
        {
            "previous": lag(row_struct).over(bucket_window),
            "_next": lead(lit(True)).over(bucket_window),
        }
    )
    # The first and last rows of a group's buckets share one window partition. Interior rows stay in their buckets.
    interior_bucket = when(isnotnull("previous") & isnotnull("_next"), col(_BUCKET_COL))
    boundary_window = spec.window([*spec.group, interior_bucket], spec.order_by)
    return bucketed_df.select(
        *df.columns,
        coalesce("previous", lag(row_struct).over(boundary_window)).alias("previous"),
    )


def with_running_aggregates(
    df: DataFrame,
    spec: BucketedWindowSpec,
    overall: bool = False,
    **aggregates: tuple[str, Column],
) -> DataFrame:
    """Add running aggregates per group, each specified as ``name=("sum" | "min" | "max", value)``.

    The current row is excluded. With no preceding value, a sum is 0 and a minimum or maximum is null. If ``overall``
    is set, a struct of that name holds the same aggregates over the entire group. ``df`` is evaluated more than
    once, so it must be deterministic and should be cheap to compute or materialized.
    """

    def build_preceding_window(
        partition_by: Sequence[str], order_by: Sequence[str]
    ) -> WindowSpec:
        return spec.window(partition_by, order_by).rowsBetween(
            Window.unboundedPreceding, -1
        )

    preceding_buckets = build_preceding_window(spec.group, [_BUCKET_COL])
    preceding_rows = build_preceding_window(["_cell"], spec.order_by)
    bucket_aggs = []
    prefix_aggs = []
    group_aggs = []
    running_aggs = []
    for name, (agg_type, value) in aggregates.items():
        aggregate, combine = _RUNNING_AGGREGATES[agg_type]
        bucket_aggs.append(aggregate(value).alias(name))
        prefix_aggs.append(aggregate(name).over(preceding_buckets).alias(name))
        group_aggs.append(
            aggregate(name).over(Window.partitionBy(*spec.group)).alias(name)
        )
        running_aggs.append(
            combine(col("_carried")[name], aggregate(value).over(preceding_rows)).alias(
                name
            )
        )

    # A single struct key makes the join null-safe and lets the join and the following window share a shuffle.
    join_key = struct(*spec.group, _BUCKET_COL).alias("_cell")
    is_needed = (lit(overall) | (count("*").over(preceding_buckets) > 0)).alias(
        "_needed"
    )
    bucketed_df = spec.sliced(df)
    prefix_df = (
        bucketed_df.groupBy(*spec.group, _BUCKET_COL)
        .agg(*bucket_aggs)
        .select(
            join_key,
            struct(*prefix_aggs).alias("_carried"),
            struct(*group_aggs).alias("overall"),
            is_needed,
        )
        .filter("_needed")
    )
    joined_df = bucketed_df.select("*", join_key).join(prefix_df, "_cell", "left")
    return joined_df.select(
        *df.columns, *running_aggs, *(["overall"] if overall else [])
    )
