"""Compute exact quantiles without loading all of a group's values into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnotnull, log2, signum, when

from twinlane.operators.sequences import BucketedWindowSpec, with_running_aggregates

_BUCKETS_PER_DOUBLING = 16


def compute_cumulative_counts(
    df: DataFrame, group_by: Sequence[str], value: Column
) -> DataFrame:
    """Return cumulative counts per group and distinct non-null ``value``, as input to ``quantile`` and ``median``.

    ``n_equal`` counts the rows with that value, ``n_below`` the rows with a smaller value, and ``n_values`` all
    rows in the group with a non-null value.
    """
    counts = (
        df.select(*group_by, value.alias("value"))
        .filter(isnotnull("value"))
        .groupBy(*group_by, "value")
        .agg(count("*").alias("n_equal"))
    )
    log_bucket = floor(
        signum("value") * log2(F.abs("value") + 1.0) * _BUCKETS_PER_DOUBLING
    )
    window = BucketedWindowSpec(group_by, ["value"], log_bucket)
    cumulative_counts = with_running_aggregates(
        counts, window, overall=True, n_below=("sum", col("n_equal"))
    )
    return cumulative_counts.withColumn("n_values", col("overall.n_below")).drop(
        "overall"
    )


def _max_rank() -> Column:
    return col("n_below") + col("n_equal")


def quantile(percent: int) -> Column:
    """Aggregate ``compute_cumulative_counts`` output to the nearest-rank percentile given by ``percent``."""
    return F.min(when(_max_rank() * 100 >= col("n_values") * percent, col("value")))


def median() -> Column:
    """Aggregate ``compute_cumulative_counts`` output to the middle value, or the mean of the two middle values."""
    upper_median = F.min(when(_max_rank() * 2 > col("n_values"), col("value")))
    return (quantile(50) + upper_median) / 2
