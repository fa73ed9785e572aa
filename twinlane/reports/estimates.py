"""Approximate aggregations using sketches: mergeable, bounded-size summaries that each task builds independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    shiftright,
    spark_partition_id,
    unix_micros,
)

from twinlane.functions.times import to_utc_date, week_start
from twinlane.record import SERVING_KEY

# 2 ** 15 registers take 16 KB and give a standard error of 0.6%.
_HLL_BITS = 15
# Maximum number of counters supported by Spark's frequent-items sketch.
_MAX_COUNTERS = 1_000_000


def build_daily_post_sketches(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of post keys per UTC day and category."""
    return (
        records.filter(isnotnull("index"))
        .groupBy(to_utc_date("sent_at").alias("day"), "category")
        .agg(
            hll_sketch_agg("index", _HLL_BITS).alias("sketch"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )


def estimate_distinct_posts(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and all-time distinct posts per category from ``build_daily_post_sketches`` output."""
    periods = create_map(
        lit("day"),
        col("day"),
        lit("week"),
        week_start("day"),
        lit("all"),
        lit(None).cast("date"),
    )
    return (
        sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "category")
        .agg(
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_posts"),
            F.max("last_sent_at").alias("last_sent_at"),
        )
    )


def estimate_arrival_delays(records: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate arrival delay quantiles in microseconds per send date, with rank error at most 1 / ``accuracy``."""
    percentiles = (50, 90, 99)
    delay_us = unix_micros("landed_at") - unix_micros("sent_at")
    quantiles = percentile_approx(
        delay_us, [percentile / 100 for percentile in percentiles], accuracy
    )
    return records.groupBy(to_utc_date("sent_at").alias("sent_day")).agg(
        count("*").alias("n_rows"),
        *[
            quantiles[i].alias(f"p{percentile}_delay_us")
            for i, percentile in enumerate(percentiles)
        ],
        F.max(delay_us).alias("max_delay_us"),
    )


def estimate_hot_keys(records: DataFrame, share: float = 0.002) -> DataFrame:
    """Find hot keys in one pass, returning every key above ``share`` of the rows and none below half of ``share``.

    A frequent-items sketch with ``k`` counters has an error of at most 3.5 / ``k`` of the rows. Here that is under a
    quarter of ``share``, so a threshold of 0.75 * ``share`` meets both guarantees. Sketches are merged in two stages
    so that no single task receives all of them. Raises ValueError if ``share`` is outside the supported range.
    """
    if not 16 / _MAX_COUNTERS <= share <= 1:
        raise ValueError(
            f"share must lie between {16 / _MAX_COUNTERS} and 1, not {share}"
        )
    # Only keys with at least half of ``share`` can reach the threshold, and at most ``max_keys`` of those can exist.
    n_counters = int(16 / share)
    max_keys = int(2 / share)
    return (
        records.filter(isnotnull("index"))
        .select("index", shiftright(spark_partition_id(), 8).alias("task_group"))
        .groupBy("task_group")
        .agg(
            expr(f"approx_top_k_accumulate(index, {n_counters})").alias("sketch"),
            count("*").alias("n"),
        )
        .groupBy(lit("all tasks"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
            F.sum("n").alias("total_rows"),
        )
        .select(
            inline(expr(f"approx_top_k_estimate(sketch, {max_keys})")), "total_rows"
        )
        .filter(col("count") >= 0.75 * share * col("total_rows"))
        .select(
            col("item").alias(SERVING_KEY),
            col("count").alias("approx_rows"),
            "total_rows",
        )
    )
