"""Test that skew-aware operators return the same results as their standard equivalents."""

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tests.compare import assert_rows_equal
from tests.samples import MICROSECOND, at, make_df
from twinlane.operators.joins import (
    first_match,
    null_safe_left_join,
    skew_aware_left_join,
)
from twinlane.operators.quantiles import median, quantile, compute_cumulative_counts
from twinlane.operators.ranking import get_latest_by_key, take_batch, top_n_per_group
from twinlane.operators.sequences import (
    BucketedWindowSpec,
    window_by_text,
    window_by_time,
    with_previous_row,
    with_running_aggregates,
)
from twinlane.operators.sessions import merge_sessions, events_to_sessions


@pytest.fixture
def readings(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", None, f"k{step % 40}"]),
            step,
            rng.choice([None, *range(-5, 30)]),
        )
        for step in rng.sample(range(-300, 600), 500)
    ]
    return make_df(spark, rows, "key string, step bigint, n bigint")


@pytest.fixture
def fixed_partitions(set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


def max_partition_fraction(df):
    sizes = [
        row[1]
        for row in df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max(struct("*")))
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("slice_bits", [0, 4, 20])
def test_bucketed_windows_match_standard_windows(readings, slice_bits, descending):
    spec = BucketedWindowSpec(
        ["key"], ["step"], shiftright("step", slice_bits), descending
    )
    window = Window.partitionBy("key").orderBy(desc("step") if descending else "step")
    assert_rows_equal(
        with_previous_row(readings, spec, ["n"]),
        readings.select("*", lag(struct("n")).over(window)),
    )

    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    n = col("n")
    assert_rows_equal(
        with_running_aggregates(
            readings, spec, total=("sum", n), low=("min", n), high=("max", n)
        ),
        readings.select(
            "*",
            zeroifnull(F.sum(n).over(preceding)),
            F.min(n).over(preceding),
            F.max(n).over(preceding),
        ),
    )


def test_bucketed_windows_distribute_single_key_across_partitions(
    spark, fixed_partitions
):
    df = spark.range(100_000).withColumn("key", col("id") < 0)
    spec = BucketedWindowSpec(["key"], ["id"], shiftright("id", 8))
    assert max_partition_fraction(with_previous_row(df, spec, ["id"])) < 0.25
    assert (
        max_partition_fraction(with_running_aggregates(df, spec, place=("sum", lit(1))))
        < 0.25
    )


@pytest.mark.parametrize("micros_apart, descending", [(1000, False), (0, True)])
def test_hot_time_bucket_is_distributed_and_matches_standard_window(
    spark, fixed_partitions, set_conf, micros_apart, descending
):
    set_conf("spark.sql.shuffle.partitions", "16")
    df = spark.range(400_000).selectExpr(
        "id", "id < 0 AS key", f"timestamp_micros(id * {micros_apart}) AS time"
    )
    spec = window_by_time(["key"], "time", ties=["id"], descending=descending)
    numbered = with_running_aggregates(df, spec, place=("sum", lit(1)))
    lagged = with_previous_row(df, spec, ["id"])
    assert (
        max_partition_fraction(numbered) < 0.25
        and max_partition_fraction(lagged) < 0.25
    )
    position_expr, lag_expr = (
        ("399999 - id", "nullif(id + 1, 400000)")
        if descending
        else ("id", "nullif(id - 1, -1)")
    )
    assert (
        numbered.filter(f"place = {position_expr}").count()
        == lagged.filter(f"previous.id <=> {lag_expr}").count()
        == 400_000
    )


def test_text_window_distributes_common_prefix_across_partitions(
    spark, fixed_partitions, set_conf
):
    set_conf("spark.sql.shuffle.partitions", "32")
    names = spark.range(200_000).selectExpr(
        "id", "format_string('field%06d', id) AS name"
    )
    numbered = with_running_aggregates(
        names, window_by_text("name"), place=("sum", lit(1))
    )
    assert (
        max_partition_fraction(numbered) < 0.25
        and numbered.filter("place = id").count() == 200_000
    )


def test_skew_aware_join_distributes_hot_key_and_matches_unsalted_join(
    spark, fixed_partitions
):
    df = spark.range(60_000).withColumn(
        "key", when(col("id") > 40_000, col("id") % 500)
    )
    lookup = make_df(
        spark,
        [(None, "a"), (None, "b"), *[(key, "c") for key in range(400)]],
        "key bigint, label string",
    )
    joined = skew_aware_left_join(
        df, lookup, ["key"], spread_by=["id"], rows_per_salt=500
    )
    assert_rows_equal(joined, null_safe_left_join(df, lookup, ["key"]))
    assert (
        max_partition_fraction(joined)
        < 0.25
        < max_partition_fraction(null_safe_left_join(df, lookup, ["key"]))
    )


@pytest.mark.parametrize(
    "strictly_later, within",
    [(False, None), (True, None), (False, timedelta(minutes=10))],
)
def test_first_match_equals_brute_force_search(spark, strictly_later, within):
    rng = random.Random(2)

    def random_timestamp():
        return (
            at("2024-01-01", minutes=10 * rng.randrange(30))
            + rng.randrange(-1, 2) * MICROSECOND
        )

    def generate_rows(count):
        return [
            (rng.choice(["a", "a", "b", None]), random_timestamp(), row_id)
            for row_id in range(count)
        ]

    def expected_match(key, time):
        low = time + strictly_later * MICROSECOND
        high = time + (within or timedelta(days=9))
        return min(
            (
                row[1:]
                for row in right
                if key and row[0] == key and low <= row[1] <= high
            ),
            default=(None, None),
        )

    left = generate_rows(300)
    right = generate_rows(60)
    matched = first_match(
        make_df(spark, left, "key string, asked timestamp, id int"),
        make_df(spark, right, "key string, offered timestamp, offer int"),
        "key",
        "asked",
        ["offered", "offer"],
        strictly_later,
        within,
    )
    assert_rows_equal(matched, [(*row, *expected_match(*row[:2])) for row in left])


def test_quantiles_are_exact(readings):
    groups = {}
    for row in readings.dropna(subset=["n"]).collect():
        groups.setdefault(row.key, []).append(row.n)
    assert_rows_equal(
        compute_cumulative_counts(readings, ["key"], col("n"))
        .groupBy("key")
        .agg(median(), quantile(90)),
        [
            (
                key,
                float(statistics.median(values)),
                sorted(values)[(len(values) * 9 - 1) // 10],
            )
            for key, values in groups.items()
        ],
    )


def test_latest_by_key_returns_entire_row_including_nulls(spark):
    versions = [(1, 1, "old"), (1, 2, None), (None, 1, "a"), (None, 3, "b")]
    df = make_df(spark, versions, "key int, version int, title string")
    assert_rows_equal(
        get_latest_by_key(df, ["key"], ["version"]), [(1, 2, None), (None, 3, "b")]
    )


def test_top_n_is_unchanged_above_window_group_limit_threshold(readings, set_conf):
    expected = top_n_per_group(readings, ["key"], [desc("step")], 7).toArrow()
    set_conf("spark.sql.optimizer.windowGroupLimitThreshold", "3")
    assert_rows_equal(top_n_per_group(readings, ["key"], [desc("step")], 7), expected)


@pytest.mark.parametrize(
    "n, expected",
    [(2, [(3, 0), (5, 1)]), (9, [(3, 0), (5, 1), (8, 2)]), (0, []), (-1, [])],
)
def test_take_batch_returns_at_most_n_rows(spark, n, expected):
    assert_rows_equal(
        take_batch(make_df(spark, [(8,), (3,), (5,)], "id int"), n, ["id"]), expected
    )


def test_sessions_split_only_when_gap_is_exceeded_and_merge_incrementally(spark):
    gap = timedelta(minutes=30)
    start = at("2024-01-01 00:10")

    def make_sessions(*times):
        return events_to_sessions(
            make_df(spark, [(1, time) for time in times], "key int, at timestamp"),
            "key",
            "at",
        )

    sessions = merge_sessions(
        make_sessions(start, start, start + gap, start + 2 * gap + MICROSECOND),
        "key",
        gap,
    )
    assert_rows_equal(
        sessions,
        [
            (1, start, start + gap, 3),
            (1, start + 2 * gap + MICROSECOND, start + 2 * gap + MICROSECOND, 1),
        ],
    )
    merged = merge_sessions(
        sessions.unionByName(make_sessions(start + gap + MICROSECOND)), "key", gap
    )
    assert_rows_equal(merged, [(1, start, start + 2 * gap + MICROSECOND, 5)])
