"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from twinlane.functions.times import shift_timestamp
from twinlane.operators.sequences import window_by_time, with_running_aggregates

ROWS_PER_SALT = 50_000

# A hot key must exceed this fraction of the rows, so fewer than 10,000 hot keys are ever collected or broadcast.
_HOT_KEY_FRACTION = 1 / 10_000


def _null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    renames = {name: f"_right_{name}" for name in key}
    join_condition = [
        col(name).eqNullSafe(col(right_name)) for name, right_name in renames.items()
    ]
    return left.join(right.withColumnsRenamed(renames), join_condition, how).drop(
        *renames.values()
    )


def null_safe_left_join(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join on the shared ``key`` columns using null-safe equality."""
    return _null_safe_join(left, right, key, "left")


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df``, or exclude them with ``"anti"``. The comparison is null-safe."""
    return _null_safe_join(df, keys_df.select(*key).distinct(), key, how)


def skew_aware_left_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[Column | str],
    count_in: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run ``null_safe_left_join``, salting hot keys in ``left``. ``right`` should have few rows per key.

    If ``right`` is within the session's broadcast threshold, Spark is left to broadcast it. Otherwise, keys are
    first counted in ``left``, or in the cheaper proxy ``count_in``. Left rows with a hot key are then salted by
    hashing ``spread_by``, and the matching right rows are replicated once per salt. Rows with equal ``spread_by``
    values get the same salt, so deduplicate them beforehand.
    """
    if _can_broadcast(right):
        return null_safe_left_join(left, right, key)
    key_hash = xxhash64(*key)
    hot_keys = _find_hot_keys(
        left if count_in is None else count_in, key_hash, rows_per_salt
    )
    if not hot_keys.num_rows:
        return null_safe_left_join(left, right, key)

    salt_counts = broadcast(left.sparkSession.createDataFrame(hot_keys))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(salt_counts, key_hash == col("_key_hash"), "left").fillna(
            {"_salts": 1}
        )
        return joined.select(*df.columns, salt.alias("_salt"))

    left_salt = pmod(xxhash64(*spread_by), col("_salts"))
    right_salts = explode(sequence(lit(0), col("_salts") - 1))
    return null_safe_left_join(
        add_salt(left, left_salt), add_salt(right, right_salts), [*key, "_salt"]
    ).drop("_salt")


def _find_hot_keys(df: DataFrame, key_hash: Column, rows_per_salt: int) -> pa.Table:
    key_counts = df.groupBy(key_hash.alias("_key_hash")).count()
    bucket_size = greatest(
        key_counts.agg(F.sum("count")).scalar() * _HOT_KEY_FRACTION, lit(rows_per_salt)
    )
    n_salts = ceil(col("count") / bucket_size).alias("_salts")
    return key_counts.select("_key_hash", n_salts).filter(col("_salts") > 1).toArrow()


def _can_broadcast(df: DataFrame) -> bool:
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def first_match(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_order: Sequence[str],
    strictly_later: bool = False,
    within: timedelta | None = None,
) -> DataFrame:
    """Forward as-of join: match each left row to the first right row with the same key at or after its timestamp.

    ``right_order`` lists the right timestamp column followed by its tie-breakers. These columns are added to the
    result, and are null if the key is null or there is no match inside the ``within`` tolerance. To avoid a range
    join, both sides are unioned into one timeline per key and scanned once in reverse. Both inputs are read more
    than once, so they should be materialized or cheap to recompute.
    """
    right_time = right_order[0]
    match_cutoff = shift_timestamp(
        right_time, timedelta(microseconds=-1 if strictly_later else 0)
    )
    candidates = right.select(
        key, match_cutoff.alias(left_time), struct(*right_order).alias("_offer")
    )
    timeline = (
        left.select(key, left_time, lit(True).alias("_asked"))
        .unionByName(candidates, allowMissingColumns=True)
        .filter(isnotnull(key))
        .groupBy(key, left_time)
        .agg(F.min("_offer").alias("_offer"), bool_or("_asked").alias("_asked"))
    )
    matches = (
        with_running_aggregates(
            timeline,
            window_by_time([key], left_time, descending=True),
            _later=("min", col("_offer")),
        )
        .filter("_asked")
        .select(key, left_time, least("_offer", "_later").alias("_match"))
    )
    if within is not None:
        matches = matches.filter(
            col("_match")[right_time] <= shift_timestamp(left_time, within)
        )
    return skew_aware_left_join(
        left, matches, [key, left_time], spread_by=left.columns
    ).select(*left.columns, "_match.*")
