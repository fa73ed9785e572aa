"""Sessionization: group events into sessions separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from twinlane.functions.times import period_start, shift_timestamp


def events_to_sessions(events_df: DataFrame, key_col: str, time_col: str) -> DataFrame:
    """Convert each event to a single-event session, as input for ``merge_sessions``."""
    event_time = col(time_col)
    return events_df.select(
        key_col,
        event_time.alias("first_at"),
        event_time.alias("last_at"),
        lit(1).cast("bigint").alias("n_records"),
    )


def merge_sessions(sessions_df: DataFrame, key_col: str, gap: timedelta) -> DataFrame:
    """Merge sessions ``(key_col, first_at, last_at, n_records)`` that overlap or are at most ``gap`` apart.

    Sessions that start in the same time bucket of width ``gap`` always merge, so they are pre-aggregated before
    the shuffle. Each key's window therefore processes at most one row per bucket, regardless of its event count.
    """
    session_aggs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_records").alias("n_records"),
    ]
    key_window = Window.partitionBy(key_col).orderBy("first_at")
    session_expiry = shift_timestamp(
        F.max("last_at").over(key_window.rowsBetween(Window.unboundedPreceding, -1)),
        gap,
    )
    return (
        sessions_df.groupBy(key_col, period_start("first_at", gap).alias("_period"))
        .agg(*session_aggs)
        .withColumn("_starts", col("first_at") > session_expiry)
        .withColumn("_session", count_if("_starts").over(key_window))
        .groupBy(key_col, "_session")
        .agg(*session_aggs)
        .drop("_session")
    )
