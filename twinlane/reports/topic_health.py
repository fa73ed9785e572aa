"""Reports on topic partition health and consumer lag."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnull,
    max_by,
    struct,
    when,
    zeroifnull,
)

from twinlane.functions.times import MINUTE, shift_timestamp
from twinlane.operators.joins import skew_aware_left_join
from twinlane.operators.messages import (
    MESSAGE_ORDER,
    POSITION_COLUMNS,
    get_payload_size,
)
from twinlane.operators.sequences import (
    window_by_offset,
    window_by_time,
    with_previous_row,
    with_running_aggregates,
)
from twinlane.sources.scratch import materialize

_CONSUMER_PARTITION_KEY = ("consumer_group", "msg_partition")


def partition_health(
    messages: DataFrame, late_threshold: timedelta = 10 * MINUTE
) -> DataFrame:
    """Report each partition's load, offset gaps and late messages.

    A message is late if it was sent more than ``late_threshold`` before a message at a lower offset.
    """
    running_stats = with_running_aggregates(
        messages.select(*MESSAGE_ORDER, get_payload_size().alias("size")),
        window_by_offset(["msg_partition"], "msg_offset"),
        offset_before=("max", col("msg_offset")),
        newest_before=("max", col("msg_time")),
    )
    offset_gap = col("msg_offset") - col("offset_before") - 1
    health = running_stats.groupBy("msg_partition").agg(
        count("*").alias("n_messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        zeroifnull(F.sum(offset_gap)).alias("missing_offsets"),
        count_if(offset_gap > 0).alias("n_gaps"),
        count_if(
            shift_timestamp("msg_time", late_threshold) < col("newest_before")
        ).alias("n_late"),
        zeroifnull(F.sum("size")).alias("payload_bytes"),
    )
    load_share = col("n_messages") / messages.agg(count("*")).scalar()
    return health.select(
        "msg_partition",
        "n_messages",
        load_share.alias("load_share"),
        *health.columns[2:],
    )


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Report the committed offset, rewind count and unread backlog for each consumer group and partition."""
    commit_window = window_by_time(
        _CONSUMER_PARTITION_KEY, "committed_at", ties=["commit_id"]
    )
    positions = materialize(
        with_previous_row(commits, commit_window, ["next_offset"])
        .groupBy(*_CONSUMER_PARTITION_KEY)
        .agg(
            max_by("next_offset", struct(*commit_window.order_by)).alias("next_offset"),
            count_if(col("next_offset") < col("previous.next_offset")).alias(
                "n_rewinds"
            ),
        ),
        "positions",
    )
    unread = (
        skew_aware_left_join(
            messages.select(*MESSAGE_ORDER),
            positions,
            ["msg_partition"],
            spread_by=POSITION_COLUMNS,
        )
        .filter(col("msg_offset") >= col("next_offset"))
        .groupBy(*_CONSUMER_PARTITION_KEY)
        .agg(
            struct(count("*").alias("n"), F.min("msg_time").alias("oldest")).alias(
                "unread"
            )
        )
    )
    partition_totals = (
        messages.groupBy("msg_partition")
        .agg(
            struct(count("*").alias("n"), F.min("msg_time").alias("oldest")).alias(
                "whole"
            )
        )
        .join(positions.select("msg_partition").distinct(), "msg_partition", "full")
    )
    consumer_groups = positions.agg(collect_set("consumer_group")).scalar()
    backlog = when(isnull("next_offset"), col("whole")).otherwise(col("unread"))
    return (
        partition_totals.withColumn("readers", consumer_groups)
        .withColumn("consumer_group", explode("readers"))
        .join(
            positions.join(unread, list(_CONSUMER_PARTITION_KEY), "left"),
            list(_CONSUMER_PARTITION_KEY),
            "left",
        )
        .select(
            *_CONSUMER_PARTITION_KEY,
            "next_offset",
            zeroifnull("n_rewinds").alias("n_rewinds"),
            zeroifnull(backlog["n"]).alias("n_unread"),
            backlog["oldest"].alias("oldest_unread_at"),
        )
    )
