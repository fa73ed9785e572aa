"""Reports on archived post history that the serving table does not retain. Duplicate rows are counted once."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from twinlane.functions.posts import parse_follower_count, null_if_placeholder
from twinlane.functions.times import (
    DAY,
    HOUR,
    period_start,
    seconds_between,
    shift_timestamp,
)
from twinlane.operators.cleaning import null_placeholders
from twinlane.operators.joins import skew_aware_left_join
from twinlane.operators.sequences import (
    window_by_time,
    with_previous_row,
    with_running_aggregates,
)
from twinlane.record import (
    DESCRIPTIVE_FIELDS,
    RECORD_ORDER,
    SERVING_KEY,
    SERVING_VALUE_COLUMNS,
)
from twinlane.sources.scratch import materialize


def _filter_keyed_records(records: DataFrame) -> DataFrame:
    return records.filter(isnotnull("index")).withColumnRenamed("index", SERVING_KEY)


def post_history(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each post. ``valid_to`` is null for the current version.

    Change detection compares SHA-256 digests of the content, so the text columns are shuffled only once.
    """
    posts = null_placeholders(_filter_keyed_records(records))
    digest = unhex(sha2(to_json(struct(*SERVING_VALUE_COLUMNS)), 256)).alias("digest")
    latest_per_timestamp = (
        posts.groupBy(SERVING_KEY, col("sent_at").alias("valid_from"))
        .agg(F.max(struct("record_id", digest)).alias("last"))
        .select(SERVING_KEY, "valid_from", "last.*")
    )
    version_window = window_by_time([SERVING_KEY], "valid_from")
    changes = with_previous_row(
        latest_per_timestamp, version_window, ["digest"]
    ).filter("digest IS DISTINCT FROM previous.digest")
    version_starts = materialize(
        changes.select(SERVING_KEY, "valid_from", "record_id"), "versions"
    )

    numbered = with_running_aggregates(
        version_starts, version_window, n_before=("sum", lit(1))
    )
    versions = with_previous_row(
        numbered,
        window_by_time([SERVING_KEY], "valid_from", descending=True),
        ["valid_from"],
    )
    return versions.join(
        posts.select("record_id", *SERVING_VALUE_COLUMNS).distinct(), "record_id"
    ).select(
        SERVING_KEY,
        (col("n_before") + 1).alias("version_no"),
        "valid_from",
        col("previous.valid_from").alias("valid_to"),
        *SERVING_VALUE_COLUMNS,
    )


def find_lost_values(records: DataFrame) -> DataFrame:
    """Find values that last-write-wins overwrites with a missing value, and count the records sent since."""
    posts = _filter_keyed_records(records)
    version = struct(*RECORD_ORDER)

    def get_last_known_value(name: str) -> Column:
        candidate = struct(
            version.alias("last_seen"),
            lit(name).alias("column_name"),
            col(name).alias("lost_value"),
        )
        return F.max(when(null_if_placeholder(col(name)).isNotNull(), candidate))

    lost_values = (
        posts.groupBy(SERVING_KEY)
        .agg(
            F.max(version).alias("newest"),
            array(*map(get_last_known_value, DESCRIPTIVE_FIELDS)).alias("last_known"),
        )
        .select(SERVING_KEY, "newest", inline("last_known"))
        .filter(col("last_seen") < col("newest"))
    )
    distinct_records = posts.select(SERVING_KEY, *RECORD_ORDER).distinct()
    return (
        skew_aware_left_join(
            distinct_records,
            materialize(lost_values, "lost-values"),
            [SERVING_KEY],
            spread_by=["record_id"],
            count_in=posts,
        )
        .filter(version > col("last_seen"))
        .groupBy(
            SERVING_KEY,
            "column_name",
            "lost_value",
            col("last_seen.record_id").alias("record_id"),
        )
        .agg(count("*").alias("n_records_since"))
    )


def daily_run_ledger(records: DataFrame, run_time: timedelta = 8 * HOUR) -> DataFrame:
    """Summarize new records and serving table upsert outcomes for each daily run at ``run_time`` UTC."""
    run_at = shift_timestamp(
        period_start(shift_timestamp("landed_at", -run_time), DAY), DAY + run_time
    )
    key_run_stats = (
        records.select(
            *RECORD_ORDER,
            run_at.alias("run_at"),
            col("index").try_cast("int").alias(SERVING_KEY),
        )
        .distinct()
        .groupBy(SERVING_KEY, "run_at")
        .agg(count("*").alias("n_new"), F.max(struct(*RECORD_ORDER)).alias("newest"))
    )
    # Both windows have at most one row per day in each partition, regardless of how many records a key has.
    prior_runs_window = (
        Window.partitionBy(SERVING_KEY)
        .orderBy("run_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_key = isnotnull(SERVING_KEY)
    incoming_version = col("newest")
    stored_version = col("held")
    return (
        key_run_stats.withColumn("held", F.max("newest").over(prior_runs_window))
        .groupBy("run_at")
        .agg(
            F.sum("n_new").alias("n_new"),
            F.sum(when(has_key, 0).otherwise(col("n_new"))).alias("n_rejected"),
            count_if(has_key & stored_version.isNull()).alias("n_inserted"),
            count_if(has_key & (incoming_version > stored_version)).alias("n_replaced"),
            count_if(has_key & (incoming_version < stored_version)).alias("n_kept"),
        )
        .withColumn("table_rows", F.sum("n_inserted").over(Window.orderBy("run_at")))
    )


def follower_growth(records: DataFrame) -> DataFrame:
    """Compute average daily follower growth for posts with parseable counts at two or more distinct timestamps."""
    observation = struct(*RECORD_ORDER, "followers")
    elapsed_days = (
        seconds_between("first.sent_at", "last.sent_at") / DAY.total_seconds()
    )
    return (
        _filter_keyed_records(records)
        .select(
            SERVING_KEY,
            *RECORD_ORDER,
            parse_follower_count(col("follower_count")).alias("followers"),
        )
        .filter(isnotnull("followers"))
        .distinct()
        .groupBy(SERVING_KEY)
        .agg(
            count("*").alias("n_records"),
            F.min(observation).alias("first"),
            F.max(observation).alias("last"),
        )
        .filter(elapsed_days > 0)
        .select(
            SERVING_KEY,
            "n_records",
            col("first.followers").alias("first_followers"),
            col("last.followers").alias("last_followers"),
            ((col("last.followers") - col("first.followers")) / elapsed_days).alias(
                "gain_per_day"
            ),
        )
    )
