"""Reports that compare the serving table with the topic and the archive."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count_distinct,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    pmod,
    struct,
    when,
)

from twinlane.operators.joins import skew_aware_left_join
from twinlane.operators.messages import (
    MESSAGE_ORDER,
    POSITION_COLUMNS,
    decode_and_clean_posts,
)
from twinlane.operators.posts import get_latest_posts
from twinlane.operators.ranking import get_latest_by_key
from twinlane.record import SERVING_COLUMNS, SERVING_KEY, SERVING_VALUE_COLUMNS


def _pack_values_as_struct(struct_name: str, posts: DataFrame) -> DataFrame:
    return posts.select(
        col(SERVING_KEY).cast("bigint"),
        struct(*SERVING_VALUE_COLUMNS).alias(struct_name),
    )


def _diff_columns(columns: Iterable[str], describe: Callable[[str], Column]) -> Column:
    """Return an array describing each column that differs between the ``old`` and ``new`` structs."""
    old, new = col("old"), col("new")
    return array_compact(
        array(
            *[
                when(~old[name].eqNullSafe(new[name]), describe(name))
                for name in columns
            ]
        )
    )


def build_merged_view(serving: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the latest version of each post and its source ``layer``. Timestamp ties go to the batch layer."""
    batch_df = serving.select(
        *SERVING_COLUMNS,
        col("written_at").alias("msg_time"),
        lit("batch").alias("layer")
    )
    speed_df = decode_and_clean_posts(messages, keep=MESSAGE_ORDER).filter(
        isnotnull(SERVING_KEY)
    )
    versions = batch_df.unionByName(
        speed_df.withColumn("layer", lit("speed")), allowMissingColumns=True
    )
    latest_df = get_latest_by_key(
        versions,
        [SERVING_KEY],
        ["msg_time", col("layer") == "batch", *POSITION_COLUMNS],
    )
    return latest_df.select(*SERVING_COLUMNS, "layer")


def reconcile_layers(serving: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare each key's serving row with its latest message, reporting the match status and differing columns."""
    speed_df = decode_and_clean_posts(messages, keep=MESSAGE_ORDER).filter(
        isnotnull(SERVING_KEY)
    )
    # Cast the key to bigint first so that the join can reuse the aggregation's partitioning.
    bigint_key_df = speed_df.withColumn(SERVING_KEY, col(SERVING_KEY).cast("bigint"))
    latest_df = get_latest_by_key(bigint_key_df, [SERVING_KEY], MESSAGE_ORDER)
    differing_columns = nullif(
        array_join(_diff_columns(sorted(SERVING_VALUE_COLUMNS), lit), ","), lit("")
    )
    status = (
        when(isnull("new"), "batch_only")
        .when(isnull("old"), "speed_only")
        .when(isnull("differing_columns"), "same")
        .otherwise("different")
    )
    return (
        _pack_values_as_struct("old", serving)
        .join(_pack_values_as_struct("new", latest_df), SERVING_KEY, "full")
        .withColumn(
            "differing_columns",
            when(isnotnull("old") & isnotnull("new"), differing_columns),
        )
        .select(SERVING_KEY, status.alias("status"), "differing_columns")
    )


def build_change_feed(records: DataFrame, serving: DataFrame) -> DataFrame:
    """Dry-run an upsert of the latest archive records, returning one row per value that would change."""

    def describe_change(name: str) -> Column:
        old = col("old")[name].cast("string")
        new = col("new")[name].cast("string")
        return struct(
            lit(name).alias("column_name"),
            old.alias("old_value"),
            new.alias("new_value"),
        )

    change_type = when(isnull("old"), "insert").otherwise("update").alias("change_type")
    return (
        _pack_values_as_struct("new", get_latest_posts(records, key_type="bigint"))
        .join(_pack_values_as_struct("old", serving), SERVING_KEY, "left")
        .select(
            SERVING_KEY,
            change_type,
            inline(_diff_columns(SERVING_VALUE_COLUMNS, describe_change)),
        )
        .select(SERVING_KEY, "column_name", "change_type", "old_value", "new_value")
    )


def find_key_overflows(records: DataFrame, serving: DataFrame) -> DataFrame:
    """Find keys that overflow a 32-bit integer and the serving rows they would overwrite after a wrapping cast."""
    low_bits = pmod("raw_index", lit(2**32))
    overflow_keys = (
        records.filter(~col("index").between(-(2**31), 2**31 - 1))
        .groupBy(col("index").alias("raw_index"))
        .agg(count_distinct("record_id").alias("n_records"))
        .withColumn(
            SERVING_KEY, when(low_bits < 2**31, low_bits).otherwise(low_bits - 2**32)
        )
    )
    serving_keys = serving.select(
        col(SERVING_KEY).cast("bigint"), struct("unique_id").alias("stored")
    )
    return skew_aware_left_join(
        overflow_keys, serving_keys, [SERVING_KEY], spread_by=["raw_index"]
    ).select(
        "raw_index",
        "n_records",
        col(SERVING_KEY).cast("int").alias("wrapped_index"),
        isnotnull("stored").alias("hits_stored_row"),
        col("stored.unique_id").alias("stored_unique_id"),
    )
