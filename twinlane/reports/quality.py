"""Data quality profiles of the raw archive. Duplicate rows are counted once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    dense_rank,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    min_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from twinlane.operators.ranking import top_n_per_group
from twinlane.record import PLACEHOLDERS, POST_FIELDS, RECORD_ORDER, TEXT_FIELDS
from twinlane.sources.scratch import materialize

# Number of frequent values per column to recount after deduplication. This only affects performance: with fewer
# than 128 across all columns, Spark by default finds them without sorting the values.
_LEADERS = 8
# Values with more rows than this are pre-aggregated before shuffling to avoid skew.
_MAX_RARE_COUNT = 1_000


def placeholder_profile(
    records: DataFrame,
    columns: Sequence[str] = TEXT_FIELDS,
    placeholders: Sequence[str] = PLACEHOLDERS,
) -> DataFrame:
    """Count exact matches and near (case-insensitive substring) matches per column and placeholder.

    Only the few values that contain a placeholder are shuffled.
    """
    exploded_placeholders = explode(lit(list(placeholders)))
    substring_matches = array(
        *[when(col("lowered").contains(text.lower()), text) for text in placeholders]
    )
    is_exact = col("value") == col("placeholder")
    match_counts = (
        records.unpivot("record_id", list(columns), "column_name", "value")
        .withColumn("lowered", lower("value"))
        .withColumn("placeholder", explode(substring_matches))
        .filter(isnotnull("placeholder"))
        .select("record_id", "column_name", "placeholder", is_exact.alias("is_exact"))
        .distinct()
        .groupBy("column_name", "placeholder")
        .agg(
            count_if("is_exact").alias("n_exact"),
            count_if(~col("is_exact")).alias("n_near"),
        )
    )
    n_records = records.agg(count_distinct("record_id")).scalar()
    return (
        _build_column_names_df(records, columns)
        .select("column_name", exploded_placeholders.alias("placeholder"))
        .join(match_counts, ["column_name", "placeholder"], "left")
        .withColumn("exact_share", try_divide("n_exact", n_records))
        .fillna(0)
    )


def _build_column_names_df(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column name, so that profiles also include columns with no results."""
    return records.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name")
    )


def column_profile(
    records: DataFrame, columns: Sequence[str] = POST_FIELDS
) -> DataFrame:
    """Profile each column as a string: null, empty and exact distinct counts, length range and mode.

    Duplicates do not affect distinct counts or lengths, so values are first counted in one shuffle without
    deduplication. Nulls, empty strings and mode candidates are then recounted after deduplication, without shuffling
    the strings. A column is fully recounted only if a non-candidate value could still be its mode.
    """
    # Rows with the same ID should be exact duplicates. The checksum distinguishes any that are not.
    checksum = xxhash64(*columns, *map(isnull, columns)).alias("_checksum")
    string_records = records.select(
        col("record_id").alias("_id"),
        checksum,
        *[col(name).cast("string") for name in columns],
    )
    summary = materialize(_summarize_values(string_records, columns), "values")
    profiles = materialize(
        _count_deduplicated(string_records, columns, summary), "profiles"
    )

    uncertain_columns = (
        profiles.filter(_is_mode_uncertain())
        .select("column_name", "max_count")
        .collect()
    )
    if unskewed_columns := [
        name for name, max_count in uncertain_columns if max_count <= _MAX_RARE_COUNT
    ]:
        profiles = _with_exact_mode(
            _compute_running_counts(string_records, unskewed_columns), profiles
        )
    if skewed_columns := [
        name for name, max_count in uncertain_columns if max_count > _MAX_RARE_COUNT
    ]:
        profiles = _with_exact_mode(
            _count_values(
                string_records.select("_id", "_checksum", *skewed_columns).distinct(),
                skewed_columns,
            ),
            profiles,
        )

    count_columns = ["n_null", "n_empty", "n_distinct"]
    mode_columns = [
        col("top.value").alias("top_value"),
        (-col("top.minus_count")).alias("top_count"),
    ]
    all_profiles = _build_column_names_df(records, columns).join(
        profiles, "column_name", "left"
    )
    return all_profiles.select(
        "column_name", *count_columns, "min_length", "max_length", *mode_columns
    ).fillna(0, count_columns)


def _count_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, value, count)`` rows, grouping by column index instead of name to reduce shuffle size."""
    counts = (
        rows.select(posexplode(array(*columns)).alias("number", "value"))
        .groupBy("number", "value")
        .count()
    )
    return counts.select(
        get(lit(list(columns)), "number").alias("column_name"), "value", "count"
    )


def _compute_running_counts(
    string_records: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each non-null value occurrence with its running ``count``. Duplicates share a rank, so they count once."""
    values = string_records.unpivot(
        ["_id", "_checksum"], list(columns), "column_name", "value"
    ).filter(isnotnull("value"))
    value_window = Window.partitionBy("column_name", "value").orderBy(
        "_id", "_checksum"
    )
    return values.withColumn("count", dense_rank().over(value_window))


def _frequency_sort_key(count: Column, value: Column) -> Column:
    """Build a ``(minus_count, value)`` struct that sorts by count descending, then value ascending."""
    return struct((-count).alias("minus_count"), value.alias("value"))


def _most_frequent_value(value: Column) -> Column:
    """Return the ``_frequency_sort_key`` of the non-null value with the highest ``count``."""
    return F.min(when(value.isNotNull(), _frequency_sort_key(col("count"), value)))


def _summarize_values(string_records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the distinct count, length range and mode candidates for each column with non-null values.

    ``leaders`` is the sorted array of candidates: the empty string, the minimum value and the most frequent value in
    each hash bucket. ``best_other`` is a lower bound on the sort key of every non-candidate value.
    """
    value = col("value")
    counts = _count_values(string_records, columns).filter(value.isNotNull())
    bucket_stats = counts.groupBy(
        "column_name", pmod(xxhash64(value), lit(_LEADERS))
    ).agg(
        F.count("*").alias("n_values"),
        F.min(length(value)).alias("min_length"),
        F.max(length(value)).alias("max_length"),
        F.min(value).alias("min_value"),
        F.max("count").alias("max_count"),
        _most_frequent_value(value).alias("leader"),
        F.max(struct("count", value))["value"].alias("last_tied"),
        # The collected set stays small: n rows produce at most sqrt(2n) distinct counts.
        get(sort_array(collect_set("count"), asc=False), 1).alias("second_count"),
    )
    second_count_bound = _frequency_sort_key(
        zeroifnull("second_count"), col("min_value")
    )
    runner_up_bound = when(
        col("last_tied") != col("leader.value"), col("leader")
    ).otherwise(second_count_bound)
    candidates = array_union(
        array(lit(""), F.min("min_value")), collect_list("leader.value")
    )
    return bucket_stats.groupBy("column_name").agg(
        F.sum("n_values").alias("n_distinct"),
        F.min("min_length").alias("min_length"),
        F.max("max_length").alias("max_length"),
        F.min("min_value").alias("min_value"),
        F.max("max_count").alias("max_count"),
        sort_array(candidates).alias("leaders"),
        F.min(runner_up_bound).alias("best_other"),
    )


def _count_deduplicated(
    string_records: DataFrame, columns: Sequence[str], summary: DataFrame
) -> DataFrame:
    """Extend ``summary`` with the ``top`` mode candidate and deduplicated null, empty and non-candidate row counts."""
    candidate_arrays = [
        F.max(when(col("column_name") == name, col("leaders"))).alias(name)
        for name in columns
    ]
    candidates = broadcast(summary.agg(struct(*candidate_arrays).alias("_leaders")))
    # Shuffle each value as its position in the candidate array: 1 for the empty string, 0 for a non-candidate.
    positions = [
        array_position(col("_leaders")[name], col(name)).alias(name) for name in columns
    ]
    counts = _count_values(
        string_records.crossJoin(candidates)
        .select("_id", "_checksum", *positions)
        .distinct(),
        columns,
    )

    position, n_rows = col("value"), col("count")
    totals = counts.groupBy("column_name").agg(
        F.sum(when(position.isNull(), n_rows)).alias("n_null"),
        F.sum(when(position == 1, n_rows)).alias("n_empty"),
        F.sum(when(position == 0, n_rows)).alias("n_other_rows"),
        count_if(position > 0).alias("n_leaders"),
        _most_frequent_value(when(position > 0, position)).alias("top"),
    )
    top_candidate = col("top").withField("value", get("leaders", col("top.value") - 1))
    return (
        totals.join(summary, "column_name", "left")
        .withColumn("top", top_candidate)
        .drop("leaders")
    )


def _is_mode_uncertain() -> Column:
    """Check whether a non-candidate value could outrank ``top`` under both upper bounds on its count.

    First, deduplication only lowers counts, so the value cannot outrank ``best_other``. Second, every other
    non-candidate value accounts for at least one row, which avoids a recount for columns of unique values.
    """
    max_possible_count = col("n_other_rows") - (
        col("n_distinct") - col("n_leaders") - 1
    )
    return (col("top") > col("best_other")) & (
        col("top") > _frequency_sort_key(max_possible_count, col("min_value"))
    )


def _with_exact_mode(counts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Replace ``top`` in ``profiles`` with the exact mode for each column present in ``counts``."""
    modes = counts.groupBy("column_name").agg(
        _most_frequent_value(col("value")).alias("new_top")
    )
    return (
        profiles.join(modes, "column_name", "left")
        .withColumn("top", coalesce("new_top", "top"))
        .drop("new_top")
    )


def unique_id_conflicts(records: DataFrame) -> DataFrame:
    """Find ``unique_id`` values associated with multiple keys, along with the first key to use each."""
    key_stats = (
        records.filter(isnotnull("index") & ~col("unique_id").isin("", *PLACEHOLDERS))
        .select("unique_id", "index", *RECORD_ORDER)
        .distinct()
        .groupBy("unique_id", "index")
        .agg(
            F.count("*").alias("n_records"), F.min(struct(*RECORD_ORDER)).alias("first")
        )
    )
    conflicts = (
        key_stats.groupBy("unique_id")
        .agg(
            F.count("*").alias("n_indexes"),
            F.sum("n_records").alias("n_records"),
            min_by("index", "first").alias("first_index"),
        )
        .filter(col("n_indexes") > 1)
    )
    second_key = top_n_per_group(key_stats, ["unique_id"], ["first"], 2).filter(
        col("place") == 2
    )
    return conflicts.join(
        second_key.select("unique_id", col("first.sent_at").alias("conflict_at")),
        "unique_id",
    )
