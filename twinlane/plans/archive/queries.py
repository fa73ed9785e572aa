"""Queries on the history, data quality and volume of archived records."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from twinlane.functions.times import timestamp_literal
from twinlane.jobs.archive import DailyPartitionedArchive
from twinlane.models import forecast
from twinlane.plans.outputs import write_table
from twinlane.reports import estimates, history, quality, tags
from twinlane.sources.datasets import load
from twinlane.sources.scratch import materialize, create_scratch_dir

_log = logging.getLogger(__name__)


def daily_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per daily run with counts of its new records and their effect on the table.

    The counts should match those of the actual runs.
    """
    return history.daily_run_ledger(load(spark, data_dir, "raw_posts"))


def post_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return an SCD Type 2 table with one row per post version, valid until the next version.

    Supports point-in-time queries, which the serving table does not.
    """
    return write_table(
        history.post_history(load(spark, data_dir, "raw_posts")), target
    ).read()


def lost_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per post and field that is now missing but was populated in an earlier record.

    These are the values to restore if a producer outage has cleared them.
    """
    return history.find_lost_values(load(spark, data_dir, "raw_posts"))


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's first and last parseable follower counts and its growth per day.

    Identifies the posts whose audience is changing fastest.
    """
    return history.follower_growth(load(spark, data_dir, "raw_posts"))


def late_day_backfill(
    spark: SparkSession, data_dir: str, first_load_until: str = "2024-01-15 08:00"
) -> DataFrame:
    """Load the archive by event date in two steps and return daily counts before and after the backfill.

    Daily reports must be rerun for days marked ``backfilled``.
    """
    table = DailyPartitionedArchive(
        spark, f"{create_scratch_dir(spark, 'backfill')}/records"
    )
    records_df = load(spark, data_dir, "raw_posts")
    in_first_load = col("landed_at") < timestamp_literal(first_load_until)
    table.add(records_df.filter(in_first_load))
    return table.backfill(records_df.filter(~in_first_load))


def placeholder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact and near matches for each string field and placeholder.

    Cleaning does not remove near matches, so a high count calls for a new rule.
    """
    return quality.placeholder_profile(load(spark, data_dir, "raw_posts"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each post field's missing values, cardinality, lengths and mode.

    An unusually frequent mode is often an unrecognized placeholder.
    """
    return quality.column_profile(load(spark, data_dir, "raw_posts"))


def unique_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ``unique_id`` shared by multiple keys, with the first key to use it and the conflict time.

    The table is keyed on the index, so these conflicts would otherwise go undetected.
    """
    return quality.unique_id_conflicts(load(spark, data_dir, "raw_posts"))


def trending_tags(spark: SparkSession, data_dir: str, per_week: int = 20) -> DataFrame:
    """Rank each week's tags by their week-over-week increase in post count.

    Each post is counted once, so frequent edits do not create a trend.
    """
    return tags.trending_tags(load(spark, data_dir, "raw_posts"), per_week)


def approx_distinct_posts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store a sketch per day and category and estimate daily, weekly and all-time distinct post counts.

    Distinct counts are not additive, but sketches can be merged without rescanning the archive.
    """
    sketch_table = write_table(
        estimates.build_daily_post_sketches(load(spark, data_dir, "raw_posts")), target
    )
    return estimates.estimate_distinct_posts(sketch_table.read())


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the archive's ingestion latency for each day.

    These indicate how long a stream must wait for late records.
    """
    return estimates.estimate_arrival_delays(load(spark, data_dir, "raw_posts"))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Return the keys estimated to account for at least ``share`` of the archive's rows.

    A hot key overloads a single node of a keyed store.
    """
    return estimates.estimate_hot_keys(load(spark, data_dir, "raw_posts"), share)


def ingest_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and forecast record counts for each hour of the archive's last week.

    Logs the mean absolute error to show how reliable the model is for capacity planning.
    """
    forecast_df = materialize(
        forecast.forecast_last_week(load(spark, data_dir, "raw_posts")), "forecast"
    )
    _log.info(
        "mean absolute error of the forecast, in records per hour: %s",
        forecast.mean_absolute_error(forecast_df),
    )
    return forecast_df
