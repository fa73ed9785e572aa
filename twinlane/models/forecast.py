"""Forecast hourly record volume one week ahead for capacity planning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    floor,
    get,
    lit,
    pmod,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    zeroifnull,
)

from twinlane.functions.times import HOUR, period_start
from twinlane.sources.scratch import materialize

_DAY_HOURS = 24
_WEEK_DAYS = 7
_HOUR_SECONDS = 3600


def forecast_last_week(records: DataFrame) -> DataFrame:
    """Forecast each hour of the archive's last seven UTC days from earlier data, returning forecasts and actuals.

    Each forecast is the mean volume for its weekday multiplied by that hour of day's share of total volume.
    With only a few weeks of history, these 7 + 24 estimates are far less noisy than 168 separate hourly means.
    """
    epoch_hour = (
        (unix_seconds(period_start("sent_at", HOUR)) / _HOUR_SECONDS)
        .cast("bigint")
        .alias("hour_no")
    )
    hourly_df = materialize(
        records.groupBy(epoch_hour).agg(count_distinct("record_id").alias("n")),
        "hourly-volume",
    )
    epoch_day = floor(col("hour_no") / _DAY_HOURS)
    calendar_cols = {
        "weekday": pmod(epoch_day, lit(_WEEK_DAYS)),
        "hour": pmod("hour_no", lit(_DAY_HOURS)),
    }

    first_day, last_day = hourly_df.agg(F.min(epoch_day), F.max(epoch_day)).first()
    test_days = (
        range(0) if last_day is None else range(last_day + 1 - _WEEK_DAYS, last_day + 1)
    )
    train_days = range(first_day or 0, test_days.start)
    train_df = hourly_df.filter(epoch_day < test_days.start).withColumns(calendar_cols)

    total_volume = train_df.agg(F.sum("n")).scalar()
    days_per_weekday = [
        sum(day % _WEEK_DAYS == weekday for day in train_days)
        for weekday in range(_WEEK_DAYS)
    ]
    weekday_count = get(lit(days_per_weekday), col("weekday").cast("int"))
    daily_mean = coalesce(
        try_divide(zeroifnull("on_weekday"), weekday_count),
        total_volume / max(len(train_days), 1),
    )
    return (
        records.sparkSession.range(
            test_days.start * _DAY_HOURS, test_days.stop * _DAY_HOURS, numPartitions=1
        )
        .toDF("hour_no")
        .withColumns(calendar_cols)
        .join(hourly_df, "hour_no", "left")
        .join(
            train_df.groupBy("weekday").agg(F.sum("n").alias("on_weekday")),
            "weekday",
            "left",
        )
        .join(train_df.groupBy("hour").agg(F.sum("n").alias("in_hour")), "hour", "left")
        .select(
            timestamp_seconds(col("hour_no") * _HOUR_SECONDS).alias("hour_start"),
            zeroifnull("n").alias("actual_records"),
            zeroifnull(daily_mean * try_divide("in_hour", total_volume)).alias(
                "forecast_records"
            ),
        )
    )


def mean_absolute_error(forecast_df: DataFrame) -> float | None:
    return forecast_df.agg(
        avg(F.abs(col("forecast_records") - col("actual_records")))
    ).first()[0]
