"""UTC date and time arithmetic on epoch microseconds, so results do not depend on the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    greatest,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_literal(value: datetime | str) -> Column:
    """Build a timestamp literal from a datetime or ISO string. Naive values are treated as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return timestamp_micros(lit(to_micros(value - EPOCH)))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period of length ``duration``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(duration))))


def to_utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        (unix_seconds(period_start(timestamp, DAY)) / DAY.total_seconds()).cast("int")
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def epoch_seconds(timestamp: Column | str) -> Column:
    return unix_micros(timestamp) / 1e6


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def lag_seconds(last_changed_at: Column | str, now: Column | str) -> Column:
    """Return the seconds since ``last_changed_at``, or 0 if it is null or in the future."""
    return greatest(seconds_between(last_changed_at, now), lit(0.0))


def coalesce_to_epoch(timestamp: Column | str) -> Column:
    """Return ``timestamp``, or the Unix epoch if it is null (the event never occurred)."""
    return coalesce(timestamp, timestamp_literal(EPOCH))


def compute_time_bounds(df: DataFrame, timestamp_col: str) -> tuple[Column, Column]:
    """Collect the min and max of ``timestamp_col`` as literals, so filters using them can skip whole files."""
    min_micros, max_micros = df.agg(
        unix_micros(F.min(timestamp_col)), unix_micros(F.max(timestamp_col))
    ).first()
    return timestamp_micros(lit(min_micros).cast("bigint")), timestamp_micros(
        lit(max_micros).cast("bigint")
    )
