"""UTC timestamp arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.columns import ColumnLike

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def ensure_tz_aware(dt: datetime) -> datetime:
    return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal, treating naive datetimes as UTC."""
    return F.lit(ensure_tz_aware(dt))


def period_index(ts: ColumnLike, seconds: int) -> Column:
    """Return the number of complete periods of length ``seconds`` since the Unix epoch."""
    return F.floor(F.unix_seconds(ts) / seconds)


def period_start(ts: ColumnLike, seconds: int) -> Column:
    return F.timestamp_seconds(period_index(ts, seconds) * seconds)


def utc_date(ts: ColumnLike) -> Column:
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_hour(ts: ColumnLike) -> Column:
    return F.pmod(period_index(ts, HOUR), F.lit(24)).cast("int")


def is_weekend(ts: ColumnLike) -> Column:
    return F.weekday(utc_date(ts)) >= 5


def micros_between(start_ts: ColumnLike, end_ts: ColumnLike) -> Column:
    return F.unix_micros(end_ts) - F.unix_micros(start_ts)


def seconds_between(start_ts: ColumnLike, end_ts: ColumnLike) -> Column:
    return micros_between(start_ts, end_ts) / MICROS_PER_SECOND


def add_seconds(ts: ColumnLike, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + seconds * MICROS_PER_SECOND)


def format_iso_timestamp(ts: ColumnLike) -> Column:
    """Format as ``yyyy-mm-ddThh:mm:ss.ffffff`` in UTC, omitting fractional seconds when zero."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    whole_seconds = (epoch + F.lit(timedelta(seconds=1)) * F.unix_seconds(ts)).cast(
        "string"
    )
    micros = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND))
    fraction = F.when(micros == 0, "").otherwise(
        F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    )
    return F.concat(F.replace(whole_seconds, F.lit(" "), F.lit("T")), fraction)
