"""Time helpers. Days and hours are UTC whatever the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
# Largest epoch-millisecond magnitude a TIMESTAMP (microseconds in a BIGINT) can hold.
MAX_TIMESTAMP_MS = 9_223_372_036_854_775


def millis_to_ts(millis: Column) -> Column:
    """TIMESTAMP from epoch milliseconds; null when the value is outside the TIMESTAMP range."""
    return F.when(millis.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.timestamp_millis(millis))


def utc_date(ts: Column) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_millis(ts) / MS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour (0-23) of a timestamp."""
    return F.pmod(F.floor(F.unix_millis(ts) / MS_PER_HOUR), F.lit(24)).cast("int")


def utc_day_text(ts: Column) -> Column:
    """'yyyy-MM-dd' of the UTC day."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def utc_hour_text(ts: Column) -> Column:
    """Two-digit UTC hour, '00' to '23'."""
    return F.lpad(utc_hour(ts).cast("string"), 2, "0")


def age_in_years(birth_epoch_days: Column, as_of: _dt.date) -> Column:
    """Whole 365-day years from a birthday (epoch days) to ``as_of``."""
    days = F.datediff(F.lit(as_of), F.date_from_unix_date(birth_epoch_days.try_cast("int")))
    return F.floor(days / 365).cast("int")


def as_date(value: str | _dt.date) -> _dt.date:
    """Accepts 'yyyy-MM-dd' or a date."""
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def as_utc_datetime(value: str | _dt.datetime) -> _dt.datetime:
    """Accepts 'yyyy-MM-dd HH:mm:ss' (UTC) or a datetime; returns an aware UTC datetime."""
    if isinstance(value, _dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=_dt.timezone.utc)
    return _dt.datetime.fromisoformat(value).replace(tzinfo=_dt.timezone.utc)


def day_bounds(day: str | _dt.date) -> tuple[Column, Column]:
    """[start, end) timestamps of a UTC day, as literals usable in pushed-down filters."""
    d = as_date(day)
    start = _dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc)
    return F.lit(start), F.lit(start + _dt.timedelta(days=1))
