"""Time expressions shared by the reports.

Durations are differences of ``unix_micros``, so they are exact to the
microsecond; sums are taken over the integer microseconds and divided once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_HOUR = 3_600_000_000
US_PER_DAY = 86_400_000_000

DEFAULT_AS_OF = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)


def to_utc(value: dt.datetime | str | None) -> dt.datetime:
    """Normalise a report clock to an aware UTC datetime (now if None)."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts_lit(value: dt.datetime) -> Column:
    """A timestamp literal; constant, so filters on it reach the parquet scan."""
    return F.lit(to_utc(value))


def since(as_of: dt.datetime, days: int) -> Column:
    """Literal lower bound ``as_of - days``."""
    return ts_lit(to_utc(as_of) - dt.timedelta(days=days))


def span_us(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in microseconds (long)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.unix_micros(e) - F.unix_micros(s)


def hours(us: Column) -> Column:
    return us / F.lit(float(US_PER_HOUR))


def days(us: Column) -> Column:
    return us / F.lit(float(US_PER_DAY))


def age_us(as_of: dt.datetime, col: str = "first_seen") -> Column:
    return span_us(F.col(col), ts_lit(as_of))


def utc_date(col: str = "timestamp") -> Column:
    return F.to_date(F.col(col))


def week_start(col: str = "timestamp") -> Column:
    """The Monday on or before the UTC date of ``col``."""
    return F.to_date(F.date_trunc("week", F.col(col)))


def sum_hours(us: Column) -> Column:
    """Exact sum of microsecond spans, in hours."""
    return (F.sum(us.cast("decimal(38,0)")).cast("double") / F.lit(float(US_PER_HOUR)))


def sum_days(us: Column) -> Column:
    return (F.sum(us.cast("decimal(38,0)")).cast("double") / F.lit(float(US_PER_DAY)))


def avg_hours(us: Column) -> Column:
    return (F.sum(us.cast("decimal(38,0)")).cast("double") / F.count(us)) / F.lit(float(US_PER_HOUR))


def avg_days(us: Column) -> Column:
    return (F.sum(us.cast("decimal(38,0)")).cast("double") / F.count(us)) / F.lit(float(US_PER_DAY))
