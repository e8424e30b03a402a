"""Trailing windows of whole UTC days.

A window of ``days`` ending at ``as_of`` holds the UTC dates ``as_of - days`` to ``as_of``,
both included (``days + 1`` dates). It is applied as literal timestamp bounds on the raw
column so that Parquet skips row groups outside it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime; naive values are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def day_start(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def window_bounds(as_of: dt.date | str, days: int) -> tuple[dt.datetime, dt.datetime]:
    """``[start, end)`` instants of the window: first date's midnight, the day after as_of."""
    end_day = as_date(as_of)
    return day_start(end_day - dt.timedelta(days=days)), day_start(end_day + dt.timedelta(days=1))


def in_window(ts: Column | str, as_of: dt.date | str, days: int) -> Column:
    """Predicate: the timestamp's UTC date lies in the trailing window."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    start, end = window_bounds(as_of, days)
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def trailing(df: DataFrame, as_of: dt.date | str, days: int,
             ts: str = "block_timestamp") -> DataFrame:
    """Rows of ``df`` whose ``ts`` falls in the trailing window."""
    return df.where(in_window(ts, as_of, days))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp (the session time zone is pinned to UTC)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(ts)
