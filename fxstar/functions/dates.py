"""Date keys and literal run parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(c) -> Column:
    """A date as the integer yyyyMMdd."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def date_from_key(c) -> Column:
    """An integer yyyyMMdd back to a date; NULL when it is not a valid date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(c.cast("string"), F.lit("yyyyMMdd")).cast("date")


def ts_ntz(value) -> Column:
    """A wall-clock timestamp literal, independent of the session time zone."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def midnight_after(day) -> dt.datetime:
    """Run time of a daily run: midnight at the start of the following day."""
    d = as_date(day) + dt.timedelta(days=1)
    return dt.datetime(d.year, d.month, d.day)
