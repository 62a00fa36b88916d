"""Ranges of UTC days: whole months, closed and open ranges, and filters on
timestamps that reach the scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = dt.timedelta(days=1)


def month_days(month: str) -> tuple[dt.date, dt.date]:
    """First and last day of ``month`` (yyyy-MM)."""
    first = dt.datetime.strptime(month, "%Y-%m").date()
    return first, (first + 31 * DAY).replace(day=1) - DAY


def closed_days(first: dt.date, last: dt.date, closed: bool = True) -> tuple[dt.date, dt.date]:
    """The range as a closed one. An open range holds neither of its ends.
    A range without days has its last day before its first."""
    return (first, last) if closed else (first + DAY, last - DAY)


def on_days(ts: str, first: dt.date, last: dt.date) -> Column:
    """Whether ``ts`` falls on a UTC day of the closed range. Bare timestamps
    are compared, so that the scan can skip the files of other days."""
    midnight = lambda day: F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))
    return (F.col(ts) >= midnight(first)) & (F.col(ts) < midnight(last + DAY))
