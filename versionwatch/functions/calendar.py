"""Time arithmetic of the audit, done on the driver so that bounds reach the scan as literals.

A bound written as ``created_on >= <literal>`` is pushed into the Parquet reader, which
then skips row groups; month arithmetic applied to the column itself would not be.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_FORMATS = ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d")


def as_datetime(value) -> dt.datetime:
    """Accept a ``datetime``, a ``date`` or text ``YYYY-MM-DD[ HH:MM:SS[.fff]]`` (UTC)."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    for fmt in _FORMATS:
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a timestamp: {value!r}")


def ts_literal(value) -> Column:
    """A timestamp literal in the session time zone (UTC for the audit)."""
    return F.lit(as_datetime(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def date_literal(value) -> Column:
    return F.lit(as_datetime(value).strftime("%Y-%m-%d")).cast("date")


def months_back(as_of, months: int) -> dt.datetime:
    """Start of the month ``months`` calendar-month boundaries before ``as_of``.

    "Three months" counts month boundaries: on 2 June it starts on 1 March.
    """
    t = as_datetime(as_of)
    index = t.year * 12 + (t.month - 1) - months
    return dt.datetime(index // 12, index % 12 + 1, 1)


def hours_before_hour(value, hours: int) -> dt.datetime:
    """``hours`` hour boundaries before the hour of ``value``."""
    t = as_datetime(value).replace(minute=0, second=0, microsecond=0)
    return t - dt.timedelta(hours=hours)


def days_between(start, end) -> int:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return (as_datetime(end).date() - as_datetime(start).date()).days


def timestamp_text(value) -> str:
    """Text form of a checkpoint timestamp, with milliseconds."""
    return as_datetime(value).strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]


def date_text(value) -> str:
    return as_datetime(value).strftime("%Y-%m-%d")


def weekly_run_after(time: Column) -> Column:
    """The date of the first weekly run (Sunday at 01:00) that comes after a time, which sees it."""
    return F.next_day(F.to_date(time - F.expr("INTERVAL 1 HOUR")), "Sunday")
