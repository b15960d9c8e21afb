"""Time buckets of trips.

Trip times are wall-clock ``timestamp_ntz`` values.  Every expression here works
on the wall clock alone, so results do not depend on the session time zone,
not even across a daylight-saving change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_name(ts: str | Column = "started_at") -> Column:
    """Full English weekday name ('Sunday' .. 'Saturday'); NULL for NULL."""
    return F.date_format(_col(ts).cast("date"), "EEEE")


def trip_minutes(start: str | Column = "started_at", end: str | Column = "ended_at") -> Column:
    """Whole minutes from start to end, signed and truncated toward zero.

    The difference is an exact day-time interval (fractions of a second count)
    divided by one minute with integral division.  NULL when either is NULL.
    """
    return F.call_function("div", _col(end) - _col(start), F.expr("INTERVAL '1' MINUTE"))


def week_start(ts: str | Column = "started_at") -> Column:
    """Midnight of the Sunday on or before ``ts``, as ``timestamp_ntz``."""
    d = _col(ts).cast("date")
    return F.date_sub(d, F.dayofweek(d) - 1).cast("timestamp_ntz")


def day_start(ts: str | Column = "started_at") -> Column:
    """Midnight of the day of ``ts``, still a ``timestamp_ntz``."""
    return _col(ts).cast("date").cast("timestamp_ntz")


def month_of(ts: str | Column = "started_at") -> Column:
    """Calendar month of a timestamp or date as 'YYYY-MM'."""
    return F.date_format(_col(ts).cast("date"), "yyyy-MM")


def month_index(month: str | Column) -> Column:
    """'YYYY-MM' text as a running month number (year * 12 + month - 1); NULL when
    the text is not a month."""
    m = _col(month)
    return F.substring(m, 1, 4).try_cast("int") * 12 + F.substring(m, 6, 2).try_cast("int") - 1


def months_between_months(earlier: str | Column, later: str | Column) -> Column:
    """Whole calendar months from one 'YYYY-MM' month to another."""
    return (month_index(later) - month_index(earlier)).cast("int")
