"""Calendar buckets for daily report dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(date: Column | str) -> Column:
    """The Sunday on or before ``date``.

    Weeks in the case reports start on Sunday. Spark's ``date_trunc('week')``
    starts them on Monday, so the bucket is computed from ``dayofweek``
    (1 = Sunday ... 7 = Saturday) instead. Timestamps are cast to dates first.
    """
    d = _col(date).cast("date")
    return F.date_sub(d, F.dayofweek(d) - 1)


def month_start(date: Column | str) -> Column:
    """First day of the month of ``date``, as a date."""
    return F.trunc(_col(date).cast("date"), "month")


def day_number(date: Column | str) -> Column:
    """Days since 1970-01-01 as an int, for calendar-day range frames."""
    return F.unix_date(_col(date).cast("date"))
