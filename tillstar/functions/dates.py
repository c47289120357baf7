"""Date spans and calendar buckets as built-in Spark expressions.

Two notions of "months between" are used by the analyses and they differ:

* calendar months ignore the day: 2022-01-31 to 2023-01-01 is 12;
* completed months count whole months: the same pair is 11, because the
  later date's day of month (1) is smaller than the earlier one's (31).

Completed years follow the same rule on (month, day).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_date(as_of: _dt.date | str | None) -> Column:
    """A literal date for ``as_of``; ``None`` means the UTC date on which the
    query runs, also when a view is read later."""
    if as_of is None:
        return utc_date(F.current_timestamp())
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def calendar_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Months from ``start`` to ``end`` counting month boundaries, days ignored."""
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("bigint")


def completed_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole months from ``start`` to ``end``; negative when ``end`` is earlier.

    Calendar months, one fewer when ``end``'s day of month is smaller than
    ``start``'s.
    """
    s, e = _col(start), _col(end)
    return (calendar_months(s, e) - F.when(F.dayofmonth(e) < F.dayofmonth(s), 1).otherwise(0)).cast("bigint")


def completed_years(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole years from ``start`` to ``end`` (an age on a given date).

    The year difference, one fewer when ``end``'s (month, day) comes before
    ``start``'s.
    """
    s, e = _col(start), _col(end)
    before = (F.month(e) < F.month(s)) | ((F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s)))
    return (F.year(e) - F.year(s) - F.when(before, 1).otherwise(0)).cast("bigint")


def month_start(d: ColumnOrName) -> Column:
    """First day of the calendar month of a date, as a date."""
    return F.trunc(_col(d), "month")


def order_year(d: ColumnOrName) -> Column:
    """Calendar year of a date as bigint."""
    return F.year(_col(d)).cast("bigint")


def month_label(d: ColumnOrName) -> Column:
    """English label of a month such as ``Jan 2023``."""
    return F.date_format(_col(d), "MMM yyyy")


def utc_date(ts: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)
