"""Calendar helpers: run-date ranges, month starts and release windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    """Accept a run date as ISO text or a date."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def day_range(as_of: str | dt.date, days_back: int, length: int | None = None) -> tuple[dt.date, dt.date]:
    """Closed range of ``length`` days ending ``D - (days_back - length + 1)``.

    ``day_range(D, 5)`` is ``D-5 .. D-1``: the closed days a run restates.
    """
    d = as_date(as_of)
    length = days_back if length is None else length
    end = d - dt.timedelta(days=days_back - length + 1)
    start = end - dt.timedelta(days=length - 1)
    return start, end


def month_start(c: Column | str) -> Column:
    """First day of the month holding the date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def release_window_end(release_date: Column | str, months: int = 1) -> Column:
    """Last day of a release's first month: release + months (clamped) - 1 day."""
    d = F.col(release_date) if isinstance(release_date, str) else release_date
    return F.date_sub(F.add_months(d, months), 1)


def week_start(c: Column | str) -> Column:
    """Monday of the ISO week holding the date."""
    d = F.col(c) if isinstance(c, str) else c
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)
