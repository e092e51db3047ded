"""Strict parsing of the text dates and timestamps the source sends.

Spark's own string casts are lenient (they trim blanks, accept a bare date or a
partial time), so the text is first matched against the exact layout and only
then cast.  ``try_cast`` turns impossible calendar values (2024-02-30, 24:00:00)
into NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event time layout: YYYY-MM-DD, a space or 'T', HH:MM:SS and an optional
# fraction of one to six digits.  \z anchors at the true end of the text.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# Calendar date layout: YYYY-MM-DD and nothing else.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(text: Column | str) -> Column:
    """Zone-less event time from timestamp text; NULL for any other text."""
    t = _col(text)
    return F.when(t.rlike(EVENT_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def iso_date(text: Column | str) -> Column:
    """Date from YYYY-MM-DD text naming a real day; NULL for any other text."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))
