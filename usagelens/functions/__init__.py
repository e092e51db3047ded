"""Column expressions shared by every job (parsing, calendar arithmetic, ratios)."""

from usagelens.functions.parsing import EVENT_TIME_PATTERN, ISO_DATE_PATTERN, event_time, iso_date
from usagelens.functions.dates import (
    as_date,
    day_range,
    month_start,
    release_window_end,
    week_start,
)
from usagelens.functions.ratios import ratio, truncated_ratio

__all__ = [
    "EVENT_TIME_PATTERN",
    "ISO_DATE_PATTERN",
    "event_time",
    "iso_date",
    "as_date",
    "day_range",
    "month_start",
    "release_window_end",
    "week_start",
    "ratio",
    "truncated_ratio",
]
