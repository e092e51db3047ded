"""SQL fragments shared by the DuckDB statements of the jobs' results.

They restate, in DuckDB's dialect, the parsing rules of
``usagelens.functions.parsing``: strict layouts, impossible values give NULL.
"""

from __future__ import annotations

import datetime as dt

# Event time: YYYY-MM-DD, space or T, HH:MM:SS, optional 1-6 digit fraction.
EVENT_TIME = (
    "CASE WHEN regexp_full_match(timestamp, "
    r"'\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?') "
    "THEN try_cast(replace(timestamp, 'T', ' ') AS TIMESTAMP) END"
)

EVENT_DAY = f"CAST({EVENT_TIME} AS DATE)"

PRODUCT_ID = "event_context['additional']['product']['product_id']"
FEATURE_ID = "event_context['additional']['product']['feature_id']"
LICENSE_TYPE = "event_context['additional']['product']['license_type']"
OS = "event_context['additional']['user']['OS']"
COUNTRY = "event_context['additional']['user']['country']"


def iso_date(col: str) -> str:
    """YYYY-MM-DD text naming a real day, else NULL."""
    return rf"CASE WHEN regexp_full_match({col}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_cast({col} AS DATE) END"


def d(value: dt.date) -> str:
    return f"DATE '{value.isoformat()}'"


# Distinct records (rows equal except batch_day) of every batch up to a date.
def records_upto(as_of: dt.date) -> str:
    return f"SELECT DISTINCT * EXCLUDE (batch_day) FROM usage_events WHERE batch_day <= {d(as_of)}"


ALL_RECORDS = "SELECT DISTINCT * EXCLUDE (batch_day) FROM usage_events"

RELEASED_FEATURES = (
    f"SELECT feature_id, min({iso_date('release_date')}) AS release_day FROM feature_releases "
    f"GROUP BY feature_id HAVING min({iso_date('release_date')}) IS NOT NULL"
)

RELEASE_WINDOWS = (
    "SELECT DISTINCT product_id, release_id, "
    f"{iso_date('release_date')} AS release_date, "
    f"CAST(CAST({iso_date('release_date')} + INTERVAL 1 MONTH AS DATE) - 1 AS DATE) AS window_end "
    f"FROM product_releases WHERE {iso_date('release_date')} IS NOT NULL AND product_id IS NOT NULL"
)
