"""Builders for small hand-made event logs used by the scenario tests.

All values they produce are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from usagelens.sources.schemas import APP_USERS, FEATURE_RELEASES, PRODUCT_RELEASES, USAGE_EVENTS


def event(
    ts,
    user,
    feature=None,
    group="update",
    product="alpha",
    product_id=1,
    batch=None,
    version="1.0",
    prev=None,
    curr=None,
    license_type="Team",
    os="Linux",
    country="Chile",
):
    """One raw event row; the batch day defaults to the event's own day."""
    if batch is None:
        batch = dt.date.fromisoformat(ts[:10]) if ts and ts[:4].isdigit() else dt.date(2024, 2, 29)
    context = (
        True,
        prev,
        curr,
        ((country, "UTC", os), (product_id, 7, license_type, 3, feature)),
    )
    return (product, version, ts, group, 1, "use", user, 10, context, batch)


def events_df(spark, rows):
    return spark.createDataFrame(rows, USAGE_EVENTS)


def users_df(spark, rows):
    return spark.createDataFrame(rows, APP_USERS)


def product_releases_df(spark, rows):
    return spark.createDataFrame(rows, PRODUCT_RELEASES)


def feature_releases_df(spark, rows):
    return spark.createDataFrame(rows, FEATURE_RELEASES)
