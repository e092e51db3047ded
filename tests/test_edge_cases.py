"""Intended semantics on a small hand-built log with edge rows.

One product, ``alpha`` (id 1), run date 2024-02-29, range 02-01..02-28.
Every row below is made up for the test, including the deliberately
unreadable timestamp.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import event, events_df, feature_releases_df, product_releases_df, users_df
from usagelens.plans import activity, adoption, upgrades

D = dt.date
AS_OF = "2024-02-29"
START, END = D(2024, 2, 1), D(2024, 2, 28)
BIG = 5_000_000_000


@pytest.fixture(scope="module")
def edge(spark):
    events = events_df(
        spark,
        [
            event("2024-02-01 09:00:00", 1, 10),  # before the feature's release
            event("2024-02-03 09:00:00", 1, 10),  # first use on release day
            event("2024-02-10 08:00:00", 1, 10),  # day 7
            event("2024-02-10 08:00:00", 1, 10),  # exact duplicate
            event("2024-02-10 20:00:00", 1, 10),  # second day-7 event
            event("2024-02-03 23:59:59", 2, 10),  # first use
            event("2024-02-09 10:00:00", 2, 10),  # day 6
            event("2024-02-11 00:00:00", 2, 10),  # day 8
            event("2024-02-05 23:00:00", 3, BIG),  # 64-bit feature id
            event("2024-02-12 01:00:00", 3, BIG),  # calendar day 7, under 168 hours
            event("2024-02-28 23:59:59", 2, 77),  # last second of D-1; unreleased
            event("2024-02-29 00:00:00", 2, 77),  # on D, excluded
            event("2024-02-26 12:00:00", 1, None),  # NULL feature
            event("2024-02-23 23:59:59", 4, 0, group="upgrade"),
            event("2024-02-24 00:00:00", 1, 0, group="upgrade"),  # two open releases
            event("2024-02-25 12:00:00", 9, 0, group="upgrade"),  # unknown user
            event("2024-02-28 18:00:00", 1, 0, group="upgrade"),  # last day of 1.1
            event("2024-02-27 10:00:00", 5, 0, group="Upgrade"),  # wrong case: not an upgrade
            event("2024-02-30 10:00:00", 6, 10, batch=D(2024, 2, 28)),  # impossible date: unreadable
        ],
    )
    users = users_df(
        spark,
        [(1, "2024-01-01", "one"), (2, "2024-02-02", "two"), (3, "2023-12-31", "three"), (4, "2024-01-20", "four")],
    )
    products = product_releases_df(spark, [("1.0", 1, "2024-01-25"), ("1.1", 1, "2024-01-31")])
    features = feature_releases_df(spark, [(1, 1, 10, "2024-02-03"), (2, 1, BIG, "2024-02-01")])
    return events, users, products, features


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_adoption(edge):
    events, users, _, _ = edge
    got = rows(adoption.daily_new_user_adoption(events, users, AS_OF, START, END))
    assert got == [
        (D(2024, 2, 1), "alpha", 10, 1, 3),
        (D(2024, 2, 3), "alpha", 10, 2, 3),
        (D(2024, 2, 9), "alpha", 10, 1, 3),
        (D(2024, 2, 10), "alpha", 10, 1, 3),
        (D(2024, 2, 11), "alpha", 10, 1, 3),
        (D(2024, 2, 28), "alpha", 77, 1, 3),
    ]


def test_monthly_and_fourteen_day_adoption(edge):
    events, users, _, _ = edge
    monthly = {r[2]: r[3] for r in adoption.monthly_new_user_adoption(events, users, AS_OF).collect()}
    assert monthly == pytest.approx({10: 2 / 3, 77: 1 / 3})
    last14 = {r[2]: r[3] for r in adoption.adoption_last_14_days(events, users, AS_OF).collect()}
    assert last14 == pytest.approx({77: 1 / 3})


def test_daily_upgrades(edge):
    events, users, products, _ = edge
    got = rows(upgrades.daily_release_upgrades(events, users, products, AS_OF, START, END))
    assert got == [
        (D(2024, 2, 23), "alpha", "1.0", 1, 4),
        (D(2024, 2, 23), "alpha", "1.1", 1, 4),
        (D(2024, 2, 24), "alpha", "1.0", 1, 4),
        (D(2024, 2, 24), "alpha", "1.1", 1, 4),
        (D(2024, 2, 25), "alpha", "1.1", 1, 4),
        (D(2024, 2, 28), "alpha", "1.1", 1, 4),
    ]


def test_monthly_upgrades(edge):
    events, users, products, _ = edge
    got = {r[2]: r[3] for r in upgrades.monthly_release_upgrades(events, users, products, AS_OF).collect()}
    assert got == pytest.approx({"1.0": 0.5, "1.1": 0.75})


def test_sessions_ignore_the_session_time_zone(spark):
    # Made-up records around the 2024-03-10 daylight-saving change in New York.
    rows = [
        event("2024-03-10 01:50:00", 1, 10, batch=D(2024, 3, 10)),
        event("2024-03-10 02:10:00", 1, 10, batch=D(2024, 3, 10)),
        event("2024-03-10 02:35:00", 1, 10, batch=D(2024, 3, 10)),
        event("2024-03-10 03:30:00", 1, 10, batch=D(2024, 3, 10)),
        event("2024-03-10 04:00:00.000000", 1, 10, batch=D(2024, 3, 10)),  # exactly 30 minutes later
    ]
    from tests.helpers import events_df as build

    df = build(spark, rows)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = sorted(tuple(r) for r in activity.user_sessions(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    utc = sorted(tuple(r) for r in activity.user_sessions(df).collect())
    assert ny == utc
    assert [r[4] for r in utc] == [3, 2]
