"""Version history, user growth and profiles against plain Python (every row made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.helpers import event, events_df, product_releases_df, users_df
from tests.test_plans import plan_text
from usagelens.plans.users import build_user_profiles, monthly_user_growth
from usagelens.plans.versions import installed_base_by_version, installed_version_history

DAY = dt.date


def at(text):
    return dt.datetime.fromisoformat(text)


def history(spark, rows):
    found = installed_version_history(events_df(spark, rows)).collect()
    return sorted((r.user_id, r.product_id, r.valid_from, r.product_version, r.valid_to) for r in found)


def test_a_correction_replaces_the_version_it_came_after(spark):
    rows = [
        event("2024-05-01 10:00:00", 1, version="1.0"),
        event("2024-05-02 10:00:00", 1, version="1.0"),
        event("2024-05-02 10:00:00", 1, version="2.0", batch=DAY(2024, 5, 3)),
        # The first version is delivered once more, which is no correction.
        event("2024-05-02 10:00:00", 1, version="1.0", batch=DAY(2024, 5, 9)),
        event("2024-05-03 10:00:00", 1, version="2.0"),
    ]
    assert history(spark, rows) == [
        (1, 1, at("2024-05-01 10:00"), "1.0", at("2024-05-02 10:00")),
        (1, 1, at("2024-05-02 10:00"), "2.0", None),
    ]


def test_going_back_to_an_older_version_starts_a_period(spark):
    rows = [event(f"2024-05-0{d} 10:00:00", 1, version=v) for d, v in [(1, "2"), (2, "1"), (4, "1"), (5, "2")]]
    assert [(r[2].day, r[3], r[4] and r[4].day) for r in history(spark, rows)] == [(1, "2", 2), (2, "1", 5), (5, "2", None)]


def test_version_history_of_busy_accounts_equals_a_walk_over_their_events(spark):
    rng = random.Random(3)
    moment = lambda: f"2024-05-{rng.randint(1, 3):02d} {rng.randint(0, 5):02d}:{rng.randint(0, 59):02d}:{rng.randint(0, 1):02d}"
    rows = []
    for _ in range(1500):
        # One account sends most rows; versions often stay the same for hours.
        ts, user = moment(), rng.choice([1, 1, 1, 1, 2, 3, None])
        version = rng.choice(["1", "1", "1", "1", "2", None]) if ts[11:13] < "03" else "2"
        rows.append(event(ts, user, version=version, product_id=rng.choice([1, 2]), batch=DAY(2024, 5, rng.randint(3, 6))))
    first = {}
    for r in rows:
        key = (r[6], r[8][3][1][0], at(r[2]), r[1])
        if None not in key:
            first[key] = min(first.get(key, r[9]), r[9])
    chosen = {}
    for (user, product, when, version), batch in first.items():
        chosen[user, product, when] = max(chosen.get((user, product, when), (DAY.min, "")), (batch, version))
    expected, last = [], None
    for (user, product, when), (_, version) in sorted(chosen.items()):
        if last and last[:2] == (user, product):
            if last[3] == version:
                continue
            expected[-1] = (*last[:4], when)
        last = (user, product, when, version)
        expected.append((*last, None))
    assert history(spark, rows) == sorted(expected)


def test_versions_age_with_each_release(spark):
    releases = product_releases_df(spark, [("1", 1, "2024-03-01"), ("2", 1, "2024-04-10"), ("3", 1, "2024-05-20"), ("3", 1, "2024-06-20")])
    rows = [event("2024-04-01 10:00:00", 1, version="1"), event("2024-05-01 10:00:00", 1, version="1"),
            event("2024-05-01 10:00:00", 2, version="beta"), event("2024-05-09 10:00:00", 2, version="2")]
    found = installed_base_by_version(events_df(spark, rows), releases, "2024-05-25").collect()
    assert sorted((r.month.month, r.product_version, r.users, r.share, r.releases_behind) for r in found) == [
        (4, "1", 1, 1.0, 1), (5, "1", 1, 0.5, 2), (5, "2", 1, 0.5, 1),
    ]


def test_growth_counts_a_month_that_only_lost_users(spark):
    days = {1: ["01-05", "02-05", "04-05"], 2: ["01-07"], 3: ["02-01", "03-09"]}
    rows = [event(f"2024-{day} 10:00:00", user) for user, ds in days.items() for day in ds]
    rows += [event("2024-01-03 10:00:00", 9, product_id=2)]
    growth = monthly_user_growth(events_df(spark, rows), "2024-06-01")
    assert sorted((r.product_id, r.month.month, *tuple(r)[2:]) for r in growth.collect()) == [
        # product, month, active, new, retained, regained, lost
        (1, 1, 2, 2, 0, 0, 0), (1, 2, 2, 1, 1, 0, 1), (1, 3, 1, 0, 1, 0, 1), (1, 4, 1, 0, 0, 1, 1), (1, 5, 0, 0, 0, 0, 1),
        (2, 1, 1, 1, 0, 0, 0), (2, 2, 0, 0, 0, 0, 1),
    ]
    # The month of the run has not ended the day before it began, so nobody is lost in it.
    assert monthly_user_growth(events_df(spark, rows), "2024-05-01").agg(F.max("month")).first()[0] == DAY(2024, 4, 1)


def test_profiles_equal_a_plain_count(spark):
    rng = random.Random(4)
    rows = [
        event(f"2024-05-{rng.randint(1, 9):02d} 10:0{rng.randint(0, 9)}:00", rng.choice([1, 1, 1, 2, 3, None]),
              feature=rng.choice([None, 0, 10, 11]), group=rng.choice(["upgrade", "Upgrade", None]), product_id=rng.choice([None, 4, 5, 6]))
        for _ in range(300)
    ]
    rows += [(*r[:9], DAY(2024, 5, 20)) for r in rows[:50]] + [event("NaT", 8), event("2024-07-01 10:00:00", 8)]
    users = users_df(spark, [(1, "2024-02-01", "a"), (1, "2024-01-01", "a"), (1, "soon", "a"), (7, None, "b"), (None, "2024-01-01", "c")])
    records = defaultdict(set)
    for r in rows:
        if r[6] and r[2] < "2024-06" and r[2] != "NaT":
            records[r[6]].add(r[:9])
    expected = {7: (True, None, None, None, 0, 0, 0, 0, 0, None)}
    for user, mine in records.items():
        days = {r[2][:10] for r in mine}
        products = Counter(r[8][3][1][0] for r in mine)
        products.pop(None, None)
        expected[user] = (
            user == 1, DAY(2024, 1, 1) if user == 1 else None, DAY.fromisoformat(min(days)), DAY.fromisoformat(max(days)), len(days),
            len(mine), sum(r[3] == "upgrade" for r in mine), len(products), len({r[8][3][1][4] for r in mine} - {None, 0}),
            min(products, key=lambda p: (-products[p], p)),
        )
    profiles = build_user_profiles(events_df(spark, rows), users, "2024-06-01")
    assert {r.user_id: tuple(r)[1:] for r in profiles.collect()} == expected
    assert "Expand" not in plan_text(profiles)
