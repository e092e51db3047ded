"""Stored event days, restatement of late days, audits and user sketches (every row made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import data_dir, duck, duck_rows
from tests.helpers import event, events_df, product_releases_df, users_df
from tests.test_plans import plan_text
from usagelens.plans import adoption, refresh, restate, trailing
from usagelens.sources.schemas import ADOPTION, CORE_NEW_USER_ADOPTION, CORE_RELEASE_UPGRADES, UPGRADES, USER_SKETCHES
from usagelens.sources.tables import new_run_folder

DAY = dt.date
D = DAY(2024, 6, 1)


def warehouse(spark):
    return refresh.Warehouse(spark, new_run_folder(spark, "t-restate"))


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_daily_tables_read_open_days_and_recent_batches_only(spark, tmp_path):
    rows = [event(f"2024-05-{day:02d} 10:00:00", day % 3, 10) for day in range(1, 32)]
    # The clock of this machine ran ahead, so an old batch holds a day that is still open.
    rows += [event("2024-05-29 10:00:00", 7, 10, batch=DAY(2024, 5, 2)), event("2024-06-01 09:00:00", 1, 10)]
    events_df(spark, rows).write.partitionBy("batch_day").parquet(str(tmp_path / "log"))
    log = refresh.Inputs(spark, str(tmp_path)).spark.read.schema(events_df(spark, []).schema).parquet(str(tmp_path / "log"))
    users, wh = users_df(spark, [(u, "2024-05-01", "a") for u in (0, 1, 2, 7)]), warehouse(spark)
    for run in ("2024-06-01", "2024-06-01", "2024-05-30", "2024-06-03"):
        recent = refresh.restated_events(wh, log, run)
        days = [DAY.fromisoformat(run) - dt.timedelta(days=n) for n in (5, 1)]
        expected = rows_of(adoption.daily_new_user_adoption(log, users, run, *days))
        assert rows_of(adoption.daily_new_user_adoption(recent, users, run, *days)) == expected and expected
        if run != "2024-05-30":
            filters = [line for line in plan_text(recent).splitlines() if "PartitionFilters" in line]
            assert len(filters) == 2 and all(f">= {days[0]}" in f for f in filters), filters


def test_late_records_restate_their_days_only(spark):
    users = users_df(spark, [(u, "2024-05-01", "a") for u in range(9)])
    releases = product_releases_df(spark, [("1", 1, "2024-05-01")])
    base = [event(f"2024-05-{day:02d} 10:00:00", 1, 10) for day in (3, 4, 20)]
    repeated = (*base[0][:9], D)
    late = [event("2024-05-04 11:00:00", 2, 10, batch=D), event("2024-05-10 11:00:00", 3, None, "upgrade", batch=D)]
    stale = {DAY(2024, 5, d): (DAY(2024, 5, d), "old", 10, 5, 5) for d in (3, 4, 10)}
    wh = warehouse(spark)
    wh.adopt(ADOPTION, spark.createDataFrame(list(stale.values()), CORE_NEW_USER_ADOPTION))
    wh.adopt(UPGRADES, spark.createDataFrame([], CORE_RELEASE_UPGRADES))
    run = lambda rows: restate.restate_changed_days(wh, events_df(spark, rows), users, releases, D)

    # A batch of known records changes nothing.
    assert run([*base, repeated]) == [] and rows_of(wh.read(ADOPTION)) == sorted(stale.values(), key=str)

    wh = warehouse(spark)
    wh.adopt(ADOPTION, spark.createDataFrame(list(stale.values()), CORE_NEW_USER_ADOPTION))
    wh.adopt(UPGRADES, spark.createDataFrame([], CORE_RELEASE_UPGRADES))
    assert run([*base, repeated, *late]) == [DAY(2024, 5, 4), DAY(2024, 5, 10)]
    # 3 May stays as published, 4 May is restated, and 10 May has no feature use.
    after = rows_of(wh.read(ADOPTION))
    assert after == [stale[DAY(2024, 5, 3)], (DAY(2024, 5, 4), "alpha", 10, 2, 9)]
    assert rows_of(wh.read(UPGRADES)) == [(DAY(2024, 5, 10), "alpha", "1", 1, 9)]
    assert run([*base, repeated, *late]) == [] and rows_of(wh.read(ADOPTION)) == after


def test_audit_names_rows_that_differ_or_stand_alone(spark):
    users = users_df(spark, [(1, "2024-05-01", "a"), (2, "2024-05-01", "b")])
    events = events_df(spark, [
        event("2024-05-03 10:00:00", 1, 10, product=None), event("2024-05-03 10:00:00", 2, 11, product=None),
        event("2024-05-04 10:00:00", 1, 10), event("2024-05-05 10:00:00", 1, 10),
    ])
    published = [
        (DAY(2024, 5, 3), None, 10, 1, 9),  # equal; the population is not compared
        (DAY(2024, 5, 3), None, 11, 4, 2),
        (DAY(2024, 5, 4), "Alpha", 10, 1, 2),  # another spelling
        (DAY(2024, 5, 5), "alpha", 10, 1, 2),
        (D, "alpha", 10, 1, 2),  # not before the run
    ]
    upgrades = spark.createDataFrame([(DAY(2024, 5, 9), "alpha", "1", 3, 2)], CORE_RELEASE_UPGRADES)
    found = restate.audit_daily_core_tables(
        spark.createDataFrame(published, CORE_NEW_USER_ADOPTION), upgrades, events, users, product_releases_df(spark, []), D
    )
    assert {tuple(r)[1:] for r in found.collect()} == {
        (DAY(2024, 5, 3), None, "11", 4, 1), (DAY(2024, 5, 4), "Alpha", "10", 1, None),
        (DAY(2024, 5, 4), "alpha", "10", None, 1), (DAY(2024, 5, 9), "alpha", "1", 3, None),
    }


def test_ranges_of_days_are_answered_from_stored_sketches(spark):
    # 6,000 users, of whom a third comes back every day.
    log = spark.range(18_000).selectExpr("id % 6000 user", "id div 6000 day").where("day = 0 or user % 3 = 0")
    rows = events_df(spark, [event("2024-05-10 10:00:00", 1)]).drop("user_id", "timestamp")
    events = rows.crossJoin(log).selectExpr("*", "user user_id", "concat('2024-05-1', day, ' 10:00:00') timestamp")
    wh = warehouse(spark)
    trailing.refresh_user_sketches(wh, events, "2024-05-12")
    trailing.refresh_user_sketches(wh, events, "2024-05-13", days=2)
    users = lambda *days: trailing.active_users_between(wh.read(USER_SKETCHES), *[DAY(2024, 5, d) for d in days]).first()
    assert users(10, 12).active_users == pytest.approx(6000, rel=0.05)
    assert users(11, 12).active_users == pytest.approx(2000, rel=0.05)
    assert users(13, 14) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trailing_users_come_close_to_the_exact_counts(spark, folder):
    found = {(r.day, r.product_id): tuple(r)[2:] for r in trailing.run_trailing_active_users(spark, data_dir(folder)).collect()}
    exact = {(r.day, r.product_id): tuple(r)[2:] for r in map(lambda t: t[1], duck_rows(duck(data_dir(folder)), trailing.TRAILING_ACTIVE_USERS_SQL).iterrows())}
    assert found.keys() == exact.keys()
    assert all(found[k] == pytest.approx(exact[k], rel=0.05) for k in exact)
