"""Daily-run scenarios on small hand-built logs (every row made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import event, events_df, feature_releases_df, product_releases_df, users_df
from usagelens.plans import refresh
from usagelens.sources.events import MissingBatchError
from usagelens.sources.schemas import ADOPTION, ADOPTION_MART, COHORTS, LAYER_TABLES, UPGRADE_MART, UPGRADES
from usagelens.sources.tables import new_run_folder

D = dt.date


class FakeInputs:
    """Serves hand-built DataFrames where a run expects the stored tables."""

    def __init__(self, events, users, products, features):
        self._e, self._u, self._p, self._f = events, users, products, features

    def usage_events(self):
        return self._e

    def app_users(self):
        return self._u

    def product_releases(self):
        return self._p

    def feature_releases(self):
        return self._f


def _log(spark, extra=()):
    rows = [
        event(f"2024-05-{day:02d} 10:00:00", user, 10)
        for day in range(20, 32)
        for user in (1, 2)
    ]
    rows += [event("2024-06-01 09:00:00", 1, 10)]
    rows += [event("2024-05-29 11:00:00", 3, 0, group="upgrade")]
    rows += list(extra)
    return events_df(spark, rows)


def _inputs(spark, events, users=None):
    users = users if users is not None else users_df(
        spark, [(1, "2024-05-02", "a"), (2, "2024-04-20", "b"), (3, "2024-05-30", "c")]
    )
    products = product_releases_df(spark, [("2.0", 1, "2024-05-15")])
    features = feature_releases_df(spark, [(1, 1, 10, "2024-05-01")])
    return FakeInputs(events, users, products, features)


def _snapshot(wh):
    return {t.name + t.layer: sorted(tuple(r) for r in wh.read(t).collect()) for t in LAYER_TABLES}


def test_full_refresh_is_repeatable(spark):
    wh = refresh.Warehouse(spark, new_run_folder(spark, "s-repeat"))
    inputs = _inputs(spark, _log(spark))
    refresh.daily_full_refresh(wh, inputs, "2024-06-01")
    first = _snapshot(wh)
    refresh.daily_full_refresh(wh, inputs, "2024-06-01")
    assert _snapshot(wh) == first
    assert first["number_of_new_users_use_featurecore"]


def test_withdrawn_day_disappears_and_other_days_stay(spark):
    wh = refresh.Warehouse(spark, new_run_folder(spark, "s-withdraw"))
    refresh.daily_full_refresh(wh, _inputs(spark, _log(spark)), "2024-06-01")
    days = {r[0] for r in wh.read(ADOPTION).select("value_date").collect()}
    assert D(2024, 5, 29) in days
    # The 05-29 batch still arrives, but carries only a record without a feature.
    filler = events_df(spark, [event("2024-05-28 10:00:00", 5, None, batch=D(2024, 5, 29))])
    withdrawn = _log(spark).where(~F.col("timestamp").startswith("2024-05-29")).unionByName(filler)
    refresh.daily_full_refresh(wh, _inputs(spark, withdrawn), "2024-06-01")
    after = {r[0] for r in wh.read(ADOPTION).select("value_date").collect()}
    assert after == days - {D(2024, 5, 29)}


def test_first_of_month_run_restates_the_previous_month_mart(spark):
    wh = refresh.Warehouse(spark, new_run_folder(spark, "s-month"))
    refresh.daily_full_refresh(wh, _inputs(spark, _log(spark)), "2024-06-01")
    months = {r[0] for r in wh.read(ADOPTION_MART).select("value_date").collect()}
    assert months == {D(2024, 5, 1)}
    may = wh.read(ADOPTION).where(F.col("value_date") == D(2024, 5, 31)).count()
    assert may == 1


def test_malformed_timestamp_contributes_nothing_and_the_run_succeeds(spark):
    wh = refresh.Warehouse(spark, new_run_folder(spark, "s-bad"))
    bad = [event("2024-05-30 25:61:00", 9, 10, batch=D(2024, 5, 30)), event("NaT", 9, 10, batch=D(2024, 5, 30))]
    refresh.daily_full_refresh(wh, _inputs(spark, _log(spark, bad)), "2024-06-01")
    users = {r[0] for r in wh.read(COHORTS).select("user_id").collect()}
    assert 9 not in users


def test_missing_batch_fails_before_any_table_changes(spark):
    wh = refresh.Warehouse(spark, new_run_folder(spark, "s-missing"))
    gap = _log(spark).where(F.col("batch_day") != D(2024, 5, 28))
    with pytest.raises(MissingBatchError):
        refresh.daily_full_refresh(wh, _inputs(spark, gap), "2024-06-01")
    assert all(wh.read(t).count() == 0 for t in LAYER_TABLES)


def test_empty_user_table_gives_no_adoption_and_null_upgrade_shares(spark):
    wh = refresh.Warehouse(spark, new_run_folder(spark, "s-nousers"))
    inputs = _inputs(spark, _log(spark), users=users_df(spark, []))
    refresh.daily_full_refresh(wh, inputs, "2024-06-01")
    assert wh.read(ADOPTION).count() == 0
    ups = wh.read(UPGRADES).collect()
    assert ups and all(r.number_of_users == 0 for r in ups)
    assert all(r.fraction_of_users_upgraded_version is None for r in wh.read(UPGRADE_MART).collect())
