"""Forecasts and return ratings on days they have not seen (every row made up for the test)."""

from __future__ import annotations

import datetime as dt
import math
import random

from tests.helpers import event, events_df, feature_releases_df, users_df
from usagelens.plans.forecast import forecast_adoption, new_users_by_day
from usagelens.plans.returns import day7_returns, first_week_activity, fit_return_model, rate_returns
from usagelens.sources.tables import new_run_folder

D = dt.date(2024, 5, 20)


def day(offset):
    return D + dt.timedelta(days=offset)


def test_the_forecast_beats_the_week_before(spark):
    rng = random.Random(4)
    level = lambda t, feature: (60 + 0.4 * t) * (0.3 if day(t).weekday() > 4 else 1) * feature
    truth = {(day(t), f): round(level(t, f) * rng.uniform(0.8, 1.2)) for t in range(-56, 15) for f in (1, 2)}
    rows = [(on, None if f == 2 else "alpha", f, n) for (on, f), n in truth.items() if on < D]
    daily = spark.createDataFrame(rows, "value_date date, product string, feature_id long, number_of_users_use_feature long")
    everyone = spark.createDataFrame([(day(t), 1000.0) for t in range(-56, 15)], "value_date date, new_users double")
    found = {(r.value_date, r.feature_id): r.expected_users for r in forecast_adoption(daily, everyone, D).collect()}
    assert set(found) == {(day(t), f) for t in range(1, 15) for f in (1, 2)}
    error = lambda guess: sum(abs(guess(on, f) - truth[on, f]) for on, f in found)
    last_week = lambda on, f: truth[day(-7 + (on - D).days % 7), f]
    assert error(lambda *key: found[key]) < 0.85 * error(last_week)


def test_new_users_leave_the_group_after_their_second_month(spark):
    users = users_df(spark, [(1, "2024-04-10", "a"), (2, "2024-05-02", "b"), (3, None, "c"), (None, "2024-05-02", "d")])
    found = {r.value_date: r.new_users for r in new_users_by_day(users, D).collect()}
    assert found[dt.date(2024, 4, 30)] == 1 and found[dt.date(2024, 5, 2)] == 2
    # One registration in four weeks: a 28th of a user a day from D on; user 1 is no longer new in June.
    assert math.isclose(found[day(0)], 2 + 1 / 28) and math.isclose(found[dt.date(2024, 6, 1)], 1 + 13 / 28)


def test_a_feature_without_history_has_a_flat_forecast(spark):
    daily = spark.createDataFrame([(day(-1), "alpha", 1, 6)], "value_date date, product string, feature_id long, number_of_users_use_feature long")
    everyone = spark.createDataFrame([(day(t), 10.0 if t < 0 else 5.0) for t in range(-56, 15)], "value_date date, new_users double")
    assert {round(r.expected_users, 9) for r in forecast_adoption(daily, everyone, D).collect()} == {3.0}
    assert forecast_adoption(daily.limit(0), everyone, D).isEmpty()


def log(spark):
    """Users who use a feature on most days of a week tend to return on the seventh."""
    rng = random.Random(5)
    rows = []
    for user in range(300):
        start, keen = rng.randint(-60, -1), user % 2
        for t in range(start, min(start + 8, 0)):
            if t == start or rng.random() < (0.8 if keen else 0.1):
                rows.append(event(f"{day(t)} 09:00:00", user, 1))
    return events_df(spark, rows)


def test_the_return_model_beats_the_base_rate_on_later_cohorts(spark):
    released, users = feature_releases_df(spark, [(1, 1, 1, "2024-01-01")]), users_df(spark, [(n, "2024-02-01", "x") for n in range(200)])
    activity = first_week_activity(log(spark), released, users, D).where("returned is not null").cache()
    earlier, later = (activity.where(f"day_zero_dt {sign} date'{day(-25)}'") for sign in ("<", ">="))
    truth = {(r.user_id, r.days_seen): r.returned for r in later.collect()}
    share = earlier.where("returned").count() / earlier.count()
    rated = {(r.user_id, r.days_seen): r.return_probability for r in rate_returns(fit_return_model(earlier), later).collect()}

    def loss(seen, guess):
        keys = [key for key in truth if key[1] == seen]
        return -sum(math.log(guess(k) if truth[k] else 1 - guess(k)) for k in keys) / len(keys)

    assert loss(7, rated.get) < 0.8 * loss(7, lambda key: share) and loss(7, rated.get) < loss(2, rated.get)


def test_every_open_cohort_is_rated_once(spark):
    released, users = feature_releases_df(spark, [(1, 1, 1, "2024-01-01")]), users_df(spark, [])
    rated = day7_returns(log(spark), released, users, D).collect()
    assert rated and len({r.user_id for r in rated}) == len(rated)
    assert all((D - r.day_zero_dt).days == r.days_seen <= 7 and 0 < r.return_probability < 1 for r in rated)
    # On the second day of the log no cohort is finished.
    assert {r.return_probability for r in day7_returns(log(spark), released, users, day(-58)).collect()} == {None}


def test_first_week_activity_by_hand(spark):
    rows = [event(f"2024-03-{on} 09:00:00", 1, f) for on, f in (("01", 1), ("03", 1), ("04", 2), ("08", 1))]
    found = first_week_activity(events_df(spark, rows), feature_releases_df(spark, [(1, 1, 1, "2024-01-01")]), users_df(spark, [(1, "2024-02-28", "a")]), D)
    facts = [(r.days_seen, r.days_used, r.idle_days, r.product_days, r.tenure, r.returned) for r in found.orderBy("days_seen").collect()]
    assert facts == [(n, 1 + (n > 2), max(n - 3, 0) if n > 2 else n - 1, 1 + (n > 2) + (n > 3), 2, True) for n in range(1, 8)]


def test_return_ratings_do_not_read_the_log_again(spark):
    path = new_run_folder(spark, "t-log")
    log(spark).write.parquet(path)
    rated = day7_returns(spark.read.parquet(path), feature_releases_df(spark, [(1, 1, 1, "2024-01-01")]), users_df(spark, []), D)
    assert rated.count() and not [f for f in rated.inputFiles() if path in f]
