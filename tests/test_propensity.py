"""The upgrade model on releases it has not seen (every row made up for the test)."""

from __future__ import annotations

import datetime as dt
import math
import random

from tests.helpers import event, events_df, product_releases_df
from usagelens.plans.propensity import fit_upgrade_model, rate_users, release_day_user_features, upgrade_propensity
from usagelens.sources.tables import new_run_folder

RELEASES = [("1", 1, "2024-02-01"), ("2", 1, "2024-03-05"), ("3", 1, "2024-04-08"), ("4", 1, "2024-05-20")]


def log(spark):
    rng = random.Random(2)
    rows = []
    for user in range(120):
        keen = user % 3 == 0
        for _, _, day in RELEASES:
            release = dt.date.fromisoformat(day)
            for _ in range(6 if keen else 2):
                rows.append(event(f"{release - dt.timedelta(days=rng.randint(2, 27))} 10:00:00", user, rng.randint(1, 5)))
            if rng.random() < (0.85 if keen else 0.1):
                rows.append(event(f"{release + dt.timedelta(days=rng.randint(0, 9))} 10:00:00", user, group="upgrade"))
    return events_df(spark, rows)


def test_the_model_beats_the_base_rate_on_a_later_release(spark):
    releases = product_releases_df(spark, RELEASES)
    features = release_day_user_features(log(spark), releases, "2024-05-10").cache()
    earlier, later = features.where("release_date < '2024-04-01'"), features.where("release_date > '2024-04-01'")
    truth = {r.user_id: r.upgraded for r in later.collect()}
    share = earlier.where("upgraded").count() / earlier.count()
    rated = {r.user_id: r.upgrade_probability for r in rate_users(fit_upgrade_model(earlier), later).collect()}
    loss = lambda guess: -sum(math.log(guess(u) if up else 1 - guess(u)) for u, up in truth.items()) / len(truth)
    assert len(truth) == 120 and loss(rated.get) < 0.8 * loss(lambda user: share)


def test_only_running_releases_are_rated(spark):
    releases = product_releases_df(spark, RELEASES)
    rated = upgrade_propensity(log(spark), releases, "2024-06-01").collect()
    assert {r.release_id for r in rated} == {"4"} and all(0 < r.upgrade_probability < 1 for r in rated)
    # Before any month is over nobody can be rated.
    assert {r.upgrade_probability for r in upgrade_propensity(log(spark), releases, "2024-02-10").collect()} == {None}


def test_late_records_do_not_describe_a_user(spark):
    rows = [event("2024-01-20 10:00:00", 1), event("2024-01-21 10:00:00", 1, batch=dt.date(2024, 2, 1)), event("2024-01-22 10:00:00", 2, batch=dt.date(2024, 2, 3))]
    found = release_day_user_features(events_df(spark, rows), product_releases_df(spark, RELEASES), "2024-06-01").collect()
    assert [(r.user_id, r.records, r.last_active_day, r.upgraded) for r in found] == [(1, 1, dt.date(2024, 1, 20), False)]


def test_ratings_do_not_read_the_log_again(spark):
    path = new_run_folder(spark, "t-log")
    log(spark).write.parquet(path)
    rated = upgrade_propensity(spark.read.parquet(path), product_releases_df(spark, RELEASES), "2024-06-01")
    assert rated.count() and not [f for f in rated.inputFiles() if path in f]
