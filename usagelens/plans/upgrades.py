"""Upgrade uptake after product releases.

An upgrade event (group_id exactly 'upgrade') counts for a release of the
same product when its event day lies in the release's first month: from the
release day to one calendar month later, clamped to month end, minus a day.
It counts for every release whose window is open, whatever version the user
installed.  The calendar is expanded to one row per release and window day,
turning the interval join into a broadcast equi-join on (product_id, day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens import DEFAULT_RUN_DATE
from usagelens.functions import as_date, day_range, month_start, ratio, truncated_ratio
from usagelens.functions.parsing import event_time
from usagelens.operators.population import total_users
from usagelens.plans import duckdb_sql as q
from usagelens.plans.inputs import Inputs
from usagelens.sources.dimensions import release_window_days, release_windows
from usagelens.sources.events import batches_between, distinct_records, field, up_to, with_facts

UPGRADE_COLUMNS = ["value_date", "product", "release_id", "number_of_users_upgraded_version", "number_of_users"]
USER_DAY_COLUMNS = ["value_date", "product", "release_id", "user_id", "number_of_users"]
RELEASE_KEY = ["product_id", "release_id", "release_date"]


def upgrade_facts(events: DataFrame, *more: str) -> DataFrame:
    return with_facts(events, "event_day", "product", "product_id", "user_id", "group_id", *more).where(
        (F.col("group_id") == "upgrade") & F.col("event_day").isNotNull() & F.col("product_id").isNotNull()
    )


def upgrade_matches(upgrades: DataFrame, product_releases: DataFrame) -> DataFrame:
    """Upgrade facts joined to every release whose first-month window holds them."""
    days = release_window_days(release_windows(product_releases))
    return upgrades.join(
        days,
        (upgrades["product_id"] == days["product_id"]) & (upgrades["event_day"] == days["day"]),
    ).drop(days["product_id"])


def upgrade_user_days(
    events: DataFrame,
    users: DataFrame,
    product_releases: DataFrame,
    as_of: str | dt.date = DEFAULT_RUN_DATE,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """User-grain daily upgrades: one row per day, product, release and user."""
    d = as_date(as_of)
    if start is None or end is None:
        start, end = day_range(d, 5)
    ups = upgrade_facts(up_to(events, d)).where(
        F.col("event_day").between(F.lit(start), F.lit(end)) & F.col("user_id").isNotNull()
    )
    return user_days(ups, users, product_releases)


def user_days(ups: DataFrame, users: DataFrame, product_releases: DataFrame) -> DataFrame:
    """``upgrade_user_days`` over rows already reduced by ``upgrade_facts``."""
    return (
        upgrade_matches(ups, product_releases)
        .select(F.col("event_day").alias("value_date"), "product", "release_id", "user_id")
        .distinct()
        .withColumn("number_of_users", total_users(users))
        .select(*USER_DAY_COLUMNS)
    )


def _daily_counts(ups: DataFrame, product_releases: DataFrame, users: DataFrame) -> DataFrame:
    # No distinct before the broadcast join: the distinct count's partial
    # aggregation removes repeats map-side, without an extra shuffle.
    return (
        upgrade_matches(ups.select("event_day", "product", "product_id", "user_id"), product_releases)
        .groupBy(F.col("event_day").alias("value_date"), "product", "release_id")
        .agg(F.count_distinct("user_id").alias("number_of_users_upgraded_version"))
        .withColumn("number_of_users", total_users(users))
        .select(*UPGRADE_COLUMNS)
    )


def daily_release_upgrades(
    events: DataFrame,
    users: DataFrame,
    product_releases: DataFrame,
    as_of: str | dt.date = DEFAULT_RUN_DATE,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Distinct upgrading users per day, product and release, next to all users."""
    d = as_date(as_of)
    if start is None or end is None:
        start, end = day_range(d, 5)
    ups = upgrade_facts(up_to(events, d)).where(F.col("event_day").between(F.lit(start), F.lit(end)))
    return _daily_counts(ups, product_releases, users)


def daily_release_upgrades_literal(
    events: DataFrame, users: DataFrame, product_releases: DataFrame, as_of: str | dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Daily upgrades as the original job computed them from batches D-4..D."""
    d = as_date(as_of)
    start, end = day_range(d, 5)
    recent = batches_between(events, d - dt.timedelta(days=4), d)
    ups = upgrade_facts(recent).where(F.col("event_day").between(F.lit(start), F.lit(end)))
    return _daily_counts(ups, product_releases, users)


def monthly_release_upgrades(
    events: DataFrame, users: DataFrame, product_releases: DataFrame, as_of: str | dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Monthly share of all users upgrading to each release, once per user and month."""
    d = as_date(as_of)
    ups = upgrade_facts(up_to(events, d)).where(F.col("event_day") < F.lit(d))
    return (
        upgrade_matches(ups.select("event_day", "product", "product_id", "user_id"), product_releases)
        .groupBy(month_start("event_day").alias("value_date"), "product", "release_id")
        .agg(F.count_distinct("user_id").alias("users"))
        .select(
            "value_date",
            "product",
            "release_id",
            ratio(F.col("users"), total_users(users)).alias("fraction_of_users_upgraded_version"),
        )
    )


def upgrade_mart(daily: DataFrame, truncate: bool = False) -> DataFrame:
    """Monthly roll-up of a daily upgrade table: summed daily upgraders over
    the largest daily population."""
    f = truncated_ratio if truncate else ratio
    return daily.groupBy(month_start("value_date").alias("value_date"), "product", "release_id").agg(
        f(F.sum("number_of_users_upgraded_version"), F.max("number_of_users")).alias(
            "fraction_of_users_upgraded_version"
        )
    )


def distinct_upgrade_mart(user_days: DataFrame) -> DataFrame:
    """Monthly share of all users upgrading to each release from stored user days, each user once a month."""
    return user_days.groupBy(month_start("value_date").alias("value_date"), "product", "release_id").agg(
        ratio(F.count_distinct("user_id"), F.max("number_of_users")).alias("fraction_of_users_upgraded_version")
    )


def release_window_matches(
    events: DataFrame, product_releases: DataFrame, as_of: str | dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Every distinct upgrade record against each release window it falls in.

    ``open_releases`` (how many releases one record counts for) depends only
    on product and day, so it is computed on the calendar side.
    """
    d = as_date(as_of)
    candidates = up_to(events, d).where(
        (F.col("group_id") == "upgrade")
        & (F.to_date(event_time("timestamp")) < F.lit(d))
        & field("product_id").isNotNull()
    )
    recs = distinct_records(candidates).select(
        field("user_id"), field("product"), F.to_date(event_time("timestamp")).alias("event_day"), field("product_id")
    )
    days = release_window_days(release_windows(product_releases))
    open_per_day = days.groupBy("product_id", "day").agg(F.count("*").alias("open_releases"))
    calendar = days.join(open_per_day, ["product_id", "day"])
    return recs.join(
        calendar,
        (recs["product_id"] == calendar["product_id"]) & (recs["event_day"] == calendar["day"]),
    ).select(
        "user_id",
        "product",
        "event_day",
        recs["product_id"],
        "release_id",
        "release_date",
        "window_end",
        "open_releases",
    )


def first_upgrades(events: DataFrame, product_releases: DataFrame) -> DataFrame:
    """Per release and user: days from release to the user's first upgrade in its window."""
    ups = upgrade_facts(events).where(F.col("user_id").isNotNull()).select("event_day", "product_id", "user_id")
    return (
        upgrade_matches(ups, product_releases)
        .groupBy(*RELEASE_KEY, "window_end", "user_id")
        .agg(F.min("event_day").alias("first_day"))
        .withColumn("days", F.datediff("first_day", "release_date"))
    )


def time_to_upgrade(events: DataFrame, product_releases: DataFrame) -> DataFrame:
    """Users upgrading in each release's first month; lower median and mean days.

    The median comes from a per-release histogram of days (at most one
    month of values), so no release's users are ever sorted in one task.
    """
    hist = first_upgrades(events, product_releases).groupBy(*RELEASE_KEY, "days").agg(F.count("*").alias("n"))
    w = Window.partitionBy(*RELEASE_KEY).orderBy("days")
    total = Window.partitionBy(*RELEASE_KEY)
    cumulative = hist.withColumn("cum", F.sum("n").over(w)).withColumn("users", F.sum("n").over(total))
    return cumulative.groupBy(*RELEASE_KEY).agg(
        F.first("users").alias("users"),
        F.min(F.when(F.col("cum") * 2 >= F.col("users"), F.col("days"))).cast("int").alias("median_days"),
        (F.sum(F.col("days") * F.col("n")) / F.sum("n")).alias("mean_days"),
    )


def approx_time_to_upgrade_quantiles(events: DataFrame, product_releases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th/90th/99th percentile of days to first upgrade per release.

    ``percentile_approx`` is a mergeable sketch, so partial aggregation keeps
    the work spread however many users one release has.
    """
    firsts = first_upgrades(events, product_releases)
    qs = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    return firsts.groupBy(*RELEASE_KEY).agg(F.count("*").alias("users"), qs.alias("qs")).select(
        *RELEASE_KEY,
        "users",
        F.col("qs")[0].cast("int").alias("p50"),
        F.col("qs")[1].cast("int").alias("p90"),
        F.col("qs")[2].cast("int").alias("p99"),
    )


def upgrade_uptake_curve(events: DataFrame, product_releases: DataFrame, users: DataFrame) -> DataFrame:
    """Cumulative share of all users upgraded k days after each release."""
    hist = (
        first_upgrades(events, product_releases)
        .groupBy(*RELEASE_KEY, F.col("days").alias("k"))
        .agg(F.count("*").alias("n"))
    )
    grid = release_windows(product_releases).select(
        *RELEASE_KEY,
        F.explode(F.sequence(F.lit(0), F.datediff("window_end", "release_date"))).alias("k"),
    )
    w = Window.partitionBy(*RELEASE_KEY).orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    population = total_users(users)
    return (
        grid.join(hist, RELEASE_KEY + ["k"], "left")
        .withColumn("upgraded_users", F.sum(F.coalesce("n", F.lit(0))).over(w).cast("long"))
        .select(
            *RELEASE_KEY,
            F.col("k").cast("int").alias("k"),
            "upgraded_users",
            population.alias("population"),
            ratio(F.col("upgraded_users"), population).alias("uptake"),
        )
    )


# Runners over a data folder -------------------------------------------------


def run_daily_release_upgrades(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    i = Inputs(spark, data_dir)
    return daily_release_upgrades(i.usage_events(), i.app_users(), i.product_releases(), as_of)


def run_daily_release_upgrades_literal(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    i = Inputs(spark, data_dir)
    return daily_release_upgrades_literal(i.usage_events(), i.app_users(), i.product_releases(), as_of)


def run_upgrade_user_days(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    i = Inputs(spark, data_dir)
    return upgrade_user_days(i.usage_events(), i.app_users(), i.product_releases(), as_of)


def run_monthly_release_upgrades(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    i = Inputs(spark, data_dir)
    return monthly_release_upgrades(i.usage_events(), i.app_users(), i.product_releases(), as_of)


def run_monthly_release_upgrades_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    return upgrade_mart(Inputs(spark, data_dir).core_release_upgrades(), truncate=True)


def run_release_window_matches(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    i = Inputs(spark, data_dir)
    return release_window_matches(i.usage_events(), i.product_releases(), as_of)


def run_time_to_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return time_to_upgrade(i.usage_events(), i.product_releases())


def run_approx_time_to_upgrade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return approx_time_to_upgrade_quantiles(i.usage_events(), i.product_releases())


def run_upgrade_uptake_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return upgrade_uptake_curve(i.usage_events(), i.product_releases(), i.app_users())


# What the jobs return, in DuckDB SQL, for the default run date ---------------

_D = as_date(DEFAULT_RUN_DATE)
_R5 = day_range(_D, 5)


def _matches(batch_filter: str, day_filter: str) -> str:
    return f"""
  rw AS ({q.RELEASE_WINDOWS}),
  up AS (SELECT DISTINCT {q.EVENT_DAY} AS event_day, product, {q.PRODUCT_ID} AS product_id, user_id
         FROM usage_events WHERE group_id = 'upgrade' AND {batch_filter}),
  m AS (SELECT up.*, rw.release_id, rw.release_date, rw.window_end FROM up JOIN rw
          ON up.product_id = rw.product_id AND up.event_day BETWEEN rw.release_date AND rw.window_end
        WHERE {day_filter})
"""


def daily_upgrades_sql(start: dt.date, end: dt.date) -> str:
    return f"""
WITH {_matches(f"batch_day <= {q.d(_D)}", f"event_day BETWEEN {q.d(start)} AND {q.d(end)}")}
SELECT event_day AS value_date, product, release_id, count(DISTINCT user_id) AS number_of_users_upgraded_version,
       (SELECT count(user_id) FROM app_users) AS number_of_users
FROM m GROUP BY ALL
"""


DAILY_RELEASE_UPGRADES_SQL = daily_upgrades_sql(*_R5)

DAILY_RELEASE_UPGRADES_LITERAL_SQL = f"""
WITH {_matches(f"batch_day BETWEEN {q.d(_D - dt.timedelta(days=4))} AND {q.d(_D)}", f"event_day BETWEEN {q.d(_R5[0])} AND {q.d(_R5[1])}")}
SELECT event_day AS value_date, product, release_id, count(DISTINCT user_id) AS number_of_users_upgraded_version,
       (SELECT count(user_id) FROM app_users) AS number_of_users
FROM m GROUP BY ALL
"""

DAILY_UPGRADE_USER_DAYS_SQL = f"""
WITH {_matches(f"batch_day <= {q.d(_D)}", f"event_day BETWEEN {q.d(_R5[0])} AND {q.d(_R5[1])} AND user_id IS NOT NULL")}
SELECT DISTINCT event_day AS value_date, product, release_id, user_id,
       (SELECT count(user_id) FROM app_users) AS number_of_users
FROM m
"""

MONTHLY_RELEASE_UPGRADES_SQL = f"""
WITH {_matches(f"batch_day <= {q.d(_D)}", f"event_day < {q.d(_D)}")}
SELECT CAST(date_trunc('month', event_day) AS DATE) AS value_date, product, release_id,
       count(DISTINCT user_id)::DOUBLE / nullif((SELECT count(user_id) FROM app_users), 0)
         AS fraction_of_users_upgraded_version
FROM m GROUP BY ALL
"""

MONTHLY_RELEASE_UPGRADES_LITERAL_SQL = """
SELECT CAST(date_trunc('month', value_date) AS DATE) AS value_date, product, release_id,
       CAST(sum(number_of_users_upgraded_version) // nullif(max(number_of_users), 0) AS DOUBLE)
         AS fraction_of_users_upgraded_version
FROM core_release_upgrades GROUP BY ALL
"""

RELEASE_WINDOW_MATCHES_SQL = f"""
WITH rw AS ({q.RELEASE_WINDOWS}),
  rec AS (SELECT DISTINCT * EXCLUDE (batch_day) FROM usage_events
          WHERE batch_day <= {q.d(_D)} AND group_id = 'upgrade'),
  up AS (SELECT user_id, product, {q.EVENT_DAY} AS event_day, {q.PRODUCT_ID} AS product_id FROM rec),
  m AS (SELECT up.*, rw.release_id, rw.release_date, rw.window_end FROM up JOIN rw
          ON up.product_id = rw.product_id AND up.event_day BETWEEN rw.release_date AND rw.window_end
        WHERE up.event_day < {q.d(_D)}),
  o AS (SELECT product_id, d AS event_day, count(*) AS open_releases
        FROM (SELECT product_id, CAST(unnest(generate_series(release_date, window_end, INTERVAL 1 DAY)) AS DATE) AS d FROM rw)
        GROUP BY ALL)
SELECT m.user_id, m.product, m.event_day, m.product_id, m.release_id, m.release_date, m.window_end, o.open_releases
FROM m JOIN o USING (product_id, event_day)
"""

_FIRST_UPGRADES = f"""
  rw AS ({q.RELEASE_WINDOWS}),
  up AS (SELECT DISTINCT {q.EVENT_DAY} AS event_day, {q.PRODUCT_ID} AS product_id, user_id
         FROM usage_events WHERE group_id = 'upgrade' AND user_id IS NOT NULL),
  f0 AS (SELECT rw.product_id, rw.release_id, rw.release_date, up.user_id, min(up.event_day) AS first_day
         FROM up JOIN rw ON up.product_id = rw.product_id AND up.event_day BETWEEN rw.release_date AND rw.window_end
         GROUP BY rw.product_id, rw.release_id, rw.release_date, up.user_id),
  f AS (SELECT product_id, release_id, release_date, user_id, CAST(first_day - release_date AS INTEGER) AS days FROM f0)
"""

TIME_TO_UPGRADE_AFTER_RELEASE_SQL = f"""
WITH {_FIRST_UPGRADES}
SELECT product_id, release_id, release_date, count(*) AS users,
       CAST(quantile_disc(days, 0.5) AS INTEGER) AS median_days, avg(days)::DOUBLE AS mean_days
FROM f GROUP BY ALL
"""

UPGRADE_UPTAKE_CURVE_SQL = f"""
WITH {_FIRST_UPGRADES},
  g AS (SELECT product_id, release_id, release_date,
               CAST(unnest(range(0, CAST(window_end - release_date AS BIGINT) + 1)) AS INTEGER) AS k FROM rw),
  pop AS (SELECT count(user_id) AS n FROM app_users)
SELECT g.product_id, g.release_id, g.release_date, g.k,
       (SELECT count(*) FROM f WHERE f.product_id = g.product_id AND f.release_id = g.release_id
          AND f.release_date = g.release_date AND f.days <= g.k) AS upgraded_users,
       pop.n AS population,
       (SELECT count(*) FROM f WHERE f.product_id = g.product_id AND f.release_id = g.release_id
          AND f.release_date = g.release_date AND f.days <= g.k)::DOUBLE / nullif(pop.n, 0) AS uptake
FROM g, pop
"""
