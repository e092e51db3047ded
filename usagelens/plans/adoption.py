"""Feature adoption among new users.

A user row is *new* for event month m when it has a user id and its
registration day lies from the first day of m-1 to the earlier of m's last
day and D-1.  Daily adoption counts distinct new users per day, product and
feature next to the size of the new-user population; the monthly share counts
each user once per month.  Groups without activity have no row.

The ``*_literal`` variants keep the original job's formulas for parity: new
means registered since the first day of the month before D's month with no
upper bound, and the monthly share is the sum of daily counts over the
largest daily population, truncated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens import DEFAULT_RUN_DATE
from usagelens.functions import as_date, day_range, month_start, ratio, truncated_ratio
from usagelens.operators.population import new_user_counts, new_user_months
from usagelens.plans import duckdb_sql as q
from usagelens.plans.inputs import Inputs
from usagelens.sources.dimensions import typed_users
from usagelens.sources.events import batches_between, up_to, with_facts

ADOPTION_COLUMNS = ["value_date", "product", "feature_id", "number_of_users_use_feature", "number_of_new_users"]
USER_DAY_COLUMNS = ["value_date", "product", "feature_id", "user_id", "number_of_new_users"]


def feature_activity(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct (value_date, product, feature_id, user_id) of feature use in a day range.

    Distinct users are all the metrics need, so record de-duplication is not
    required; the distinct also collapses a heavy account to one row per key.
    """
    return (
        with_facts(events, "event_day", "product", "feature_id", "user_id")
        .where(
            F.col("event_day").between(F.lit(start), F.lit(end))
            & F.col("feature_id").isNotNull()
            & (F.col("feature_id") != 0)
            & F.col("user_id").isNotNull()
        )
        .withColumnRenamed("event_day", "value_date")
        .distinct()
    )


def adoption_for_run_dates(events: DataFrame, users: DataFrame, runs: DataFrame) -> DataFrame:
    """User-grain adoption where each day has its own run date.

    ``runs`` holds (value_date, run_date): day ``value_date`` is computed as a
    run on ``run_date`` would compute it, seeing batches delivered up to that
    date and new users registered before it.  One pass serves a single run
    (every day shares D), a streaming refresh or a catch-up over many dates.
    ``runs`` has one row per day, so broadcasting it is bounded by the
    calendar.
    """
    return adoption_from_facts(feature_use_rows(events), users, runs)


def feature_use_rows(events: DataFrame) -> DataFrame:
    """(value_date, product, feature_id, user_id, batch_day) of feature use by known users."""
    return (
        with_facts(events, "event_day", "product", "feature_id", "user_id", "batch_day")
        .where(F.col("feature_id").isNotNull() & (F.col("feature_id") != 0) & F.col("user_id").isNotNull())
        .withColumnRenamed("event_day", "value_date")
    )


def adoption_from_facts(facts: DataFrame, users: DataFrame, runs: DataFrame) -> DataFrame:
    """``adoption_for_run_dates`` over rows already reduced by ``feature_use_rows``."""
    typed = typed_users(users)
    runs = F.broadcast(runs.withColumn("month", month_start("value_date")))
    active = (
        facts.join(runs, "value_date")
        .where(F.col("batch_day") <= F.col("run_date"))
        .select("value_date", "month", "run_date", "product", "feature_id", "user_id")
        .distinct()
    )
    # A registration day s makes a row new in months month(s) and month(s)+1.
    registrations = typed.where(F.col("user_id").isNotNull() & F.col("sign_in_date").isNotNull()).select(
        "user_id",
        "sign_in_date",
        F.explode(F.array(month_start("sign_in_date"), F.add_months(month_start("sign_in_date"), 1))).alias("month"),
    )
    new_active = (
        active.join(registrations, ["user_id", "month"])
        .where(F.col("sign_in_date") < F.col("run_date"))
        .select("value_date", "product", "feature_id", "user_id")
        .distinct()
    )
    # Population per day: rows per (month, registration day) are bounded by
    # the calendar, and so is their join with the run dates.
    per_day = registrations.groupBy("month", "sign_in_date").agg(F.count("*").alias("rows"))
    population = F.broadcast(
        runs.join(per_day, "month")
        .where(F.col("sign_in_date") < F.col("run_date"))
        .groupBy("value_date")
        .agg(F.sum("rows").alias("number_of_new_users"))
    )
    return new_active.join(population, "value_date").select(*USER_DAY_COLUMNS)


def run_dates(spark: SparkSession, start: dt.date, end: dt.date, as_of: dt.date) -> DataFrame:
    """(value_date, run_date) for every day of a range computed by one run."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("value_date"), F.lit(as_of).alias("run_date")
    )


def adoption_user_days(
    events: DataFrame,
    users: DataFrame,
    as_of: str | dt.date = DEFAULT_RUN_DATE,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """User-grain daily adoption: one row per day, product, feature and new user."""
    d = as_date(as_of)
    if start is None or end is None:
        start, end = day_range(d, 5)
    return adoption_for_run_dates(events, users, run_dates(events.sparkSession, start, end, d))


def daily_new_user_adoption(
    events: DataFrame,
    users: DataFrame,
    as_of: str | dt.date = DEFAULT_RUN_DATE,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Distinct new users per day, product and feature, with the population size."""
    return _count_users(adoption_user_days(events, users, as_of, start, end))


def daily_adoption_for_run_dates(events: DataFrame, users: DataFrame, runs: DataFrame) -> DataFrame:
    """``daily_new_user_adoption`` where each day has its own run date, as in ``adoption_for_run_dates``."""
    return _count_users(adoption_for_run_dates(events, users, runs))


def _count_users(user_days: DataFrame) -> DataFrame:
    return (
        user_days.groupBy("value_date", "product", "feature_id", "number_of_new_users")
        .agg(F.count("*").alias("number_of_users_use_feature"))
        .select(*ADOPTION_COLUMNS)
    )


def daily_new_user_adoption_literal(
    events: DataFrame, users: DataFrame, as_of: str | dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Daily adoption as the original job coded it, from batches D-4..D."""
    d = as_date(as_of)
    start, end = day_range(d, 5)
    cohort_start = F.trunc(F.add_months(F.lit(d), -1), "month")
    new_users = typed_users(users).where(F.col("sign_in_date") >= cohort_start)
    recent = batches_between(events, d - dt.timedelta(days=4), d)
    active = feature_activity(recent, start, end)
    return (
        active.join(new_users.select("user_id").distinct(), "user_id", "left_semi")
        .groupBy("value_date", "product", "feature_id")
        .agg(F.count("*").alias("number_of_users_use_feature"))
        .withColumn("number_of_new_users", new_users.select(F.count("user_id")).scalar())
        .select(*ADOPTION_COLUMNS)
    )


def monthly_new_user_adoption(
    events: DataFrame, users: DataFrame, as_of: str | dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Monthly share of new users active on each feature, each user once per month."""
    d = as_date(as_of)
    typed = typed_users(users)
    active = (
        with_facts(up_to(events, d), "event_day", "product", "feature_id", "user_id")
        .where(
            (F.col("event_day") < F.lit(d))
            & F.col("feature_id").isNotNull()
            & (F.col("feature_id") != 0)
            & F.col("user_id").isNotNull()
        )
        .select(month_start("event_day").alias("month"), "product", "feature_id", "user_id")
        .distinct()
    )
    new_active = active.join(new_user_months(typed, d), ["user_id", "month"], "left_semi")
    population = F.broadcast(new_user_counts(typed, d))
    return (
        new_active.groupBy("month", "product", "feature_id")
        .agg(F.count("*").alias("users"))
        .join(population, "month")
        .select(
            F.col("month").alias("value_date"),
            "product",
            "feature_id",
            ratio(F.col("users"), F.col("new_user_rows")).alias("fraction_of_new_feature_users"),
        )
    )


def adoption_mart(daily: DataFrame, truncate: bool = False) -> DataFrame:
    """Monthly roll-up of a daily adoption table: summed daily users over the
    largest daily population (user-days per user, so it may exceed 1)."""
    f = truncated_ratio if truncate else ratio
    return daily.groupBy(month_start("value_date").alias("value_date"), "product", "feature_id").agg(
        f(F.sum("number_of_users_use_feature"), F.max("number_of_new_users")).alias("fraction_of_new_feature_users")
    )


def distinct_adoption_mart(user_days: DataFrame) -> DataFrame:
    """Monthly share of new users per feature from stored user days, each user once a month."""
    return user_days.groupBy(month_start("value_date").alias("value_date"), "product", "feature_id").agg(
        ratio(F.count_distinct("user_id"), F.max("number_of_new_users")).alias("fraction_of_new_feature_users")
    )


def adoption_last_14_days(events: DataFrame, users: DataFrame, as_of: str | dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Share of new users active on each feature over D-14..D-1.

    New users registered from the first day of the month before D's month up
    to D-1; value_date is the first day of the month holding D-1.
    """
    d = as_date(as_of)
    start, end = day_range(d, 14)
    cohort_start = F.trunc(F.add_months(F.lit(d), -1), "month")
    new_users = typed_users(users).where(
        F.col("user_id").isNotNull()
        & (F.col("sign_in_date") >= cohort_start)
        & (F.col("sign_in_date") < F.lit(d))
    )
    active = (
        feature_activity(up_to(events, d), start, end)
        .select("product", "feature_id", "user_id")
        .distinct()
        .join(new_users.select("user_id"), "user_id", "left_semi")
    )
    return (
        active.groupBy("product", "feature_id")
        .agg(F.count("*").alias("users"))
        .select(
            month_start(F.lit(end)).alias("value_date"),
            "product",
            "feature_id",
            ratio(F.col("users"), new_users.select(F.count("*")).scalar()).alias("fraction_of_new_feature_users"),
        )
    )


def new_user_population(users: DataFrame, as_of: str | dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Per month, from the earliest registration month to the month of D-1:
    qualifying new-user rows (repeats included) and distinct new users."""
    d = as_date(as_of)
    typed = typed_users(users)
    last = month_start(F.lit(d - dt.timedelta(days=1)))
    months = typed.agg(month_start(F.min("sign_in_date")).alias("first")).select(
        F.explode(F.when(F.col("first") <= last, F.sequence("first", last, F.expr("INTERVAL 1 MONTH")))).alias("month")
    )
    counts = new_user_counts(typed, d)
    return months.join(counts, "month", "left").select(
        F.col("month").alias("value_date"),
        F.coalesce("new_user_rows", F.lit(0)).alias("new_user_rows"),
        F.coalesce("new_users", F.lit(0)).alias("new_users"),
    )


# Runners over a data folder -------------------------------------------------


def run_daily_new_user_adoption(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    i = Inputs(spark, data_dir)
    return daily_new_user_adoption(i.usage_events(), i.app_users(), as_of)


def run_daily_new_user_adoption_literal(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    i = Inputs(spark, data_dir)
    return daily_new_user_adoption_literal(i.usage_events(), i.app_users(), as_of)


def run_adoption_user_days(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    i = Inputs(spark, data_dir)
    return adoption_user_days(i.usage_events(), i.app_users(), as_of)


def run_monthly_new_user_adoption(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    i = Inputs(spark, data_dir)
    return monthly_new_user_adoption(i.usage_events(), i.app_users(), as_of)


def run_monthly_new_user_adoption_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    return adoption_mart(Inputs(spark, data_dir).core_new_user_adoption(), truncate=True)


def run_adoption_last_14_days(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    i = Inputs(spark, data_dir)
    return adoption_last_14_days(i.usage_events(), i.app_users(), as_of)


def run_new_user_population(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return new_user_population(Inputs(spark, data_dir).app_users(), as_of)


# What the jobs return, in DuckDB SQL, for the default run date ---------------

_D = as_date(DEFAULT_RUN_DATE)
_R5 = day_range(_D, 5)
_R14 = day_range(_D, 14)

# (user_id, month) where the user row counts as new in that event month.
_NEW_USER_MONTHS = f"""
  u AS (SELECT user_id, {q.iso_date('sign_in_date')} AS s FROM app_users),
  um AS (SELECT user_id, CAST(date_trunc('month', s) AS DATE) AS month FROM u
         WHERE user_id IS NOT NULL AND s < {q.d(_D)}
         UNION ALL
         SELECT user_id, CAST(date_trunc('month', s) + INTERVAL 1 MONTH AS DATE) FROM u
         WHERE user_id IS NOT NULL AND s < {q.d(_D)}),
  pop AS (SELECT month, count(*) AS new_user_rows, count(DISTINCT user_id) AS new_users FROM um GROUP BY month)
"""


def _activity(where: str) -> str:
    return f"""
  act AS (SELECT DISTINCT {q.EVENT_DAY} AS value_date, product, {q.FEATURE_ID} AS feature_id, user_id
          FROM usage_events WHERE {where}),
  act2 AS (SELECT * FROM act WHERE feature_id IS NOT NULL AND feature_id <> 0 AND user_id IS NOT NULL)
"""


def user_days_sql(start: dt.date, end: dt.date) -> str:
    return f"""
WITH {_NEW_USER_MONTHS}, {_activity(f"batch_day <= {q.d(_D)}")}
SELECT a.value_date, a.product, a.feature_id, a.user_id, p.new_user_rows AS number_of_new_users
FROM act2 a JOIN pop p ON p.month = CAST(date_trunc('month', a.value_date) AS DATE)
WHERE a.value_date BETWEEN {q.d(start)} AND {q.d(end)}
  AND EXISTS (SELECT 1 FROM um WHERE um.user_id = a.user_id AND um.month = p.month)
"""


def daily_adoption_sql(start: dt.date, end: dt.date) -> str:
    return f"""
SELECT value_date, product, feature_id, count(*) AS number_of_users_use_feature, number_of_new_users
FROM ({user_days_sql(start, end)}) x
GROUP BY value_date, product, feature_id, number_of_new_users
"""


DAILY_ADOPTION_USER_DAYS_SQL = user_days_sql(*_R5)

DAILY_NEW_USER_ADOPTION_SQL = daily_adoption_sql(*_R5)

DAILY_NEW_USER_ADOPTION_LITERAL_SQL = f"""
WITH nu AS (SELECT user_id FROM app_users
            WHERE {q.iso_date('sign_in_date')} >= CAST(date_trunc('month', {q.d(_D)} - INTERVAL 1 MONTH) AS DATE)),
  {_activity(f"batch_day BETWEEN {q.d(_D - dt.timedelta(days=4))} AND {q.d(_D)}")}
SELECT value_date, product, feature_id, count(*) AS number_of_users_use_feature,
       (SELECT count(user_id) FROM nu) AS number_of_new_users
FROM act2 WHERE value_date BETWEEN {q.d(_R5[0])} AND {q.d(_R5[1])}
  AND user_id IN (SELECT user_id FROM nu)
GROUP BY ALL
"""

MONTHLY_NEW_USER_ADOPTION_SQL = f"""
WITH {_NEW_USER_MONTHS}, {_activity(f"batch_day <= {q.d(_D)}")},
  m AS (SELECT DISTINCT CAST(date_trunc('month', value_date) AS DATE) AS month, product, feature_id, user_id
        FROM act2 WHERE value_date < {q.d(_D)})
SELECT m.month AS value_date, m.product, m.feature_id,
       count(*)::DOUBLE / any_value(p.new_user_rows) AS fraction_of_new_feature_users
FROM m JOIN pop p USING (month)
WHERE EXISTS (SELECT 1 FROM um WHERE um.user_id = m.user_id AND um.month = m.month)
GROUP BY m.month, m.product, m.feature_id
"""

MONTHLY_NEW_USER_ADOPTION_LITERAL_SQL = """
SELECT CAST(date_trunc('month', value_date) AS DATE) AS value_date, product, feature_id,
       CAST(sum(number_of_users_use_feature) // nullif(max(number_of_new_users), 0) AS DOUBLE)
         AS fraction_of_new_feature_users
FROM core_new_user_adoption GROUP BY ALL
"""

NEW_USER_ADOPTION_LAST_14_DAYS_SQL = f"""
WITH nu AS (SELECT * FROM app_users WHERE user_id IS NOT NULL
            AND {q.iso_date('sign_in_date')} >= CAST(date_trunc('month', {q.d(_D)} - INTERVAL 1 MONTH) AS DATE)
            AND {q.iso_date('sign_in_date')} < {q.d(_D)}),
  {_activity(f"batch_day <= {q.d(_D)}")}
SELECT CAST(date_trunc('month', {q.d(_R14[1])}) AS DATE) AS value_date, product, feature_id,
       count(DISTINCT user_id)::DOUBLE / (SELECT count(*) FROM nu) AS fraction_of_new_feature_users
FROM act2 WHERE value_date BETWEEN {q.d(_R14[0])} AND {q.d(_R14[1])}
  AND user_id IN (SELECT user_id FROM nu)
GROUP BY ALL
"""

NEW_USER_POPULATION_SQL = f"""
WITH {_NEW_USER_MONTHS},
  months AS (SELECT CAST(unnest(generate_series(
                 (SELECT CAST(date_trunc('month', min(s)) AS DATE) FROM u),
                 CAST(date_trunc('month', {q.d(_D - dt.timedelta(days=1))}) AS DATE),
                 INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT months.month AS value_date, coalesce(p.new_user_rows, 0) AS new_user_rows,
       coalesce(p.new_users, 0) AS new_users
FROM months LEFT JOIN pop p USING (month)
"""
