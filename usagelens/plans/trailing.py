"""Active users over any range of days, from one small sketch per day and product.

Exact distinct counts of a range need every user of every day.  A sketch of a
day's users takes a few kilobytes however many there are, and the union of some
days' sketches estimates how many users were active on any of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens import DEFAULT_RUN_DATE
from usagelens.functions import as_date
from usagelens.plans import duckdb_sql as q
from usagelens.plans.inputs import Inputs
from usagelens.plans.refresh import Warehouse, published_warehouse
from usagelens.sources.events import up_to, with_facts
from usagelens.sources.schemas import USER_SKETCHES

#: Sketches have 2**14 registers: a standard error below 1 %.
PRECISION = 14


def daily_user_sketches(events: DataFrame, as_of: str | dt.date) -> DataFrame:
    """The users of each product and day before D as a sketch: day, product_id, users."""
    d = as_date(as_of)
    return (
        with_facts(up_to(events, d), "event_day", "product_id", "user_id")
        .where((F.col("event_day") < F.lit(d)) & F.col("product_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(F.col("event_day").alias("day"), "product_id")
        .agg(F.hll_sketch_agg("user_id", PRECISION).alias("users"))
    )


def refresh_user_sketches(wh: Warehouse, events: DataFrame, as_of, days: int | None = None) -> None:
    """Store the sketches of the last ``days`` days before D, or of all days, in place of what was there."""
    d = as_date(as_of)
    rows = daily_user_sketches(events, d)
    start = d - dt.timedelta(days=days) if days else dt.date(1, 1, 1)
    if not days:
        # Every stored day is replaced, so there is no range to compare with the calendar.
        start = rows.agg(F.min("day")).first()[0] or d
    wh.replace(USER_SKETCHES, rows, start, d - dt.timedelta(days=1))


def active_users_between(sketches: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Estimated users per product active on any day of ``start..end``: product_id, active_users."""
    chosen = sketches.where(F.col("day").between(F.lit(start), F.lit(end)))
    return chosen.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("active_users")
    )


def trailing_active_users(sketches: DataFrame, as_of: str | dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Estimated users of the last 7 and 28 days, for every day before D with a user in those 28 days."""
    d = as_date(as_of)
    # Each day's sketch counts for itself and the 27 days after it.
    reach = sketches.select("product_id", "users", F.posexplode(F.sequence("day", F.date_add("day", 27))).alias("age", "day"))
    estimate = lambda users: F.hll_sketch_estimate(F.hll_union_agg(users)).cast("double")
    recent = F.when(F.col("age") < 7, F.col("users"))
    return (
        reach.where(F.col("day") < F.lit(d))
        .groupBy("day", "product_id")
        .agg(F.coalesce(estimate(recent), F.lit(0.0)).alias("active_users_7_days"), estimate(F.col("users")).alias("active_users_28_days"))
    )


def run_trailing_active_users(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Store the sketches of the whole log and report from them."""
    wh, i = published_warehouse(spark, data_dir)
    refresh_user_sketches(wh, i.usage_events(), as_of)
    return trailing_active_users(wh.read(USER_SKETCHES), as_of)


# Exact counts that the estimates come close to, in DuckDB SQL ----------------

_D = as_date(DEFAULT_RUN_DATE)

TRAILING_ACTIVE_USERS_SQL = f"""
WITH a AS (SELECT DISTINCT {q.EVENT_DAY} AS day, {q.PRODUCT_ID} AS product_id, user_id FROM usage_events
           WHERE batch_day <= {q.d(_D)} AND {q.EVENT_DAY} < {q.d(_D)} AND user_id IS NOT NULL AND {q.PRODUCT_ID} IS NOT NULL),
  reach AS (SELECT CAST(day + age AS DATE) AS day, age, product_id, user_id FROM a, (SELECT CAST(unnest(range(28)) AS INTEGER) AS age) r)
SELECT day, product_id, CAST(count(DISTINCT user_id) FILTER (age < 7) AS DOUBLE) AS active_users_7_days,
       CAST(count(DISTINCT user_id) AS DOUBLE) AS active_users_28_days
FROM reach WHERE day < {q.d(_D)} GROUP BY day, product_id
"""
