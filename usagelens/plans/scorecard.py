"""The monthly scorecard: retention, adoption and upgrades of each product side by side."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens import DEFAULT_RUN_DATE
from usagelens.functions import as_date, month_start
from usagelens.operators.population import new_user_counts, new_user_months
from usagelens.plans import duckdb_sql as q
from usagelens.plans.adoption import feature_activity
from usagelens.plans.inputs import Inputs
from usagelens.plans.retention import retention_cohorts
from usagelens.plans.upgrades import upgrade_facts, upgrade_matches
from usagelens.sources.dimensions import typed_users
from usagelens.sources.events import up_to
from usagelens.sources.views import sql_over_views

FIRST_DAY = dt.date(1000, 1, 1)

# Every part is counted by month and product before they meet, so only counts are combined.
SCORECARD = """
WITH parts AS (
    SELECT month, product, first_uses, returned_uses, 0L AS new_feature_users, 0L AS upgraded_users FROM scorecard_returns
    UNION ALL SELECT month, product, 0L, 0L, users, 0L FROM scorecard_adopters
    UNION ALL SELECT month, product, 0L, 0L, 0L, users FROM scorecard_upgraders),
  months AS (
    SELECT month, product, sum(first_uses) AS first_uses, sum(returned_uses) AS returned_uses,
           sum(new_feature_users) AS new_feature_users, sum(upgraded_users) AS upgraded_users
    FROM parts GROUP BY month, product)
SELECT month, product, first_uses, returned_uses, try_divide(returned_uses, first_uses) AS day7_return_rate,
       new_feature_users, try_divide(new_feature_users, new_user_rows) AS new_user_share,
       upgraded_users, try_divide(upgraded_users, (SELECT count(user_id) FROM scorecard_users)) AS upgrade_share
FROM months LEFT JOIN scorecard_new_users USING (month)
WHERE first_uses + new_feature_users + upgraded_users > 0
"""


def monthly_product_scorecard(
    events: DataFrame,
    users: DataFrame,
    product_releases: DataFrame,
    feature_releases: DataFrame,
    as_of: str | dt.date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """One row per month and product: do first-time users return, do new users adopt, do users upgrade.

    Each user counts once a month and product, whatever number of features or
    releases is involved.  Products are told apart by the text the log sends.
    """
    d = as_date(as_of)
    last = d - dt.timedelta(days=1)
    typed = typed_users(users)
    returns = (
        retention_cohorts(events, feature_releases, d, FIRST_DAY, last)
        .groupBy(month_start("day_zero_dt").alias("month"), "product")
        .agg(F.count("*").alias("first_uses"), F.count("day_seven_entry").alias("returned_uses"))
    )
    adopters = (
        feature_activity(up_to(events, d), FIRST_DAY, last)
        .select(month_start("value_date").alias("month"), "product", "user_id")
        .distinct()
        .join(new_user_months(typed, d), ["user_id", "month"], "left_semi")
        .groupBy("month", "product")
        .agg(F.count("*").alias("users"))
    )
    upgraders = (
        upgrade_matches(upgrade_facts(up_to(events, d)).where(F.col("event_day") < F.lit(d)), product_releases)
        .groupBy(month_start("event_day").alias("month"), "product")
        .agg(F.count_distinct("user_id").alias("users"))
    )
    frames = {
        "scorecard_returns": returns,
        "scorecard_adopters": adopters,
        "scorecard_upgraders": upgraders,
        "scorecard_new_users": new_user_counts(typed, d),
        "scorecard_users": users,
    }
    return sql_over_views(events.sparkSession, frames, SCORECARD)


def run_monthly_product_scorecard(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    i = Inputs(spark, data_dir)
    return monthly_product_scorecard(i.usage_events(), i.app_users(), i.product_releases(), i.feature_releases(), as_of)


# What the job returns, in DuckDB SQL, for the default run date ---------------

_D = as_date(DEFAULT_RUN_DATE)

MONTHLY_PRODUCT_SCORECARD_SQL = f"""
WITH ev AS (SELECT DISTINCT user_id, product, {q.PRODUCT_ID} AS product_id, {q.FEATURE_ID} AS feature_id, group_id, {q.EVENT_DAY} AS day
            FROM usage_events WHERE batch_day <= {q.d(_D)} AND {q.EVENT_DAY} < {q.d(_D)}),
  e AS (SELECT *, CAST(date_trunc('month', day) AS DATE) AS month FROM ev),
  rel AS ({q.RELEASED_FEATURES}),
  firsts AS (SELECT user_id, product, feature_id, min(day) AS first FROM e JOIN rel USING (feature_id)
             WHERE user_id IS NOT NULL AND product IS NOT NULL AND day >= release_day GROUP BY ALL),
  c AS (SELECT CAST(date_trunc('month', first) AS DATE) AS month, product, count(*) AS first_uses,
               count_if(EXISTS (SELECT 1 FROM e WHERE e.user_id = f.user_id AND e.product = f.product
                                AND e.feature_id = f.feature_id AND e.day = f.first + 7)) AS returned_uses
        FROM firsts f GROUP BY ALL),
  u AS (SELECT user_id, {q.iso_date('sign_in_date')} AS s FROM app_users WHERE user_id IS NOT NULL),
  um AS (SELECT e.month, u.user_id FROM (SELECT DISTINCT month FROM e) e JOIN u
           ON u.s >= e.month - INTERVAL 1 MONTH AND u.s < least(e.month + INTERVAL 1 MONTH, {q.d(_D)})),
  n AS (SELECT month, product, count(DISTINCT user_id) AS new_feature_users FROM e
        WHERE feature_id <> 0 AND (month, user_id) IN (SELECT (month, user_id) FROM um) GROUP BY ALL),
  rw AS ({q.RELEASE_WINDOWS}),
  g AS (SELECT month, product, count(DISTINCT user_id) AS upgraded_users FROM e
        WHERE group_id = 'upgrade' AND user_id IS NOT NULL AND EXISTS (
          SELECT 1 FROM rw WHERE rw.product_id = e.product_id AND e.day BETWEEN rw.release_date AND rw.window_end) GROUP BY ALL),
  keys AS (SELECT month, product FROM c UNION SELECT month, product FROM n UNION SELECT month, product FROM g)
SELECT k.month, k.product, coalesce(first_uses, 0) AS first_uses, coalesce(returned_uses, 0) AS returned_uses,
       returned_uses::DOUBLE / first_uses AS day7_return_rate, coalesce(new_feature_users, 0) AS new_feature_users,
       coalesce(new_feature_users, 0)::DOUBLE / nullif((SELECT count(*) FROM um WHERE um.month = k.month), 0) AS new_user_share,
       coalesce(upgraded_users, 0) AS upgraded_users,
       coalesce(upgraded_users, 0)::DOUBLE / nullif((SELECT count(*) FROM u), 0) AS upgrade_share
FROM keys k LEFT JOIN c ON c.month = k.month AND c.product IS NOT DISTINCT FROM k.product
  LEFT JOIN n ON n.month = k.month AND n.product IS NOT DISTINCT FROM k.product
  LEFT JOIN g ON g.month = k.month AND g.product IS NOT DISTINCT FROM k.product
"""
