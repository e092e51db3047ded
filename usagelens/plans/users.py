"""Reports about users as a whole: monthly growth, one profile per user and the step to a license."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens import DEFAULT_RUN_DATE
from usagelens.functions import as_date, month_start
from usagelens.plans import duckdb_sql as q
from usagelens.plans.inputs import Inputs
from usagelens.sources.dimensions import typed_users
from usagelens.sources.events import distinct_records, event_day, up_to, with_facts

KINDS = ["new", "retained", "regained", "lost"]


def monthly_user_growth(events: DataFrame, as_of: str | dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """New, retained, regained and lost users per product and month.

    A month has a row if anyone was active in it or in the month before, so a
    product that only loses users shows that too.
    """
    d = as_date(as_of)
    active = (
        with_facts(up_to(events, d), "event_day", "product_id", "user_id")
        .where((F.col("event_day") < F.lit(d)) & F.col("product_id").isNotNull() & F.col("user_id").isNotNull())
        .select("product_id", "user_id", month_start("event_day").alias("month"))
        .distinct()
    )
    # A user has at most one row per month here.
    history = Window.partitionBy("product_id", "user_id").orderBy("month")
    following, before, after = F.add_months("month", 1), F.col("before"), F.col("after")
    kind = F.when(before.isNull(), "new").when(before == F.add_months("month", -1), "retained").otherwise("regained")
    leaves = ~after.eqNullSafe(following) & (following < F.lit(d))
    lost = F.when(leaves, F.struct(following.alias("month"), F.lit("lost").alias("kind")))
    moves = F.array_compact(F.array(F.struct("month", kind.alias("kind")), lost))
    count = {kind: F.count_if(F.col("kind") == kind) for kind in KINDS}
    return (
        active.withColumns({"before": F.lag("month").over(history), "after": F.lead("month").over(history)})
        .select("product_id", F.explode(moves).alias("move"))
        .select("product_id", "move.*")
        .groupBy("month", "product_id")
        .agg(F.count_if(F.col("kind") != "lost").alias("active_users"), *[count[k].alias(f"{k}_users") for k in KINDS])
    )


def build_user_profiles(events: DataFrame, users: DataFrame, as_of: str | dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """One row per user of the snapshot or the log: registration, activity and main product.

    Records are first counted per user and product, with the sets of days and
    features beside the counts.  Those sets are bounded by the calendar and the
    product catalogue, so distinct days, features and the most used product all come
    out of the same two groupings.
    """
    d = as_date(as_of)
    usable = up_to(events, d).where(F.col("user_id").isNotNull() & (event_day() < F.lit(d)))
    facts = with_facts(distinct_records(usable), "user_id", "event_day", "group_id", "product_id", "feature_id")
    per_product = facts.groupBy("user_id", "product_id").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("group_id") == "upgrade").alias("upgrades"),
        F.collect_set("event_day").alias("days"),
        F.collect_set(F.nullif("feature_id", F.lit(0))).alias("features"),
    )
    distinct_in = lambda column: F.size(F.array_distinct(F.flatten(F.collect_list(column)))).cast("long")
    most_used = F.max(F.when(F.col("product_id").isNotNull(), F.struct("records", (-F.col("product_id")).alias("product"))))
    active = per_product.groupBy("user_id").agg(
        F.min(F.array_min("days")).alias("first_active_day"),
        F.max(F.array_max("days")).alias("last_active_day"),
        distinct_in("days").alias("active_days"),
        F.sum("records").alias("records"),
        F.sum("upgrades").alias("upgrades"),
        F.count("product_id").alias("products"),
        distinct_in("features").alias("features"),
        (-most_used["product"]).alias("main_product_id"),
    )
    registered = typed_users(users).where("user_id is not null").groupBy("user_id").agg(F.min("sign_in_date").alias("sign_in_day"))
    counts = ["active_days", "records", "upgrades", "products", "features"]
    return (
        registered.withColumn("registered", F.lit(True))
        .join(active, "user_id", "full")
        .select(
            "user_id",
            F.coalesce("registered", F.lit(False)).alias("registered"),
            "sign_in_day",
            "first_active_day",
            "last_active_day",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
            "main_product_id",
        )
    )


def license_conversion(events: DataFrame, as_of: str | dt.date = DEFAULT_RUN_DATE, within: int = 30) -> DataFrame:
    """Users who start a product without a license, and how many hold one within thirty days.

    Whoever starts without a license can hold the first one only on a later day, so
    the first day and the first licensed day of each user say everything.  Starters
    of the last thirty days count too, though some may still convert.
    """
    d = as_date(as_of)
    firsts = (
        with_facts(up_to(events, d), "event_day", "user_id", "product_id", "has_license")
        .where((F.col("event_day") < F.lit(d)) & F.col("has_license").isNotNull())
        .where("user_id is not null and product_id is not null")
        .groupBy("user_id", "product_id")
        .agg(F.min("event_day").alias("first"), F.min(F.when(F.col("has_license"), F.col("event_day"))).alias("licensed"))
    )
    days = F.datediff("licensed", "first")
    return (
        firsts.where("licensed is null or licensed > first")
        .select("product_id", month_start("first").alias("month"), F.when(days <= within, days).alias("days"))
        .groupBy("month", "product_id")
        .agg(
            F.count("*").alias("starters"),
            F.count("days").alias("converted"),
            (F.count("days") / F.count("*")).alias("conversion_rate"),
            # At most thirty different values.
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("median_days"),
        )
    )


def run_monthly_user_growth(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return monthly_user_growth(Inputs(spark, data_dir).usage_events(), as_of)


def run_build_user_profiles(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    i = Inputs(spark, data_dir)
    return build_user_profiles(i.usage_events(), i.app_users(), as_of)


def run_license_conversion(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    return license_conversion(Inputs(spark, data_dir).usage_events(), as_of)


# What the jobs return, in DuckDB SQL, for the default run date ---------------

_D = as_date(DEFAULT_RUN_DATE)

MONTHLY_USER_GROWTH_SQL = f"""
WITH act AS (SELECT DISTINCT {q.PRODUCT_ID} AS product_id, user_id, CAST(date_trunc('month', {q.EVENT_DAY}) AS DATE) AS month
             FROM usage_events WHERE batch_day <= {q.d(_D)} AND {q.EVENT_DAY} < {q.d(_D)}),
  a AS (SELECT * FROM act WHERE product_id IS NOT NULL AND user_id IS NOT NULL),
  months AS (SELECT DISTINCT product_id, month FROM a
             UNION SELECT DISTINCT product_id, CAST(month + INTERVAL 1 MONTH AS DATE) FROM a WHERE month + INTERVAL 1 MONTH < {q.d(_D)}),
  firsts AS (SELECT product_id, user_id, min(month) AS first FROM a GROUP BY ALL),
  here AS (SELECT a.month, a.product_id, count(*) AS active, count_if(f.first = a.month) AS new, count(p.user_id) AS retained
           FROM a JOIN firsts f USING (product_id, user_id)
           LEFT JOIN a p ON p.product_id = a.product_id AND p.user_id = a.user_id AND p.month = a.month - INTERVAL 1 MONTH
           GROUP BY ALL),
  earlier AS (SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, product_id, count(*) AS n FROM a GROUP BY ALL)
SELECT m.month, m.product_id, coalesce(h.active, 0) AS active_users, coalesce(h.new, 0) AS new_users,
       coalesce(h.retained, 0) AS retained_users, coalesce(h.active - h.new - h.retained, 0) AS regained_users,
       coalesce(e.n, 0) - coalesce(h.retained, 0) AS lost_users
FROM months m LEFT JOIN here h USING (month, product_id) LEFT JOIN earlier e USING (month, product_id)
"""

BUILD_USER_PROFILES_SQL = f"""
WITH r AS (SELECT user_id, {q.EVENT_DAY} AS day, group_id, {q.PRODUCT_ID} AS product_id, {q.FEATURE_ID} AS feature_id
           FROM ({q.records_upto(_D)}) x WHERE user_id IS NOT NULL AND {q.EVENT_DAY} < {q.d(_D)}),
  a AS (SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days, count(*) AS records,
               count_if(group_id = 'upgrade') AS upgrades, count(DISTINCT product_id) AS products,
               count(DISTINCT nullif(feature_id, 0)) AS features
        FROM r GROUP BY user_id),
  main AS (SELECT user_id, product_id FROM r WHERE product_id IS NOT NULL GROUP BY user_id, product_id
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, product_id) = 1),
  u AS (SELECT user_id, min({q.iso_date('sign_in_date')}) AS sign_in_day FROM app_users WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, u.user_id IS NOT NULL AS registered, sign_in_day, first_day AS first_active_day, last_day AS last_active_day,
       coalesce(days, 0) AS active_days, coalesce(records, 0) AS records, coalesce(upgrades, 0) AS upgrades,
       coalesce(products, 0) AS products, coalesce(features, 0) AS features, main.product_id AS main_product_id
FROM u FULL JOIN a USING (user_id) LEFT JOIN main USING (user_id)
"""

LICENSE_CONVERSION_SQL = f"""
WITH e AS (SELECT user_id, {q.PRODUCT_ID} AS product_id, event_context['has_license'] AS has_license, {q.EVENT_DAY} AS day
           FROM usage_events WHERE batch_day <= {q.d(_D)} AND {q.EVENT_DAY} < {q.d(_D)}),
  r AS (SELECT * FROM e WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND has_license IS NOT NULL),
  f AS (SELECT user_id, product_id, min(day) AS first FROM r GROUP BY ALL),
  s AS (SELECT f.* FROM f WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = f.user_id AND r.product_id = f.product_id
                                             AND r.day = f.first AND r.has_license)),
  c AS (SELECT s.user_id, s.product_id, s.first, min(r.day) - s.first AS days FROM s LEFT JOIN r
          ON r.user_id = s.user_id AND r.product_id = s.product_id AND r.has_license AND r.day BETWEEN s.first + 1 AND s.first + 30
        GROUP BY s.user_id, s.product_id, s.first)
SELECT CAST(date_trunc('month', first) AS DATE) AS month, product_id, count(*) AS starters, count(days) AS converted,
       count(days)::DOUBLE / count(*) AS conversion_rate, CAST(quantile_disc(days, 0.5) AS INTEGER) AS median_days
FROM c GROUP BY ALL
"""
