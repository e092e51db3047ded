"""Which version of a product each user ran, and when.

The log names the installed version with every event.  A record that is sent
again with another version corrects what came before, so of several versions for
one moment the one first delivered in the latest batch counts.

Some accounts send a tenth of all events.  Versions are therefore compared inside
one hour of a user and product at a time; only one summary row per hour is then
compared along the whole history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens import DEFAULT_RUN_DATE
from usagelens.functions import as_date, iso_date, month_start, ratio
from usagelens.plans import duckdb_sql as q
from usagelens.plans.inputs import Inputs
from usagelens.sources.events import up_to, with_facts

USER_PRODUCT = ["user_id", "product_id"]
HOUR = [*USER_PRODUCT, "hour"]


def versions_at_events(events: DataFrame) -> DataFrame:
    """The version of each user, product and event time: user_id, product_id, hour, event_time, product_version.

    Rows arrive dealt out by user, product and hour, and later steps keep to that.
    """
    facts = with_facts(events, *USER_PRODUCT, "product_version", "event_time", "batch_day").dropna()
    hour = F.unix_date(F.to_date("event_time")) * 24 + F.hour("event_time")
    dealt = facts.withColumn("hour", hour).repartition(*HOUR)
    delivered = dealt.groupBy(*HOUR, "event_time", "product_version").agg(F.min("batch_day").alias("delivered"))
    latest = F.max(F.struct("delivered", "product_version"))["product_version"]
    return delivered.groupBy(*HOUR, "event_time").agg(latest.alias("product_version"))


def installed_version_history(events: DataFrame) -> DataFrame:
    """Periods in which a user ran one version of a product, without gaps or overlaps.

    A period starts at its first event and ends where the next one starts; the last
    is open.  Going back to an older version starts a new period.
    """
    in_hour = Window.partitionBy(*HOUR).orderBy("event_time")
    changes = (
        versions_at_events(events)
        .withColumn("before", F.lag("product_version").over(in_hour))
        .where("before is null or before != product_version")
        .withColumn("until", F.lead("event_time").over(in_hour))
    )
    hours = changes.groupBy(*HOUR).agg(
        F.min_by("product_version", "event_time").alias("first_version"),
        F.max_by("product_version", "event_time").alias("last_version"),
        F.min("event_time").alias("first_time"),
        F.min(F.when(F.col("before").isNotNull(), F.col("event_time"))).alias("second_time"),
    )
    # One row per hour with events, so a user's history here is bounded by the calendar.
    forwards = Window.partitionBy(*USER_PRODUCT).orderBy("hour")
    backwards = Window.partitionBy(*USER_PRODUCT).orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    opens = ~F.lag("last_version").over(forwards).eqNullSafe(F.col("first_version"))
    linked = (
        hours.withColumn("opens", opens)
        .withColumn("start", F.when(F.col("opens"), F.col("first_time")).otherwise(F.col("second_time")))
        .select(*HOUR, "opens", F.last("start", ignorenulls=True).over(backwards).alias("next_start"))
    )
    return (
        changes.join(linked, HOUR)
        .where("before is not null or opens")
        .select(
            *USER_PRODUCT, "product_version", F.col("event_time").alias("valid_from"), F.coalesce("until", "next_start").alias("valid_to")
        )
    )


def installed_base_by_version(
    events: DataFrame, product_releases: DataFrame, as_of: str | dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Users, share and age in releases of each version, by month and product.

    A user counts with the version of their last event of the month.  Age is the
    number of releases of the product that came after the version's own, up to the
    month's end or D-1; null for versions that no dated release names.
    """
    d = as_date(as_of)
    month = month_start(F.to_date("event_time")).alias("month")
    last = (
        versions_at_events(up_to(events, d))
        .where(F.col("event_time") < F.lit(d))
        .groupBy(month, *USER_PRODUCT)
        .agg(F.max_by("product_version", "event_time").alias("product_version"))
    )
    versions = last.groupBy("month", "product_id", "product_version").agg(F.count("*").alias("users"))
    total = F.sum("users").over(Window.partitionBy("month", "product_id"))
    releases = (
        product_releases.select("product_id", "release_id", iso_date("release_date").alias("released"))
        .where("released is not null")
        .groupBy("product_id", "release_id")
        .agg(F.min("released").alias("released"))
    )
    own = releases.select("product_id", F.col("release_id").alias("product_version"), F.col("released").alias("own_date"))
    later = releases.select("product_id", "released")
    seen_until = F.least(F.last_day("month"), F.lit(d - dt.timedelta(days=1)))
    key = ["month", "product_id", "product_version", "users", "share", "own_date"]
    return (
        versions.withColumn("share", ratio(F.col("users"), total))
        .join(own, ["product_id", "product_version"], "left")
        .join(later, "product_id", "left")
        .groupBy(*key)
        .agg(F.count_if((F.col("released") > F.col("own_date")) & (F.col("released") <= seen_until)).alias("behind"))
        .select(*key[:-1], F.when(F.col("own_date").isNotNull(), F.col("behind")).alias("releases_behind"))
    )


def run_installed_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return installed_version_history(Inputs(spark, data_dir).usage_events())


def run_installed_base_by_version(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    i = Inputs(spark, data_dir)
    return installed_base_by_version(i.usage_events(), i.product_releases(), as_of)


# What the jobs return, in DuckDB SQL, for the default run date ---------------

_D = as_date(DEFAULT_RUN_DATE)


def _versions(where: str) -> str:
    return f"""
  delivered AS (SELECT user_id, {q.PRODUCT_ID} AS product_id, product_version, {q.EVENT_TIME} AS t, min(batch_day) AS b
                FROM usage_events WHERE {where} GROUP BY ALL),
  versions AS (SELECT user_id, product_id, t, product_version FROM delivered
               WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND product_version IS NOT NULL AND t IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY user_id, product_id, t ORDER BY b DESC, product_version DESC) = 1)
"""


INSTALLED_VERSION_HISTORY_SQL = f"""
WITH {_versions("true")},
  marked AS (SELECT *, lag(product_version) OVER (PARTITION BY user_id, product_id ORDER BY t) AS before FROM versions)
SELECT user_id, product_id, product_version, t AS valid_from,
       lead(t) OVER (PARTITION BY user_id, product_id ORDER BY t) AS valid_to
FROM marked WHERE before IS DISTINCT FROM product_version
"""

INSTALLED_BASE_BY_VERSION_SQL = f"""
WITH {_versions(f"batch_day <= {q.d(_D)}")},
  last AS (SELECT CAST(date_trunc('month', t) AS DATE) AS month, user_id, product_id, arg_max(product_version, t) AS product_version
           FROM versions WHERE t < {q.d(_D)} GROUP BY ALL),
  counted AS (SELECT month, product_id, product_version, count(*) AS users FROM last GROUP BY ALL),
  rel AS (SELECT product_id, release_id, min({q.iso_date('release_date')}) AS released FROM product_releases GROUP BY ALL)
SELECT c.month, c.product_id, c.product_version, c.users,
       c.users::DOUBLE / sum(c.users) OVER (PARTITION BY c.month, c.product_id) AS share,
       CASE WHEN own.released IS NOT NULL THEN
         (SELECT count(*) FROM rel WHERE rel.product_id = c.product_id AND rel.released > own.released
            AND rel.released <= least(last_day(c.month), {q.d(_D - dt.timedelta(days=1))})) END AS releases_behind
FROM counted c LEFT JOIN rel own ON own.product_id = c.product_id AND own.release_id = c.product_version
"""
