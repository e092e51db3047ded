"""Activity reports over the whole event log.

Every report reads all batches; rows equal except in ``batch_day`` are one
record.  Rows with an unreadable event time or without a product id are
dropped.  Reports that count *records* de-duplicate whole records first (the
one shuffle that carries every column); reports that only count distinct
users skip it, because duplicates cannot change a distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.functions import event_time, month_start, ratio, week_start
from usagelens.operators.ranking import top_k
from usagelens.plans import duckdb_sql as q
from usagelens.plans.inputs import Inputs
from usagelens.sources.dimensions import released_features, typed_users
from usagelens.sources.events import distinct_records, field, with_facts


def usable(events: DataFrame, extra: Column | None = None) -> DataFrame:
    """Raw rows with a readable event time and a product id (plus ``extra``)."""
    cond = event_time("timestamp").isNotNull() & field("product_id").isNotNull()
    if extra is not None:
        cond = cond & extra
    return events.where(cond)


def record_facts(
    events: DataFrame, *names: str, extra: Column | None = None, deduplicated: bool = False
) -> DataFrame:
    """Named facts of distinct usable records (one row per record).

    ``deduplicated`` says the input already holds one row per record (the
    landed table does), which removes the whole-row shuffle.
    """
    rows = usable(events, extra)
    return with_facts(rows if deduplicated else distinct_records(rows), *names)


def fact_rows(events: DataFrame, *names: str, extra: Column | None = None) -> DataFrame:
    """Named facts of usable rows, repeats kept: enough for distinct counts."""
    return with_facts(usable(events, extra), *names)


def daily_active_users(events: DataFrame, deduplicated: bool = False) -> DataFrame:
    return (
        record_facts(events, "event_day", "product_id", "user_id", deduplicated=deduplicated)
        .groupBy("event_day", "product_id")
        .agg(F.count_distinct("user_id").alias("active_users"), F.count("*").alias("records"))
    )


def monthly_active_users(events: DataFrame, deduplicated: bool = False) -> DataFrame:
    return (
        record_facts(events, "event_day", "product_id", "user_id", deduplicated=deduplicated)
        .groupBy(month_start("event_day").alias("month"), "product_id")
        .agg(F.count_distinct("user_id").alias("active_users"), F.count("*").alias("records"))
    )


def dau_mau_stickiness(events: DataFrame) -> DataFrame:
    """Average daily active users over the month (idle days count as 0) / MAU.

    The sum of daily active users over a month is the number of distinct
    (day, user) pairs, so one distinct set gives both numbers in a single
    aggregation.
    """
    user_days = (
        fact_rows(events, "event_day", "product_id", "user_id", extra=F.col("user_id").isNotNull())
        .select(month_start("event_day").alias("month"), "event_day", "product_id", "user_id")
        .distinct()
    )
    return (
        user_days.groupBy("month", "product_id")
        .agg(F.count_distinct("user_id").alias("mau"), F.count("*").alias("dau_sum"))
        .withColumn("avg_dau", F.col("dau_sum") / F.dayofmonth(F.last_day("month")))
        .select("month", "product_id", "mau", "avg_dau", ratio(F.col("avg_dau"), F.col("mau")).alias("stickiness"))
    )


# log2 of the HLL sketch size: dense sketches have a relative standard error
# of about 0.8%, small groups stay in the sketch's near-exact list mode.
SKETCH_LG_K = 14


def approx_distinct(col: str, lg_k: int = SKETCH_LG_K) -> Column:
    """Distinct-count estimate from a mergeable HLL sketch (partial aggregation
    merges sketches, so no per-user rows are shuffled)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_daily_active_users(events: DataFrame) -> DataFrame:
    """Estimated distinct users per day and product."""
    return (
        fact_rows(events, "event_day", "product_id", "user_id", extra=F.col("user_id").isNotNull())
        .groupBy("event_day", "product_id")
        .agg(approx_distinct("user_id").alias("approx_active_users"))
    )


def approx_monthly_feature_users(events: DataFrame) -> DataFrame:
    feature = field("feature_id")
    return (
        fact_rows(
            events,
            "event_day",
            "product_id",
            "feature_id",
            "user_id",
            extra=F.col("user_id").isNotNull() & feature.isNotNull() & (feature != 0),
        )
        .groupBy(month_start("event_day").alias("month"), "product_id", "feature_id")
        .agg(approx_distinct("user_id").alias("approx_users"))
    )


def license_mix_by_product(events: DataFrame) -> DataFrame:
    """Share of a product's monthly users seen with each license type.

    Both counts come from one distinct set of (month, product, license, user).
    """
    users = (
        fact_rows(events, "event_day", "product_id", "license_type", "user_id", extra=F.col("user_id").isNotNull())
        .select(month_start("event_day").alias("month"), "product_id", "license_type", "user_id")
        .distinct()
    )
    by_license = users.groupBy("month", "product_id", "license_type").agg(F.count("*").alias("users"))
    by_product = users.groupBy("month", "product_id").agg(F.count_distinct("user_id").alias("product_users"))
    return by_license.join(by_product, ["month", "product_id"]).select(
        "month", "product_id", "license_type", "users", ratio(F.col("users"), F.col("product_users")).alias("share")
    )


def platform_country_breakdown(events: DataFrame, deduplicated: bool = False) -> DataFrame:
    return (
        record_facts(events, "event_day", "product_id", "os", "country", "user_id", deduplicated=deduplicated)
        .groupBy(month_start("event_day").alias("month"), "product_id", "os", "country")
        .agg(F.count_distinct("user_id").alias("users"), F.count("*").alias("records"))
    )


def records_per_user(events: DataFrame, deduplicated: bool = False) -> DataFrame:
    """(product_id, user_id, records, active_days) over distinct records."""
    return (
        record_facts(
            events, "event_day", "product_id", "user_id", extra=F.col("user_id").isNotNull(), deduplicated=deduplicated
        )
        .groupBy("product_id", "user_id")
        .agg(F.count("*").alias("records"), F.count_distinct("event_day").alias("active_days"))
    )


def approx_events_per_user_quantiles(
    events: DataFrame, accuracy: int = 10_000, deduplicated: bool = False
) -> DataFrame:
    per_user = (
        record_facts(events, "product_id", "user_id", extra=F.col("user_id").isNotNull(), deduplicated=deduplicated)
        .groupBy("product_id", "user_id")
        .agg(F.count("*").alias("records"))
    )
    qs = F.percentile_approx("records", [0.5, 0.9, 0.99], accuracy)
    return per_user.groupBy("product_id").agg(
        F.count("*").alias("users"), qs.alias("qs"), F.max("records").alias("max_records")
    ).select(
        "product_id",
        "users",
        F.col("qs")[0].alias("p50"),
        F.col("qs")[1].alias("p90"),
        F.col("qs")[2].alias("p99"),
        "max_records",
    )


def heaviest_users_per_product(events: DataFrame, k: int = 10, deduplicated: bool = False) -> DataFrame:
    """Top users by records per product; ties go to the smaller user id."""
    per_user = records_per_user(events, deduplicated)
    totals = per_user.groupBy("product_id").agg(F.sum("records").alias("product_records"))
    ranked = top_k(
        per_user,
        group=["product_id"],
        order=[F.col("records").desc(), F.col("user_id").asc()],
        k=k,
        salt_by="user_id",
    )
    return ranked.join(totals, "product_id").select(
        "product_id",
        F.col("rank").cast("int").alias("rank"),
        "user_id",
        "records",
        "active_days",
        ratio(F.col("records"), F.col("product_records")).alias("share"),
    )


def top_features_per_product_month(events: DataFrame, k: int = 5) -> DataFrame:
    feature = field("feature_id")
    users = (
        fact_rows(
            events,
            "event_day",
            "product_id",
            "feature_id",
            "user_id",
            extra=F.col("user_id").isNotNull() & feature.isNotNull() & (feature != 0),
        )
        .groupBy(month_start("event_day").alias("month"), "product_id", "feature_id")
        .agg(F.count_distinct("user_id").alias("users"))
    )
    ranked = top_k(
        users,
        group=["month", "product_id"],
        order=[F.col("users").desc(), F.col("feature_id").asc()],
        k=k,
        salt_by="feature_id",
    )
    return ranked.select("month", "product_id", F.col("rank").cast("int").alias("rank"), "feature_id", "users")


def feature_co_usage_pairs(events: DataFrame) -> DataFrame:
    """Users of both features, and Jaccard similarity, per month, product and feature pair.

    Users are first grouped by their exact set of features in the month and
    product (a set bounded by the product's feature catalog, not by the
    data), so pairs are expanded once per distinct set, weighted by how many
    users share it, never once per user.
    """
    feature = field("feature_id")
    use = (
        fact_rows(
            events,
            "event_day",
            "product_id",
            "feature_id",
            "user_id",
            extra=F.col("user_id").isNotNull() & feature.isNotNull() & (feature != 0),
        )
        .select(month_start("event_day").alias("month"), "product_id", "user_id", "feature_id")
        .distinct()
    )
    per_feature = use.groupBy("month", "product_id", "feature_id").agg(F.count("*").alias("users"))
    sets = (
        use.groupBy("month", "product_id", "user_id")
        .agg(F.array_sort(F.collect_list("feature_id")).alias("features"))
        .where(F.size("features") > 1)
        .groupBy("month", "product_id", "features")
        .agg(F.count("*").alias("sharing"))
    )
    pairs = (
        sets.select("month", "product_id", "sharing", F.posexplode("features").alias("i", "feature_a"), "features")
        .select("month", "product_id", "sharing", "i", "feature_a", F.posexplode("features").alias("j", "feature_b"))
        .where(F.col("i") < F.col("j"))
        .groupBy("month", "product_id", "feature_a", "feature_b")
        .agg(F.sum("sharing").alias("both_users"))
    )
    a = per_feature.select("month", "product_id", F.col("feature_id").alias("feature_a"), F.col("users").alias("users_a"))
    b = per_feature.select("month", "product_id", F.col("feature_id").alias("feature_b"), F.col("users").alias("users_b"))
    return (
        pairs.join(a, ["month", "product_id", "feature_a"])
        .join(b, ["month", "product_id", "feature_b"])
        .select(
            "month",
            "product_id",
            "feature_a",
            "feature_b",
            "both_users",
            ratio(F.col("both_users"), F.col("users_a") + F.col("users_b") - F.col("both_users")).alias("jaccard"),
        )
    )


def upgrade_version_transitions(events: DataFrame, deduplicated: bool = False) -> DataFrame:
    return (
        record_facts(
            events,
            "product_id",
            "prev_state",
            "curr_state",
            "user_id",
            extra=F.col("group_id") == "upgrade",
            deduplicated=deduplicated,
        )
        .groupBy("product_id", F.col("prev_state").alias("from_version"), F.col("curr_state").alias("to_version"))
        .agg(F.count("*").alias("records"), F.count_distinct("user_id").alias("users"))
    )


def sign_in_days(users: DataFrame) -> DataFrame:
    """Each user id with its earliest readable registration day."""
    return (
        typed_users(users)
        .where(F.col("user_id").isNotNull() & F.col("sign_in_date").isNotNull())
        .groupBy("user_id")
        .agg(F.min("sign_in_date").alias("sign_in_day"))
    )


def new_user_first_feature(events: DataFrame, users: DataFrame) -> DataFrame:
    """First feature each registered user touched on or after registering.

    Events are first reduced to the earliest time per user, product, feature
    and day, which bounds a heavy account's rows by its active days.
    """
    feature = field("feature_id")
    firsts = (
        fact_rows(
            events,
            "event_time",
            "event_day",
            "product_id",
            "feature_id",
            "user_id",
            extra=F.col("user_id").isNotNull() & feature.isNotNull() & (feature != 0),
        )
        .groupBy("user_id", "event_day", "product_id", "feature_id")
        .agg(F.min("event_time").alias("event_time"))
    )
    joined = firsts.join(sign_in_days(users), "user_id").where(F.col("event_day") >= F.col("sign_in_day"))
    best = joined.groupBy("user_id", "sign_in_day").agg(
        F.min(F.struct("event_time", "product_id", "feature_id", "event_day")).alias("first")
    )
    return best.select(
        "user_id",
        "sign_in_day",
        F.col("first.product_id").alias("product_id"),
        F.col("first.feature_id").alias("feature_id"),
        F.col("first.event_time").alias("first_time"),
        F.datediff(F.col("first.event_day"), F.col("sign_in_day")).alias("days_to_first"),
    )


def feature_release_impact(events: DataFrame, feature_releases: DataFrame, days: int = 14) -> DataFrame:
    """Distinct users of each released feature in the 14 days before and from release."""
    released = released_features(feature_releases)
    use = (
        fact_rows(
            events,
            "event_day",
            "feature_id",
            "user_id",
            extra=F.col("user_id").isNotNull() & field("feature_id").isNotNull(),
        )
        .join(released, "feature_id")
        .withColumn("offset", F.datediff("event_day", "release_day"))
        .where(F.col("offset").between(-days, days - 1))
        .select("feature_id", (F.col("offset") >= 0).alias("after"), "user_id")
        .distinct()
        .groupBy("feature_id")
        .agg(
            F.count(F.when(~F.col("after"), True)).alias("users_before"),
            F.count(F.when(F.col("after"), True)).alias("users_after"),
        )
    )
    return released.join(use, "feature_id", "left").select(
        "feature_id",
        "release_day",
        F.coalesce("users_before", F.lit(0)).alias("users_before"),
        F.coalesce("users_after", F.lit(0)).alias("users_after"),
    )


def weekly_signup_cohort_retention(events: DataFrame, users: DataFrame, weeks: int = 12) -> DataFrame:
    """Share of each registration week's users active in each following week."""
    cohorts = sign_in_days(users).select("user_id", week_start("sign_in_day").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    active_weeks = (
        with_facts(events, "event_day", "user_id")
        .where(F.col("event_day").isNotNull() & F.col("user_id").isNotNull())
        .select("user_id", week_start("event_day").alias("week"))
        .distinct()
    )
    activity = (
        active_weeks.join(cohorts, "user_id")
        .withColumn("w", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .where(F.col("w").between(0, weeks))
        .groupBy("cohort_week", "w")
        .agg(F.count("*").alias("active_users"))
    )
    return activity.join(sizes, "cohort_week").select(
        "cohort_week",
        "w",
        "cohort_size",
        "active_users",
        ratio(F.col("active_users"), F.col("cohort_size")).alias("active_share"),
    )


def wall_clock_micros(c: str) -> Column:
    """Exact microseconds since 1970-01-01 on the zone-less clock.

    Built from calendar fields, so neither the session time zone nor a
    daylight-saving change alters a gap, and integers keep a gap of exactly
    thirty minutes exact.
    """
    col = F.col(c)
    day_micros = F.unix_date(F.to_date(col)).cast("long") * F.lit(86_400_000_000)
    clock = (
        F.hour(col).cast("long") * F.lit(3_600_000_000)
        + F.minute(col).cast("long") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), col) * F.lit(1_000_000)).cast("long")
    )
    return day_micros + clock


def session_stretches(records: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Records combined per user, product and gap-wide stretch of the clock.

    Two records in one stretch are less than the gap apart and so always share
    a session.  Counting them per stretch combines before the shuffle and turns
    a heavy account's records into at most 48 rows a day (for thirty minutes).
    """
    stretch = F.floor(wall_clock_micros("event_time") / F.lit(gap_minutes * 60_000_000)).cast("long")
    return records.groupBy("user_id", "product_id", stretch.alias("stretch")).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count("*").alias("records"),
    )


def chain_stretches(stretches: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions from one row per user, product and stretch: runs at most the gap apart."""
    chain = Window.partitionBy("user_id", "product_id").orderBy("stretch")
    silence = wall_clock_micros("session_start") - F.lag(wall_clock_micros("session_end")).over(chain)
    starts = F.coalesce((silence > gap_minutes * 60_000_000).cast("int"), F.lit(1))
    return (
        stretches.withColumn("starts", starts)
        .withColumn("session", F.sum("starts").over(chain.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "product_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("records").alias("records"),
        )
        .drop("session")
    )


def session_records(events: DataFrame, deduplicated: bool = False) -> DataFrame:
    """The records that sessions are made of: those with a time, a product and a user."""
    return record_facts(
        events, "event_time", "product_id", "user_id", extra=F.col("user_id").isNotNull(), deduplicated=deduplicated
    )


def user_sessions(events: DataFrame, gap_minutes: int = 30, deduplicated: bool = False) -> DataFrame:
    """Sessions per user and product: runs of records at most ``gap_minutes`` apart."""
    return chain_stretches(session_stretches(session_records(events, deduplicated), gap_minutes), gap_minutes)


# Runners over a data folder -------------------------------------------------


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).usage_events()


def run_daily_active_users(spark, data_dir):
    return daily_active_users(_events(spark, data_dir))


def run_monthly_active_users(spark, data_dir):
    return monthly_active_users(_events(spark, data_dir))


def run_dau_mau_stickiness(spark, data_dir):
    return dau_mau_stickiness(_events(spark, data_dir))


def run_approx_daily_active_users(spark, data_dir):
    return approx_daily_active_users(_events(spark, data_dir))


def run_approx_monthly_feature_users(spark, data_dir):
    return approx_monthly_feature_users(_events(spark, data_dir))


def run_license_mix_by_product(spark, data_dir):
    return license_mix_by_product(_events(spark, data_dir))


def run_platform_country_breakdown(spark, data_dir):
    return platform_country_breakdown(_events(spark, data_dir))


def run_approx_events_per_user_quantiles(spark, data_dir):
    return approx_events_per_user_quantiles(_events(spark, data_dir))


def run_heaviest_users_per_product(spark, data_dir):
    return heaviest_users_per_product(_events(spark, data_dir))


def run_top_features_per_product_month(spark, data_dir):
    return top_features_per_product_month(_events(spark, data_dir))


def run_feature_co_usage_pairs(spark, data_dir):
    return feature_co_usage_pairs(_events(spark, data_dir))


def run_upgrade_version_transitions(spark, data_dir):
    return upgrade_version_transitions(_events(spark, data_dir))


def run_new_user_first_feature(spark, data_dir):
    i = Inputs(spark, data_dir)
    return new_user_first_feature(i.usage_events(), i.app_users())


def run_feature_release_impact(spark, data_dir):
    i = Inputs(spark, data_dir)
    return feature_release_impact(i.usage_events(), i.feature_releases())


def run_weekly_signup_cohort_retention(spark, data_dir):
    i = Inputs(spark, data_dir)
    return weekly_signup_cohort_retention(i.usage_events(), i.app_users())


def run_user_sessions(spark, data_dir):
    return user_sessions(_events(spark, data_dir))


# What the reports return, in DuckDB SQL -------------------------------------

_USABLE = f"""
  rec AS ({q.ALL_RECORDS}),
  r AS (SELECT {q.EVENT_TIME} AS event_time, {q.EVENT_DAY} AS event_day, {q.PRODUCT_ID} AS product_id,
               {q.FEATURE_ID} AS feature_id, {q.LICENSE_TYPE} AS license_type, {q.OS} AS os, {q.COUNTRY} AS country,
               user_id, group_id, event_context['prev_state'] AS prev_state, event_context['curr_state'] AS curr_state
        FROM rec),
  ok AS (SELECT * FROM r WHERE event_time IS NOT NULL AND product_id IS NOT NULL)
"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH {_USABLE}
SELECT event_day, product_id, count(DISTINCT user_id) AS active_users, count(*) AS records FROM ok GROUP BY ALL
"""

MONTHLY_ACTIVE_USERS_SQL = f"""
WITH {_USABLE}
SELECT CAST(date_trunc('month', event_day) AS DATE) AS month, product_id,
       count(DISTINCT user_id) AS active_users, count(*) AS records FROM ok GROUP BY ALL
"""

DAU_MAU_STICKINESS_SQL = f"""
WITH {_USABLE},
  u AS (SELECT * FROM ok WHERE user_id IS NOT NULL),
  dau AS (SELECT event_day, product_id, count(DISTINCT user_id) AS dau FROM u GROUP BY ALL),
  mau AS (SELECT CAST(date_trunc('month', event_day) AS DATE) AS month, product_id, count(DISTINCT user_id) AS mau
          FROM u GROUP BY ALL),
  s AS (SELECT CAST(date_trunc('month', event_day) AS DATE) AS month, product_id, sum(dau) AS dau_sum FROM dau GROUP BY ALL)
SELECT mau.month, mau.product_id, mau.mau, s.dau_sum::DOUBLE / day(last_day(mau.month)) AS avg_dau,
       s.dau_sum::DOUBLE / day(last_day(mau.month)) / mau.mau AS stickiness
FROM mau JOIN s USING (month, product_id)
"""

LICENSE_MIX_BY_PRODUCT_SQL = f"""
WITH {_USABLE},
  u AS (SELECT CAST(date_trunc('month', event_day) AS DATE) AS month, * FROM ok WHERE user_id IS NOT NULL),
  l AS (SELECT month, product_id, license_type, count(DISTINCT user_id) AS users FROM u GROUP BY ALL),
  p AS (SELECT month, product_id, count(DISTINCT user_id) AS n FROM u GROUP BY ALL)
SELECT l.month, l.product_id, l.license_type, l.users, l.users::DOUBLE / p.n AS share
FROM l JOIN p USING (month, product_id)
"""

PLATFORM_COUNTRY_BREAKDOWN_SQL = f"""
WITH {_USABLE}
SELECT CAST(date_trunc('month', event_day) AS DATE) AS month, product_id, os, country,
       count(DISTINCT user_id) AS users, count(*) AS records FROM ok GROUP BY ALL
"""

_PER_USER = """
  pu AS (SELECT product_id, user_id, count(*) AS records, count(DISTINCT event_day) AS active_days
         FROM ok WHERE user_id IS NOT NULL GROUP BY ALL)
"""

HEAVIEST_USERS_PER_PRODUCT_SQL = f"""
WITH {_USABLE}, {_PER_USER},
  rk AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY records DESC, user_id) AS rank,
                records::DOUBLE / sum(records) OVER (PARTITION BY product_id) AS share FROM pu)
SELECT product_id, CAST(rank AS INTEGER) AS rank, user_id, records, active_days, share FROM rk WHERE rank <= 10
"""

TOP_FEATURES_PER_PRODUCT_MONTH_SQL = f"""
WITH {_USABLE},
  f AS (SELECT CAST(date_trunc('month', event_day) AS DATE) AS month, product_id, feature_id,
               count(DISTINCT user_id) AS users
        FROM ok WHERE user_id IS NOT NULL AND feature_id IS NOT NULL AND feature_id <> 0 GROUP BY ALL),
  rk AS (SELECT *, row_number() OVER (PARTITION BY month, product_id ORDER BY users DESC, feature_id) AS rank FROM f)
SELECT month, product_id, CAST(rank AS INTEGER) AS rank, feature_id, users FROM rk WHERE rank <= 5
"""

FEATURE_CO_USAGE_PAIRS_SQL = f"""
WITH {_USABLE},
  u AS (SELECT DISTINCT CAST(date_trunc('month', event_day) AS DATE) AS month, product_id, user_id, feature_id
        FROM ok WHERE user_id IS NOT NULL AND feature_id IS NOT NULL AND feature_id <> 0),
  n AS (SELECT month, product_id, feature_id, count(*) AS users FROM u GROUP BY ALL),
  p AS (SELECT x.month, x.product_id, x.feature_id AS feature_a, y.feature_id AS feature_b, count(*) AS both_users
        FROM u x JOIN u y ON x.month = y.month AND x.product_id = y.product_id AND x.user_id = y.user_id
         AND x.feature_id < y.feature_id
        GROUP BY ALL)
SELECT p.month, p.product_id, p.feature_a, p.feature_b, p.both_users,
       p.both_users::DOUBLE / (na.users + nb.users - p.both_users) AS jaccard
FROM p JOIN n na ON na.month = p.month AND na.product_id = p.product_id AND na.feature_id = p.feature_a
       JOIN n nb ON nb.month = p.month AND nb.product_id = p.product_id AND nb.feature_id = p.feature_b
"""

UPGRADE_VERSION_TRANSITIONS_SQL = f"""
WITH {_USABLE}
SELECT product_id, prev_state AS from_version, curr_state AS to_version, count(*) AS records,
       count(DISTINCT user_id) AS users
FROM ok WHERE group_id = 'upgrade' GROUP BY ALL
"""

_SIGN_IN = f"""
  si AS (SELECT user_id, min({q.iso_date('sign_in_date')}) AS sign_in_day FROM app_users
         WHERE user_id IS NOT NULL GROUP BY user_id HAVING min({q.iso_date('sign_in_date')}) IS NOT NULL)
"""

NEW_USER_FIRST_FEATURE_SQL = f"""
WITH {_USABLE}, {_SIGN_IN},
  c AS (SELECT ok.user_id, si.sign_in_day, ok.product_id, ok.feature_id, ok.event_time, ok.event_day,
               row_number() OVER (PARTITION BY ok.user_id ORDER BY ok.event_time, ok.product_id, ok.feature_id) AS rn
        FROM ok JOIN si USING (user_id)
        WHERE ok.feature_id IS NOT NULL AND ok.feature_id <> 0 AND ok.event_day >= si.sign_in_day)
SELECT user_id, sign_in_day, product_id, feature_id, event_time AS first_time,
       CAST(event_day - sign_in_day AS INTEGER) AS days_to_first
FROM c WHERE rn = 1
"""

FEATURE_RELEASE_IMPACT_SQL = f"""
WITH {_USABLE}, rel AS ({q.RELEASED_FEATURES})
SELECT rel.feature_id, rel.release_day,
       (SELECT count(DISTINCT user_id) FROM ok WHERE ok.feature_id = rel.feature_id
          AND ok.event_day BETWEEN rel.release_day - 14 AND rel.release_day - 1) AS users_before,
       (SELECT count(DISTINCT user_id) FROM ok WHERE ok.feature_id = rel.feature_id
          AND ok.event_day BETWEEN rel.release_day AND rel.release_day + 13) AS users_after
FROM rel
"""

WEEKLY_SIGNUP_COHORT_RETENTION_SQL = f"""
WITH {_SIGN_IN},
  c AS (SELECT user_id, CAST(date_trunc('week', sign_in_day) AS DATE) AS cohort_week FROM si),
  sz AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY ALL),
  ev AS (SELECT DISTINCT user_id, CAST(date_trunc('week', {q.EVENT_DAY}) AS DATE) AS week FROM usage_events
         WHERE {q.EVENT_DAY} IS NOT NULL AND user_id IS NOT NULL),
  a AS (SELECT c.cohort_week, CAST((ev.week - c.cohort_week) / 7 AS INTEGER) AS w, count(*) AS active_users
        FROM ev JOIN c USING (user_id) WHERE ev.week >= c.cohort_week AND ev.week - c.cohort_week <= 84 GROUP BY ALL)
SELECT a.cohort_week, a.w, sz.cohort_size, a.active_users, a.active_users::DOUBLE / sz.cohort_size AS active_share
FROM a JOIN sz USING (cohort_week)
"""

USER_SESSIONS_SQL = f"""
WITH {_USABLE},
  u AS (SELECT user_id, product_id, event_time FROM ok WHERE user_id IS NOT NULL),
  g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                         OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
        FROM u WINDOW w AS (PARTITION BY user_id, product_id ORDER BY event_time)),
  s AS (SELECT *, sum(new) OVER (PARTITION BY user_id, product_id ORDER BY event_time
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, product_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS records
FROM s GROUP BY user_id, product_id, sid
"""
