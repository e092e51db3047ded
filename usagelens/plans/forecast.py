"""How many new users will use each feature in the coming two weeks.

What is forecast is the share of new users who use a feature on a day, not
their number: the group of new users shrinks on the first of each month, when those
of two months ago leave it, and a forecast of plain numbers would miss that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens import DEFAULT_RUN_DATE
from usagelens.functions import as_date, day_range, month_start, ratio
from usagelens.plans.adoption import daily_new_user_adoption
from usagelens.plans.inputs import Inputs
from usagelens.sources.dimensions import typed_users

#: Days of past adoption behind a forecast: eight whole weeks.
HISTORY = 56
HORIZON = 14
#: A shorter history has no trend of its own, only a level and its weekdays.
TREND_FROM = 28
SERIES = ["product", "feature_id"]


def new_users_by_day(users: DataFrame, as_of: str | dt.date, horizon: int = HORIZON) -> DataFrame:
    """(value_date, new_users) up to D + horizon: users registered by that day, this month or the last.

    From D on, registrations are expected to go on as in the last four weeks.
    """
    d = as_date(as_of)
    registered = typed_users(users).where((F.col("sign_in_date") < F.lit(d)) & F.col("user_id").isNotNull())
    start, end = day_range(d, 28)
    recent = F.count_if(F.col("sign_in_date").between(F.lit(start), F.lit(end))) / 28
    coming = F.sequence(F.lit(d), F.lit(d + dt.timedelta(days=horizon)))
    per_day = (
        registered.groupBy("sign_in_date")
        .agg(F.count("*").cast("double").alias("users"))
        .unionByName(registered.agg(recent.alias("users")).select(F.explode(coming).alias("sign_in_date"), "users"))
    )
    last_day_as_new = F.last_day(F.add_months(month_start("sign_in_date"), 1))
    return (
        per_day.select(F.explode(F.sequence("sign_in_date", last_day_as_new)).alias("value_date"), "users")
        .where(F.col("value_date") <= F.lit(d + dt.timedelta(days=horizon)))
        .groupBy("value_date")
        .agg(F.sum("users").alias("new_users"))
    )


def forecast_adoption(
    daily: DataFrame, new_users: DataFrame, as_of: str | dt.date = DEFAULT_RUN_DATE, horizon: int = HORIZON
) -> DataFrame:
    """Expected users of each product and feature on D+1..D+horizon.

    ``daily`` holds past days with ``number_of_users_use_feature``; days without a
    row count as zero from a feature's first day on.  The share of new users follows
    a straight line plus the mean distance of each weekday from it.
    """
    d = as_date(as_of)
    # A series has one entry a day, so the calendar bounds the map and the windows.
    known = F.map_from_entries(F.collect_list(F.struct("value_date", "number_of_users_use_feature")))
    days = F.sequence("first", F.lit(d + dt.timedelta(days=horizon)))
    # Zero for a past day without a row, null from D on.
    used = F.when(F.col("value_date") < F.lit(d), F.coalesce(F.col("known")[F.col("value_date")], F.lit(0)))
    series, weekday = Window.partitionBy(*SERIES), Window.partitionBy(*SERIES, F.weekday("value_date"))
    past_day = F.when(F.col("share").isNotNull(), F.col("t"))
    slope = F.when(F.count("share").over(series) >= TREND_FROM, F.regr_slope("share", "t").over(series))
    line = F.avg("share").over(series) + F.coalesce("slope", F.lit(0.0)) * (F.col("t") - F.avg(past_day).over(series))
    return (
        daily.where(F.col("value_date").between(*map(F.lit, day_range(d, HISTORY))))
        .groupBy(*SERIES)
        .agg(F.min("value_date").alias("first"), known.alias("known"))
        .withColumn("value_date", F.explode(days))
        .withColumn("used", used)
        .join(F.broadcast(new_users), "value_date")
        .withColumns({"share": ratio(F.col("used"), F.col("new_users")), "t": F.datediff("value_date", "first").cast("double")})
        .withColumn("slope", slope)
        .withColumn("line", line)
        .withColumn("season", F.coalesce(F.avg(F.col("share") - F.col("line")).over(weekday), F.lit(0.0)))
        .where(F.col("value_date") > F.lit(d))
        .select("value_date", *SERIES, (F.greatest(F.col("line") + F.col("season"), F.lit(0.0)) * F.col("new_users")).alias("expected_users"))
    )


def run_adoption_forecast(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    i = Inputs(spark, data_dir)
    daily = daily_new_user_adoption(i.usage_events(), i.app_users(), as_of, *day_range(as_of, HISTORY))
    return forecast_adoption(daily, new_users_by_day(i.app_users(), as_of), as_of)
