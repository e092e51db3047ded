"""Who will come back to a feature on the seventh day after first using it.

Cohorts whose seventh day is over say who came back.  Open cohorts are still in
their first week, and less is known of a user on day two than on day six.  So each
finished cohort teaches the model seven times: as it looked after one day, after
two, up to the whole week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Interaction, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens import DEFAULT_RUN_DATE
from usagelens.functions import as_date
from usagelens.operators.cohorts import COHORT_KEY
from usagelens.plans.inputs import Inputs
from usagelens.plans.retention import feature_use_facts
from usagelens.sources.dimensions import released_features, typed_users
from usagelens.sources.tables import new_run_folder

WEEK = 7
COHORT = [*COHORT_KEY, "day_zero_dt"]
INPUTS = ["days_used", "idle_days", "product_days", "log_tenure", "registered"]


def first_week_activity(
    events: DataFrame, feature_releases: DataFrame, users: DataFrame, as_of: str | dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Each first use of a released feature, as known after each day of its first week.

    ``days_seen`` runs from 1 to 7 and stops on the day before D.  Beside it stand
    the days on which the user used the feature and the product since the first use,
    the days without the feature since, and the days since registration (null if
    unknown).  ``returned`` is null until the seventh day after the first use is over.
    """
    d = as_date(as_of)
    used = (
        feature_use_facts(events, d)
        .join(released_features(feature_releases), "feature_id", "left")
        .groupBy(*COHORT_KEY)
        # A day enters once, so the calendar bounds each set.
        .agg(
            F.collect_set("event_day").alias("all_days"),
            F.collect_set(F.when(F.col("event_day") >= F.col("release_day"), F.col("event_day"))).alias("days"),
        )
    )
    in_product = used.groupBy("user_id", "product").agg(F.array_distinct(F.flatten(F.collect_set("all_days"))).alias("product_dates"))
    registered = typed_users(users).groupBy("user_id").agg(F.min("sign_in_date").alias("sign_in_date"))
    seen = F.least(F.lit(WEEK), F.datediff(F.lit(d), "day_zero_dt"))
    seventh = F.date_add("day_zero_dt", WEEK)
    so_far = lambda days: F.filter(days, lambda day: day.between(F.col("day_zero_dt"), F.col("last_seen")))
    return (
        used.where(F.size("days") > 0)
        .withColumn("day_zero_dt", F.array_min("days"))
        .join(in_product, ["user_id", "product"])
        .join(registered, "user_id", "left")
        .withColumn("days_seen", F.explode(F.sequence(F.lit(1), seen)))
        .withColumn("last_seen", F.expr("date_add(day_zero_dt, days_seen - 1)"))
        .select(
            *COHORT,
            "days_seen",
            F.size(so_far("days")).alias("days_used"),
            F.datediff("last_seen", F.array_max(so_far("days"))).alias("idle_days"),
            F.size(so_far("product_dates")).alias("product_days"),
            F.datediff("day_zero_dt", "sign_in_date").alias("tenure"),
            F.when(seventh < F.lit(d), F.array_contains("days", seventh)).alias("returned"),
        )
    )


def _inputs(activity: DataFrame) -> DataFrame:
    return activity.withColumns(
        {
            "log_tenure": F.log1p(F.greatest(F.coalesce("tenure", F.lit(0)), F.lit(0))),
            "registered": F.col("tenure").isNotNull().cast("double"),
            "label": F.col("returned").cast("double"),
        }
    )


def fit_return_model(activity: DataFrame) -> PipelineModel | None:
    """Logistic regression with weights of its own for each number of days seen; None if no cohort is finished."""
    # Kept for the passes of the fit, since each would compute its input again.
    known = _inputs(activity.where("returned is not null")).persist()
    steps = [
        VectorAssembler(inputCols=INPUTS, outputCol="inputs"),
        OneHotEncoder(inputCol="days_seen", outputCol="seen", dropLast=False),
        Interaction(inputCols=["seen", "inputs"], outputCol="inputs_by_day"),
        VectorAssembler(inputCols=["seen", "inputs_by_day"], outputCol="all_inputs"),
        LogisticRegression(featuresCol="all_inputs", regParam=0.001),
    ]
    try:
        return None if known.isEmpty() else Pipeline(stages=steps).fit(known)
    finally:
        known.unpersist()


def rate_returns(model: PipelineModel | None, activity: DataFrame) -> DataFrame:
    """The probability to return on the seventh day, after each day seen; null without a model."""
    if model is None:
        return activity.select(*COHORT, "days_seen", F.lit(None).cast("double").alias("return_probability"))
    rated = model.transform(_inputs(activity))
    return rated.select(*COHORT, "days_seen", vector_to_array("probability")[1].alias("return_probability"))


def day7_returns(
    events: DataFrame, feature_releases: DataFrame, users: DataFrame, as_of: str | dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rate every open cohort by all that is known of it on the day before D."""
    d = as_date(as_of)
    # The fit and the rating both need it, the log is read once.
    path = new_run_folder(events.sparkSession, "first-week-activity")
    first_week_activity(events, feature_releases, users, d).write.parquet(path)
    activity = events.sparkSession.read.parquet(path)
    latest = activity.where(F.col("returned").isNull() & (F.col("days_seen") == F.datediff(F.lit(d), "day_zero_dt")))
    return rate_returns(fit_return_model(activity), latest)


def run_day7_returns(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    i = Inputs(spark, data_dir)
    return day7_returns(i.usage_events(), i.feature_releases(), i.app_users(), as_of)
