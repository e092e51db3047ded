"""Who is likely to upgrade after a release.

For every release, recently active users are described as they were known on
release day.  Releases whose first month is over say who upgraded; a model fitted
on them rates the users of releases whose month is still running.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens import DEFAULT_RUN_DATE
from usagelens.functions import as_date
from usagelens.plans import duckdb_sql as q
from usagelens.plans.inputs import Inputs
from usagelens.sources.dimensions import release_windows
from usagelens.sources.events import distinct_records, event_day, field, up_to
from usagelens.sources.tables import new_run_folder

#: Days of activity before a release that describe a user.
LOOK_BACK = 28
RELEASE_USER = ["product_id", "release_id", "release_date", "user_id"]
INPUTS = ["log_records", "active_days", "features", "log_upgrades", "idle_days"]


def release_day_user_features(
    events: DataFrame, product_releases: DataFrame, as_of: str | dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Activity of each user in the 28 days before each release, and whether they upgraded in its first month.

    Only records delivered before release day describe a user, late ones do not.
    ``upgraded`` is null while the month is not over on the day before D.
    """
    d = as_date(as_of)
    usable = up_to(events, d).where(event_day().isNotNull() & F.col("user_id").isNotNull() & field("product_id").isNotNull())
    records = distinct_records(usable).select(
        "user_id",
        field("product_id"),
        field("feature_id"),
        event_day().alias("day"),
        F.coalesce(F.col("group_id") == "upgrade", F.lit(False)).alias("is_upgrade"),
        "first_batch_day",
    )
    # One row per release and day that matters for it; the calendar bounds their number.
    releases = release_windows(product_releases).where(F.col("release_date") <= F.lit(d))
    days = releases.withColumn("day", F.explode(F.sequence(F.date_sub("release_date", LOOK_BACK), "window_end")))
    before = (F.col("day") < F.col("release_date")) & (F.col("first_batch_day") < F.col("release_date"))
    then = lambda column: F.when(before, column)
    return (
        records.join(days, ["product_id", "day"])
        .groupBy(*RELEASE_USER, "window_end")
        .agg(
            F.count_if(before).alias("records"),
            # At most 28 days and the product's features.
            F.size(F.collect_set(then(F.col("day")))).cast("long").alias("active_days"),
            F.size(F.collect_set(then(F.nullif("feature_id", F.lit(0))))).cast("long").alias("features"),
            F.count_if(before & F.col("is_upgrade")).alias("upgrades"),
            F.max(then(F.col("day"))).alias("last_active_day"),
            F.bool_or(F.col("is_upgrade") & (F.col("day") >= F.col("release_date"))).alias("upgraded"),
        )
        .where("records > 0")
        .withColumn("upgraded", F.when(F.col("window_end") < F.lit(d), F.col("upgraded")))
        .drop("window_end")
    )


def _inputs(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "log_records": F.log1p("records"),
            "log_upgrades": F.log1p("upgrades"),
            "idle_days": F.datediff("release_date", "last_active_day"),
            "label": F.col("upgraded").cast("double"),
        }
    )


def fit_upgrade_model(features: DataFrame) -> PipelineModel | None:
    """Logistic regression on the users of releases whose month is over; None if there are none."""
    known = _inputs(features.where("upgraded is not null"))
    if known.isEmpty():
        return None
    steps = [VectorAssembler(inputCols=INPUTS, outputCol="inputs"), LogisticRegression(featuresCol="inputs", regParam=0.001)]
    return Pipeline(stages=steps).fit(known)


def rate_users(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Each user's probability to upgrade in the release's first month; null without a model."""
    if model is None:
        return features.select(*RELEASE_USER, F.lit(None).cast("double").alias("upgrade_probability"))
    rated = model.transform(_inputs(features))
    return rated.select(*RELEASE_USER, vector_to_array("probability")[1].alias("upgrade_probability"))


def upgrade_propensity(events: DataFrame, product_releases: DataFrame, as_of: str | dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Rate the users of every release whose first month still runs on D."""
    # The fit and the rating pass over the features several times, the log is read once.
    path = new_run_folder(events.sparkSession, "release-day-features")
    release_day_user_features(events, product_releases, as_of).write.parquet(path)
    features = events.sparkSession.read.parquet(path)
    return rate_users(fit_upgrade_model(features), features.where("upgraded is null"))


def run_release_day_user_features(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    i = Inputs(spark, data_dir)
    return release_day_user_features(i.usage_events(), i.product_releases(), as_of)


def run_upgrade_propensity(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    i = Inputs(spark, data_dir)
    return upgrade_propensity(i.usage_events(), i.product_releases(), as_of)


# What the feature job returns, in DuckDB SQL, for the default run date --------

_D = as_date(DEFAULT_RUN_DATE)

RELEASE_DAY_USER_FEATURES_SQL = f"""
WITH rec AS (SELECT * EXCLUDE (batch_day), min(batch_day) AS known FROM usage_events WHERE batch_day <= {q.d(_D)} GROUP BY ALL),
  r AS (SELECT user_id, {q.PRODUCT_ID} AS product_id, {q.FEATURE_ID} AS feature_id, {q.EVENT_DAY} AS day, group_id, known FROM rec),
  rw AS ({q.RELEASE_WINDOWS}),
  act AS (SELECT rw.product_id, rw.release_id, rw.release_date, rw.window_end, r.user_id, count(*) AS records,
                 count(DISTINCT day) AS active_days, count(DISTINCT nullif(feature_id, 0)) AS features,
                 count(*) FILTER (group_id = 'upgrade') AS upgrades, max(day) AS last_active_day
          FROM r JOIN rw ON r.product_id = rw.product_id AND r.day BETWEEN rw.release_date - 28 AND rw.release_date - 1
           AND r.known < rw.release_date
          WHERE r.user_id IS NOT NULL AND rw.release_date <= {q.d(_D)} GROUP BY ALL)
SELECT product_id, release_id, release_date, user_id, records, active_days, features, upgrades, last_active_day,
       CASE WHEN window_end < {q.d(_D)} THEN EXISTS (
         SELECT 1 FROM r WHERE r.user_id = act.user_id AND r.product_id = act.product_id AND r.group_id = 'upgrade'
           AND r.day BETWEEN act.release_date AND act.window_end) END AS upgraded
FROM act
"""
