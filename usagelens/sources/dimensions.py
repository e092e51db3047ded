"""Dimension snapshots: users and the two release calendars.

Release calendars are small lookup tables.  Joins against them carry no
broadcast hint: the planner broadcasts a side only when its estimated size
(from file statistics, re-measured at run time by adaptive execution) is
under ``spark.sql.autoBroadcastJoinThreshold``, and falls back to a shuffle
join when a calendar grows past it.  The user snapshot grows with the data
and is never forced into a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.functions.dates import release_window_end
from usagelens.functions.parsing import iso_date
from usagelens.sources.schemas import APP_USERS, FEATURE_RELEASES, PRODUCT_RELEASES

def read_app_users(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(APP_USERS).parquet(path)


def read_product_releases(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PRODUCT_RELEASES).parquet(path)


def read_feature_releases(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEATURE_RELEASES).parquet(path)


def typed_users(users: DataFrame) -> DataFrame:
    """User snapshot with registration text read as a date; every row kept."""
    return users.select(
        "user_id",
        iso_date("sign_in_date").alias("sign_in_date"),
        "user_login",
    )


def release_calendar(product_releases: DataFrame, feature_releases: DataFrame) -> DataFrame:
    """Both release calendars as one typed list, repeats kept."""
    products = product_releases.select(
        F.lit("product").alias("kind"),
        F.col("release_id"),
        F.lit(None).cast("long").alias("feature_release_id"),
        F.col("product_id"),
        F.lit(None).cast("long").alias("feature_id"),
        iso_date("release_date").alias("release_date"),
    )
    features = feature_releases.select(
        F.lit("feature").alias("kind"),
        F.lit(None).cast("string").alias("release_id"),
        F.col("feature_release_id"),
        F.col("product_id"),
        F.col("feature_id"),
        iso_date("release_date").alias("release_date"),
    )
    return products.unionByName(features)


def released_features(feature_releases: DataFrame) -> DataFrame:
    """Each released feature with its earliest readable release day."""
    return (
        feature_releases.select("feature_id", iso_date("release_date").alias("release_day"))
        .where(F.col("feature_id").isNotNull() & F.col("release_day").isNotNull())
        .groupBy("feature_id")
        .agg(F.min("release_day").alias("release_day"))
    )


def release_windows(product_releases: DataFrame, months: int = 1) -> DataFrame:
    """Distinct dated product releases with the last day of their first month."""
    return (
        product_releases.select("product_id", "release_id", iso_date("release_date").alias("release_date"))
        .where(F.col("release_date").isNotNull() & F.col("product_id").isNotNull())
        .distinct()
        .withColumn("window_end", release_window_end("release_date", months))
    )


def release_window_days(windows: DataFrame) -> DataFrame:
    """One row per release and day of its window.

    Turns the interval join "event day between release and window end" into
    an equi-join on (product_id, day).  Its size is releases x window length,
    fixed by the calendar, never by the event volume.
    """
    return windows.withColumn(
        "day", F.explode(F.sequence(F.col("release_date"), F.col("window_end")))
    )
