"""Locates the input tables stored in a data folder as ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.sources import dimensions, events
from usagelens.sources.schemas import (
    CORE_FEATURE_COHORTS,
    CORE_NEW_USER_ADOPTION,
    CORE_RELEASE_UPGRADES,
)


class Inputs:
    """Readers for the tables of one data folder, under explicit schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def usage_events(self) -> DataFrame:
        return events.read_usage_events(self.spark, self.path("usage_events"))

    def app_users(self) -> DataFrame:
        return dimensions.read_app_users(self.spark, self.path("app_users"))

    def product_releases(self) -> DataFrame:
        return dimensions.read_product_releases(self.spark, self.path("product_releases"))

    def feature_releases(self) -> DataFrame:
        return dimensions.read_feature_releases(self.spark, self.path("feature_releases"))

    def core_feature_cohorts(self) -> DataFrame:
        return self.spark.read.schema(CORE_FEATURE_COHORTS).parquet(self.path("core_feature_cohorts"))

    def core_new_user_adoption(self) -> DataFrame:
        return self.spark.read.schema(CORE_NEW_USER_ADOPTION).parquet(self.path("core_new_user_adoption"))

    def core_release_upgrades(self) -> DataFrame:
        return self.spark.read.schema(CORE_RELEASE_UPGRADES).parquet(self.path("core_release_upgrades"))
