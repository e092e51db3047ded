"""Explicit schemas for the raw inputs and the six layer tables.

Inputs are read with these schemas rather than inferred, so nested fields are
matched by name whatever order the writer used, and a drifting file fails
loudly instead of changing types silently.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _s(name, dtype):
    return StructField(name, dtype, True)


USER_CONTEXT = StructType([_s("country", StringType()), _s("timezone", StringType()), _s("OS", StringType())])

PRODUCT_CONTEXT = StructType(
    [
        _s("product_id", LongType()),
        _s("build_id", LongType()),
        _s("license_type", StringType()),
        _s("runtime_version_id", LongType()),
        _s("feature_id", LongType()),
    ]
)

EVENT_CONTEXT = StructType(
    [
        _s("has_license", BooleanType()),
        _s("prev_state", StringType()),
        _s("curr_state", StringType()),
        _s("additional", StructType([_s("user", USER_CONTEXT), _s("product", PRODUCT_CONTEXT)])),
    ]
)

# Raw event log: one row per delivered record, batch_day is the delivery day.
USAGE_EVENTS = StructType(
    [
        _s("product", StringType()),
        _s("product_version", StringType()),
        _s("timestamp", StringType()),
        _s("group_id", StringType()),
        _s("event_id", LongType()),
        _s("event_type", StringType()),
        _s("user_id", LongType()),
        _s("project_id", LongType()),
        _s("event_context", EVENT_CONTEXT),
        _s("batch_day", DateType()),
    ]
)

# Columns that identify a record: everything except the delivery day.
RECORD_COLUMNS = [f.name for f in USAGE_EVENTS.fields if f.name != "batch_day"]

APP_USERS = StructType([_s("user_id", LongType()), _s("sign_in_date", StringType()), _s("user_login", StringType())])

PRODUCT_RELEASES = StructType(
    [_s("release_id", StringType()), _s("product_id", LongType()), _s("release_date", StringType())]
)

FEATURE_RELEASES = StructType(
    [
        _s("feature_release_id", LongType()),
        _s("product_id", LongType()),
        _s("feature_id", LongType()),
        _s("release_date", StringType()),
    ]
)

# Core layer (daily) ---------------------------------------------------------

CORE_FEATURE_COHORTS = StructType(
    [
        _s("user_id", LongType()),
        _s("product", StringType()),
        _s("feature_id", LongType()),
        _s("day_zero_dt", DateType()),
        _s("day_seven_entry", DateType()),
    ]
)

CORE_NEW_USER_ADOPTION = StructType(
    [
        _s("value_date", DateType()),
        _s("product", StringType()),
        _s("feature_id", LongType()),
        _s("number_of_users_use_feature", LongType()),
        _s("number_of_new_users", LongType()),
    ]
)

CORE_RELEASE_UPGRADES = StructType(
    [
        _s("value_date", DateType()),
        _s("product", StringType()),
        _s("release_id", StringType()),
        _s("number_of_users_upgraded_version", LongType()),
        _s("number_of_users", LongType()),
    ]
)

# User-grain daily tables the distinct-user monthly shares are built from.
CORE_ADOPTION_USER_DAYS = StructType(
    [
        _s("value_date", DateType()),
        _s("product", StringType()),
        _s("feature_id", LongType()),
        _s("user_id", LongType()),
        _s("number_of_new_users", LongType()),
    ]
)

CORE_UPGRADE_USER_DAYS = StructType(
    [
        _s("value_date", DateType()),
        _s("product", StringType()),
        _s("release_id", StringType()),
        _s("user_id", LongType()),
        _s("number_of_users", LongType()),
    ]
)

# Users of a product on one day as a mergeable sketch.
CORE_USER_SKETCHES = StructType([_s("day", DateType()), _s("product_id", LongType()), _s("users", BinaryType())])

# Mart layer (monthly) -------------------------------------------------------

MART_FEATURE_RETENTION = StructType(
    [
        _s("value_date", DateType()),
        _s("product", StringType()),
        _s("feature_id", LongType()),
        _s("retention_rate", DoubleType()),
        _s("retention_rate_diff", DoubleType()),
    ]
)

MART_NEW_USER_ADOPTION = StructType(
    [
        _s("value_date", DateType()),
        _s("product", StringType()),
        _s("feature_id", LongType()),
        _s("fraction_of_new_feature_users", DoubleType()),
    ]
)

MART_RELEASE_UPGRADES = StructType(
    [
        _s("value_date", DateType()),
        _s("product", StringType()),
        _s("release_id", StringType()),
        _s("fraction_of_users_upgraded_version", DoubleType()),
    ]
)


class LayerTable:
    """A published table: its layer, name, schema and the partition column."""

    def __init__(self, layer: str, name: str, schema: StructType, partition: str):
        self.layer = layer
        self.name = name
        self.schema = schema
        self.partition = partition

    @property
    def qualified_name(self) -> str:
        return f"{self.layer}.{self.name}"


COHORTS = LayerTable("core", "feature_retention_rate", CORE_FEATURE_COHORTS, "day_zero_dt")
ADOPTION = LayerTable("core", "number_of_new_users_use_feature", CORE_NEW_USER_ADOPTION, "value_date")
UPGRADES = LayerTable("core", "number_of_users_upgraded_in_one_month", CORE_RELEASE_UPGRADES, "value_date")
RETENTION_MART = LayerTable("mart", "feature_retention_rate", MART_FEATURE_RETENTION, "value_date")
ADOPTION_MART = LayerTable("mart", "fraction_of_new_users_use_feature", MART_NEW_USER_ADOPTION, "value_date")
UPGRADE_MART = LayerTable("mart", "fraction_of_users_upgraded_in_one_month", MART_RELEASE_UPGRADES, "value_date")
ADOPTION_USER_DAYS = LayerTable("core", "new_user_feature_days", CORE_ADOPTION_USER_DAYS, "value_date")
UPGRADE_USER_DAYS = LayerTable("core", "release_upgrade_user_days", CORE_UPGRADE_USER_DAYS, "value_date")
USER_SKETCHES = LayerTable("core", "daily_user_sketches", CORE_USER_SKETCHES, "day")

LAYER_TABLES = [COHORTS, ADOPTION, UPGRADES, RETENTION_MART, ADOPTION_MART, UPGRADE_MART]
