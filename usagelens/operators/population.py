"""User populations used as denominators.

"New users" of an event month m are the user rows registered from the first
day of m-1 up to the earlier of m's last day and D-1.  A registration day s
therefore makes a user new in at most two months, month(s) and month(s)+1, so
eligibility becomes an equi-join key (user_id, month) instead of a range join
against the whole user table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions.dates import as_date, month_start


def _registered_before(users: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows with a user id and a readable registration day before D."""
    return users.where(
        F.col("user_id").isNotNull()
        & F.col("sign_in_date").isNotNull()
        & (F.col("sign_in_date") < F.lit(as_of))
    )


def _eligible_months() -> Column:
    m = month_start("sign_in_date")
    return F.explode(F.array(m, F.add_months(m, 1)))


def new_user_months(typed_users: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Distinct (user_id, month) pairs: the user counts as new in that month."""
    d = as_date(as_of)
    return (
        _registered_before(typed_users, d)
        .select("user_id", _eligible_months().alias("month"))
        .distinct()
    )


def new_user_counts(typed_users: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per month: qualifying user rows (repeats included) and distinct ids.

    One row per month that has any new user; bounded by the calendar span.
    """
    d = as_date(as_of)
    return (
        _registered_before(typed_users, d)
        .select("user_id", _eligible_months().alias("month"))
        .groupBy("month")
        .agg(F.count("*").alias("new_user_rows"), F.count_distinct("user_id").alias("new_users"))
    )


def total_users(users: DataFrame) -> Column:
    """Scalar subquery: user rows with a non-NULL id, repeats included.

    Catalyst evaluates it once and inlines the value, so no join is needed to
    attach a global total to every output row.
    """
    return users.select(F.count("user_id")).scalar()
