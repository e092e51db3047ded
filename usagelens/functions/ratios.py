"""Ratios of counts.

``ratio`` is real division; ``truncated_ratio`` reproduces integer division of
the original PostgreSQL marts.  Both give NULL for a zero or NULL divisor and
never raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def truncated_ratio(numerator: Column, denominator: Column) -> Column:
    # Counts are never negative, so truncation of the exact quotient is a floor.
    return F.try_divide(numerator.cast("long"), denominator.cast("long")).cast("long").cast("double")
