"""Query named DataFrames with SQL, for jobs clearer as a SQL statement."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, frames: dict[str, DataFrame], sql: str, **args: Any) -> DataFrame:
    """Register ``frames`` as temporary views and run a parameterised statement.

    Parameters are bound by name (``:as_of`` in the text), never pasted into
    it; Catalyst plans the statement exactly as the equivalent DataFrame code.
    """
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or None)
