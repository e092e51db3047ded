"""Exact top-k per group without funnelling a large group into one task.

A plain ``row_number()`` window sorts every member of a group in one task; a
group holding a third of the data would then be one enormous task.  Instead
the members are spread over ``salts`` sub-groups, each keeps its own top k,
and a final window ranks at most ``salts * k`` survivors per group.  The
result is exact because the global top k lies inside the union of the
sub-groups' top k, and the ordering is a total order (ties broken by key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_by: str,
    salts: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k per group by ``order``; ``salt_by`` spreads a group."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_by)), F.lit(salts)))
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = (
        salted.withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= k)
        .drop("_local", "_salt")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
