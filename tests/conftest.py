"""Shared fixtures: one local Spark session and the stored test tables.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) and the small
``odd`` copy comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "usage_events",
    "app_users",
    "product_releases",
    "feature_releases",
    "core_feature_cohorts",
    "core_new_user_adoption",
    "core_release_upgrades",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="usagelens-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("usagelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> pd.DataFrame:
    """Run a statement in DuckDB; dates stay dates, as in Spark's output."""
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None):
    """Multiset equality of a Spark result and a pandas frame, NULL-aware."""
    got = spark_df.toPandas()
    cols = columns or list(expected.columns)
    assert list(got.columns) == cols, f"columns {list(got.columns)} != {cols}"
    g, e = _rows(got), _rows(expected)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= 1e-9 * max(1.0, abs(y)), (a, b)
            else:
                assert x == y or (x != x and y != y), (a, b)
