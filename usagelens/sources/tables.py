"""Published tables: partitioned Parquet folders with fixed schemas.

Tables are addressed by path and always read with their schema constant, so an
absent or empty table reads as an empty typed DataFrame.  Replacing a range of
days (or months) follows three steps:

1. compute the new rows inside one overwrite job: Spark's dynamic partition
   overwrite writes them to a staging folder and moves partitions into place
   only when the job commits, so a failed computation leaves the table as it
   was;
2. the partitions that received rows are replaced at that commit;
3. overwrite every in-range partition that received no rows with an empty
   result, so a day whose events were all withdrawn disappears.

Replacement is repeatable (running it twice gives the same table) but not
atomic across partitions, so a table has one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from usagelens.sources.schemas import LayerTable


def shared_scratch(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, ``spark.checkpoint.dir``.

    Jobs stage intermediate tables and checkpoints below it.  When the session
    names none, a new folder below the warehouse, which executors share too, is
    chosen.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch-{uuid.uuid4().hex[:12]}"
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        # checkpoint() uses the context's folder; point it at the same place.
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder path under the shared scratch folder."""
    return f"{shared_scratch(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(warehouse: str, table: LayerTable) -> str:
    return f"{warehouse.rstrip('/')}/{table.layer}/{table.name}"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a published table; an absent one is an empty typed DataFrame.

    Columns come back in schema order (Spark puts partition columns last).
    """
    try:
        return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("binaryFile").load(path).limit(0).collect()
        return True
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def create_table(spark: SparkSession, path: str, table: LayerTable) -> bool:
    """Create an empty typed table when absent; an existing one is left alone."""
    if table_exists(spark, path):
        return False
    # A file without rows in one partition folder, so that any reader finds the schema.
    kind = table.schema[table.partition].dataType
    rest = StructType([f for f in table.schema.fields if f.name != table.partition])
    if not isinstance(kind, DateType):
        raise ValueError(f"{table.qualified_name} is not partitioned by a date")
    spark.createDataFrame([], rest).coalesce(1).write.mode("errorifexists").parquet(f"{path}/{table.partition}=1970-01-01")
    return True


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema``, in its order, cast to its types (safe casts only)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, path: str, table: LayerTable, mode: str = "overwrite") -> None:
    """Write a whole table, one folder per partition value.

    The rebalance hint lets adaptive execution split a heavy day into several
    files and merge light ones, instead of one task per partition value.
    """
    ordered = conform(df, table.schema)
    (
        ordered.hint("rebalance", table.partition)
        .write.mode(mode)
        .partitionBy(table.partition)
        .parquet(path)
    )


def write_together(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Overwrite several small tables at once, by path.

    One of them seldom keeps all cores busy; jobs started by separate threads share them.
    All writes have ended when this returns or raises.
    """
    with ThreadPoolExecutor(len(tables)) as pool:
        jobs = [
            pool.submit(inheritable_thread_target(spark)(rows.write.mode("overwrite").parquet), path)
            for path, rows in tables.items()
        ]
    for job in jobs:
        job.result()


def _covers(values: set, start: dt.date, end: dt.date) -> bool:
    """True when every day (or month start) of ``start..end`` is in ``values``."""
    if start.day == 1 and end.day == 1 and all(v.day == 1 for v in values):
        months = set()
        m = start
        while m <= end:
            months.add(m)
            m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        return months <= values
    return all(start + dt.timedelta(days=i) in values for i in range((end - start).days + 1))


def replace_range(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    table: LayerTable,
    start: dt.date,
    end: dt.date,
) -> None:
    """Replace the partitions ``start..end`` of a table with ``rows``.

    Rows outside the range are rejected (dropped) so that a replacement never
    touches a partition outside it.
    """
    inside = F.col(table.partition).between(F.lit(start), F.lit(end))
    _replace(spark, rows, path, table, inside, lambda kept: _covers(kept, start, end))


def replace_days(spark: SparkSession, rows: DataFrame, path: str, table: LayerTable, days: list[dt.date]) -> None:
    """Replace single partitions of a table with ``rows``; all others stay as they are."""
    if days:
        _replace(spark, rows, path, table, F.col(table.partition).isin(days), lambda kept: kept >= set(days))


def _replace(
    spark: SparkSession, rows: DataFrame, path: str, table: LayerTable, inside: Column, covers: Callable[[set], bool]
) -> None:
    col = table.partition
    in_range = conform(rows, table.schema).where(inside).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Steps 1 and 2: the overwrite job writes to a staging folder and
        # swaps partitions in only when every task has succeeded.
        (
            in_range.hint("rebalance", col)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(col)
            .parquet(path)
        )
        kept = {r[0] for r in in_range.select(col).distinct().collect()}
    finally:
        in_range.unpersist()

    # Step 3: empty the in-range partitions the new result no longer has.
    # Both lists are bounded by the calendar, not by the data.
    if covers(kept):
        return
    current = read_table(spark, path, table.schema)
    stale = [r[0] for r in current.where(inside).select(col).distinct().collect() if r[0] not in kept]
    empty = spark.createDataFrame([], table.schema).drop(col)
    for value in stale:
        empty.write.mode("overwrite").parquet(f"{path}/{col}={value.isoformat()}")


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    num_partitions: int = 8,
) -> None:
    """Append a table to a relational database over JDBC, in batches.

    ``num_partitions`` caps the concurrent connections opened against the
    database; each writes ``batch_size`` rows per round trip.  The target
    table is created from the DataFrame's schema when absent.
    """
    (
        df.coalesce(num_partitions)
        .write.mode("append")
        .option("batchsize", batch_size)
        .option("numPartitions", num_partitions)
        .jdbc(url, table, properties=properties or {})
    )
