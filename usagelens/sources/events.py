"""The raw event log: reading, batch selection, record de-duplication, flattening.

A *record* is a set of rows equal in every column except ``batch_day``: the
same event delivered twice, in one batch or in a later one.  A corrected
re-send differs in some field and is a different record.  De-duplication runs
on the nested columns, before flattening, because flattening would make a NULL
struct and a struct of NULL fields look alike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from usagelens.functions.dates import as_date
from usagelens.functions.parsing import event_time
from usagelens.sources.schemas import RECORD_COLUMNS, USAGE_EVENTS


class MissingBatchError(RuntimeError):
    """A daily batch a run depends on has not been delivered."""


def read_usage_events(spark: SparkSession, path: str) -> DataFrame:
    """The event log under its explicit schema (nested fields matched by name)."""
    return spark.read.schema(USAGE_EVENTS).parquet(path)


# Nested fields the metrics use, as flat names.
NESTED = {
    "has_license": "event_context.has_license",
    "prev_state": "event_context.prev_state",
    "curr_state": "event_context.curr_state",
    "country": "event_context.additional.user.country",
    "timezone": "event_context.additional.user.timezone",
    "os": "event_context.additional.user.OS",
    "product_id": "event_context.additional.product.product_id",
    "build_id": "event_context.additional.product.build_id",
    "license_type": "event_context.additional.product.license_type",
    "runtime_version_id": "event_context.additional.product.runtime_version_id",
    "feature_id": "event_context.additional.product.feature_id",
}

FLAT_COLUMNS = [
    "product",
    "product_version",
    "timestamp_text",
    "group_id",
    "event_id",
    "event_type",
    "user_id",
    "project_id",
    "has_license",
    "prev_state",
    "curr_state",
    "country",
    "timezone",
    "os",
    "product_id",
    "build_id",
    "license_type",
    "runtime_version_id",
    "feature_id",
]


def field(name: str) -> Column:
    """A flat name for a raw column or a nested context field."""
    if name == "timestamp_text":
        return F.col("timestamp").alias(name)
    if name in NESTED:
        return F.col(NESTED[name]).alias(name)
    return F.col(name)


def event_day() -> Column:
    """Calendar day of the parsed event time (NULL when unreadable)."""
    return F.to_date(event_time("timestamp"))


def with_facts(events: DataFrame, *names: str) -> DataFrame:
    """Project the named flat facts; ``event_time`` and ``event_day`` are derived.

    Only the leaves named here are read from Parquet (nested column pruning).
    """
    cols = []
    for n in names:
        if n == "event_time":
            cols.append(event_time("timestamp").alias(n))
        elif n == "event_day":
            cols.append(event_day().alias(n))
        else:
            cols.append(field(n))
    return events.select(*cols)


def up_to(events: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Rows of batches delivered up to and including the run date."""
    return events.where(F.col("batch_day") <= F.lit(as_date(as_of)))


def batches_between(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return events.where(F.col("batch_day").between(F.lit(start), F.lit(end)))


def require_batches(events: DataFrame, start: dt.date, end: dt.date) -> None:
    """Fail before any write when a daily batch in ``start..end`` is missing.

    The check aggregates only ``batch_day`` over the pruned range, so it reads
    one column (or only directory names when the log is partitioned by day).
    """
    present = {
        r["batch_day"]
        for r in batches_between(events, start, end).select("batch_day").distinct().collect()
    }
    expected = {start + dt.timedelta(days=i) for i in range((end - start).days + 1)}
    missing = sorted(expected - present)
    if missing:
        raise MissingBatchError("missing daily batches: " + ", ".join(d.isoformat() for d in missing))


#: Records grouped by one task, at somewhat under 1 KB of memory each.
RECORDS_PER_TASK = 500_000


def distinct_records(events: DataFrame) -> DataFrame:
    """One row per record, nested columns compared by value and NULLs equal.

    ``first_batch_day`` keeps the earliest delivery.  Apply row filters that
    depend on the record's own fields before calling this: they commute with
    de-duplication and shrink the shuffle.

    Nearly all records differ, so rows are dealt out before they are grouped:
    grouping them in each input split first would hold the whole split in memory.
    Large logs are dealt to more tasks than the session's default, so that the records
    one task holds do not grow with the log.
    """
    tasks = -(-events.count() // RECORDS_PER_TASK)
    default = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = events.repartition(tasks, *RECORD_COLUMNS) if tasks > default else events.repartition(*RECORD_COLUMNS)
    return dealt.groupBy(*RECORD_COLUMNS).agg(F.min("batch_day").alias("first_batch_day"))


def flatten_records(records: DataFrame, with_event_time: bool = False, **more: Column) -> DataFrame:
    """Flat columns of de-duplicated records; text is kept exactly as sent.

    ``more`` names further columns, computed from the records before they are flattened.
    """
    cols = [field(n) for n in FLAT_COLUMNS]
    if with_event_time:
        cols.append(event_time("timestamp").alias("event_time"))
    if "first_batch_day" in records.columns:
        cols.append(F.col("first_batch_day"))
    return records.select(*cols, *[c.alias(name) for name, c in more.items()])


# Raw daily files carry no batch_day column; the day is in the file name.
DAILY_FILE_SCHEMA = StructType([f for f in USAGE_EVENTS.fields if f.name != "batch_day"])

# Name of one day's delivery file: the day as YYYYMMDD, then "_events.parquet".
DAILY_FILE_FORMAT = "{day:%Y%m%d}_events.parquet"


def daily_file_paths(root: str, as_of: str | dt.date, days: int = 5) -> list[str]:
    """Paths of the delivery files of days D-(days-1) .. D, oldest first."""
    d = as_date(as_of)
    return [
        f"{root.rstrip('/')}/" + DAILY_FILE_FORMAT.format(day=d - dt.timedelta(days=k))
        for k in range(days - 1, -1, -1)
    ]


def read_daily_files(spark: SparkSession, root: str, as_of: str | dt.date, days: int = 5) -> DataFrame:
    """Read the delivery files of D-(days-1)..D as one event log with batch_day.

    All files are read by one scan under the explicit schema; ``batch_day``
    comes from each file's name.  A missing file raises ``MissingBatchError``
    before anything is computed or written.
    """
    paths = daily_file_paths(root, as_of, days)
    try:
        raw = spark.read.schema(DAILY_FILE_SCHEMA).parquet(*paths)
    except AnalysisException as err:
        raise MissingBatchError(f"missing daily file among {paths}: {err}") from err
    # The day is taken from the path, so a day written as a folder of part
    # files works as well as a single file.
    day_text = F.regexp_extract(F.col("_metadata.file_path"), r"(\d{8})_events\.parquet", 1)
    return raw.withColumn("batch_day", F.try_to_date(day_text, "yyyyMMdd"))
