"""Delivered batches stored once by event day.

Records reach the log in daily batches, but jobs ask for event days, and late
records spread a day over weeks of batches.  The store keeps each batch's records
in one folder per event day, so a job that restates five days opens five folders
instead of the whole log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from usagelens.sources.events import event_day
from usagelens.sources.schemas import USAGE_EVENTS
from usagelens.sources.tables import read_table

STORED = StructType([*USAGE_EVENTS.fields, StructField("event_day", DateType())])
BATCHES = StructType([StructField("batch_day", DateType())])


class EventStore:
    """The store below ``root``; it has one writer at a time.

    A run that stops between storing batches and noting them stores them again next
    time.  Their records then repeat, which the log's readers cope with anyway.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/records"
        self.batches_path = f"{root}/batches"

    def batches(self) -> set[dt.date]:
        """Batch days stored so far."""
        return {r[0] for r in read_table(self.spark, self.batches_path, BATCHES).distinct().collect()}

    def add(self, events: DataFrame, before: dt.date, first_day: dt.date | None = None) -> None:
        """Store the batches of ``events`` delivered before a day, unless they are stored already.

        Rows without a readable event time stay out, and so do those of event days
        before ``first_day``, where the caller will never ask for them.
        """
        due = events.where(F.col("batch_day") < F.lit(before))
        new = sorted({r[0] for r in due.select("batch_day").distinct().collect()} - self.batches())
        if not new:
            return
        rows = due.where(F.col("batch_day").isin(new)).withColumn("event_day", event_day()).where("event_day is not null")
        if first_day:
            rows = rows.where(F.col("event_day") >= F.lit(first_day))
        rows.hint("rebalance", "event_day").write.mode("append").partitionBy("event_day").parquet(self.path)
        self.spark.createDataFrame([(b,) for b in new], BATCHES).coalesce(1).write.mode("append").parquet(self.batches_path)

    def read(self) -> DataFrame:
        """Everything stored, with ``event_day``; filters on it open only the folders of those days."""
        return read_table(self.spark, self.path, STORED)
