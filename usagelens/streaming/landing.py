"""Land each distinct event record exactly once as daily batches stream in.

The stream source is a folder that receives one Parquet file set per
delivery batch.  ``foreachBatch`` lands every micro-batch:

* records are de-duplicated inside the micro-batch (earliest batch day kept);
* records already landed by earlier micro-batches are dropped.  Every landed
  record carries a 64-bit fingerprint, so only that narrow column is compared
  with history, and full rows only where fingerprints match;
* the new records are written to a folder named after the micro-batch id,
  overwriting it.  If a micro-batch fails half-way and is replayed after a
  restart, Spark gives it the same id and the same input, and the replay
  replaces the half-written folder: no record is lost or doubled.

Stream progress lives in the checkpoint folder; the landed table is what
downstream refreshes read instead of rescanning raw deliveries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from usagelens.functions import event_time
from usagelens.sources.events import flatten_records
from usagelens.sources.schemas import RECORD_COLUMNS, USAGE_EVENTS
from usagelens.sources.tables import read_table

# Rows lie in one folder per micro-batch, sorted by event day inside each file, so
# that readers of a few days skip the rest without a folder for each day.
LANDED = StructType(
    USAGE_EVENTS.fields
    + [
        StructField("first_batch_day", DateType()),
        StructField("event_day", DateType()),
        StructField("fingerprint", LongType()),
        StructField("epoch", LongType()),
    ]
)


def read_batches_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """The delivery folder as a stream, oldest files first."""
    return (
        spark.readStream.schema(USAGE_EVENTS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(source)
    )


def read_landed(spark: SparkSession, landed: str) -> DataFrame:
    """Landed records: the raw record columns plus ``first_batch_day``.

    An absent landed table reads as empty.
    """
    return read_table(spark, landed, LANDED)


def landed_records(spark: SparkSession, landed: str, event_days=None) -> DataFrame:
    """Landed records shaped like the raw log, ``batch_day`` = first delivery.

    ``event_days`` restricts the read to records of those days.
    """
    df = read_landed(spark, landed)
    if event_days is not None:
        df = df.where(F.col("event_day").isin(list(event_days)))
    return df.select(*RECORD_COLUMNS, F.col("first_batch_day").alias("batch_day"))


def _day_filter(days: list) -> F.Column:
    known = [d for d in days if d is not None]
    cond = F.col("event_day").isin(known) if known else F.lit(False)
    return cond | F.col("event_day").isNull() if None in days else cond


def land_batch(spark: SparkSession, batch: DataFrame, epoch: int, landed: str) -> None:
    """Land the records of one micro-batch that no earlier micro-batch landed.

    Equal records have equal fingerprints, but not the other way round.  So the
    fingerprints find the rows that may repeat another, in the micro-batch or in
    history, and only those, usually few, are grouped and compared column by column.
    All others are written as they come, without a shuffle.
    """
    root = landed.rstrip("/")
    rows = batch.select(
        *RECORD_COLUMNS,
        F.col("batch_day").alias("first_batch_day"),
        F.to_date(event_time("timestamp")).alias("event_day"),
        F.xxhash64(*RECORD_COLUMNS).alias("fingerprint"),
    )
    # Plans over a stream keep the default number of tasks, however small a micro-batch
    # is.  Plans over stored files are fitted to their size.
    incoming = _store(spark, rows.select("event_day", "fingerprint"), f"{root}/_incoming")
    days = [r[0] for r in incoming.select("event_day").distinct().collect()]
    earlier = read_landed(spark, root).where((F.col("epoch") < epoch) & _day_filter(days))
    place = ["epoch", "event_day"]
    known = earlier.select("fingerprint", *place).join(incoming.select("fingerprint"), "fingerprint", "left_semi")
    twice = incoming.groupBy("fingerprint").count().where("count > 1").select("fingerprint")
    found = _store(spark, known.unionByName(twice, allowMissingColumns=True), f"{root}/_shared")
    shared = found.select("fingerprint").distinct()
    repeats = shared.join(rows, "fingerprint")
    # One row per earlier micro-batch and event day.
    places = found.where("epoch is not null").select(*place).distinct().collect()
    if places:
        there = F.col("epoch").isin(list({r.epoch for r in places})) & _day_filter(list({r.event_day for r in places}))
        seen = earlier.where(there).join(shared, "fingerprint", "left_semi").select("fingerprint", *RECORD_COLUMNS)
        same = repeats["fingerprint"] == seen["fingerprint"]
        for c in RECORD_COLUMNS:
            same = same & repeats[c].eqNullSafe(seen[c])
        repeats = repeats.join(seen, same, "left_anti")
    (
        repeats.groupBy(*RECORD_COLUMNS, "event_day", "fingerprint")
        .agg(F.min("first_batch_day").alias("first_batch_day"))
        .unionByName(rows.join(shared, "fingerprint", "left_anti"))
        .sortWithinPartitions("event_day")
        .write.mode("overwrite")
        .parquet(f"{root}/epoch={epoch}")
    )


def _store(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Rows of the current micro-batch in a working table, which the next one overwrites."""
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_landing(
    spark: SparkSession,
    source: str,
    landed: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    then: Callable[[SparkSession, DataFrame, int], None] | None = None,
) -> None:
    """Land every file present, micro-batch by micro-batch, and return.

    ``then(spark, batch, epoch)`` runs after each micro-batch has landed (for
    example to refresh tables it affects).  If it or the landing fails, the
    error is raised here and the next run with the same checkpoint starts with
    the micro-batch that failed.
    """

    def process(batch: DataFrame, epoch: int) -> None:
        land_batch(spark, batch, epoch, landed)
        if then is not None:
            then(spark, batch, epoch)

    (
        read_batches_stream(spark, source, files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def landed_flat(spark: SparkSession, landed: str) -> DataFrame:
    """Landed records as flat columns with their first delivery day."""
    return flatten_records(read_landed(spark, landed).select(*RECORD_COLUMNS, "first_batch_day"))
