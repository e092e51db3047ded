"""Tables kept current by the landing stream, one micro-batch at a time.

Handlers read the landed table, which already holds one row per record, so
they skip the whole-row de-duplication shuffle.

Each handler runs after a micro-batch has landed and touches only what that
micro-batch can change: the windows of its new records, or the days a daily run
for its batch days restates.  A replayed micro-batch recomputes the same folders
from the same landed records, so restarts neither lose nor double anything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from usagelens.functions import day_range
from usagelens.plans import activity, adoption, quality
from usagelens.sources.schemas import ADOPTION
from usagelens.sources.tables import read_table, replace_days, write_together
from usagelens.streaming.landing import landed_records, read_landed, run_landing

WINDOW_USERS = StructType(
    [
        StructField("window_start", TimestampNTZType()),
        StructField("product_id", LongType()),
        StructField("user_id", LongType()),
        StructField("records", LongType()),
    ]
)

# Subtracting keeps to the zone-less clock; date_trunc would go through the session's time zone.
HOUR = "event_time - make_dt_interval(0, 0, minute(event_time), extract(SECOND FROM event_time))"
DAY = "CAST(CAST(event_time AS DATE) AS TIMESTAMP_NTZ)"


def refresh_window_counts(spark: SparkSession, landed: str, epoch: int, path: str, window: str) -> None:
    """Add the records of a micro-batch to the counts, replacing an earlier attempt.

    Each micro-batch stores one narrow row per window, product and user in a folder of
    its own.  Late records reach most windows of the past, so counting the touched ones
    anew would go through all of history every time; rows of several micro-batches are
    combined when they are read.  A micro-batch costs what its own records cost.
    """
    added = read_landed(spark, landed).where(F.col("epoch") == epoch)
    (
        activity.record_facts(added, "event_time", "product_id", "user_id", deduplicated=True)
        .groupBy(F.expr(window).alias("window_start"), "product_id", "user_id")
        .agg(F.count("*").alias("records"))
        .write.mode("overwrite")
        .parquet(f"{path}/counts/epoch={epoch}")
    )


def read_window_counts(spark: SparkSession, path: str) -> DataFrame:
    """Users and records of each window and product over everything that was stored."""
    return (
        read_table(spark, f"{path}/counts", WINDOW_USERS)
        .groupBy("window_start", "product_id")
        .agg(F.count_distinct("user_id").alias("active_users"), F.sum("records").alias("records"))
    )


def quarantine_epoch(spark: SparkSession, landed: str, epoch: int, clean: str, quarantine: str) -> None:
    """Flag the records a micro-batch added; clean ones flow on at once.

    Landing has parsed the event times: a record without an event day has none.
    """
    added = read_landed(spark, landed).where(F.col("epoch") == epoch)
    flagged = quality.quarantine_flags(added, F.col("event_day").isNull())
    bad = quality.is_unusable()
    reasons = ["bad_timestamp", "no_user", "no_product", "bad_group"]
    write_together(
        spark,
        {
            f"{clean}/epoch={epoch}": flagged.where(~bad).drop(*reasons),
            f"{quarantine}/epoch={epoch}": flagged.where(bad),
        },
    )


def refresh_adoption_for_batches(
    spark: SparkSession, landed: str, batch_days: list[dt.date], users: DataFrame, path: str, days_back: int = 5
) -> None:
    """Restate daily adoption as the daily runs for ``batch_days``, one after the other, leave it.

    Each run restates its own days, so a day ends as the latest run that covers it
    computes it, and only that is computed.  A day left without rows disappears.
    """
    runs = {}
    for batch_day in sorted(batch_days):
        start, _ = day_range(batch_day, days_back)
        runs |= {start + dt.timedelta(days=i): batch_day for i in range(days_back)}
    if not runs:
        return
    rows = adoption.daily_adoption_for_run_dates(
        landed_records(spark, landed, runs),
        users,
        spark.createDataFrame(list(runs.items()), "value_date date, run_date date"),
    )
    replace_days(spark, rows, path, ADOPTION, list(runs))


def refresh_adoption_for_batch(
    spark: SparkSession, landed: str, batch_day: dt.date, users: DataFrame, path: str, days_back: int = 5
) -> None:
    """Restate daily adoption as the daily run for ``batch_day`` does."""
    refresh_adoption_for_batches(spark, landed, [batch_day], users, path, days_back)


# Whole streaming jobs over a delivery folder ---------------------------------


def stream_daily_active_users(spark: SparkSession, source: str, workdir: str, files_per_trigger: int = 7) -> DataFrame:
    landed, table = f"{workdir}/landed", f"{workdir}/daily_active_users"

    def then(spark, batch, epoch):
        refresh_window_counts(spark, landed, epoch, table, DAY)

    run_landing(spark, source, landed, f"{workdir}/checkpoint", files_per_trigger, then)
    day = F.to_date("window_start").alias("event_day")
    return read_window_counts(spark, table).select(day, "product_id", "active_users", "records")


def stream_hourly_product_events(spark: SparkSession, source: str, workdir: str, files_per_trigger: int = 7) -> DataFrame:
    landed, table = f"{workdir}/landed", f"{workdir}/hourly_product_events"

    def then(spark, batch, epoch):
        refresh_window_counts(spark, landed, epoch, table, HOUR)

    run_landing(spark, source, landed, f"{workdir}/checkpoint", files_per_trigger, then)
    end = (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end")
    return read_window_counts(spark, table).select("window_start", end, "product_id", "records", "active_users")


def stream_quarantine(spark: SparkSession, source: str, workdir: str, files_per_trigger: int = 7) -> DataFrame:
    landed, clean, bad = f"{workdir}/landed", f"{workdir}/clean", f"{workdir}/quarantine"

    def then(spark, batch, epoch):
        quarantine_epoch(spark, landed, epoch, clean, bad)

    run_landing(spark, source, landed, f"{workdir}/checkpoint", files_per_trigger, then)
    return spark.read.parquet(bad).drop("epoch")


def stream_refresh_daily_adoption(
    spark: SparkSession, source: str, workdir: str, users: DataFrame, files_per_trigger: int = 7
) -> DataFrame:
    landed, table = f"{workdir}/landed", f"{workdir}/new_user_adoption"

    def then(spark, batch, epoch):
        days = [r[0] for r in batch.select("batch_day").distinct().collect()]
        refresh_adoption_for_batches(spark, landed, days, users, table)

    run_landing(spark, source, landed, f"{workdir}/checkpoint", files_per_trigger, then)
    return read_table(spark, table, ADOPTION.schema)
