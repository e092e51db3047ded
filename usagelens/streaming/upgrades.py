"""Daily upgrade counts per release, closed after a lateness bound.

Unlike the landing-based refreshes, this job keeps its state in Spark's state
store: an event-time watermark trails the latest event seen by ``lateness``;
a day's row is emitted once the watermark passes the day's end and is never
revised, and records older than the watermark are ignored.  State is bounded
by the open days, however long the stream runs.

Structured Streaming watermarks need a zone-aware timestamp, so each event
day (taken on the zone-less clock) is mapped to its midnight in the session
time zone, and mapped back to a date on output.  Rows are grouped by that
day column itself rather than by a time window, whose buckets are aligned
to UTC and would shift day labels in other zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from usagelens.functions import event_time
from usagelens.sources.dimensions import release_window_days, release_windows
from usagelens.sources.events import field
from usagelens.streaming.landing import read_batches_stream


def upgrade_counts_stream(stream: DataFrame, product_releases: DataFrame, lateness: str = "5 days") -> DataFrame:
    """Streaming plan: distinct upgrading users per day and open release."""
    day_start = F.to_date(event_time("timestamp")).cast("timestamp")
    ups = stream.where((F.col("group_id") == "upgrade") & field("product_id").isNotNull()).select(
        field("product_id"),
        "user_id",
        day_start.alias("day_start"),
    ).where(F.col("day_start").isNotNull() & F.col("user_id").isNotNull())
    days = release_window_days(release_windows(product_releases)).select(
        "product_id", "release_id", "release_date", F.col("day").cast("timestamp").alias("day_start")
    )
    matched = ups.join(days, ["product_id", "day_start"])
    return (
        matched.withWatermark("day_start", lateness)
        .dropDuplicates(["day_start", "product_id", "release_id", "release_date", "user_id"])
        .groupBy("day_start", "product_id", "release_id", "release_date")
        .agg(F.count("*").alias("users"))
        .select(
            F.to_date("day_start").alias("event_day"),
            "product_id",
            "release_id",
            "release_date",
            "users",
        )
    )


def start_upgrade_counts(
    spark: SparkSession,
    source: str,
    product_releases: DataFrame,
    output: str,
    checkpoint: str,
    lateness: str = "5 days",
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Append closed days to a Parquet folder; progress lives in ``checkpoint``."""
    plan = upgrade_counts_stream(read_batches_stream(spark, source, files_per_trigger), product_releases, lateness)
    return (
        plan.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
