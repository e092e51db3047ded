"""User sessions kept current from the landing stream, late records included.

A session is a maximal run of one user's records in one product where each
record follows the previous by at most the gap (30 minutes).  A late record can
extend a session, move it to another day or join two of them, so no finished
session is stored.  Each micro-batch stores what it adds: its records combined
per user, product and gap-wide stretch of the clock, in a folder of its own that
a replay overwrites.  Sessions are chained from those rows when they are read.
A micro-batch therefore costs what its own records cost, whatever came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from usagelens.plans.activity import chain_stretches, session_records, session_stretches
from usagelens.sources.schemas import RECORD_COLUMNS
from usagelens.sources.tables import read_table
from usagelens.streaming.landing import read_landed, run_landing

STRETCHES_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("product_id", LongType()),
        StructField("stretch", LongType()),
        StructField("session_start", TimestampNTZType()),
        StructField("session_end", TimestampNTZType()),
        StructField("records", LongType()),
    ]
)


def store_stretches(spark: SparkSession, landed: str, epoch: int, path: str, gap_minutes: int = 30) -> None:
    """Store the stretches of the records a micro-batch landed, replacing an earlier attempt."""
    added = read_landed(spark, landed).where(F.col("epoch") == epoch)
    records = session_records(
        added.select(*RECORD_COLUMNS, F.col("first_batch_day").alias("batch_day")), deduplicated=True
    )
    session_stretches(records, gap_minutes).write.mode("overwrite").parquet(f"{path}/epoch={epoch}")


def read_sessions(spark: SparkSession, path: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions over everything that was stored, read with the gap it was stored with."""
    stretches = (
        read_table(spark, path, STRETCHES_SCHEMA)
        .groupBy("user_id", "product_id", "stretch")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("records").alias("records"),
        )
    )
    return chain_stretches(stretches, gap_minutes)


def stream_user_sessions(spark: SparkSession, source: str, workdir: str, files_per_trigger: int = 14) -> DataFrame:
    landed, stretches = f"{workdir}/landed", f"{workdir}/session_stretches"

    def then(spark, batch, epoch):
        store_stretches(spark, landed, epoch, stretches)

    run_landing(spark, source, landed, f"{workdir}/checkpoint", files_per_trigger, then)
    return read_sessions(spark, stretches)
