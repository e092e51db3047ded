"""Sharding by jump consistent hashing.

A document's shard follows from its key and the number of shards alone, with no
ring table.  With one shard more, about one document in ``shards + 1`` moves,
and only into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard in ``0..shards-1`` of each 64-bit key."""
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(state), dtype=np.int64)
    jump = np.zeros(len(state), dtype=np.int64)
    active = np.arange(len(state))
    while active.size:
        shard[active] = jump[active]
        state[active] = state[active] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[active] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        jump[active] = ((shard[active] + 1) * (2.0**31 / draw)).astype(np.int64)
        active = active[jump[active] < shards]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a key column of any type; equal keys, nulls included, share a shard."""

    @F.pandas_udf("int")
    def assign(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(), shards))

    return assign(F.xxhash64(key))


def shard_documents(docs: DataFrame, shards: int, rows_per_block: int = 200_000) -> DataFrame:
    """Shard and slot of every document, by ``doc_id``.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law,
    shard, slot and grown_shard (its shard once one more is appended).  A null
    text counts as empty.  Slots number each shard's documents from 0 without
    gaps, in a fixed pseudo-random order; repeated rows get slots of their own.
    A shard is numbered in blocks of about ``rows_per_block`` documents, so no
    task sees a whole shard.  An empty table gives an empty result.
    """
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"))
    blocks = docs.count() // (rows_per_block * shards) + 1
    placed = rows.select(
        "*",
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(blocks)).alias("block"),
    )
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "block")
        .count()
        .select("shard", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first_slot"))
    )
    in_block = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")
    return (
        placed.withColumn("rank", F.row_number().over(in_block))
        .join(starts, ["shard", "block"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("key").alias("law"),
            "shard",
            (F.col("first_slot") + F.col("rank") - 1).cast("long").alias("slot"),
            "grown_shard",
        )
    )


def run_shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards."""
    return shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), shards=8)
