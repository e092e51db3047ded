"""Mix sources to target weights, cutting each at an exact word budget.

Within a source, documents stand in a random but repeatable order of hashed
keys.  Running word counts over that order say which documents fit the budget;
a budget above the source's size starts the next epoch from the front.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def source_budgets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: int) -> DataFrame:
    """Target words of each source, from columns source and source_size.

    Sources in code-point order, null last, take the weights in turn and divide
    ``share`` times all words by them.  No target exceeds ``max_epochs`` times
    its source; what is cut off goes to the others by weight.  One level fits
    all: target = min(cap, weight * level).  Sorted by cap per weight, the level
    is the one left after capping every source before the first that stays
    under its cap, so window sums over one row per source find it.
    """
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("weight", F.get(cycle, (F.row_number().over(in_turn) - 1) % len(weights)))
        .withColumn("cap", F.col("source_size") * float(max_epochs))
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) * share - capped) / open_weight)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))
    )


def mix_documents(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
    rows_per_block: int = 200_000,
    row_id: str = "doc_id",
) -> DataFrame:
    """How many words the mix takes from every document, repeats counted.

    Returns doc_id, size (words), source_size, target and taken.  A source's
    taken words add up to its rounded target; the document at the cut is taken
    in part.  Null or empty texts have size 0 and nothing is taken from them; a
    null source is a source of its own; an empty table gives an empty result.
    The same rows and seed always give the same mix.  Running sums go block by
    block over ranges of the hashed key, so a source of any size is shared out.
    Where doc_id may be null or repeated, ``row_id`` names a column that tells the
    rows apart; it is returned as well.
    """
    blocks = docs.count() // rows_per_block + 1
    # A uniform 64-bit key: equal ranges of it hold about as many documents.
    place = (F.col("key").cast("double") / 2.0**64 + 0.5) * blocks
    ids = list(dict.fromkeys(["doc_id", row_id]))
    rows = docs.select(
        *ids,
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        # Rows without a doc_id are dealt out by their text.
        F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), "text")).otherwise(F.xxhash64(F.lit(seed), "doc_id")).alias("key"),
    ).withColumn("block", F.least(F.floor(place), F.lit(blocks - 1)))

    block_sizes = rows.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = block_sizes.select(
        F.col("source").alias("of_source"),
        F.col("block").alias("of_block"),
        F.coalesce(F.sum("block_size").over(earlier), F.lit(0)).alias("block_start"),
    )
    budgets = source_budgets(
        block_sizes.groupBy("source").agg(F.sum("block_size").alias("source_size")), weights, share, max_epochs
    )
    plan = starts.join(budgets, F.col("of_source").eqNullSafe(F.col("source"))).drop("source")

    in_block = (
        Window.partitionBy("source", "block")
        .orderBy("key", *ids, "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    left = budget - epochs * F.col("source_size") - F.col("before")
    return (
        rows.withColumn("in_block", F.sum("size").over(in_block) - F.col("size"))
        .join(plan, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("block") == F.col("of_block")))
        .withColumn("before", F.col("block_start") + F.col("in_block"))
        .select(
            *ids,
            "size",
            "source_size",
            "target",
            (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))).cast("long").alias("taken"),
        )
    )


def repeat_mixed(docs: DataFrame, mix: DataFrame, row_id: str = "doc_id") -> DataFrame:
    """The mixed corpus itself: each document once for every epoch that takes it.

    A document that a budget cuts goes in whole, so a source exceeds its target
    by less than one document.  Documents with nothing taken are left out.
    ``row_id`` is a column of both that is never null and never repeated.
    """
    copies = mix.where("taken > 0").select(
        F.col(row_id).alias("mixed_id"), F.ceil(F.col("taken") / F.col("size")).cast("int").alias("copies")
    )
    nth = F.explode(F.sequence(F.lit(1), copies["copies"])).alias("nth_copy_in_mix")
    mixed = docs.join(copies, docs[row_id] == copies["mixed_id"])
    return mixed.select(*[docs[c] for c in docs.columns], nth).drop("nth_copy_in_mix")


def run_mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by source at weights 3, 1, 2 to one and a half times their words."""
    return mix_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
