"""Find benchmark passages in training documents with a positional inverted index.

The index lists the positions of terms in the documents.  Only lists that a
benchmark phrase needs are made: those of its two rarest terms.  Subtracting a
term's offset in the phrase from its positions gives the places where the
phrase may start; places that both lists name are then compared word by word.
Only documents with such places leave the task that reads them.  Everything runs
as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.storage import broadcast_if_small, save

#: Runs of digits, ASCII letters in lower case and characters beyond ASCII.
#: Java matches a class that names its characters many times faster than one that excludes the others.
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
#: The same with capitals, to count words without changing the text.
ANY_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Words of a text after lower-casing A-Z; other capitals stay as they are."""
    lowered = F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, UPPER, UPPER.lower())).otherwise(F.lower(text))
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def phrases(items: DataFrame, window: int) -> DataFrame:
    """Every run of ``window`` words of each item, or all words of a shorter item: item, terms."""
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1))))
    return (
        items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words(F.col("text")).alias("words"))
        .where("size(words) > 0")
        .select("item", "words", start.alias("start"))
        .select("item", F.slice("words", F.col("start"), F.lit(window)).alias("terms"))
        .distinct()
    )


def row_key() -> Column:
    """Names a document by id and text: ids may be null or repeated, and equal rows have equal matches."""
    return F.xxhash64("doc_id", "text")


def candidate_places(docs: DataFrame, wanted: DataFrame, slop: int) -> DataFrame:
    """Places where a phrase may start, per document: row_key, places (start, item, terms)."""
    positions = docs.select(row_key().alias("row_key"), F.posexplode(words(F.col("text"))).alias("position", "term"))
    spots = wanted.select("item", "terms", F.posexplode("terms").alias("offset", "term"))

    vocabulary = broadcast_if_small(spots.select("term").distinct())
    frequency = save(positions.select("term").join(vocabulary, "term").groupBy("term").count(), "term-frequency")

    # A phrase with a term that no document has cannot occur.  With slop, words
    # may be out of place, so the rarest term alone gives the places.
    n_lists = 1 if slop else 2
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("count", "offset", "term"))), 1, n_lists)
    lists = (
        spots.join(frequency, "term")
        .groupBy("item", "terms")
        .agg(rarest.alias("lists"), F.count("*").alias("n_found"))
        .where("n_found = size(terms)")
        .select(F.xxhash64("item", "terms").alias("phrase"), "item", "terms", F.size("lists").alias("n_lists"), F.inline("lists"))
    )
    lists = save(lists, "phrase-terms")
    asked = broadcast_if_small(lists.select("term", "offset", "phrase", "n_lists"))
    starts = (
        positions.join(asked, "term")
        .withColumn("start", F.col("position") - F.col("offset"))
        .where(F.col("start") >= -slop)
        .groupBy("row_key", "phrase", "start")
        .agg(F.min("offset").alias("low"), F.max("offset").alias("high"), F.first("n_lists").alias("n_lists"))
        # Of two lists, both name the place; a repeated row names it again from the same list.
        .where("n_lists = 1 or low < high")
    )
    texts = broadcast_if_small(lists.select("phrase", "item", "terms").distinct(), 50_000)
    return (
        starts.join(texts, "phrase").groupBy("row_key").agg(F.collect_list(F.struct("start", "item", "terms")).alias("places"))
    )


def match_phrases(docs: DataFrame, items: DataFrame, window: int = 13, slop: int = 0) -> DataFrame:
    """Phrases of ``items`` (item_id, text) in ``docs`` (doc_id, text).

    Returns doc_id, n_words and matches: an array of start (word position, from
    0), item and length.  With ``slop`` 0 a match is the exact phrase.
    Otherwise it is a proximity match: all terms of the phrase, in any order,
    within ``slop`` words of its place.  Null or empty texts have no words and
    match nothing; a null item_id reads as the empty string; repeated rows match
    alike, and rows without a doc_id each by their own text.
    """
    places = save(candidate_places(docs, phrases(items, window), slop), "phrase-places")

    def holds(place: Column) -> Column:
        size, start = F.size(place["terms"]), place["start"]
        if not slop:
            return F.slice("words", start + 1, size) == place["terms"]
        first = F.greatest(start - slop, F.lit(0))
        return F.size(F.array_except(place["terms"], F.slice("words", first + 1, start + size + slop - first))) == 0

    found = F.transform(
        F.filter("places", holds),
        lambda p: F.struct(p["start"].alias("start"), p["item"].alias("item"), F.size(p["terms"]).alias("length")),
    )
    # Equal rows have equal matches, so one of them is compared.
    named = broadcast_if_small(places.select("row_key"), 5_000_000)
    asked = docs.withColumn("row_key", row_key()).join(named, "row_key", "left_semi").dropDuplicates(["row_key"])
    matches = (
        asked.select("row_key", words(F.col("text")).alias("words"))
        .join(places, "row_key")
        .select("row_key", found.alias("matches"))
        .where("size(matches) > 0")
    )
    n_words = F.coalesce(F.regexp_count("text", F.lit(ANY_WORD)), F.lit(0)).cast("long")
    return (
        docs.select("doc_id", row_key().alias("row_key"), n_words.alias("n_words"))
        .join(matches, "row_key", "left")
        .select("doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches"))
    )


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 13, least_share: float = 0.05) -> DataFrame:
    """How much of every document is benchmark text.

    Returns doc_id, n_words, n_hit (words inside a phrase of an item), n_items,
    items_sha256 (of the ids of those items, sorted and joined by commas) and
    contaminated: something is hit, and at least ``least_share`` of the words.
    """
    covered = F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1)))
    hit = match_phrases(docs, items, window).select(
        "doc_id",
        "n_words",
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct("matches.item")).alias("items"),
    )
    return hit.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * round(1 / least_share) >= F.col("n_words"))).alias("contaminated"),
    )


def run_find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark contamination of all documents."""
    return find_contamination(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
