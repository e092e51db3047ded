"""Rank documents for text queries by exact dense products.

A document's impact for a term grows with the term's share of it, and a query
weighs rare terms more.  Both are whole numbers, so a score is a sum of
products of whole numbers.  Documents times terms and terms times queries form
two dense matrices over the queries' vocabulary only; their product in floating
point is exact, as tiles keep every partial sum below 2**53.

The number of queries is small against that of documents.  Queries go to the
tasks in blocks of bounded size; every task keeps the best documents it has
seen for each query, and only those are compared between tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.operators.ranking import top_k

#: Lower-cases A-Z and blanks every ASCII character that is neither a letter nor a digit.
TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: Texts are cut into terms this many bytes at a time.
CHUNK = 1 << 20

#: No impact reaches this value.
IMPACT = 1_000_000
TERMS_PER_TILE, DOCS_PER_TILE, QUERIES_PER_TILE = 2048, 512, 128
#: Largest weight of a term in a tile: TERMS_PER_TILE products stay below 2**53.
TILE_WEIGHT = 2**53 // (IMPACT * TERMS_PER_TILE)
#: Bytes of query text that one pass over the documents answers.
QUERY_BLOCK = 256 << 10

#: Keys of the corpus counts beside those of single terms.
N_DOCS, N_TERMS = -1, -2
LAST = np.iinfo(np.int64).max


def terms(text: bytes) -> Iterator[list[bytes]]:
    """All terms of a UTF-8 text, some at a time."""
    plain, start = text.translate(TERMS), 0
    while start < len(plain):
        end = plain.find(b" ", start + CHUNK)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def term_counts(batch: pa.RecordBatch, vocabulary: dict[bytes, int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per row: number of terms, and numbers and frequencies of those in the vocabulary."""
    for text in batch["text"].cast(pa.binary()).to_pylist():
        n, seen = 0, Counter()
        for part in terms(text or b""):
            n += len(part)
            seen.update(map(vocabulary.get, part))
        seen.pop(None, None)
        yield n, np.fromiter(seen.keys(), np.int64, len(seen)), np.fromiter(seen.values(), np.int64, len(seen))


def corpus_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> dict[int, int]:
    """Documents with terms, all their terms, and documents that hold each term of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, n_docs, n_terms = np.zeros(len(shared.value), np.int64), 0, 0
        for batch in batches:
            for n, found, _ in term_counts(batch, shared.value):
                holding[found] += 1
                n_docs += n > 0
                n_terms += n
        held = np.flatnonzero(holding)
        keys, counts = [N_DOCS, N_TERMS, *held.tolist()], [n_docs, n_terms, *holding[held].tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(counts, pa.int64())], ["key", "n"])

    counted = docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n"))
    return dict(map(tuple, counted.collect()))


def query_tiles(queries: list[Counter], weights: np.ndarray) -> list[tuple[slice, list[tuple[np.ndarray, np.ndarray]]]]:
    """Per tile of queries: which they are, and pairs of (term numbers, weights of terms by query)."""
    tiles = []
    for first in range(0, len(queries), QUERIES_PER_TILE):
        part = queries[first : first + QUERIES_PER_TILE]
        used = np.array(sorted({t for q in part for t in q}), np.int64)
        products = []
        for start in range(0, len(used), TERMS_PER_TILE):
            held = used[start : start + TERMS_PER_TILE]
            rest = np.array([[q[t] for q in part] for t in held.tolist()], np.int64) * weights[held, None]
            while rest.any():
                # A term that a query repeats very often weighs in several products.
                products.append((held, np.minimum(rest, TILE_WEIGHT).astype(np.float64)))
                rest = np.maximum(rest - TILE_WEIGHT, 0)
        tiles.append((slice(first, first + len(part)), products))
    return tiles


class Best:
    """The k best documents of each query so far: highest score first, then smallest id."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in range(n_queries)]
        self.least = np.ones(n_queries, np.int64)

    def add(self, which: slice, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        rows, columns = np.nonzero(scores >= self.least[which])
        order = np.argsort(columns, kind="stable")
        rows, columns = rows[order], columns[order]
        hit, starts = np.unique(columns, return_index=True)
        for column, some in zip(hit.tolist(), np.split(rows, starts[1:])):
            query = which.start + column
            ids = np.concatenate([self.found[query][0], doc_ids[some]])
            reached = np.concatenate([self.found[query][1], scores[some, column]])
            top = np.lexsort((ids, -reached))[: self.k]
            self.found[query] = ids[top], reached[top]
            if len(top) == self.k:
                self.least[query] = reached[top[-1]]


def score_documents(docs: DataFrame, queries: list[Counter], vocabulary: dict[bytes, int], k: int) -> DataFrame:
    """The k best documents of every task: query (its number), doc_id, score."""
    counts = corpus_counts(docs, vocabulary)
    n_docs, n_terms = counts[N_DOCS] if counts else 0, counts[N_TERMS] if counts else 0
    weights = np.array(
        [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64
    )
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, queries, weights))

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, queries, weights = shared.value
        tiles = query_tiles(queries, weights)
        best = Best(len(queries), k)
        doc_ids: list[int] = []
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def score():
            rows = np.repeat(np.arange(len(held)), [len(found) for found, _ in held])
            found, values = (np.concatenate(c) for c in zip(*held))
            ids = np.array(doc_ids, np.int64)
            for which, products in tiles:
                total = np.zeros((len(held), which.stop - which.start), np.int64)
                for used, weight in products:
                    at = np.minimum(np.searchsorted(used, found), len(used) - 1)
                    hit = used[at] == found
                    impacts = np.zeros((len(held), len(used)))
                    impacts[rows[hit], at[hit]] = values[hit]
                    total += (impacts @ weight).astype(np.int64)
                best.add(which, ids, total)
            doc_ids.clear()
            held.clear()

        for batch in batches:
            for doc_id, (n, found, tf) in zip(batch["doc_id"].to_pylist(), term_counts(batch, vocabulary)):
                if len(found):
                    length = 25 + 75 * n * n_docs // n_terms
                    doc_ids.append(doc_id)
                    held.append((found, 1_000_000_000 * tf // (1000 * tf + 8 * length)))
                    if len(held) == DOCS_PER_TILE:
                        score()
        if held:
            score()
        number = np.repeat(np.arange(len(queries)), [len(ids) for ids, _ in best.found])
        columns = [number, *(np.concatenate(c) for c in zip(*best.found))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id"), "text")
    return rows.mapInArrow(rank, "query long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of ``docs`` (doc_id, text) for every item of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, for scores above 0 only;
    equal scores rank by ascending doc_id, a null one last.  Every row of ``docs`` is
    a document of its own.  Rows of ``items`` that share an item_id form one item
    with the terms of all of them, repeated rows once; rows without item_id are one
    item too.  Null and empty texts have no terms: such items get no rows, and
    neither do empty tables.
    """
    spark = docs.sparkSession
    asked = items.select("item_id", F.col("text").cast("binary").alias("text")).where("length(text) > 0").distinct()
    size = asked.agg(F.sum(F.length("text") + 64)).first()[0] or 0
    n_blocks = 1 + size // QUERY_BLOCK
    found = None
    for block in range(n_blocks):
        texts: dict = {}
        for item_id, text in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).collect():
            for part in terms(bytes(text)):
                texts.setdefault(item_id, Counter()).update(part)
        vocabulary = {t: i for i, t in enumerate(sorted({t for c in texts.values() for t in c}))}
        if not vocabulary:
            continue
        queries = [Counter({vocabulary[t]: n for t, n in c.items()}) for c in texts.values()]
        names = spark.createDataFrame(list(enumerate(texts)), f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        ranked = top_k(
            score_documents(docs, queries, vocabulary, k), ["query"], [F.desc("score"), F.asc("doc_id")], k, "doc_id"
        ).join(F.broadcast(names), "query")
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return found.select("item_id", F.col("rank").cast("int").alias("rank"), F.nullif("doc_id", F.lit(LAST)).alias("doc_id"), "score")


def run_search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
