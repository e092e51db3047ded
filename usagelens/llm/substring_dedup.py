"""Remove long byte strings that occurred earlier in the corpus, with suffix arrays.

1. Every string of ``width`` bytes holds a seed: a shorter string whose hash is
   the lowest nearby, so equal strings hold equal seeds at the same place.
   Seeds that occur once need no further look.  Where all bytes around a seed
   repeat an earlier place, all strings through it are repeats.
2. Seeds with differing surroundings mark where copies begin, end or differ.
   Their surroundings are sorted into suffix arrays, and strings that share
   ``width`` bytes with the one before them in order are repeats.

Only seeds, and the text around those of the second kind, are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.packed import mix, pack, range_count, unpack
from usagelens.llm.storage import grouped, save, sorted_groups
from usagelens.llm.suffix_array import RollingHash, repeated_windows

SEED = 40
KNOWN = np.uint64(0)
BLOCK_BYTES = 1 << 20
PLACES = "doc_id long, start int, seed long"


def _sliding(extreme: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of each ``width`` values in a row."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = extreme(values[:-step], values[step:])
        have += step
    return values


def find_seeds(data: np.ndarray, width: int, length: int = SEED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offset of each seed of a text, its hash, and a hash of all strings of ``width`` bytes through it."""
    hashes, n = RollingHash(data), len(data) - length + 1
    at = np.arange(n)
    seeds = mix(hashes.of(at, at + length))
    near = width - length + 1
    lowest = _sliding(np.minimum, seeds, near)
    # A seed is the lowest of some window exactly if the highest of the lows around it is its own hash.
    edge = np.zeros(near - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, lowest, edge]), near) == seeds)
    start, end = np.maximum(0, at - width + length), np.minimum(len(data), at + width)
    around = mix(hashes.of(start, end) + (at - start).astype(np.uint64) * np.uint64(1 << 32) + (end - at).astype(np.uint64))
    # Lowest hashes crowd at the low end; scramble them, as they are dealt out by range.
    return at, mix(~seeds[at]), np.maximum(around, np.uint64(1))


def _split_repeats(seed, around, doc, at) -> tuple[tuple, np.ndarray]:
    """Sort by seed, surroundings and place; tell which rows repeat the surroundings of the row before.

    A place that is named several times counts once, so it is no repeat of itself.
    """
    order = np.lexsort((at, doc, around, seed))
    seed, around, doc, at = seed[order], around[order], doc[order], at[order]
    again = np.zeros(len(seed), bool)
    again[1:] = (seed[1:] == seed[:-1]) & (around[1:] == around[:-1])
    new = ~again
    new[1:] |= (doc[1:] != doc[:-1]) | (at[1:] != at[:-1])
    return (seed[new], around[new], doc[new], at[new]), again[new]


def match_places(packed: DataFrame) -> DataFrame:
    """Repeats among packed seeds: doc_id, start of the seed, and seed where only a part may repeat, else null."""

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, "part"):
            columns = [unpack(table, c, t) for c, t in (("key", np.uint64), ("around", np.uint64), ("doc", np.int64), ("at", np.int32))]
            (seed, around, doc, at), again = _split_repeats(*columns)
            again |= around == KNOWN
            first = np.flatnonzero(~again)
            same = np.append(False, seed[first][1:] == seed[first][:-1])
            several = first[same | np.append(same[1:], False)] if len(first) else first
            again = np.flatnonzero(again)
            rows = np.concatenate([again, several])
            seeds = pa.array(seed[rows].view(np.int64), mask=np.arange(len(rows)) < len(again))
            yield pa.RecordBatch.from_pydict({"doc_id": doc[rows], "start": at[rows], "seed": seeds})

    return sorted_groups(packed, "part").mapInArrow(match, PLACES)


def _packed(ranges: int, seed, around, doc, at) -> Iterator[pa.RecordBatch]:
    """Send each surrounding once per task; later places in the same task are known repeats."""
    (seed, around, doc, at), again = _split_repeats(seed, around, doc, at)
    yield pack(ranges, seed[~again], around=around[~again], doc=doc[~again], at=at[~again].astype(np.int32))
    if again.any():
        spread = mix(doc[again].view(np.uint64) ^ at[again].astype(np.uint64) << np.uint64(40))
        order = np.argsort(spread)
        doc, at = doc[again][order], at[again][order].astype(np.int32)
        yield pack(ranges, spread[order], around=np.full(len(doc), KNOWN), doc=doc, at=at)


PACKED = "part long, key binary, around binary, doc binary, at binary"


def seed_places(docs: DataFrame, width: int) -> DataFrame:
    """Places of the seeds around which something may repeat an earlier place."""
    ranges = range_count(docs.sparkSession)

    def seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                if text.as_buffer() is not None and text.as_buffer().size >= width:
                    at, seed, around = find_seeds(np.frombuffer(text.as_buffer(), np.uint8), width)
                    found.append((seed, around, np.full(len(at), doc), at))
            if found:
                yield from _packed(ranges, *map(np.concatenate, zip(*found)))

    return save(match_places(docs.mapInArrow(seeds, PACKED)), "seed-places")


def edge_repeats(docs: DataFrame, places: DataFrame, width: int, seed_rows: int) -> DataFrame:
    """Repeated strings around seeds whose surroundings differ: doc_id, start and end of runs."""
    per_doc = places.where("seed is not null").groupBy("doc_id").agg(F.collect_list(F.struct("start", "seed")).alias("seeds"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, seeds in zip(batch["doc_id"].to_pylist(), batch["text"], batch["seeds"]):
                data = text.as_buffer()
                at, seed = (seeds.values.field(i).to_numpy() for i in (0, 1))
                start, end = np.maximum(0, at - width + SEED), np.minimum(data.size, at + width)
                view = memoryview(data)
                yield pa.RecordBatch.from_pydict(
                    {"seed": seed, "doc_id": np.full(len(at), doc), "start": start.astype(np.int32), "bytes": [bytes(view[a:b]) for a, b in zip(start, end)]}
                )

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for table in grouped(batches, "seed"):
            held.append(table)
            size += table["bytes"].nbytes
            if size >= BLOCK_BYTES:
                yield _runs(pa.concat_tables(held), width)
                held, size = [], 0
        if held:
            yield _runs(pa.concat_tables(held), width)

    texts = docs.join(per_doc, "doc_id").select("doc_id", "text", "seeds")
    around = texts.mapInArrow(cut, "seed long, doc_id long, start int, bytes binary")
    runs = "doc_id long, start int, end int"
    frequent = save(places.where("seed is not null").groupBy("seed").count().where(F.col("count") > seed_rows).select("seed"), "frequent-seeds")
    if frequent.isEmpty():
        return sorted_groups(around, "seed").mapInArrow(sort, runs)

    # Too many surroundings for one suffix array: deal out their single strings by hash instead.
    ranges = range_count(docs.sparkSession)

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, start, text in zip(*[batch[c].to_pylist() for c in ("doc_id", "start", "bytes")]):
                at = np.arange(len(text) - width + 1)
                keys = mix(RollingHash(np.frombuffer(text, np.uint8)).of(at, at + width))
                found.append(np.stack([keys.view(np.int64), np.full(len(at), doc), at + start]))
            if found:
                # Neighbouring seeds name the same string twice, in one batch or in two.
                keys, doc, at = np.concatenate(found, axis=1)
                yield from _packed(ranges, keys.view(np.uint64), np.ones(len(at), np.uint64), doc, at)

    rare = sorted_groups(around.join(frequent, "seed", "left_anti"), "seed").mapInArrow(sort, runs)
    # With a document in one task, most strings that two seeds name are sent once.
    shared = sorted_groups(around.join(frequent, "seed", "left_semi"), "doc_id").mapInArrow(strings, PACKED)
    repeats = match_places(shared).where("seed is null").select("doc_id", "start", (F.col("start") + width).alias("end"))
    return rare.unionByName(repeats)


def _runs(table: pa.Table, width: int) -> pa.RecordBatch:
    """Runs of bytes covered by strings that also start earlier, from texts cut out of documents."""
    string, text, offset = repeated_windows(table["bytes"].to_pylist(), width)
    doc, start = table["doc_id"].to_numpy()[text], table["start"].to_numpy()[text] + offset
    order = np.lexsort((start, doc, string))
    string, doc, start = string[order], doc[order], start[order]
    # The first place of a string stays, however many of the texts hold that place.
    new = np.append(True, string[1:] != string[:-1])[: len(string)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = (doc != doc[first]) | (start != start[first])
    doc, start = np.unique(np.stack([doc[later], start[later]]), axis=1)
    head = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1))[: len(doc)]
    tail = np.append(head[1:], True)[: len(doc)]
    return pa.RecordBatch.from_pydict(
        {"doc_id": doc[head], "start": start[head].astype(np.int32), "end": (start[tail] + width).astype(np.int32)}
    )


def repeated_spans(docs: DataFrame, width: int, seed_rows: int) -> DataFrame:
    """Per document with repeats: doc_id and spans, unordered and overlapping (start, end)."""
    places = seed_places(docs, width)
    whole = places.where("seed is null").select(
        "doc_id", F.greatest(F.lit(0), F.col("start") - width + SEED).alias("start"), (F.col("start") + width).alias("end")
    )
    spans = whole.unionByName(edge_repeats(docs, places, width, seed_rows))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, width: int = 100, seed_rows: int = 20_000) -> DataFrame:
    """Remove each byte covered by a ``width``-byte string that also starts earlier.

    Earlier means in a document of smaller doc_id, or further ahead in the same
    one.  Strings are judged on the given texts, may overlap and never cross
    documents.  Returns doc_id, n_bytes, n_removed, n_spans (runs removed),
    kept_sha256 and kept, the remaining UTF-8 bytes.  A null text is empty;
    shorter texts stay whole.  Rows without a doc_id, which have no place in the
    order, stay whole too.  Rows that share a doc_id are documents of their own, in an
    order fixed by their texts.  An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    named = docs.where("doc_id is not null")
    if not named.groupBy("doc_id").count().where("count > 1").isEmpty():
        rows = _numbered(named)
        found = _remove_spans(rows.select(F.col("row").alias("doc_id"), "text"), width, seed_rows).withColumnRenamed("doc_id", "row")
        found = rows.select("row", "doc_id").join(found, "row").drop("row")
        return found.unionByName(_remove_spans(docs.where("doc_id is null"), width, seed_rows))
    return _remove_spans(docs, width, seed_rows)


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows with a number of their own that rises with doc_id; stored, so that it stays."""
    order = ["doc_id", F.xxhash64("text")]
    in_order = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    return save(in_order.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")


def _remove_spans(docs: DataFrame, width: int, seed_rows: int) -> DataFrame:
    """``remove_repeats`` for documents (doc_id, text as bytes) whose ids differ or are null."""

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            rows = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"]):
                n_removed = n_spans = 0
                kept = text
                if spans.values is not None:
                    start, end = (spans.values.field(i).to_numpy() for i in (0, 1))
                    change = np.bincount(start, minlength=len(text) + 1)
                    change -= np.bincount(np.minimum(end, len(text)), minlength=len(text) + 1)
                    gone = np.cumsum(change[:-1]) > 0
                    n_removed = int(gone.sum())
                    n_spans = int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((len(text), n_removed, n_spans, hashlib.sha256(kept).hexdigest(), kept))
            names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], **dict(zip(names, map(list, zip(*rows))))})

    spans = repeated_spans(docs.where("doc_id is not null"), width, seed_rows)
    return docs.join(spans, "doc_id", "left").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def run_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated strings of 100 bytes removed from all documents; the digest stands for the kept bytes."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept")
