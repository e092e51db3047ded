"""Join documents by the Jaccard similarity of their word shingles, with a token-group matrix.

Documents that agree in a signature of several minimum hashes form groups.  Of
each group the union of its members' shingles is kept.  How many shingles of a
document the union holds bounds its overlap with every member, so a document is
compared only with the members of groups where that bound is high enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.components import connected_components, local_roots
from usagelens.llm.packed import mix, pack, range_count, unpack
from usagelens.llm.storage import grouped, save, sorted_groups

#: ASCII letters in lower case, everything else as it is.
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
BYTE_HASH = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)[LOWER]
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
WORD_SALT = np.random.default_rng(2).integers(0, 1 << 64, 64, np.uint64) | np.uint64(1)
CHUNK = 1 << 21

#: A link at exactly 0.85 shares on average 24 of 64 signatures of six minimum hashes; about one in a million shares none.
#: At 0.80 they share on average 17, and about one in a hundred thousand shares none.
HASHES, SIGNATURES, HASHES_EACH = 128, 64, 6
MULTIPLIERS = np.random.default_rng(3).integers(0, 1 << 64, HASHES, np.uint64) | np.uint64(1)
CHOSEN = np.stack([np.random.default_rng(i).choice(HASHES, HASHES_EACH, replace=False) for i in range(SIGNATURES)])


def chunks(texts: Iterable[bytes], size: int = CHUNK) -> Iterator[list[bytes]]:
    """Texts in lists of about ``size`` bytes."""
    held, n = [], 0
    for text in texts:
        held.append(text)
        n += len(text)
        if n >= size:
            yield held
            held, n = [], 0
    if held:
        yield held


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """The distinct ``width``-word shingles of each UTF-8 text as sorted 64-bit hashes.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  A text of fewer words gives one shingle of them all, or none.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space])))
    starts, ends = edges[::2], edges[1::2]
    # Polynomial hashes of all words from one running sum.
    powers = np.cumprod(np.full(len(data), BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_HASH[data] * powers)])
    unshift = np.cumprod(np.full(len(data), INVERSE))
    words = mix((sums[ends] - sums[starts]) * unshift[starts])

    first = np.searchsorted(starts, np.cumsum([0, *[len(t) + 1 for t in texts]]))
    n = max(0, len(words) - width + 1)
    shingles = np.zeros(n, np.uint64)
    for k in range(width):
        shingles += words[k : k + n] * WORD_SALT[k]
    shingles = mix(shingles)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            sets.append(np.unique(shingles[a : b - width + 1]))
        else:
            # Salted by their number, so that a short text never equals a shingle.
            terms = np.append(words[a:b] * WORD_SALT[: b - a], WORD_SALT[-1 - (b - a)])
            sets.append(mix(terms.sum(keepdims=True)) if b > a else np.zeros(0, np.uint64))
    return sets


def _signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """SIGNATURES keys for each non-empty set."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    tokens = np.concatenate(sets)
    lowest = np.stack([np.minimum.reduceat(tokens * m, starts) for m in MULTIPLIERS], axis=1)
    keys = np.zeros((len(sets), SIGNATURES), np.uint64)
    for k in range(HASHES_EACH):
        keys = mix(keys + lowest[:, CHOSEN[:, k]])
    return mix(keys + np.arange(SIGNATURES, dtype=np.uint64))


def _stars(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct sorted keys with the smallest id of each, and the distinct links from other ids to it."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    centre = ids[new][np.cumsum(new) - 1]
    linked = centre != ids
    pairs = np.unique(np.stack([ids[linked], centre[linked]], axis=1), axis=0)
    return keys[new], ids[new], pairs[:, 0], pairs[:, 1]


def similar_groups(docs: DataFrame, width: int) -> DataFrame:
    """Group documents that share a signature, directly or through others: node, component.

    A task merges its own documents first, so a signature that very many
    documents share reaches its range once for each task.
    """
    ranges = range_count(docs.sparkSession)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), batch["text"].cast(pa.binary()).to_pylist()
            keys, owners, at = [], [], 0
            for part in chunks(texts):
                sets = shingle_sets(part, width)
                full = np.flatnonzero([len(s) > 0 for s in sets])
                if len(full):
                    keys.append(_signatures([sets[i] for i in full]).ravel())
                    owners.append(np.repeat(ids[at + full], SIGNATURES))
                at += len(part)
            if keys:
                key, owner, a, b = _stars(np.concatenate(keys), np.concatenate(owners))
                # One document stands for all that this task has grouped already.
                nodes, place = np.unique(np.concatenate([a, b, owner]), return_inverse=True)
                name = nodes[local_roots(len(nodes), place[: len(a)], place[len(a) : 2 * len(a)])]
                yield pack(ranges, key, owner=name[place[2 * len(a) :]])
                linked = np.flatnonzero(name != nodes)
                if len(linked):
                    # These links travel as keys of their own, one for each name.
                    own = mix(name[linked].view(np.uint64))
                    order = np.argsort(own, kind="stable")
                    yield pack(ranges, np.repeat(own[order], 2), owner=np.stack([nodes, name], axis=1)[linked][order].ravel())

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, "part"):
            _, _, a, b = _stars(unpack(table, "key", np.uint64), unpack(table, "owner", np.int64))
            yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    signed = docs.select("doc_id", "text").mapInArrow(sign, "part long, key binary, owner binary")
    return connected_components(save(sorted_groups(signed, "part").mapInArrow(meet, "a long, b long"), "shared-signatures"))


def link_sets(sets: Sequence[np.ndarray], is_query: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (positions a, b) that connect all sets of Jaccard similarity ``percent`` or more.

    Members are partitioned into groups around a leader.  Every set is then
    bounded against each group's union, and the groups it may link with are
    opened.  Links inside what is connected already are left out.  With queries,
    only they are compared with the groups; else all members are.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum([0, *sizes])
    vocabulary, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(len(vocabulary), bool)

    def overlap(of: np.ndarray) -> np.ndarray:
        """How many tokens each set shares with the given ones."""
        mark[of] = True
        shared = np.add.reduceat(mark[tokens], starts[:-1], dtype=np.int64)
        mark[of] = False
        return shared

    def own(i: int) -> np.ndarray:
        return tokens[starts[i] : starts[i + 1]]

    @cache
    def linked(i: int) -> np.ndarray:
        """Which sets link with one of them; many groups may ask for the same."""
        shared = overlap(own(i))
        return 100 * shared >= percent * (sizes + sizes[i] - shared)

    group = np.full(len(sets), -1)
    leaders = []
    for i in np.flatnonzero(~is_query):
        if group[i] < 0:
            group[linked(i) & (group < 0) & ~is_query] = len(leaders)
            leaders.append(i)
    a, b = np.flatnonzero(~is_query), np.array(leaders, int)[group[~is_query]]
    root = local_roots(len(sets), a, b)
    asks = is_query if is_query.any() else np.ones(len(sets), bool)
    for g in range(len(leaders)):
        members = np.flatnonzero(group == g)
        union = np.unique(np.concatenate([own(i) for i in members]))
        # |x & y| is at least percent of either set's size for a link.
        may_link = asks & (root != root[members[0]]) & (100 * overlap(union) >= percent * sizes)
        for i in np.flatnonzero(may_link):
            if root[i] == root[members[0]]:
                continue
            found = members[linked(i)[members]]
            if len(found):
                a, b = np.append(a, i), np.append(b, found[0])
                root[root == root[i]] = root[members[0]]
    return a, b


def _link_blocks(texts: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Links a, b inside each block of ``rows`` (node, block, is_query)."""

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in grouped(batches, "block"):
            if block.num_rows < 2:
                continue
            texts = block["text"].combine_chunks().cast(pa.binary()).to_pylist()
            sets = [s for part in chunks(texts) for s in shingle_sets(part, width)]
            ids = block["node"].to_numpy()
            a, b = link_sets(sets, block["is_query"].to_numpy(), percent)
            yield pa.RecordBatch.from_pydict({"a": ids[a], "b": ids[b]})

    blocks = texts.join(rows.hint("shuffle_hash"), "node").select("block", "node", "is_query", "text")
    return save(sorted_groups(blocks, "block").mapInArrow(link, "a long, b long").where("a <> b"), "shingle-links")


def _in_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Split the rows of each component at random into blocks: node, component, blocks, nth."""
    sizes = rows.groupBy("component").agg((F.count("*") / block_rows).cast("int").alias("more"), F.count("*").alias("n"))
    return (
        rows.join(sizes.where("n > 1"), "component")
        .withColumn("blocks", F.col("more") + 1)
        .select("node", "component", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("nth"))
    )


def _block_key() -> Column:
    return F.xxhash64("component", "nth").alias("block")


def shingle_links(docs: DataFrame, distinct: DataFrame, width: int, percent: int, block_rows: int) -> DataFrame:
    """Links a, b that connect all similar documents among those in ``distinct`` (node)."""
    no, yes = F.lit(False).alias("is_query"), F.lit(True).alias("is_query")
    members = save(_in_blocks(similar_groups(docs, width).join(distinct, "node"), block_rows), "similar-groups")
    # The members grow with the corpus: join them by shuffle at every size, hashing them and not the texts.
    texts = docs.join(members.select("node").hint("shuffle_hash"), docs["doc_id"] == members["node"]).select("node", "text")
    texts = save(texts, "grouped-texts")
    links = _link_blocks(texts, members.select("node", _block_key(), no), width, percent)

    # Groups of several blocks: link one document of each part found so far,
    # then compare what is still apart from the group's largest part with all
    # of the group's blocks.
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links

    def parts(found: DataFrame) -> DataFrame:
        known = connected_components(found).withColumnRenamed("component", "part")
        return large.join(known, "node", "left").withColumn("part", F.coalesce("part", "node"))

    leaders = _in_blocks(parts(links).where("part = node").select("node", "component"), block_rows)
    links = links.unionByName(_link_blocks(texts, leaders.select("node", _block_key(), no), width, percent))
    apart = save(parts(links), "group-parts")
    main = apart.groupBy("component", "part").count().groupBy("component").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
    asking = (
        apart.join(main, "component")
        .where("part <> main")
        .withColumn("nth", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", _block_key(), yes)
    )
    asked = large.select("node", _block_key(), no).join(asking.select("block").distinct(), "block", "left_semi")
    return links.unionByName(_link_blocks(texts, asking.unionByName(asked), width, percent))


def join_similar(docs: DataFrame, width: int = 4, percent: int = 85, block_rows: int = 2000) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    Two documents link when the Jaccard similarity of their sets of distinct
    ``width``-word shingles is at least ``percent`` percent.  Returns doc_id,
    n_shingles and component_id, the smallest doc_id reachable over links.  A
    null, empty or blank text has no shingles and links with nothing.  Rows
    without a doc_id get a null component.  Documents with equal sets are
    compared once for all; an empty table gives an empty result.
    """

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            sets = [s for part in chunks(texts) for s in shingle_sets(part, width)]
            digests = [hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "n_shingles": pa.array(map(len, sets), pa.int64()), "digest": pa.array(digests, pa.binary())}
            )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sets = save(docs.mapInArrow(measure, "doc_id long, n_shingles long, digest binary"), "shingle-sets")
    equal = sets.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("node"))
    links = shingle_links(docs.where("doc_id is not null"), equal.select("node"), width, percent, block_rows)
    groups = equal.join(connected_components(links), "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    return sets.join(groups, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )


def run_join_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return join_similar(spark.read.parquet(f"{data_dir}/documents.parquet"))
