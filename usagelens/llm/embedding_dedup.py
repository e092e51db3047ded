"""Near-duplicate embeddings by lattice hashing.

Each of several tables projects a vector at random to eight dimensions and
decodes it to the nearest point of the E8 lattice.  Vectors are compared by
cosine where one's cell is the cell, or one of the nearest neighbouring cells,
of the other.  Cells that hold many vectors are compared block against block,
so none has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.components import connected_components, local_roots
from usagelens.llm.storage import grouped, save, sorted_groups


@dataclass(frozen=True)
class LatticeHash:
    """``scale`` sets how fine cells are: a larger one gives fewer comparisons and finds fewer links."""

    tables: int = 6
    probes: int = 2
    scale: float = 5.0
    seed: int = 7


def _roots() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead to the neighbouring cells."""
    pairs = []
    for (i, j), (a, b) in product(combinations(range(8), 2), product((1, -1), repeat=2)):
        v = np.zeros(8)
        v[i], v[j] = a, b
        pairs.append(v)
    halves = [np.array(s) / 2 for s in product((1, -1), repeat=8) if np.prod(s) == 1]
    return np.array(pairs + halves)


ROOTS = _roots()


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice point of each row.

    E8 is the integer points of even sum together with the same points shifted
    by one half, so the nearer of the two nearest points is the answer.
    """

    def even(y: np.ndarray) -> np.ndarray:
        point = np.rint(y)
        odd = np.flatnonzero(point.sum(axis=1) % 2)
        rest = (y - point)[odd]
        worst = np.abs(rest).argmax(axis=1)
        step = np.where(rest[np.arange(len(odd)), worst] < 0, -1.0, 1.0)
        point[odd, worst] += step
        return point

    whole, half = even(x), even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def lattice_cells(vectors: np.ndarray, hashing: LatticeHash) -> np.ndarray:
    """Cell codes of unit vectors, shaped (rows, tables, 1 + probes): the own cell, then its nearest neighbours."""
    rng = np.random.default_rng(hashing.seed)
    dims = vectors.shape[1]
    multipliers = rng.integers(1, 1 << 62, 8) | 1
    codes = np.empty((len(vectors), hashing.tables, 1 + hashing.probes), np.int64)
    for t in range(hashing.tables):
        # Rows of norm one keep, on average, 8 / dims of a squared distance.
        basis = rng.standard_normal((dims, 8))
        x = vectors @ (basis / np.linalg.norm(basis, axis=0)) * hashing.scale
        own = nearest_e8(x)
        nearest = np.argsort(-(x - own) @ ROOTS.T, axis=1)[:, : hashing.probes]
        points = np.concatenate([own[:, None], own[:, None] + ROOTS[nearest]], axis=1)
        codes[:, t] = (2 * points).astype(np.int64) @ multipliers
    return codes


def _unit_vectors(column: pa.Array) -> np.ndarray:
    vectors = np.array(column.to_pylist(), dtype=np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cell_rows(reps: DataFrame, hashing: LatticeHash, with_vectors: bool) -> DataFrame:
    """A row for each vector, table and cell it belongs to or probes."""

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                by_size: dict[int, list[int]] = {}
                for i, v in enumerate(batch["embedding"].to_pylist()):
                    by_size.setdefault(len(v), []).append(i)
                for rows in by_size.values():
                    part = batch.take(pa.array(rows))
                    codes = lattice_cells(_unit_vectors(part["embedding"]), hashing)
                    n, tables, cells = codes.shape
                    row, table, place = (x.ravel() for x in np.indices((n, tables, cells)))
                    columns = {"code": codes.ravel(), "place": place.astype(np.int32), "table": table.astype(np.int32)}
                    columns |= {c: part[c].take(pa.array(row)) for c in ("vec_id", "label")}
                    if with_vectors:
                        columns["weight"] = part["weight"].take(pa.array(row))
                        columns["codes"] = pa.array([c.tobytes() for c in codes]).take(pa.array(row))
                        columns["embedding"] = part["embedding"].take(pa.array(row))
                    yield pa.RecordBatch.from_pydict(columns)

    kind = dict(reps.dtypes)
    schema = f"code long, place int, table int, vec_id long, label {kind['label']}"
    if with_vectors:
        schema += f", weight long, codes binary, embedding {kind['embedding']}"
    return reps.mapInArrow(spread, schema).withColumn("cell", F.xxhash64("label", "table", "code")).drop("label", "code")


def _block_links(block: pa.Table, least_cosine: float, hashing: LatticeHash) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the linked pairs of a block that no other block counts."""
    vectors = _unit_vectors(block["embedding"])
    codes = np.stack([np.frombuffer(c, np.int64) for c in block["codes"].to_pylist()])
    codes = codes.reshape(len(vectors), hashing.tables, 1 + hashing.probes)
    ids, guest = block["vec_id"].to_numpy(), block["place"].to_numpy() > 0
    left = np.flatnonzero(block["chunk"].to_numpy() == block["low"][0].as_py())
    right = left if block["low"][0] == block["high"][0] else np.flatnonzero(block["chunk"].to_numpy() == block["high"][0].as_py())
    a, b = np.nonzero(vectors[left] @ vectors[right].T >= least_cosine)
    a, b = left[a], right[b]
    keep = ~(guest[a] & guest[b]) & ((a < b) if right is left else True)
    a, b = a[keep], b[keep]

    table = block["table"][0].as_py()
    own_a, own_b = codes[a, :, 0], codes[b, :, 0]
    a_visits = (codes[a, :, 1:] == own_b[:, :, None]).any(axis=2)
    b_visits = (codes[b, :, 1:] == own_a[:, :, None]).any(axis=2)
    met = (own_a == own_b) | a_visits | b_visits
    # Count a pair in the first table where it meets; where each visits the
    # other's cell there, in the cell of the smaller id.
    host_is_smaller = np.where(guest[a], ids[b] < ids[a], ids[a] < ids[b])
    twice = a_visits[:, table] & b_visits[:, table]
    keep = ~met[:, :table].any(axis=1) & (~twice | host_is_smaller)
    return a[keep], b[keep]


def link_embeddings(
    vectors: DataFrame, least_cosine: float = 0.93, hashing: LatticeHash = LatticeHash(), block_rows: int = 2000
) -> DataFrame:
    """Links and groups of near-equal embeddings that share a label.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable) and kept (it is its own component_id).  Every
    link has a cosine of at least ``least_cosine`` in double precision.  Vectors
    that are null, empty, zero or hold null or non-finite numbers, and those
    without a label, link with nothing; so do vectors of different lengths.
    Equal vectors are compared once for all.  Ids are unique; an empty table
    gives an empty result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull())
    copies = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("weight"))
    reps = save(copies, "distinct-embeddings")

    chunks = (F.col("count") / F.lit(block_rows)).cast("int") + 1
    crowded = save(
        _cell_rows(reps, hashing, with_vectors=False).groupBy("cell").count().where(F.col("count") > block_rows).select("cell", chunks.alias("chunks")),
        "crowded-cells",
    )
    rows = (
        _cell_rows(reps, hashing, with_vectors=True)
        .join(crowded, "cell", "left")
        .withColumn("chunks", F.coalesce("chunks", F.lit(1)))
        .withColumn("chunk", F.pmod(F.xxhash64("vec_id"), "chunks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")})
        .withColumn("block", F.xxhash64("cell", "low", "high"))
        .drop("cell", "chunks", "other")
    )

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in grouped(batches, "block"):
            if block.num_rows < 2:
                continue
            a, b = _block_links(block, least_cosine, hashing)
            ids, weight = block["vec_id"].to_numpy(), block["weight"].to_numpy()
            n_links = np.zeros(len(ids), np.int64)
            np.add.at(n_links, a, weight[b])
            np.add.at(n_links, b, weight[a])
            order = np.argsort(ids, kind="stable")
            rank = np.argsort(order)
            root = ids[order[local_roots(len(ids), rank[a], rank[b])]][rank]
            linked = n_links > 0
            yield pa.RecordBatch.from_pydict({"rep": ids[linked], "n_links": n_links[linked], "root": root[linked]})

    found = save(sorted_groups(rows, "block").mapInArrow(link, "rep long, n_links long, root long"), "embedding-links")
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    per_rep = (
        reps.join(found.groupBy("rep").agg(F.sum("n_links").alias("n_links")), F.col("vec_id") == F.col("rep"), "left")
        .join(groups, F.col("vec_id") == F.col("node"), "left")
        .select(
            F.col("label").alias("of_label"),
            F.col("embedding").alias("of_embedding"),
            (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component"),
        )
    )
    own = vectors.select("vec_id", "label", "embedding")
    return own.join(per_rep, (own["label"] == per_rep["of_label"]) & (own["embedding"] == per_rep["of_embedding"]), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def run_link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
