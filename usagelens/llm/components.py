"""Connected components of a graph of any size.

Each round, every task joins the links it holds and gives each of its connected
parts one name, so that a node costs a task one row however many links it has.
Parts that share a node belong together: their names are the nodes of the next,
much smaller graph.  Names are scrambled, so that no order of the ids, such as a
long chain of neighbours, slows the shrinking down.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.packed import mix
from usagelens.llm.storage import save


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` nodes over the links a[i]-b[i]."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _name_parts(batches: Iterable[pa.RecordBatch], scramble: bool) -> Iterator[pa.RecordBatch]:
    """The lowest label among all nodes that one task's links connect, for each of its nodes."""
    links = [np.stack([b["a"].to_numpy(), b["b"].to_numpy()]) for b in batches if b.num_rows]
    if links:
        nodes, (a, b) = np.unique(np.concatenate(links, axis=1), return_inverse=True)
        root = local_roots(len(nodes), a, b)
        label = mix(nodes.view(np.uint64)).view(np.int64) if scramble else nodes
        lowest = label.copy()
        np.minimum.at(lowest, root, label)
        yield pa.RecordBatch.from_pydict({"node": nodes, "name": lowest[root]})


def connected_components(edges: DataFrame, links_per_task: int = 1_000_000) -> DataFrame:
    """Component of every node that has an edge, from integer columns a and b.

    Returns node and component, the smallest node reachable.  Repeated edges,
    either direction and loops are fine; edges with a null end are left out.
    From the second round on, a task holds up to about ``links_per_task`` links:
    the more it holds, the fewer rounds follow.
    """
    edges = edges.where("a is not null and b is not null").select(F.col("a").cast("long"), F.col("b").cast("long"))
    rounds: list[DataFrame] = []
    while True:
        named = edges.mapInArrow(partial(_name_parts, scramble=not rounds), "node long, name long")
        # At most one name from each task.
        met = save(named.groupBy("node").agg(F.min("name").alias("part"), F.collect_set("name").alias("names")), "components")
        rounds.append(met.select("node", "part"))
        edges = met.select(F.explode("names").alias("a"), F.col("part").alias("b")).where("a <> b")
        n_links = edges.count()
        if not n_links:
            break
        edges = edges.coalesce(n_links // links_per_task + 1)

    # Follow the names of each round to those of the last.
    parts = rounds.pop()
    while rounds:
        later = parts.select(F.col("node").alias("part"), F.col("part").alias("last"))
        parts = save(rounds.pop().join(later, "part", "left").select("node", F.coalesce("last", "part").alias("part")), "components")
    return parts.join(parts.groupBy("part").agg(F.min("node").alias("component")), "part").select("node", "component")
