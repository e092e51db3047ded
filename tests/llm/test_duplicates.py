"""Duplicate removal against brute force over all strings and pairs."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from tests.llm.corpus import documents, odd_texts, sentence
from usagelens.llm.components import connected_components
from usagelens.llm.embedding_dedup import LatticeHash, lattice_cells, link_embeddings, nearest_e8
from usagelens.llm.jaccard_join import join_similar
from usagelens.llm.substring_dedup import remove_repeats
from usagelens.llm.suffix_array import suffix_array

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def groups(n: int, linked) -> list[int]:
    root = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b) and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return root


@pytest.mark.parametrize("links_per_task", [1_000_000, 20])
def test_components_of_chains_stars_and_loops(spark, links_per_task):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(i, 500) for i in range(300, 340)]
    odd = [(7, 7), (9, 8), (9, 8), (None, 3), (3, None)]
    edges = spark.createDataFrame(chain + star + odd, "a long, b long").repartition(40)
    found = {r["node"]: r["component"] for r in connected_components(edges, links_per_task).collect()}
    expected = dict.fromkeys(range(100, 161), 100) | dict.fromkeys([*range(300, 340), 500], 300) | {7: 7, 8: 8, 9: 8}
    assert found == expected


def test_suffix_array_sorts_all_suffixes():
    rng = np.random.default_rng(0)
    for letters in (1, 2, 3, 256):
        for n in range(0, 60, 3):
            text = rng.integers(0, letters, n).astype(np.uint8)
            raw = text.tobytes()
            assert suffix_array(text).tolist() == sorted(range(n), key=lambda i: raw[i:])


@pytest.fixture
def small_batches(spark):
    """Arrow batches of three rows, so that batches end inside documents."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_a_string_named_in_two_batches_is_no_repeat_of_itself(spark, small_batches):
    test_repeated_strings_are_removed(spark, seed_rows=1)


@pytest.mark.parametrize("seed_rows", [20_000, 1])
def test_repeated_strings_are_removed(spark, seed_rows):
    texts = odd_texts()
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(raw[at : at + 100])
        kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        runs = int((np.diff(gone, prepend=False) & gone).sum())
        expected[i] = (len(raw), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    rows = remove_repeats(documents(spark, texts).repartition(3), seed_rows=seed_rows).drop("kept").collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == expected


def test_rows_that_share_an_id_are_documents_of_their_own(spark):
    long, short = sentence(1, 60), sentence(2, 40)
    rows = [(1, long), (1, short), (2, long + short), (2, long), (None, long), (3, short), (3, None)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    whole = lambda text: (len(text.encode()), 0)
    kept = sorted(((r.doc_id or 0), r.n_bytes, r.n_removed) for r in found)
    both = len((long + short).encode())
    gone = [(len(t.encode()),) * 2 for t in (long, short)]
    assert kept[:3] == sorted([(0, *whole(long)), (1, *whole(long)), (1, *whole(short))])
    # The texts of id 1 come first, so everything after them repeats.
    assert kept[3:] == sorted([(2, both, both), (2, *gone[0]), (3, *gone[1]), (3, 0, 0)])


@pytest.mark.parametrize("block_rows", [2000, 2])
def test_similar_documents_share_a_component(spark, block_rows):
    base = sentence(8, 120).split()
    # One changed word touches four shingles, so a chain of changes drifts out of reach of its start.
    chain = [" ".join(["changed"] * k + base[k:]) for k in range(0, 40, 4)]
    texts = odd_texts() + chain
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(A_TO_Z))
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    expected = groups(len(texts), lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    rows = join_similar(documents(spark, texts).repartition(3), block_rows=block_rows).collect()
    assert sorted(map(tuple, rows)) == [(i, len(s), expected[i]) for i, s in enumerate(sets)]


def test_lattice_points_are_the_nearest():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 8)) * 2
    points = nearest_e8(x)
    assert ((points * 2).sum(axis=1) % 4 == 0).all()
    assert (((x - points) ** 2).sum(axis=1) <= 1 + 1e-9).all()


def test_pairs_at_the_threshold_mostly_meet():
    rng = np.random.default_rng(2)
    a = rng.normal(size=(3000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    noise = rng.normal(size=a.shape)
    noise -= (noise * a).sum(axis=1, keepdims=True) * a
    b = 0.935 * a + np.sqrt(1 - 0.935**2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    x, y = lattice_cells(a, LatticeHash()), lattice_cells(b, LatticeHash())
    meet = (x == y[:, :, :1]).any(axis=2) | (y == x[:, :, :1]).any(axis=2)
    assert meet.any(axis=1).mean() >= 0.9


@pytest.mark.parametrize("block_rows", [2000, 5])
def test_linked_embeddings(spark, block_rows):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16))
    vectors = [(centres[i % 6] + rng.normal(size=16) * 0.05).astype(np.float32).tolist() for i in range(60)]
    vectors += [vectors[0], vectors[0], None, [0.0] * 16, [float("nan")] * 16, [1.0] * 4, [1.0, None], []]
    labels = [i % 2 if i < 62 else 0 for i in range(len(vectors))]
    labels[5] = None
    rows = list(zip(range(len(vectors)), vectors, labels, ["x"] * len(vectors)))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, weight string")

    def linked(a, b):
        if a == b or labels[a] is None or labels[a] != labels[b] or max(a, b) >= 62:
            return False
        x, y = np.array(vectors[a]), np.array(vectors[b])
        return x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93

    n = len(vectors)
    roots = groups(n, linked)
    expected = [(i, sum(linked(i, j) for j in range(n)), roots[i], roots[i] == i) for i in range(n)]
    assert sorted(map(tuple, link_embeddings(df, block_rows=block_rows).collect())) == expected


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    assert remove_repeats(none).count() == 0
    assert join_similar(none).count() == 0
