"""Ranked search against a plain count over the same small texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from tests.llm.corpus import documents, odd_texts, sentence
from usagelens.llm import ranked_search
from usagelens.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(texts, items, k=10):
    """item_id -> [(doc number, score)] by the definition of the score, in whole numbers."""
    docs = [Counter(TERM.findall((t or "").translate(LOWER))) for t in texts]
    sizes = [sum(d.values()) for d in docs]
    n_docs, n_terms, found = sum(map(bool, docs)), sum(sizes), {}
    holding = Counter(t for d in docs for t in d)
    for item_id, text in items:
        scores = []
        for doc_id, doc in enumerate(docs):
            score = 0
            for t in TERM.findall((text or "").translate(LOWER)):
                if t in doc:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                    score += weight * (10**9 * doc[t] // (1000 * doc[t] + 8 * (25 + 75 * sizes[doc_id] * n_docs // n_terms)))
            if score:
                scores.append((-score, doc_id))
        if scores:
            found[item_id] = [(doc_id, -score) for score, doc_id in sorted(scores)[:k]]
    return found


def ranked(spark, texts, items, **options):
    rows = search(documents(spark, texts), spark.createDataFrame(items, "item_id string, text string"), **options).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.item_id or "", r.rank)):
        found.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r.rank == len(found[r.item_id])
    return found


def corpus():
    # Thirty copies of one text tie for the last places.
    texts = [*odd_texts(), *[sentence(7, 12)] * 30, *[sentence(i, 5 + i) for i in range(40, 80)], "The the É é x-y_z 7a"]
    items = [("a", sentence(7, 12) + " " + sentence(45, 9)), ("b", "the É the Z y"), ("c", None), ("d", ""), ("e", "nowhere"), ("f", "ab " * 3000)]
    return texts, items


@pytest.mark.parametrize("tiles", [{}, {"TERMS_PER_TILE": 3, "DOCS_PER_TILE": 5, "QUERIES_PER_TILE": 2, "CHUNK": 10}, {"TILE_WEIGHT": 1000}, {"QUERY_BLOCK": 200}])
def test_search_equals_brute_force_whatever_the_tiles(spark, monkeypatch, tiles):
    for name, value in tiles.items():
        monkeypatch.setattr(ranked_search, name, value)
    texts, items = corpus()
    assert ranked(spark, texts, items) == brute_force(texts, items)
    assert ranked(spark, texts, items, k=2) == brute_force(texts, items, k=2)


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (3, "one two"), (3, "one two"), (4, None)], "doc_id int, text string")
    items = spark.createDataFrame([(None, "one"), (None, "one"), (1, "one"), (1, "TWO")], "item_id int, text string")
    got = {(r.item_id, r.rank): r.doc_id for r in search(docs, items).collect()}
    assert got == {(i, n): d for i in (None, 1) for n, d in [(1, 3), (2, 3), (3, None)]}
    assert search(docs, items.limit(0)).collect() == search(docs.limit(0), items).collect() == []
