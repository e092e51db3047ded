"""Small documents for the corpus tests; every text is made up for them."""

from __future__ import annotations

import random

#: Columns beyond doc_id and text clash on purpose with names that operators use inside.
DOCS = "doc_id long, text string, lang string, source string, block int, node string, copies int"


def sentence(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n_words))


def documents(spark, texts, source=lambda i: "web", lang=lambda i: "en"):
    return spark.createDataFrame([(i, t, lang(i), source(i), 1, "x", 5) for i, t in enumerate(texts)], DOCS)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, repeated, accented, repetitive and long texts."""
    base = sentence(1, 80)
    changed = base.replace(base.split()[40], "ZZZ", 1)
    shared = sentence(2, 40)
    return [
        None, "", "  \n\t ", "One", "one two THREE", base, base, changed, base.upper(), "é É ß   漢字 🙂 ok",
        "ab " * 300, "=" * 700, sentence(3, 30) + " " + shared, shared + " " + sentence(4, 30),
        sentence(5, 5000), sentence(6, 20) + "\n" + shared + "\n" + sentence(7, 20), "x" * 99, "y" * 100, "y" * 101,
    ]
