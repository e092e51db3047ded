"""Token alignment of two vocabularies against a plain comparison of byte offsets."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.corpus import documents, odd_texts, sentence
from usagelens.llm import token_alignment
from usagelens.llm.token_alignment import align_tokenizers


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def brute_force(texts):
    """Expected columns of every text, by walking over all byte offsets."""
    first = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    code = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    spell_a = lambda i: bytes(code[c] for c in first.id_to_token(i))
    spell_b = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    found = []
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        ends = []
        for ids, spell in ((a, spell_a), (b, spell_b)):
            at, mine = 0, []
            for i in ids:
                at += len(spell(i))
                mine.append(at)
            ends.append(mine)
        if not text or any(b"".join(map(s, i)) != (" " + text).encode() for s, i in ((spell_a, a), (spell_b, b))):
            found.append(None)
            continue
        groups, start = [], 0
        for cut in sorted({*ends[0]} & {*ends[1]}):
            groups.append(tuple([i for i, e in zip(ids, mine) if start < e <= cut] for ids, mine in zip((a, b), ends)))
            start = cut
        found.append((len(a), len(b), groups, Counter((x, y) for g, h in groups for x in g for y in h)))
    documents_of = Counter(pair for f in found if f for pair in f[3])
    most = {}
    for (x, _), n in documents_of.items():
        most[x] = max(n, most.get(x, 0))
    rows = []
    for f in found:
        if f is None:
            rows.append((0, 0, 0, 0, 0, 0, ""))
            continue
        written = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in f[2])
        links = f[3].items()
        rows.append((
            f[0], f[1], len(f[2]), sum(f[3].values()), sum(n for p, n in links if documents_of[p] == most[p[0]]),
            sum(n * documents_of[p] for p, n in links), hashlib.sha256(written.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("limits", [{}, {"CHUNK": 20, "MEMO_BYTES": 2000, "FLUSH_BYTES": 100, "MERGE_PAIRS": 10}])
def test_alignment_equals_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(token_alignment, name, value)
    texts = [t for t in odd_texts() if len(t or "") < 9000] + [
        "<s>[INST]<|endoftext|></s> 12345 don't", " lead  and trail \n ", "▁ mark", "日本語 text ﬁ x\x00y\x0b z w", "=" * 200 + " " + "-" * 77, sentence(9, 300),
    ]
    got = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)


def test_counts_in_blocks_give_the_same_sums(spark):
    docs = documents(spark, [sentence(i, 60) for i in range(6)] + [None])
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as f, open(vocabulary("piece_bpe_32k.model"), "rb") as g:
        aligned = token_alignment.align_documents(docs, f.read(), g.read())
    counts = token_alignment.count_pairs(aligned, 32_000)
    whole, parts = (
        sorted((r.doc_id, r.n_best, r.count_sum) for r in token_alignment.rate_links(aligned, counts, 32_000, size).collect())
        for size in (10**6, 20)
    )
    assert whole == parts and whole[0][1] > 0


def test_repeated_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "one"), (1, "one two"), (None, "one")], "doc_id int, text string")
    assert sorted(r.n_best for r in align_tokenizers(docs).collect()) == [1, 1, 2]
    assert align_tokenizers(docs.limit(0)).collect() == []


def test_words_met_before_are_not_encoded_again(monkeypatch):
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as f, open(vocabulary("piece_bpe_32k.model"), "rb") as g:
        aligner = token_alignment.Aligner(f.read(), g.read())
    encoded = []
    encode = aligner.encode
    monkeypatch.setattr(aligner, "encode", lambda text: encoded.append(text) or encode(text))
    first = aligner.align("one small step")
    assert aligner.align("one small step")[:3] == first[:3]
    aligner.align("one giant step")
    assert [sorted(text.split()) for text in encoded] == [["one", "small", "step"], ["giant"]]
