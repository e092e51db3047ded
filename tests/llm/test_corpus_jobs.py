"""Extraction, selection and output of documents, by brute force and round trip."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import data_dir
from tests.llm.corpus import documents, odd_texts, sentence
from usagelens.llm.decontamination import find_contamination, match_phrases
from usagelens.llm.html_text import extract_text, parse_page
from usagelens.llm.language_id import identify_languages
from usagelens.llm.mixing import mix_documents, repeat_mixed
from usagelens.llm.sharding import jump_hash, shard_documents
from usagelens.llm.token_records import encode_documents, iter_records, write_token_records
from usagelens.llm.warc import read_warc, write_warc
from usagelens.sources.tables import new_run_folder


def test_contamination_counts_words_inside_item_phrases(spark):
    item = sentence(20, 30)
    words = item.split()
    texts = [*odd_texts(), item.upper(), "pre " + ", ".join(words[:13]), " ".join(words[:12]), "short ITEM here " + sentence(21, 200)]
    items = spark.createDataFrame([(7, item), (8, "short item"), (9, None), (10, ""), (7, item)], "item_id int, text string")
    got = {r.doc_id: (r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in find_contamination(documents(spark, texts), items).collect()}
    sha = lambda ids: hashlib.sha256(ids.encode()).hexdigest()
    n = len(odd_texts())
    assert all(got[i] == (0, 0, sha(""), False) for i in range(n))
    assert got[n] == (30, 1, sha("7"), True)
    assert got[n + 1] == (13, 1, sha("7"), True)
    assert got[n + 2] == (0, 0, sha(""), False)
    assert got[n + 3] == (2, 1, sha("8"), False)


def test_repeated_rows_and_rows_without_id_are_matched_by_their_own_text(spark):
    item = sentence(20, 30)
    rows = [(1, item), (1, item), (2, "clean"), (None, "x " + item), (None, "x " + item), (None, "clean too"), (None, None)]
    items = spark.createDataFrame([(7, item)], "item_id int, text string")
    found = find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    got = sorted((r.doc_id or 0, r.n_words, r.n_hit, r.contaminated) for r in found)
    assert got == [(0, 0, 0, False), (0, 2, 0, False), (0, 31, 30, True), (0, 31, 30, True), (1, 30, 30, True), (1, 30, 30, True), (2, 1, 0, False)]


def test_contamination_equals_brute_force(spark):
    rng = random.Random(5)
    # Few different words, so that phrases overlap, repeat and nearly match everywhere.
    line = lambda n: " ".join(rng.choices(["a", "B", "c7", "É", "d-d"], k=n))
    texts = [*odd_texts(), *[line(rng.randint(0, 60)) for _ in range(150)]]
    items = [(i, line(n)) for i, n in enumerate([1, 2, 3, 3, 4, 4, 5, 6, 6, 8, 0])] + [(3, None), (99, "É")]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    expected = {}
    for doc_id, text in enumerate(texts):
        doc, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            for phrase in [item[i : i + 4] for i in range(max(len(item) - 3, 1))] if item else []:
                for start in range(len(doc) - len(phrase) + 1):
                    if doc[start : start + len(phrase)] == phrase:
                        hit |= {*range(start, start + len(phrase))}
                        found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[doc_id] = (len(doc), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(doc))
    asked = spark.createDataFrame(items, "item_id int, text string")
    assert {r.doc_id: tuple(r)[1:] for r in find_contamination(documents(spark, texts), asked, window=4).collect()} == expected
    assert {r.n_hit for r in find_contamination(documents(spark, texts), asked.limit(0)).collect()} == {0}
    assert find_contamination(documents(spark, texts).limit(0), asked).collect() == []


def test_proximity_matches_allow_words_out_of_place(spark):
    docs = documents(spark, ["alpha extra gamma beta delta", "alpha x y z w v beta gamma delta"])
    items = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id int, text string")
    found = {r.doc_id: len(r.matches) > 0 for r in match_phrases(docs, items, window=4, slop=1).collect()}
    assert found == {0: True, 1: False}
    assert all(not r.matches for r in match_phrases(docs, items, window=4).collect())


def test_extracted_text(spark):
    page = """<html><head><title>No</title><script>if (a < b) { "</p>" }</script></head><body><nav>Menu</nav>
      <article class="post"><h1>A &amp; B</h1><p>one<b>two</b>&nbsp; three<br>four</p><div class="ad">Buy</div>
      <form>Name</form><ul class="comments"><li>Nice</li></ul><p title="a > b">5 < 6</article><footer>End</footer>"""
    notice = "All rights reserved by the owner of this web site, and nothing here may be copied without consent. " * 2
    plain = "<body><p>{}</p><p>" + notice + "</p></body>"
    rows = [(1, "http://a.org/1", page), (2, None, None), (3, None, "")]
    rows += [(4 + i, f"http://b.org/{i}", plain.format(sentence(30 + i, 20))) for i in range(3)]
    got = {r.page_id: (r.text, r.n_chars) for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "A & B onetwo three four 5 < 6"
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)} | {4 + i: (s := sentence(30 + i, 20), len(s)) for i in range(3)}


COMMENTS = '<section class="comments"><article>reader</article> more</section>'


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<article><p>one</p></article>{COMMENTS}", "one"),
        (f"<article><p>one</p>{COMMENTS}<p>two</p></article>", "one two"),
        (f"<main><p>one</p>{COMMENTS}<p>two</p></main>", "one two"),
        ('<article><div class="share-price">one</div><section id="related-work">two</section><p class="search-method">three</p></article>', "one two three"),
        ('<article class="post notice-board"><p>one</p></article>', "one"),
        ('<div class="popup"><article><p>one</p></article></div>', "one"),
        ('<article><p>one</p><div class="share-buttons">Share</div><div class="box cookie_banner">ok</div><p>two</p></article>', "one two"),
        ("<nav>menu<article><p>one</p><aside>left open</article><p>end</p>", "one"),
        ("<article><nav><nav>a</nav>b</nav>one</article>", "one"),
    ],
)
def test_parts_of_an_article_are_left_out_or_kept_whole(page, text):
    assert parse_page(page)[0] == text


def test_large_hosts_lose_the_same_boilerplate_as_small_ones(spark):
    notes = [sentence(90 + i, 30) for i in range(12)]
    # Each note stands on two pages only, at other places and with other neighbours; page 3 is stored twice.
    texts = [" ".join([notes[i], sentence(110 + i, 25), notes[(i + 1) % 12][:150], "é" * (i % 3)]) for i in range(12)]
    rows = [(i, f"http://{h}.org/{i}", f"<p>{t}</p>") for h in "ab" for i, t in enumerate([*texts, texts[3], "short", ""])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    small = sorted(map(tuple, extract_text(pages).collect()))
    assert sorted(map(tuple, extract_text(pages, pages_per_block=2).collect())) == small
    assert len(small) == len(rows) and all(n < 250 for *_, n in small)


def test_shards_keep_documents_when_one_is_added(spark):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    before, after = jump_hash(keys, 8), jump_hash(keys, 9)
    assert set(after[before != after]) == {8} and abs((before != after).mean() - 1 / 9) < 0.01
    rows = shard_documents(documents(spark, odd_texts() * 5), 3, rows_per_block=4).collect()
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 3) for r in rows) and len(rows) == 5 * len(odd_texts())
    assert {r.text_crc32 for r in rows if r.doc_id == 3} == {zlib.crc32(b"One")}


def test_languages_are_told_apart_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    found = identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    odd = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(documents(spark, [None, "", "12 + 3", "word"] * 3)).collect()}
    assert odd[0] == odd[1] == odd[2] == ("und", 0.0) and odd[3] == ("en", 1.0)
    assert identify_languages(documents(spark, ["word"], lang=lambda i: None)).first().lang_pred == "und"


def test_token_records_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, texts = Tokenizer.from_file(path), [*odd_texts(), " a  b \n c's  ", "x<|endoftext|> y", " a   b"]
    start, expected = 0, []
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    docs = documents(spark, texts).repartition(4)
    assert sorted(map(tuple, encode_documents(docs, path).collect())) == expected
    assert encode_documents(docs.limit(0), path).count() == 0

    folder = new_run_folder(spark, "t-records")
    with open(path, encoding="utf-8") as f:
        file = write_token_records(docs, f.read(), 2, folder).first()
    in_order = [(d, i.tolist()) for d, i in iter_records(folder, file["file"], file["index"], file["id_bytes"])]
    shuffled = [(d, i.tolist()) for d, i in iter_records(folder, file["file"], file["index"], file["id_bytes"], seed=1)]
    assert sorted(shuffled) == in_order
    with open(os.path.join(folder.removeprefix("file:"), file["file"]), "r+b") as damaged:
        damaged.seek(20)
        damaged.write(b"\xff\xfe")
    with pytest.raises(ValueError, match="damaged"):
        list(iter_records(folder, file["file"], file["index"], file["id_bytes"]))


def test_mix_reaches_each_target(spark):
    texts = odd_texts() + [sentence(i, 10 + i) for i in range(100)]
    source = lambda i: [None, "b", "a", "c"][i % 4] if i > 30 else "a"
    docs = documents(spark, texts, source=source)
    rows = mix_documents(docs, rows_per_block=7).collect()
    by_source, sizes = Counter(), Counter()
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")) and 0 <= r.taken <= 2 * r.size
        by_source[source(r.doc_id), r.target] += r.taken
        sizes[source(r.doc_id)] += r.size
    assert all(taken == round(target) for (_, target), taken in by_source.items()) and len(by_source) == 4
    assert abs(sum(target for _, target in by_source) - 1.5 * sum(sizes.values())) < 1e-6
    assert sorted(rows) == sorted(mix_documents(docs.repartition(5), rows_per_block=7).collect())
    mixed = repeat_mixed(docs, mix_documents(docs))
    assert mixed.columns == docs.columns and mixed.count() == sum(-(-r.taken // r.size) for r in mix_documents(docs).collect() if r.taken)


def test_archives_round_trip(spark):
    large, small = "<p>é</p>" * 300, "<p>small</p>"
    pages = [(1, "http://a.org/é b", large), (2, None, small), (3, "http://a.org/3", small), (4, "u", large), (5, "u", None), (6, "u", large)]
    folder = new_run_folder(spark, "t-warc")
    manifest = write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), folder, archive_bytes=500)
    assert manifest.count() > 1
    expected = []
    for i, _, html in pages:
        raw = (html or "").encode()
        repeats = html == large and i != 6
        expected.append((i, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if repeats else "response", 6 if repeats else None))
    assert sorted(map(tuple, read_warc(manifest, folder).collect())) == expected


def test_pipeline_applies_every_stage(spark, tmp_path):
    item = sentence(50, 40)
    texts = [sentence(i, 60) for i in range(20)]
    texts += [texts[0] + " end", item, "123", None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert kept == [set(range(22)), set(range(22)) - {20}, set(range(20))]
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_near_copies_with_a_replaced_passage_leave_the_corpus(spark):
    words = sentence(60, 200).split()
    # 176 of 216 five-word runs are shared: a similarity of 0.81.
    changed = " ".join(words[:90] + sentence(61, 16).split() + words[106:])
    docs = documents(spark, [" ".join(words), changed, sentence(62, 200)])
    assert sorted(r.doc_id for r in corpus_pipeline.distinct_documents(spark, docs, "").collect()) == [0, 2]


def test_a_corpus_without_language_labels_and_an_empty_one_pass_the_pipeline(spark, tmp_path):
    docs = documents(spark, ["some words", "123", None, "é"], lang=lambda i: None)
    assert sorted(r.doc_id for r in corpus_pipeline.identified_languages(spark, docs, "").collect()) == [0, 3]
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "item text")], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_rows_with_null_and_repeated_ids_pass_the_pipeline_as_documents(spark, tmp_path):
    texts = [sentence(i, 60) for i in range(70, 76)]
    item = sentence(80, 60)
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (None, item), (5, texts[2]), (5, texts[2]), (5, texts[3]), (5, item), (6, texts[4])]
    docs = spark.createDataFrame([(i, t, "web") for i, t in rows], "doc_id long, text string, source string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = corpus_pipeline.distinct_documents(spark, docs, str(tmp_path))
    assert sorted(r.text for r in docs.collect()) == sorted([*texts[:5], item])
    docs = corpus_pipeline.clean_documents(spark, docs, str(tmp_path))
    assert sorted(r.text for r in docs.collect()) == sorted(texts[:5])
    copies = Counter(r.text for r in corpus_pipeline.mixed_documents(spark, docs, "").collect())
    # One and a half times the words: each document once or twice, the one at the cut whole.
    assert set(copies) == set(texts[:5]) and sum(copies.values()) == 8
