"""Extract the main text of web pages.

A page that marks its article keeps exactly that, without the menus, forms,
adverts and comments inside it.  Where nothing marks the article, a host's
pages tell it: their remaining texts are sorted into a suffix array, long
strings that distinct pages share are boilerplate, and the unique runs stay.
Hosts with too many pages for one suffix array find the same strings by hash.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.packed import mix
from usagelens.llm.storage import grouped, save, sorted_groups
from usagelens.llm.substring_dedup import SEED, find_seeds
from usagelens.llm.suffix_array import RollingHash, repeated_windows

MARKUP = re.compile(
    r"""<!--.*?-->|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*+)>""", re.DOTALL
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
#: Elements that never hold main text; a header counts only outside an article.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "svg"}
#: Words in class, id or role that mark the same, if the name holds no words but these and ``PLACES``.
ASIDE_NAMES = set(
    """ad ads advert advertisement advertising banner sponsor sponsored promo cookie cookies consent notice
    sidebar menu navbar navigation breadcrumb breadcrumbs pagination toolbar footer masthead popup modal overlay
    newsletter subscribe signup login share sharing social related recommended comment comments disqus respond
    complementary contentinfo search""".split()
)
#: Words that say where or how such a part is shown, and nothing of its subject.
PLACES = set(
    """area bar block bottom box button buttons container content footer form global header icons inner item items left
    link links list main nav outer page panel post posts primary right secondary section site slot text thread top unit
    widget widgets wrap wrapper""".split()
)
#: Words for what readers write; an article inside such a part is one of theirs.
READERS = {"comment", "comments", "disqus", "respond"}
#: Elements that do not interrupt a line of text.
INLINE = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span
    strike strong sub sup time tt u var wbr""".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = ("article", "main")


def _names(attributes: str) -> Iterator[set[str]]:
    """The words of each class, id and role."""
    for m in NAMES.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").lower().split():
            yield {w for w in re.split(r"[_-]+", name) if w}


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in ASIDE or (name == "header" and not in_article):
        return True
    if not attributes or name in ("html", "body", "main") or (name == "article" and not in_article):
        return False
    # "share-buttons" is an aside, "share-price" a subject.
    return any(words & ASIDE_NAMES and words <= ASIDE_NAMES | PLACES for words in _names(attributes))


def parse_page(page: str) -> tuple[str | None, list[str]]:
    """The text that an article or main element marks, or None, and the blocks of text outside of it.

    Character references are decoded, white space inside a block becomes one
    blank, and blocks are joined by one blank.
    """
    marked: dict[str, list[str]] = {"article": [], "main": []}
    open_marks = {"article": 0, "main": 0}
    loose: list[str] = []
    line: list[str] = []
    # The element being left out, how many of its name are open, articles opened in it, and whether readers wrote it.
    skipped, depth, inside, by_readers = "", 0, 0, False
    seen: set[str] = set()
    at = 0

    def end_block() -> None:
        block = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if block:
            place = next((marked[m] for m in ARTICLE if open_marks[m]), loose)
            place.append(block)

    while True:
        tag = MARKUP.search(page, at)
        if not skipped:
            line.append(page[at : tag.start() if tag else len(page)])
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        closing = bool(tag[1])
        if name in RAW and not closing:
            end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if skipped:
            if name == skipped:
                depth += -1 if closing else 1
            ends = not depth or name == "body"
            if name in ARTICLE and name != skipped:
                # An aside left open ends with the article around it, or where the page's first article begins.
                ends |= not inside if closing else not (seen or by_readers)
                inside += -1 if closing else 1
            if not ends:
                continue
            skipped = ""
            if name not in ARTICLE:
                continue
        if name not in INLINE:
            end_block()
        if closing:
            if name in ARTICLE:
                open_marks[name] = max(0, open_marks[name] - 1)
        elif name not in VOID and _is_aside(name, tag[3], any(open_marks.values())):
            end_block()
            skipped, depth, inside = name, 1, 0
            by_readers = any(words & READERS for words in _names(tag[3]))
        elif name in ARTICLE:
            open_marks[name] += 1
            seen.add(name)
    end_block()
    found = marked["article"] or marked["main"]
    return (" ".join(found) if found else None), loose


def _kept_words(raw: bytes, change: np.ndarray) -> str:
    """The words of a text that are not wholly inside spans, given how many more spans are open at each byte."""
    covered = np.append(0, np.cumsum(np.cumsum(change[:-1]) > 0))
    words = [m for m in re.finditer(rb"[^ ]+", raw) if covered[m.end()] - covered[m.start()] < m.end() - m.start()]
    return b" ".join(m[0] for m in words).decode("utf-8", "surrogatepass")


def unique_runs(pages: Sequence[str], least_bytes: int) -> list[str]:
    """Texts of one host without the words inside strings of ``least_bytes`` bytes that distinct pages share.

    Pages of equal text count as one, so a page does not vanish for being stored twice.
    """
    texts = sorted(set(pages))
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    string, text, offset = repeated_windows(raw, least_bytes)
    change = [np.zeros(len(r) + 1, np.int64) for r in raw]
    if len(string):
        order = np.lexsort((text, string))
        string, text, offset = string[order], text[order], offset[order]
        cuts = np.flatnonzero(np.append(True, string[1:] != string[:-1]))
        shared = np.minimum.reduceat(text, cuts) != np.maximum.reduceat(text, cuts)
        shared = np.repeat(shared, np.diff(cuts, append=len(string)))
        for i, start in zip(text[shared], offset[shared]):
            change[i][start] += 1
            change[i][start + least_bytes] -= 1
    kept = dict(zip(texts, map(_kept_words, raw, change)))
    return [kept[t] for t in pages]


def shared_spans(texts: DataFrame, width: int) -> DataFrame:
    """Spans (doc, start, end) of the ``width``-byte strings that distinct texts (site, doc, text) of a site share.

    Equal strings hold equal seeds.  Where all bytes around a seed are those of
    another text, all strings through it are shared; where they differ, the
    single strings are compared by hash.
    """
    length = min(SEED, width)

    def rows(batch: pa.RecordBatch) -> Iterator[tuple[np.uint64, int, np.ndarray]]:
        for site, doc, text in zip(*[batch[c].to_pylist() for c in ("site", "doc", "text")]):
            yield np.int64(site).view(np.uint64), doc, np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)

    def seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for site, doc, data in rows(batch):
                if len(data) >= width:
                    at, seed, around = find_seeds(data, width, length)
                    seed, around = mix(seed ^ site).view(np.int64), around.view(np.int64)
                    yield pa.RecordBatch.from_pydict({"seed": seed, "around": around, "doc": np.full(len(at), doc), "at": at})

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (site, doc, data), places in zip(rows(batch), batch["places"].to_pylist()):
                start = np.unique(np.array(places)[:, None] - np.arange(width - length + 1))
                start = start[(start >= 0) & (start + width <= len(data))]
                string = mix(mix(RollingHash(data).of(start, start + width)) ^ site).view(np.int64)
                yield pa.RecordBatch.from_pydict({"string": string, "doc": np.full(len(start), doc), "start": start})

    low, high = F.min("doc").alias("low"), F.max("doc").alias("high")
    places = save(texts.mapInArrow(seeds, "seed long, around long, doc long, at long"), "page-seeds")
    around = save(places.groupBy("seed", "around").agg(low, high), "seed-surroundings")
    shared = around.groupBy("seed").agg(F.min("low").alias("first"), F.max("high").alias("last"), F.count("*").alias("n"))
    around = around.join(shared.where("first < last").select("seed", "n"), "seed")
    places = save(places.join(around, ["seed", "around"]), "shared-seeds")
    whole = places.where("low < high").select(
        "doc", F.greatest(F.lit(0), F.col("at") - width + length).alias("start"), (F.col("at") + width).alias("end")
    )
    # Two texts stand for all with the same surroundings, so that one of them is not the text compared.
    edges = places.where("n > 1 and (doc = low or doc = high)").groupBy("doc").agg(F.collect_list("at").alias("places"))
    found = save(texts.join(edges, "doc").select("site", "doc", "text", "places").mapInArrow(strings, "string long, doc long, start long"), "page-strings")
    common = found.groupBy("string").agg(low, high).where("low < high").select("string")
    return whole.unionByName(found.join(common, "string").select("doc", "start", (F.col("start") + width).alias("end")))


RESULT = "page_id long, url string, text string, n_chars long"


def extract_text(pages: DataFrame, least_bytes: int = 80, pages_per_block: int = 500) -> DataFrame:
    """Main text of every page (page_id, url, html): page_id, url, text, n_chars.

    A null or empty html gives an empty text.  Any column may be null, and
    repeated rows give a result each.  Pages without a marked article are
    compared with all others of their host, equal texts once: in a suffix array
    up to ``pages_per_block`` texts, by hashes shared out over tasks beyond.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")

    def texts_of(batch: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())}
        )

    def parse(batches: Iterable[pa.RecordBatch], marked: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [parse_page(page.as_py() or "") for page in batch["html"]]
            keep = [i for i, (text, _) in enumerate(found) if (text is not None) == marked]
            if keep:
                yield texts_of(batch.take(pa.array(keep)), [found[i][0] if marked else " ".join(found[i][1]) for i in keep])

    def cleaned(block: pa.Table | pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"doc": block["doc"].to_numpy(), "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in grouped(batches, "site"):
            yield cleaned(block, unique_runs(block["text"].to_pylist(), least_bytes))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                raw = text.encode("utf-8", "surrogatepass")
                change = np.zeros(len(raw) + 1, np.int64)
                for span in spans or ():
                    change[span["start"]] += 1
                    change[min(span["end"], len(raw))] -= 1
                texts.append(_kept_words(raw, change))
            yield cleaned(batch, texts)

    marked = rows.mapInArrow(lambda b: parse(b, marked=True), RESULT)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/?#]+)", 1))
    loose = rows.mapInArrow(lambda b: parse(b, marked=False), RESULT).withColumn("site", F.xxhash64(host))
    loose = save(loose.withColumn("doc", F.xxhash64("site", "text")), "unmarked-pages")
    if loose.isEmpty():
        return marked
    texts = save(loose.select("site", "doc", "text").distinct(), "unmarked-texts")
    large = texts.groupBy("site").count().where(F.col("count") > pages_per_block).select("site")
    kept = sorted_groups(texts.join(large, "site", "left_anti"), "site").mapInArrow(clean, "doc long, text string, n_chars long")
    if not large.isEmpty():
        shared = save(texts.join(large, "site", "left_semi").select("site", "doc", "text"), "texts-of-large-hosts")
        spans = shared_spans(shared, least_bytes).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        kept = kept.unionByName(shared.join(spans, "doc", "left").mapInArrow(cut, "doc long, text string, n_chars long"))
    return marked.unionByName(loose.select("page_id", "url", "doc").join(kept, "doc").select("page_id", "url", "text", "n_chars"))


def run_extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
