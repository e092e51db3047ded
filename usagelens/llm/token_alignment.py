"""Align the tokens of two tokenizers over the same texts.

Where a token of either tokenizer ends at the same byte and both next tokens begin
with a blank, the text is cut: such shared ends part it into windows, mostly words,
that repeat throughout a corpus.  A window's alignment is worked out once and then
looked up.  Where single blanks part a text into words, both tokenizers cut it there,
so a window is known by its word and only words not met before are encoded.  Other
texts are encoded in full, and a window is known by its token ids on both sides.

Inside a window, every byte at which both sides end a token closes a group.
Tokens of a group are linked.  Counting in how many documents a pair of ids is
linked gives a map from one vocabulary to the other.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack, unpack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.llm.storage import save
from usagelens.llm.token_records import WORD_START, Encoder

#: Characters encoded at a time; tokens need many times the memory of their text.
CHUNK = 100_000
#: White space that can be part of a token together with a blank next to it.
UNEVEN = re.compile(r"^\s| \s| $")
#: Bytes of window alignments after which those not met since the last such moment are forgotten.
MEMO_BYTES = 100 << 20
#: Bytes of results that leave a task at once.
FLUSH_BYTES = 8 << 20
#: Linked pairs counted in memory before they are merged.
MERGE_PAIRS = 4_000_000
#: Pairs whose counts go to every task at once, 20 bytes each.
PAIR_BLOCK = 5_000_000

ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"
)


def byte_level_tokens(encoder: Encoder) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary.

    Printable Latin-1 characters stand for their own byte; the other bytes, in
    order, are written as the characters from U+0100 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    code = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    tokens = [b""] * encoder.tokenizer.get_vocab_size()
    for token, number in encoder.tokenizer.get_vocab().items():
        tokens[number] = bytes(code[c] for c in token) if all(c in code for c in token) else token.encode()
    return tokens


def piece_tokens(pieces) -> list[bytes]:
    """The bytes of every piece: a low line mark is a blank, a byte piece its byte."""
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return [
        bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
        for i, name in enumerate(names)
    ]


class Aligner:
    """Both tokenizers and the alignments of the windows seen so far."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        import sentencepiece

        self.encoder = Encoder(byte_level_json, plain=True)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.tokens = byte_level_tokens(self.encoder), piece_tokens(self.pieces)
        self.lengths = tuple([len(t) for t in side] for side in self.tokens)
        self.sizes = tuple(map(np.array, self.lengths))
        self.spaced = tuple(np.array([t[:1] == b" " for t in side]) for side in self.tokens)
        self.n_pieces = len(self.tokens[1])
        if len(self.tokens[0]) * self.n_pieces > 1 << 32:
            raise ValueError("pairs of ids of these vocabularies need more than 32 bits")
        # No piece holds a blank after another character, so none reaches from one word into the next.
        self.by_word = self.encoder.by_word and not any(b" " in t.lstrip(b" ") for t in self.tokens[1])
        self.known: dict[bytes | str, tuple[bytes, bytes, int, int]] = {}
        self.older: dict[bytes | str, tuple[bytes, bytes, int, int]] = {}
        self.held = 0

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of a text with a blank before it, or None if they do not spell it."""
        a = np.frombuffer(self.encoder.encode_once(" " + text), self.encoder.dtype).astype("<u4")
        b = np.array(self.pieces.encode(text, num_threads=1), "<u4")
        spelled = b" " + text.encode()
        if any(b"".join(map(t.__getitem__, ids.tolist())) != spelled for t, ids in zip(self.tokens, (a, b))):
            return None
        return a, b

    def cut(self, a: np.ndarray, b: np.ndarray) -> list[tuple[bytes, int]]:
        """Each window's key, its ids on both sides, and how many of them are of the first side."""
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        at = np.searchsorted(ends_b, ends_a)
        shared = np.flatnonzero(ends_b[at] == ends_a)
        next_a, next_b = shared + 1, at[shared] + 1
        anchors = np.append(self.spaced[0][a[next_a[:-1]]] & self.spaced[1][b[next_b[:-1]]], True)
        # The ids of the second side are told apart by their size.
        data_a, data_b = a.tobytes(), (b + np.uint32(len(self.tokens[0]))).tobytes()
        cuts_a, cuts_b = ([0, *(n[anchors] * 4).tolist()] for n in (next_a, next_b))
        return [(data_a[i:j] + data_b[k:m], (j - i) // 4) for i, j, k, m in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:])]

    def windows(self, text: str) -> list[tuple[bytes, bytes, int, int]] | None:
        """The alignment of each window of a text, in order, or None if the ids do not spell it."""
        if not self.by_word or UNEVEN.search(text):
            encoded = self.encode(text)
            if encoded is None:
                return None
            keys = self.cut(*encoded)
            return [self.known.get(key) or self.learn(key, self.older.get(key) or self.link(key, n)) for key, n in keys]
        words = text.split(" ")
        distinct = set(words)
        found = {w: self.known[w] for w in distinct if w in self.known}
        again = {w: self.older[w] for w in distinct if w not in found and w in self.older}
        new = [w for w in distinct if w not in found and w not in again]
        if new:
            encoded = self.encode(" ".join(new))
            if encoded is None:
                return None
            again.update((w, self.link(*window)) for w, window in zip(new, self.cut(*encoded), strict=True))
        for word, window in again.items():
            found[word] = self.learn(word, window)
        return list(map(found.__getitem__, words))

    def align(self, text: str) -> tuple[int, int, bytes, np.ndarray, np.ndarray] | None:
        """Number of tokens on both sides, groups as text, distinct linked pairs and how often each is linked."""
        windows, start = [], 0
        while start < len(text):
            # Either side starts a token at a blank between two words, which the next part gets back.
            cut = WORD_START.search(text, start + CHUNK)
            end = cut.start() if cut else len(text)
            part = self.windows(text[start:end])
            if part is None:
                return None
            windows += part
            start = end + 1
        groups, links, n_a, n_b = zip(*windows)
        groups, links, n_a, n_b = b"".join(groups), b"".join(links), sum(n_a), sum(n_b)
        # Equal pairs of different windows count together.
        links = np.sort(np.frombuffer(links, "<u8"))
        pairs, times = (links >> np.uint64(32)).astype("<u4"), links.astype("<u4")
        first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        return n_a, n_b, groups[:-1], pairs[first], np.add.reduceat(times, first, dtype=np.uint32)

    def learn(self, key: bytes | str, found: tuple[bytes, bytes, int, int]) -> tuple[bytes, bytes, int, int]:
        """Remember the alignment of a window by its ids or its word."""
        self.held += 400 + len(key) + len(found[0]) + len(found[1])
        if self.held > MEMO_BYTES:
            self.known, self.older, self.held = {}, self.known, 0
        self.known[key] = found
        return found

    def link(self, key: bytes, n_a: int) -> tuple[bytes, bytes, int, int]:
        """Align a window: its groups as text, its linked pairs, each a number with how often it is linked, and its tokens on both sides."""
        ids = unpack(f"<{len(key) // 4}I", key)
        a, b = ids[:n_a], [y - len(self.tokens[0]) for y in ids[n_a:]]
        sizes_a, sizes_b = self.lengths
        groups, links = [], []
        i = j = 0
        while i < len(a):
            start_a, start_b, x, y = i, j, a[i], b[j]
            ahead = sizes_a[x] - sizes_b[y]
            i, j = i + 1, j + 1
            if not ahead:
                groups.append(f"{x}|{y};")
                links.append((x * self.n_pieces + y << 32) + 1)
                continue
            while ahead:
                if ahead < 0:
                    ahead += sizes_a[a[i]]
                    i += 1
                else:
                    ahead -= sizes_b[b[j]]
                    j += 1
            group_a, group_b = a[start_a:i], b[start_b:j]
            groups.append(",".join(map(str, group_a)) + "|" + ",".join(map(str, group_b)) + ";")
            # Runs of one character can link thousands of equal tokens.
            counted = list(Counter(group_b).items()) if len(group_b) > 8 else [(y, 1) for y in group_b]
            for x, n in Counter(group_a).items() if len(group_a) > 8 else [(x, 1) for x in group_a]:
                for y, m in counted:
                    links.append((x * self.n_pieces + y << 32) + n * m)
        return "".join(groups).encode(), pack(f"<{len(links)}Q", *links), len(a), len(b)


@lru_cache(maxsize=1)
def shared_aligner(byte_level_json: str, piece_model: bytes) -> Aligner:
    """The aligner of this Python worker, kept with its windows from one task to the next."""
    return Aligner(byte_level_json, piece_model)


def align_documents(docs: DataFrame, byte_level_json: str, piece_model: bytes) -> DataFrame:
    """Align the tokens of every text of ``docs`` (doc_id, text).

    Returns per document doc_id, n_a and n_b (tokens of either side), n_groups,
    n_links, groups, pairs and times.  ``groups`` lists the ids of each group:
    ``a1,a2|b1;a3|b2,b3``.  ``pairs`` holds the distinct linked pairs of ids in
    ascending order and ``times`` how often each is linked, both as little-endian
    32-bit numbers; a pair is the first id times the size of the second vocabulary
    plus the second id.

    Both sides see the text with a blank before it.  Null and empty texts, and
    those that the ids of either side do not spell, have no tokens.  Every row is a
    document of its own, whatever its doc_id.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_level_json, piece_model))

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(*shared.value)
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py()
                found = aligner.align(text) if text else None
                if found is None:
                    rows.append((doc_id, 0, 0, 0, 0, b"", b"", b""))
                    continue
                n_a, n_b, groups, pairs, times = found
                n_links = int(times.sum(dtype=np.int64))
                rows.append((doc_id, n_a, n_b, groups.count(b"|"), n_links, groups, pairs.tobytes(), times.tobytes()))
                size += len(groups) + 8 * len(pairs)
                if size > FLUSH_BYTES:
                    yield _rows(rows)
                    rows, size = [], 0
        yield _rows(rows)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, ALIGNED)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in ALIGNED.split(", ")]
    kinds = [pa.int64()] * 5 + [pa.binary()] * 3
    columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 8, kinds)]
    columns[5] = columns[5].cast(pa.string())
    return pa.RecordBatch.from_arrays(columns, names)


def count_pairs(aligned: DataFrame, n_pieces: int) -> DataFrame:
    """The map between the vocabularies: a_id, b_id, documents that link them, and whether a_id has no more frequent partner."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, documents = np.empty(0, np.uint32), np.empty(0, np.int64)
        waiting: list[np.ndarray] = []
        n_waiting = 0

        def merge():
            nonlocal pairs, documents
            new, counts = np.unique(np.concatenate(waiting), return_counts=True)
            everything = np.concatenate([pairs, new])
            pairs, where = np.unique(everything, return_inverse=True)
            documents = np.bincount(where, np.concatenate([documents, counts]), len(pairs)).astype(np.int64)
            waiting.clear()

        for batch in batches:
            for row in batch["pairs"].to_pylist():
                waiting.append(np.frombuffer(row, "<u4"))
                n_waiting += len(waiting[-1])
                if n_waiting > MERGE_PAIRS:
                    merge()
                    n_waiting = 0
        if waiting:
            merge()
        columns = [pairs // n_pieces, pairs % n_pieces, documents]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["a_id", "b_id", "documents"])

    counts = (
        aligned.select("pairs").mapInArrow(count, "a_id long, b_id long, documents long").groupBy("a_id", "b_id").agg(F.sum("documents").alias("documents"))
    )
    # An id has at most as many partners as the other vocabulary has ids.
    most = F.max("documents").over(Window.partitionBy("a_id"))
    return counts.select("a_id", "b_id", "documents", (F.col("documents") == most).alias("best"))


def rate_links(aligned: DataFrame, counts: DataFrame, n_pieces: int, pair_block: int = PAIR_BLOCK) -> DataFrame:
    """Add to aligned documents n_best, the links to the most frequent partners of their first id, and
    count_sum, the sum of the documents that share each link.

    ``counts`` is bounded by the two vocabularies.  It goes to the tasks in blocks
    of ``pair_block`` pairs, one after another; each adds its share to the sums.
    """
    spark = aligned.sparkSession
    rated = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    schema = rated.schema
    n_blocks = 1 + counts.count() // pair_block

    def rate(shared, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, documents, best = shared.value
        for batch in batches:
            columns = {name: batch[name] for name in batch.schema.names}
            rows = [np.frombuffer(p, "<u4") for p in columns["pairs"].to_pylist()]
            asked = np.concatenate([*rows, np.empty(0, np.uint32)])
            times = np.frombuffer(b"".join(columns["times"].to_pylist()), "<u4").astype(np.int64)
            at = np.minimum(np.searchsorted(pairs, asked), len(pairs) - 1)
            times *= pairs[at] == asked
            ends = np.cumsum([0, *map(len, rows)])
            for name, value in (("n_best", times * best[at]), ("count_sum", times * documents[at])):
                total = np.append(0, np.cumsum(value))
                columns[name] = pa.array(columns[name].to_numpy() + total[ends[1:]] - total[ends[:-1]])
            yield pa.RecordBatch.from_pydict(columns)

    for block in range(n_blocks):
        some = counts.where(F.pmod("a_id", F.lit(n_blocks)) == block)
        table = some.select((F.col("a_id") * n_pieces + F.col("b_id")).alias("pair"), "documents", "best").toArrow()
        if not len(table):
            continue
        order = np.argsort(table["pair"].to_numpy())
        shared = spark.sparkContext.broadcast(
            (table["pair"].to_numpy()[order].astype(np.uint32), table["documents"].to_numpy()[order], table["best"].to_numpy()[order])
        )
        if block:
            rated = save(rated, "rated-links")
        rated = rated.mapInArrow(lambda batches, shared=shared: rate(shared, batches), schema)
    return rated


def align_tokenizers(docs: DataFrame, byte_level_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """How well the tokens of two vocabularies match in every document of ``docs`` (doc_id, text).

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and
    groups_sha256 (see ``align_documents`` and ``rate_links``); documents without
    tokens have zeros and an empty string.  The paths name a byte-level vocabulary
    of the tokenizers library and a piece model of sentencepiece; by default those
    in the folder that TOKENIZER_DIR names.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level_path or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        byte_level_json = f.read()
    with open(piece_path or os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        piece_model = f.read()
    n_pieces = shared_aligner(byte_level_json, piece_model).n_pieces
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = save(
        align_documents(docs, byte_level_json, piece_model).select(
            "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"
        ),
        "aligned-tokens",
    )
    counts = save(count_pairs(aligned, n_pieces), "linked-pairs")
    return rate_links(aligned, counts, n_pieces).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def run_align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the byte-level and the piece vocabulary over all documents."""
    return align_tokenizers(spark.read.parquet(f"{data_dir}/documents.parquet"))
