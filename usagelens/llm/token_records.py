"""Token sequences in length-delimited binary records with an offset index.

A record frames one document:

    uint64  length of the payload
    uint32  masked CRC-32 of those eight bytes
    payload: int64 document id, then the token ids
    uint32  masked CRC-32 of the payload

All numbers are little-endian.  Token ids take two bytes each where the
vocabulary allows it, else four; the manifest says which.  Beside every data
file stands an index of uint64 record offsets, so a trainer can read records in
any order without scanning.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.llm.storage import committed_file, one_task_per_file, open_random, open_stream, save_manifest
from usagelens.sources.tables import new_run_folder

MANIFEST = "file string, index string, first_id long, n_records long, n_tokens long, id_bytes int"
HEAD = struct.Struct("<QI")
#: A blank between two characters that are not white space.
WORD_START = re.compile(r"(?<=[^\s]) (?=[^\s])")
#: New words after which those not met since the last such moment are forgotten.
CACHED_WORDS = 300_000
#: Characters of unusual white space encoded at a time, cut at the next word.
CHUNK = 100_000
#: New words encoded as one text; the encoder keeps much more than the ids of a text until it is done.
JOINED_WORDS = 2_000


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated and shifted by a constant, so that data holding checksums stay checkable."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


class Encoder:
    """Whole texts to little-endian token ids, remembering the ids of frequent words.

    A byte-level pre-tokenizer starts a new piece at every blank or line break
    between two words, so words can be encoded one by one with the same result as the
    whole text.  New words of a text are encoded together: a token that begins with
    white space begins a word.  Texts with other white space, as tabs or several
    blanks in a row, or with special tokens are encoded as they are.  Other kinds of tokenizers get whole
    texts.  With ``plain`` the names of special tokens are ordinary text.
    """

    def __init__(self, tokenizer_json: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = plain
        kind = json.loads(tokenizer_json)
        steps = kind.get("pre_tokenizer") or {}
        self.by_word = (
            steps.get("type") == "ByteLevel"
            and not steps.get("add_prefix_space")
            and steps.get("use_regex", True)
            and not kind.get("normalizer")
            and not any(set(" \n") & set(t["content"]) or t["lstrip"] or t["rstrip"] for t in kind.get("added_tokens", []))
        )
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.special = [] if plain else [t["content"] for t in kind.get("added_tokens", [])]
        # The byte-level names of a blank and a line break.
        self.starts_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.starts_word[[i for token, i in self.tokenizer.get_vocab().items() if token[:1] in ("\u0120", "\u010a")]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, dtype=self.dtype)

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self._encode(text).tobytes()
        body = text.removeprefix(" ")
        # Of three line breaks in a row the first two are one piece, and so are two before a special token.
        odd = body.replace("\n\n", " ").replace("\n", " ").split(" ") != body.split()
        if odd or any(name in text for name in self.special):
            return self.encode_once(text)
        words = body.replace("\n", " \n").split(" ")
        start = b"" if len(body) < len(text) else self._encode(words.pop(0)).tobytes()
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        new = set(words).difference(self.known)
        again = [w for w in new if w in self.older]
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        self._learn(list(new.difference(again)))
        return start + b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words, each with the blank or line break before it."""
        width = self.dtype.itemsize
        for at in range(0, len(words), JOINED_WORDS):
            part = words[at : at + JOINED_WORDS]
            ids = self._encode((" " + " ".join(part)).replace(" \n", "\n"))
            cuts = [*(np.flatnonzero(self.starts_word[ids]) * width).tolist(), len(ids) * width]
            data = ids.tobytes()
            self.known.update(zip(part, [data[a:b] for a, b in pairwise(cuts)], strict=True))

    def encode_once(self, text: str) -> bytes:
        """The ids of a text whose words need not be remembered.

        A blank between two words begins a piece, so long texts can be cut there.
        """
        parts, start = [], 0
        while start < len(text):
            cut = WORD_START.search(text, start + CHUNK)
            end = cut.start() if cut else len(text)
            parts.append(self._encode(text[start:end]).tobytes())
            start = end
        return b"".join(parts)


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> Encoder:
    """The encoder of this Python worker, kept with its words from one task to the next."""
    return Encoder(tokenizer_json)


def write_token_records(docs: DataFrame, tokenizer_json: str, end_id: int, folder: str) -> DataFrame:
    """Encode every document, append ``end_id`` and write records by ascending doc_id.

    Returns the manifest, one row per data file.  Files cover consecutive ranges
    of ids.  A null or empty text gives a record with the end id alone; a null
    doc_id comes first and is stored as the smallest integer; repeated ids give
    one record each.  An empty table gives no files.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b["doc_id"].to_pylist(), b["text"]))
        first = next(rows, None)
        if first is None:
            return
        encoder = shared_encoder(vocabulary.value)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        offsets, n_bytes, at = [], 0, 0
        with committed_file(folder, ".tokens") as (name, out):
            for doc_id, text in (row for part in ([first], rows) for row in part):
                ids = encoder.encode(text.as_py() or "") + end
                payload = struct.pack("<q", doc_id) + ids
                length = struct.pack("<Q", len(payload))
                offsets.append(at)
                at += out.write(
                    length + struct.pack("<I", masked_crc(length)) + payload + struct.pack("<I", masked_crc(payload))
                )
                n_bytes += len(ids)
        with committed_file(folder, ".index") as (index, out):
            out.write(np.array(offsets, dtype="<u8").tobytes())
        width = encoder.dtype.itemsize
        row = [name, index, first[0], len(offsets), n_bytes // width, width]
        yield pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip(row, [pa.string()] * 2 + [pa.int64()] * 3 + [pa.int32()])],
            ["file", "index", "first_id", "n_records", "n_tokens", "id_bytes"],
        )

    ordered = (
        docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    return save_manifest(ordered.mapInArrow(write, MANIFEST), folder)


def iter_records(folder: str, name: str, index: str, id_bytes: int, seed: int | None = None) -> Iterator[tuple]:
    """(doc_id, token ids) of a file's records, in file order or shuffled by ``seed``.

    Raises ValueError where a checksum does not match.
    """
    if seed is None:
        source, offsets = open_stream(folder, name), None
    else:
        source = open_random(folder, name)
        with open_stream(folder, index) as stream:
            offsets = np.random.default_rng(seed).permutation(np.frombuffer(stream.read(), dtype="<u8"))
    with source:
        for offset in offsets if offsets is not None else iter(int, 1):
            if offsets is not None:
                source.seek(int(offset))
            head = source.read(HEAD.size)
            if not head:
                return
            length, crc = HEAD.unpack(head)
            if crc != masked_crc(head[:8]):
                raise ValueError(f"{name}: the length of a record is damaged")
            payload, crc = source.read(length), source.read(4)
            if len(crc) < 4 or masked_crc(payload) != int.from_bytes(crc, "little"):
                raise ValueError(f"{name}: a record is damaged")
            yield int.from_bytes(payload[:8], "little", signed=True), np.frombuffer(payload, f"<u{id_bytes}", offset=8)


def describe_token_records(manifest: DataFrame, folder: str) -> DataFrame:
    """Read the files back: per record doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the tokens of all records before it; ``ids_crc32`` is the
    CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for b in batches for row in b.to_pylist()):
            start, found = file["start"], []
            for doc_id, ids in iter_records(folder, file["file"], file["index"], file["id_bytes"]):
                key = None if doc_id == -(2**63) else doc_id
                found.append((key, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                start += len(ids)
            columns = [pa.array(c, pa.int64()) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return one_task_per_file(files, "start").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Write ``docs`` as token records below the shared scratch folder and read them back.

    ``tokenizer_path`` names a file of the tokenizers library; by default the
    50k byte-level vocabulary in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    folder = new_run_folder(docs.sparkSession, "token-records")
    return describe_token_records(write_token_records(docs, tokenizer_json, end_id, folder), folder)


def run_encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into token records and describe every record read back."""
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
