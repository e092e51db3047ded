"""Write web pages as WARC archives, storing each large payload once.

Archives hold one gzip member per record, so a reader can start at any record.
Headers and digests are made anew from the rows.  Pages are sorted by key over
all archives, and an archive is closed once its compressed size reaches the
limit.  The same rows and date give the same records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.storage import committed_file, one_task_per_file, open_stream, save_manifest
from usagelens.sources.tables import new_run_folder

MANIFEST = "file string, first_id long, n_records long, n_bytes long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; ``refers_to`` names the page that holds the same payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _record_id(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]")),
        ("WARC-Payload-Digest", _digest(payload)),
        ("WARC-Block-Digest", _digest(block)),
        ("WARC-Profile", SAME_PAYLOAD if revisit else None),
        ("WARC-Refers-To", _record_id(refers_to) if revisit else None),
        ("Page-ID", page_id),
        ("Refers-To-Page-ID", refers_to),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(record: bytes) -> tuple:
    """(page_id, payload bytes, SHA-1 in hex, type, refers_to) of a record of ``format_record``.

    Raises ValueError where the stored payload does not match its digest.
    """
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, number = fields["WARC-Payload-Digest"], lambda name: int(fields[name]) if name in fields else None
    if fields["WARC-Type"] == "response" and _digest(payload) != digest:
        raise ValueError(f"the payload of page {fields.get('Page-ID')} is damaged")
    return (
        number("Page-ID"),
        int(_fields(http)["Content-Length"]),
        base64.b32decode(digest.removeprefix("sha1:")).hex(),
        fields["WARC-Type"],
        number("Refers-To-Page-ID"),
    )


def repeated_payloads(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages whose payload a page of larger id repeats: page_id, digest, refers_to.

    Payloads below ``least_bytes`` are left alone.
    """
    payload = F.col("html").cast("binary")
    large = pages.where(F.octet_length(payload) >= least_bytes).select("page_id", F.sha1(payload).alias("digest"))
    last = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return (
        large.join(last, "digest")
        .where("page_id is null or page_id < refers_to")
        .where("refers_to is not null")
        .select("page_id", "digest", "refers_to")
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    least_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html); returns the manifest.

    Of rows with equal payloads of at least ``least_bytes`` bytes, that of the
    largest page_id is a response and the others revisit it.  A null html is an
    empty payload; a null url is left out of the header; a null page_id sorts
    first.  Repeated rows give a record each; those that share the largest id
    are all responses.  An empty table gives no archives.

    The payloads move once, in the sort by page_id.  The rows that mark a page
    as a repeat are sorted along with the pages and arrive just before them.
    """
    marks = repeated_payloads(pages, least_bytes).select(
        "page_id", F.lit(0).alias("part"), F.col("digest").alias("url"), F.lit(None).cast("string").alias("html"), "refers_to"
    )
    rows = pages.select("page_id", F.lit(1).alias("part"), "url", "html", F.lit(None).cast("long").alias("refers_to"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _marked(row for b in batches for row in zip(*[b[c] for c in ("page_id", "part", "url", "html", "refers_to")]))
        record = next(records, None)
        while record is not None:
            first, n_records, n_bytes = record[0], 0, 0
            with committed_file(folder, ".warc.gz") as (name, out):
                while record is not None and n_bytes < archive_bytes:
                    packer = zlib.compressobj(6, wbits=31)
                    n_bytes += out.write(packer.compress(format_record(*record, date)) + packer.flush())
                    n_records += 1
                    record = next(records, None)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), *[pa.array([v], pa.int64()) for v in (first, n_records, n_bytes)]],
                ["file", "first_id", "n_records", "n_bytes"],
            )

    ordered = marks.unionByName(rows).repartitionByRange("page_id").sortWithinPartitions("page_id", "part")
    return save_manifest(ordered.mapInArrow(write, MANIFEST), folder)


def _marked(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Pages as (page_id, url, payload, refers_to), using the marks that come before a page."""
    of_page, marks = object(), {}
    for row in rows:
        page_id, part, url, html, refers_to = (v.as_py() for v in row)
        if page_id != of_page:
            of_page, marks = page_id, {}
        if part == 0:
            marks[url] = refers_to
            continue
        payload = (html or "").encode()
        yield page_id, url, payload, marks.get(hashlib.sha1(payload).hexdigest()) if marks else None


def iter_warc(folder: str, name: str) -> Iterator[bytes]:
    """The records of an archive, one gzip member after another."""
    with open_stream(folder, name) as source:
        data = source.read(1 << 20)
        while data:
            member, parts = zlib.decompressobj(wbits=31), []
            while not member.eof:
                if not data:
                    raise ValueError(f"{name} ends inside a record")
                parts.append(member.decompress(data))
                data = member.unused_data or (b"" if member.eof else source.read(1 << 20))
            data = data or source.read(1 << 20)
            yield b"".join(parts)


def read_warc(manifest: DataFrame, folder: str) -> DataFrame:
    """Per record of the archives: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (name for b in batches for name in b["file"].to_pylist()):
            found = [parse_record(record) for record in iter_warc(folder, file)]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names)

    return one_task_per_file(manifest, "first_id").mapInArrow(read, RECORDS)


def run_archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages below the shared scratch folder and describe every record read back."""
    folder = new_run_folder(spark, "warc")
    return read_warc(write_warc(spark.read.parquet(f"{data_dir}/pages.parquet"), folder), folder)
