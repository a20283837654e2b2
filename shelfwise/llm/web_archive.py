"""Web archives with a two-level capture index.

Pages are written as WARC records, each compressed by itself, so that one can
be read without the others. A payload stored before becomes a revisit record
that refers to the page holding it. The index lists all captures by URL, with
the host reversed so that a site's pages lie together. It is cut into sorted
files of compressed blocks, each file with a sparse directory of its blocks'
first keys. A look-up binary-searches the files, then a directory, and reads
one block and then the record by their byte ranges.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import json
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.context import materialize, run_folder
from shelfwise.llm.shared_files import locate, new_file, read_range, spread

FILE_BYTES = 256 << 20
BLOCK_CAPTURES = 1000
#: Smaller payloads are always stored in full.
MIN_REVISIT_BYTES = 0
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = "key string, page_id bigint, file string, offset bigint, length bigint"
RECORD = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload string"


def url_key(url: str | None) -> str:
    """``https://www.example.org/a?b`` gives ``org,example,www)/a?b``."""
    url = (url or "").strip()
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url
    if not host:
        return url
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + path


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record, not compressed. A revisit keeps the HTTP headers only."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        f"WARC-Payload-Digest: sha1:{digest}",
        *([] if refers_to is None else [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The columns of ``RECORD``; raises if a payload doesn't fit its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda name: int(n) if (n := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    full = fields["WARC-Type"] == "response"
    if full and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"The payload of {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "payload_bytes": size, "payload_digest": digest,
        "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "payload": payload.decode() if full else None,
    }


def _tables(rows: Iterable[dict], names: str, size: int = 500) -> Iterator[pa.RecordBatch]:
    """Rows as batches with the columns of a Spark schema text."""
    kinds = {"string": pa.string(), "bigint": pa.int64()}
    schema = pa.schema([(n, kinds[k]) for n, k in (c.split() for c in names.split(", "))])
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += len(row.get("payload") or "")
        if len(held) == size or weight > 8 << 20:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES, date: str | None = None) -> DataFrame:
    """Write every page as a record below ``folder``; returns the captures: URL
    key, page and place of each record.

    ``pages`` has ``page_id``, ``url`` and ``html``. A null ``html`` is an empty
    payload. Among equal payloads of ``min_revisit_bytes`` or more, the page with the
    largest id is stored and the others revisit it; a page without id is always
    stored. Repeated rows are written each.
    """
    date = date or datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    digests = pages.where((F.octet_length("html") >= min_revisit_bytes) & F.col("page_id").isNotNull()).select("page_id", F.unhex(F.sha1(F.col("html").cast("binary"))).alias("digest"))
    stored = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to")
    stored = materialize(stored, "stored-payloads")  # so that the join can split a payload that many pages share
    revisits = digests.join(stored, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        rows = (row for batch in batches for row in batch.to_pylist())
        part, row = 0, next(rows, None)
        while row is not None:
            uri, offset, captures = f"{folder}/pages-{task:06d}-{part:04d}.warc.gz", 0, []
            with new_file(uri) as out:
                while row is not None and offset < FILE_BYTES:
                    packer = zlib.compressobj(5, wbits=31)
                    data = packer.compress(record_bytes(row["page_id"], row["url"], row["html"].encode(), row["refers_to"], date)) + packer.flush()
                    out.write(data)
                    captures.append({"key": url_key(row["url"]), "page_id": row["page_id"], "file": uri, "offset": offset, "length": len(data)})
                    offset, row = offset + len(data), next(rows, None)
            yield from _tables(captures, CAPTURE, 10_000)
            part += 1

    return materialize(pages.join(revisits, "page_id", "left").select("page_id", "url", "html", "refers_to").mapInArrow(run, CAPTURE), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the captures, sorted by key, as index files below ``folder``.
    Returns their first and last keys; there is one row per file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if not rows:
            return
        uri, offset, directory = f"{folder}/index-{TaskContext.get().partitionId():06d}.cdx", 0, []
        with new_file(uri) as out:
            for first in range(0, len(rows), BLOCK_CAPTURES):
                block = rows[first : first + BLOCK_CAPTURES]
                data = zlib.compress("\n".join(json.dumps(list(row.values())) for row in block).encode())
                out.write(data)
                directory.append([block[0]["key"], offset, len(data)])
                offset += len(data)
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data + len(data).to_bytes(8, "little"))
        yield from _tables([{"file": uri, "first": rows[0]["key"], "last": rows[-1]["key"]}], "file string, first string, last string")

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return materialize(ordered.mapInArrow(run, "file string, first string, last string"), "index-files")


class IndexReader:
    """Finds the captures of a key in sorted index files."""

    def __init__(self, files: list[tuple[str, str, str]]):
        self.files = sorted(files, key=lambda f: (f[1], f[2]))
        self.lasts = [last for _, _, last in self.files]
        self.directories: dict[str, list] = {}
        self.block: tuple[tuple, list] = ((), [])

    def _directory(self, uri: str) -> list:
        if uri not in self.directories:
            store, path = locate(uri)
            end = store.get_file_info(path).size
            size = int.from_bytes(read_range(uri, end - 8, 8), "little")
            self.directories = {uri: json.loads(zlib.decompress(read_range(uri, end - 8 - size, size)))}
        return self.directories[uri]

    def _read(self, uri: str, offset: int, length: int) -> list:
        if self.block[0] != (uri, offset):
            self.block = (uri, offset), [json.loads(line) for line in zlib.decompress(read_range(uri, offset, length)).split(b"\n")]
        return self.block[1]

    def files_of(self, key: str) -> Iterator[str]:
        """The files that may have captures of a key."""
        for uri, first, _ in self.files[bisect_left(self.lasts, key) :]:
            if first > key:
                return
            yield uri

    def find(self, key: str, uri: str) -> Iterator[list]:
        """The captures of a key in one file."""
        directory = self._directory(uri)
        firsts = [entry[0] for entry in directory]
        for _, offset, length in directory[max(bisect_left(firsts, key) - 1, 0) : bisect_right(firsts, key)]:
            block = self._read(uri, offset, length)
            keys = [row[0] for row in block]
            yield from block[bisect_left(keys, key) : bisect_right(keys, key)]


def find_captures(urls: DataFrame, index: DataFrame) -> DataFrame:
    """The captures of all distinct URLs in the column ``url``. URLs are looked
    up in the order of their keys, so that each index block is read about once; one
    with captures in many index files is looked up by as many tasks."""
    files = [tuple(row) for row in index.select("file", "first", "last").collect()]  # one row per index file

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([url_key(u) for u in batch.column(0).to_pylist()], pa.string())], ["key"])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = IndexReader(files)
        for batch in batches:
            found = [(key, uri) for key in batch.column(0).to_pylist() for uri in reader.files_of(key)]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.string()) for k in range(2)], ["key", "file"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, names = IndexReader(files), [c.split()[0] for c in CAPTURE.split(", ")]
        wanted = ((row["key"], row["file"]) for batch in batches for row in batch.to_pylist())
        yield from _tables((dict(zip(names, row, strict=True)) for key, uri in wanted for row in reader.find(key, uri)), CAPTURE, 10_000)

    wanted = urls.select(F.col("url").cast("string")).mapInArrow(keys, "key string").distinct()
    return spread(wanted.mapInArrow(places, "key string, file string"), "file", "key").mapInArrow(search, CAPTURE)


def read_records(captures: DataFrame) -> DataFrame:
    """The records at the captures' places, by range reads in file order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = (row for batch in batches for row in batch.to_pylist())

        def records() -> Iterator[dict]:
            for uri, rows in groupby(places, key=lambda row: row["file"]):
                store, path = locate(uri)
                with store.open_input_file(path) as file:
                    for row in rows:
                        yield parse_record(zlib.decompress(file.read_at(row["length"], row["offset"]), wbits=31))

        yield from _tables(records(), RECORD)

    return spread(captures.select("file", "offset", "length"), "file", "offset").mapInArrow(run, RECORD)


def archive_pages(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write all pages and their index into a new folder of the session's
    checkpoint directory, then read every page's record back through the index."""
    folder = run_folder(pages.sparkSession, "web-archive")
    index = write_index(write_archives(pages, folder, min_revisit_bytes), folder)
    return read_records(find_captures(pages, index))
