"""Write web pages to WARC archives, index them, and read captures back by URL.

Each record is its own gzip member, so that it can be read alone. A page whose
content another page holds too is written as a revisit of that one.

The capture index has two levels. Its lines are sorted by URL with the host
reversed, which keeps a site together, and compressed in blocks of some thousand.
A directory has the first key of every block. A look-up searches the directory of
one part of the index by bisection, reads one block, and then the byte range of
the record. Neither archives nor index are ever read whole.

Tasks write to files with names of their own, which count only once the task's
rows say so. A task that is repeated after a lost executor leaves unused files.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from base64 import b32decode, b32encode
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from functools import lru_cache
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_REVISIT = 1000  # bytes of content
ARCHIVE_BYTES = 1 << 30
BLOCK_LINES = 3000
PART_LINES = 200_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACE = {"file": pa.string(), "start": pa.int64(), "length": pa.int64()}
CAPTURE = {"key": pa.string(), "page_id": pa.int64(), **PLACE}
PART = {"first": pa.string(), "last": pa.string(), "directory": pa.string()}
PAGE = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
        "refers_to": pa.int64(), "payload": pa.string()}


def _ddl(columns: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {'long' if kind == pa.int64() else 'string'}" for name, kind in columns.items())


def _batch(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    values = zip(*rows) if rows else [()] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(values, columns.values())], list(columns))


def url_key(url: str | None) -> str:
    """Sort key of a URL: host from its last part to its first, without www, then port, path and query."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:  # no valid URL; it is kept as it is
        return url or ""
    if not host:
        return url or ""
    rest = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return f"{','.join(reversed(host.split('.')))}{f':{port}' if port else ''}){rest}"


def _system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), urlsplit(path).path if path.startswith("file:") else path
    return fs.FileSystem.from_uri(path)


class Output:
    """A new file in a folder; ``add`` appends and tells where."""

    def __init__(self, folder: str, ending: str):
        self.name, self.size = f"{folder}/{uuid.uuid4().hex}{ending}", 0
        system, path = _system(self.name)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.stream = system.open_output_stream(path, compression=None)

    def add(self, data: bytes) -> tuple[str, int, int]:
        start = self.size
        self.stream.write(data)
        self.size += len(data)
        return self.name, start, len(data)


def read_range(name: str, start: int, length: int) -> bytes:
    file = _opened(name)
    file.seek(start)
    return file.read(length)


@lru_cache(maxsize=64)
def _opened(name: str) -> pa.NativeFile:
    system, path = _system(name)
    return system.open_input_file(path)


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(data) + packer.flush()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, response_id: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP headers alone and names the record that has the content."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    headers = {"WARC-Type": "response" if response_id is None else "revisit", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
               "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(digest)).decode()}"}
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if response_id is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{response_id}>"}
        payload = b""
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(http) + len(payload))}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + http + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The values of ``PAGE`` from a record; raises if the content is damaged."""
    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, _, block = data.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = block[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    digest = b32decode(warc["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    size = int(fields(http)["Content-Length"])
    page_id, refers_to = (warc.get(name, "").removeprefix("<urn:page:").removesuffix(">") for name in ("WARC-Record-ID", "WARC-Refers-To"))
    revisit = warc["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"the content of page {page_id} is damaged")
    return (int(page_id) if page_id else None, warc.get("WARC-Target-URI"), warc["WARC-Type"], size, digest,
            int(refers_to) if refers_to else None, None if revisit else payload.decode())


def _write_pages(folder: str, date: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def written(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output = None
        for batch in batches:
            rows = []
            for page_id, url, payload, digest, response_id in zip(*batch.columns):
                if output is None or output.size >= ARCHIVE_BYTES:
                    if output:
                        output.stream.close()
                    output = Output(f"{folder}/archives", ".warc.gz")
                page_id, url = page_id.as_py(), url.as_py()
                data = record(page_id, url, payload.as_py().encode(), digest.as_py(), response_id.as_py(), date)
                rows.append((url_key(url), page_id, *output.add(_gzip(data))))
            yield _batch(rows, CAPTURE)
        if output:
            output.stream.close()

    return written


def _write_index(folder: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One part of the index from sorted captures: compressed blocks, and a directory with the first and last key of each."""
    def written(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, directory, lines = None, [], []

        def flush() -> None:
            data = _gzip("\n".join(map(json.dumps, lines)).encode())
            directory.append((lines[0][0], lines[-1][0], *blocks.add(data)))
            lines.clear()

        for batch in batches:
            blocks = blocks or Output(f"{folder}/index", ".cdx.gz")
            for line in zip(*(column.to_pylist() for column in batch.columns)):
                lines.append(line)
                if len(lines) == BLOCK_LINES:
                    flush()
        if lines:
            flush()
        if directory:
            blocks.stream.close()
            output = Output(f"{folder}/index", ".directory.gz")
            output.add(_gzip(json.dumps(directory).encode()))
            output.stream.close()
            yield _batch([(directory[0][0], directory[-1][1], output.name)], PART)

    return written


def write_archive(pages: DataFrame, folder: str, least_revisit: int = LEAST_REVISIT) -> None:
    """Write every row of ``pages`` (page_id, url, html) to archives in a new folder, and their index.

    Of pages with the same content of ``least_revisit`` bytes or more, those with the
    largest page_id are responses and the others revisit it. A null html is empty, a
    null url is filed under the empty key, repeated rows are captures of their own;
    further columns are ignored.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    repeated = (pages.where(F.octet_length("html") >= least_revisit).groupBy("digest")
                .agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    repeated.write.parquet(f"{folder}/repeated")  # its size is then known, so that pages are only shuffled if it is large
    revisits = F.when(F.col("response_id") > F.coalesce("page_id", F.col("response_id") - 1), F.col("response_id"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    (pages.join(spark.read.parquet(f"{folder}/repeated"), "digest", "left").select("page_id", "url", "html", "digest", revisits.alias("response_id"))
     .mapInArrow(_write_pages(folder, date), _ddl(CAPTURE)).write.parquet(f"{folder}/captures"))

    captures = spark.read.parquet(f"{folder}/captures")
    order = ["key", "page_id", "file", "start"]
    (captures.repartitionByRange(1 + captures.count() // PART_LINES, *order).sortWithinPartitions(*order)
     .mapInArrow(_write_index(folder), _ddl(PART)).write.parquet(f"{folder}/parts"))


@lru_cache(maxsize=4)
def _directory(name: str) -> list[list]:
    system, path = _system(name)
    with system.open_input_stream(path, compression="gzip") as stream:
        return json.loads(stream.read())


def overlapping(ranges: list, key: str) -> list:
    """The entries (first, last, ...) of a sorted list whose range holds the key."""
    return ranges[bisect_left(ranges, key, key=lambda r: r[1]):bisect_right(ranges, key, key=lambda r: r[0])]


def look_up(spark: SparkSession, folder: str, urls: DataFrame, with_payload: bool = True) -> DataFrame:
    """All captures of the given URLs (column url) in an archive; URLs that differ only in scheme, www or fragment are one.

    Columns: page_id, url, record_type, payload_bytes, payload_digest, refers_to and
    payload, which is null for revisits; ``refers_to`` then names the page that has it.
    Keys that are captured very often lie in many blocks, which are read by different tasks.
    """
    # One row per 200,000 captures.
    parts = sorted(tuple(r) for r in spark.read.parquet(f"{folder}/parts").collect())

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([(key,) for key in {url_key(url) for url in batch.column(0).to_pylist()}], {"key": pa.string()})

    def located(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([(key, *block[2:]) for key in batch.column(0).to_pylist() for part in overlapping(parts, key)
                          for block in overlapping(_directory(part[2]), key)], {"key": pa.string(), **PLACE})

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, lines = None, []
        for batch in batches:
            rows, size = [], 0
            for key, *place in zip(*(column.to_pylist() for column in batch.columns)):
                if place != at:
                    at, lines = place, [json.loads(line) for line in zlib.decompress(read_range(*place), 31).split(b"\n")]
                for _, _, *where in lines[bisect_left(lines, key, key=lambda x: x[0]):bisect_right(lines, key, key=lambda x: x[0])]:
                    page = parse_record(zlib.decompress(read_range(*where), 31))
                    rows.append(page if with_payload else (*page[:-1], None))
                    size += page[3] if with_payload else 100
                    if size > 1 << 24:
                        yield _batch(rows, PAGE)
                        rows, size = [], 0
            yield _batch(rows, PAGE)

    keys = urls.select("url").mapInArrow(keyed, "key string").distinct()
    blocks = keys.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(located, _ddl({"key": pa.string(), **PLACE}))
    # The rows are small, but each stands for pages to read, so their number of tasks is not left to their size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(tasks, "file", "start").sortWithinPartitions("file", "start", "key").mapInArrow(read, _ddl(PAGE))


def with_contents(spark: SparkSession, folder: str, found: DataFrame) -> DataFrame:
    """Give the revisits of a look-up the content of the page that each refers to."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in zip(*(column.to_pylist() for column in batch.columns)):
                yield _batch([parse_record(zlib.decompress(read_range(*place), 31))], PAGE)

    wanted = found.where("refers_to is not null").select(F.col("refers_to").alias("page_id")).distinct()
    contents = (spark.read.parquet(f"{folder}/captures").join(wanted, "page_id").select(*PLACE).mapInArrow(read, _ddl(PAGE))
                .dropDuplicates(["page_id", "payload_digest"]).select(F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload").alias("content")))
    return (found.join(contents, ["refers_to", "payload_digest"], "left").withColumn("payload", F.coalesce("payload", "content"))
            .select(found.columns))
