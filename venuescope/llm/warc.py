"""Web archives (WARC) of crawled pages, and the history of captures in them.

Writing: each page becomes a record, compressed by itself. Of pages with equal
contents only one is stored; the others become revisit records that refer to it.
Archives are written by Spark's own writer, so they can lie in any storage that
Spark reaches, and a lost executor leaves no half archives.

Reading: every archive gives a run of captures, sorted by URL key and time. The
runs are dealt out by ranges of that order, and each task merges its pieces of
all runs with a tree of losers. Together the tasks' results are one index in
global order, in which a URL's captures follow each other in time.
"""

from __future__ import annotations

import datetime as dt
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuescope.llm.words import slices
from venuescope.llm.workspace import Workspace

#: Compressed size from which an archive is closed. A reader holds one as a whole.
ARCHIVE_BYTES = 32 << 20
EPOCH = dt.datetime(1970, 1, 1)
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    return packer.compress(data) + packer.flush()


def record(page_id: int | None, url: str | None, captured: int, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; captured in microseconds since 1970."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + payload if refers_to is None else head
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Date": f"{(EPOCH + dt.timedelta(microseconds=captured)).isoformat(timespec='microseconds')}Z",
        "WARC-Payload-Digest": f"sha1:{b32encode(sha1(payload).digest()).decode()}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else REVISIT,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per archive, without its last byte, which is always zero."""
    members: list[bytes] = []
    size = 0

    def archive() -> pa.RecordBatch:
        if not members[-1].endswith(b"\0"):  # a record of 16 MB or more
            members.append(gzip_member(b""))
        return pa.RecordBatch.from_arrays([pa.array([b"".join(members)[:-1]], pa.binary())], names=["archive"])

    for part in slices(batches, text="html"):
        for page_id, url, captured, html, refers_to in zip(*(column.to_pylist() for column in part.columns)):
            members.append(gzip_member(record(page_id, url, captured, html.encode(), refers_to)))
            size += len(members[-1])
            if size >= ARCHIVE_BYTES:
                yield archive()
                members, size = [], 0
    if members:
        yield archive()


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Writes pages (page_id, url, html and, if there is one, captured_at) as
    compressed WARC files into the new folder `path`.

    Of pages whose html is equal and has min_bytes or more, the one with the
    largest page_id is stored and the others refer to it. Rows that repeat its
    page_id as well are stored again. A null html is an empty one. A null
    page_id or url is left out of its record. Control characters and blanks in
    URLs are percent-encoded. A page without a time counts as captured in 1970.
    Other columns are ignored.
    """
    captured = F.unix_micros(F.col("captured_at").cast("timestamp")) if "captured_at" in pages.columns else F.lit(None)
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce(captured, F.lit(0).cast("long")).alias("captured"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    stored = rows.filter(F.octet_length("html") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
    # one plan at every size: the pages are dealt out by content, and a content that many share is split
    known = rows.join(stored.filter("n > 1").select("digest", "stored").hint("merge"), "digest", "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")).alias("refers_to")
    archives = known.select("page_id", "url", "captured", "html", refers_to).mapInArrow(_archives, "archive binary")
    # the writer ends each row with the separator, which is the missing zero byte
    archives.select(F.col("archive").cast("string")).write.options(maxRecordsPerFile=1, lineSep="\0").text(path)


def members(archive: bytes) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each compressed part of an archive."""
    view, at = memoryview(archive), 0
    while at < len(view):
        start, unpacker, content = at, zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            piece = view[at : at + (1 << 16)]
            if not piece:
                raise ValueError("archive ends inside a record")
            content.append(unpacker.decompress(piece))
            at += len(piece) - len(unpacker.unused_data)
        yield start, b"".join(content)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _page(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def url_key(url: str | None) -> str:
    """The URL with its host from the top down, so that a site's URLs sort together:
    http://www.Example.org/a becomes org,example)/a."""
    host, rest = re.fullmatch(r"(?:[^:/?#]*://)?([^/?#]*)(.*)", url or "", re.DOTALL).groups()
    return ",".join(reversed(host.lower().removeprefix("www.").split("."))) + ")" + rest


CAPTURE = "url_key string, captured long, page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long"
PLACE = "archive string, offset long"


def captures(content: bytes, with_payload: bool = False) -> Iterator[tuple]:
    """The captures of one archive with their offsets, and their stored contents
    if asked for. Raises where a content doesn't match its digest."""
    for offset, data in members(content):
        if not data:
            continue
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = _fields(head)
        http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if fields["WARC-Type"] == "response" and b32encode(sha1(payload).digest()).decode() != digest:
            raise ValueError(f"content of {fields['WARC-Record-ID']} is damaged")
        time = (dt.datetime.fromisoformat(fields["WARC-Date"].removesuffix("Z")) - EPOCH) // dt.timedelta(microseconds=1)
        url = fields.get("WARC-Target-URI")
        row = (
            url_key(url), time, _page(fields["WARC-Record-ID"]), url, fields["WARC-Type"], digest,
            int(_fields(http)["Content-Length"]), _page(fields.get("WARC-Refers-To")), offset,
        )
        yield (*row, payload.decode() if fields["WARC-Type"] == "response" else None) if with_payload else row


def _order(row: tuple) -> tuple:
    return row[0], row[1], row[2] is not None, row[2] or 0


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The stored pages of all archives in `path`: page_id, url, html. Revisit
    records have a null html; refers_to names the page that holds it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows: list[tuple] = []
                size = 0
                for row in captures(content.as_py(), with_payload=True):
                    rows.append((row[2], row[3], row[7], row[-1]))
                    size += len(row[-1] or "")
                    if size > 1 << 20:
                        yield _batch(rows, "page_id long, url string, refers_to long, html string")
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, "page_id long, url string, refers_to long, html string")

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(run, "page_id long, url string, refers_to long, html string")


def _batch(rows: list[tuple], columns: str) -> pa.RecordBatch:
    names, types = zip(*(c.split() for c in columns.split(", ")))
    arrays = [pa.array(values, {"long": pa.int64(), "string": pa.string()}[t]) for values, t in zip(zip(*rows), types)]
    return pa.RecordBatch.from_arrays(arrays, names=names)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each archive's captures in order."""
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            rows = sorted(captures(content.as_py()), key=_order)
            if rows:
                yield _batch([(*row[:-1], path.as_py(), row[-1]) for row in rows], f"{CAPTURE}, {PLACE}")


def merge_order(keys: list, starts: list[int]) -> list[int]:
    """The positions of all keys in ascending order. A run of ascending keys
    begins at each of `starts`. In the tree each node keeps the loser between the
    two runs that met there, so the next winner costs one match per level."""
    if not starts:
        return []
    runs, ends, at = len(starts), [*starts[1:], len(keys)], list(starts)
    losers: list = [None] * runs
    winners: list = [None] * runs + [(0, keys[start], run) for run, start in enumerate(starts)]
    for node in range(runs - 1, 0, -1):
        winners[node], losers[node] = sorted((winners[2 * node], winners[2 * node + 1]))
    best, out = winners[1], []
    for _ in keys:
        run = best[2]
        out.append(at[run])
        at[run] += 1
        best = (0, keys[at[run]], run) if at[run] < ends[run] else (1,)  # a run at its end loses
        node = (runs + run) // 2
        while node:
            if losers[node] < best:
                losers[node], best = best, losers[node]
            node //= 2
    return out


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's pieces of all runs as one. A run ends where the order breaks."""
    parts = list(batches)
    if not parts:
        return
    rows = pa.Table.from_batches(parts)
    keys = [_order(row) for row in zip(*(rows.column(k).to_pylist() for k in range(3)))]
    starts = [0, *(k + 1 for k, (a, b) in enumerate(pairwise(keys)) if b < a)] if keys else []
    yield from rows.take(pa.array(merge_order(keys, starts), pa.int64())).to_batches(max_chunksize=10_000)


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures in the archives of `path`, ordered by url_key, captured_at and
    page_id: url_key, captured_at, page_id, url, record_type, payload_digest,
    payload_bytes, refers_to, archive, offset. Each archive is read once; an empty
    folder gives no rows. A task holds its range of the index in memory, so set
    spark.sql.shuffle.partitions to suit the number of pages."""
    columns = f"{CAPTURE}, {PLACE}"
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = Workspace(spark, "capture-runs").table(files.mapInArrow(_runs, columns), "runs")
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    merged = runs.repartitionByRange(n, "url_key", "captured", "page_id").mapInArrow(_merge, columns)
    return merged.withColumn("captured", F.timestamp_micros("captured")).withColumnRenamed("captured", "captured_at")
