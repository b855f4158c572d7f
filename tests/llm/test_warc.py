"""Web archives: exact round trip, revisits, order of the index."""

import datetime as dt
import gzip
import random
import re
import tempfile
from base64 import b32encode
from hashlib import sha1
from pathlib import Path

from venuescope.llm import warc

PAGES = "page_id long, url string, html string, captured_at timestamp, archive string"
NOON = dt.datetime(2026, 5, 1, 12)

ODD_PAGES = [
    (1, "http://www.b.org/x", "<p>Größe</p>", NOON, "clash"), (2, "https://a.org/", "same", NOON, "clash"), (3, "https://a.org/", "same", NOON - dt.timedelta(1), "clash"),
    (4, "https://a.org/", "same", None, None), (5, None, None, NOON, None), (6, "no scheme", "", NOON, None), (7, "http://a.org/\r\nWARC-Type: x", "WARC/1.1\r\n\r\n\0", NOON, None),
    (8, "http://b.org/long", "ab" * 9_000_000, NOON, None), (None, "http://b.org/x", "no id", NOON, None), (4, "https://a.org/", "same", None, None),
]


def _folder() -> str:
    return f"{tempfile.mkdtemp(prefix='archives-')}/new"


def test_pages_come_back_from_archives(spark, monkeypatch):
    path = _folder()
    warc.write_archives(spark.createDataFrame(ODD_PAGES, PAGES).repartition(3), path)
    index = warc.capture_index(spark, path).collect()
    assert len(index) == len(ODD_PAGES)
    html = {p[0]: p[2] or "" for p in ODD_PAGES}
    stored = {"same": 4, "": 6}
    for r in index:
        data = html[r.page_id].encode()
        original = stored.get(html[r.page_id], r.page_id)
        assert (r.payload_bytes, r.payload_digest) == (len(data), b32encode(sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if original == r.page_id else ("revisit", original))
    pages = {r.page_id: r for r in warc.read_pages(spark, path).collect()}
    assert {i: pages[r.refers_to or i].html for i, r in pages.items()} == html
    assert pages[7].url == "http://a.org/%0D%0AWARC-Type:%20x"
    order = [(r.url_key, r.captured_at) for r in index]
    assert order == sorted(order) and order[-1][0] == "org,b)/x"
    # any gzip reader can unpack the archives, and lengths lead from record to record
    for file in Path(path).glob("part-*"):
        data = gzip.decompress(file.read_bytes())
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\n")
            length = int(re.search(rb"\r\nContent-Length: (\d+)", head)[1])
            assert rest[length : length + 4] == b"\r\n\r\n"
            data = rest[length + 4 :]


def test_small_contents_are_always_stored(spark):
    path = _folder()
    warc.write_archives(spark.createDataFrame([(1, "a", "xy"), (2, "b", "xy"), (3, "c", "xyz"), (4, "d", "xyz")], "page_id long, url string, html string"), path, min_bytes=3)
    assert {r.page_id: r.refers_to for r in warc.capture_index(spark, path).collect()} == {1: None, 2: None, 3: 4, 4: None}


def test_no_pages(spark):
    path = _folder()
    warc.write_archives(spark.createDataFrame([], PAGES), path)
    assert warc.capture_index(spark, path).count() == 0


def test_archives_are_closed_at_their_size(monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 2000)
    noise = random.Random(1)
    rows = [{"page_id": k, "url": "u", "captured": 0, "html": noise.randbytes(600).hex(), "refers_to": None} for k in range(9)]
    archives = [a.as_py() + b"\0" for b in warc._archives(iter([warc.pa.RecordBatch.from_pylist(rows)])) for a in b.column("archive")]
    assert len(archives) > 2 and max(map(len, archives)) < 4000
    assert [row[2] for a in archives for row in warc.captures(a)] == list(range(9))


def test_merge_of_runs():
    noise = random.Random(2)
    for runs in (1, 2, 3, 7, 40):
        parts = [sorted(noise.choices(range(50), k=noise.randint(1, 9))) for _ in range(runs)]
        keys = [x for part in parts for x in part]
        starts = [sum(map(len, parts[:k])) for k in range(runs)]
        order = warc.merge_order(keys, starts)
        assert [keys[k] for k in order] == sorted(keys) and sorted(order) == list(range(len(keys)))
    assert warc.merge_order([], []) == []
