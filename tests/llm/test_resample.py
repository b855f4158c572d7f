"""Importance resampling against a plain version, and its parts."""

import hashlib
import re
import zlib
from collections import Counter
from math import floor, log

import numpy as np
import pyarrow as pa
import pytest

from venuescope.llm import resample as rs

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = ["Hello, World éa b", "", None, "x", "  a  B-c " + "long" * 20_000 + " d", " ", "the END"]


def plain_features(text, max_words):
    words = WORD.findall(re.sub(rb"[A-Z]", lambda c: c[0].lower(), (text or "").encode()))
    return len(words), [zlib.crc32(b" ".join(words[i : i + n])) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]


def test_crcs_of_word_runs():
    data = np.frombuffer(b"some words " * 70, np.uint8)
    assert rs.running_crcs(data).tolist() == [zlib.crc32(data[:p].tobytes()) for p in range(len(data) + 1)]
    found = [[] for _ in ODD]
    for crc, first in rs.features(pa.array(ODD), 3):
        for k in range(len(ODD)):
            found[k] += crc[first[k] : first[k + 1]].tolist()
    assert found == [plain_features(text, 3)[1] for text in ODD]


@pytest.mark.parametrize("percent", [25, 60])
def test_draws_as_a_plain_version_does(spark, percent):
    texts = [f"{'cheese and wine' if k % 3 else 'Law, court no ' + str(k)} number {k % 7}" for k in range(60)] + ODD
    docs = [(k, text, "clash") for k, text in enumerate(texts)] + [(5, texts[5], "clash"), (None, "no id, but wine and cheese", None)]
    target = ["the court of law", "law number 3", None, ""]
    found = rs.resample(
        spark.createDataFrame(docs, "doc_id long, text string, weight string").repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"), percent=percent, min_words=5, buckets=50, seed=3,
    ).collect()

    s, t = Counter(), Counter()
    for counts, given in ((s, [d[1] for d in docs]), (t, target)):
        for text in given:
            counts.update(crc % 50 for crc in plain_features(text, 2)[1])
    gain = [floor(1000 * log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    expected = []
    for doc_id, text, _ in docs:
        n_words, crcs = plain_features(text, 2)
        weight = sum(gain[crc % 50] for crc in crcs) // len(crcs) if crcs else 0
        h = int(hashlib.sha256(f"3:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        expected.append((doc_id, len(crcs), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2**32))), n_words >= 5))
    long_enough = sorted((r for r in expected if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0]))
    drawn = [r[:4] for r in long_enough[: percent * len(long_enough) // 100]]
    assert [tuple(r)[:4] for r in sorted(found, key=lambda r: r.rank or 0) if r.rank] == drawn
    assert sorted(r.rank for r in found if r.rank) == list(range(1, len(drawn) + 1))
    assert Counter(tuple(r)[:4] for r in found) == Counter(r[:4] for r in expected)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    assert rs.resample(none, docs).count() == 0
    assert {r.doc_id: r.rank for r in rs.resample(docs, none, percent=100, min_words=0).collect()}.keys() == {1, 2}
