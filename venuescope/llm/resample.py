"""Draws documents that resemble a target corpus (importance resampling).

Features are all runs of one to `max_words` words. Each is counted in the bucket
that its CRC-32 names, once over the documents and once over the target texts. A
bucket's gain is the log of how much more frequent it is in the target. A
document's weight is the mean gain of its features. Gumbel noise on the weights
turns "take the highest" into drawing without replacement, in proportion to the
exponentials of the weights.

The words of a text, joined by single blanks, are scanned once, and the CRC of
everything up to each word's start and end is kept. CRCs are linear over GF(2):
the CRC of any stretch is that of the text up to its end, with the CRC up to its
start, moved on by the stretch's length, cancelled out. So a feature costs a few
table reads, however many words it has.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.llm.words import ALPHANUMERIC, slices
from venuescope.llm.workspace import Workspace
from venuescope.operators.ranking import global_positions

BLANK = 0x20
#: Bytes between two positions from which CRCs are carried on side by side.
STEP = 256

#: Letters in lower case, and a blank for every byte outside words.
_NORMAL = np.where(ALPHANUMERIC, np.arange(256), BLANK).astype(np.uint8)
_NORMAL[0x41:0x5B] += 0x20

#: What one byte adds to a CRC register.
_BYTE = np.array([zlib.crc32(bytes([b ^ 0xFF])) ^ 0xFF000000 for b in range(256)], np.uint32)


def _moved(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """crc moved on by the length that `table` (..., 4, 256) stands for."""
    out = table[..., 0, :].take(crc & 0xFF)
    for k in range(1, 4):
        out ^= table[..., k, :].take((crc >> np.uint32(8 * k)) & 0xFF)
    return out


@lru_cache(maxsize=1)
def _shifts() -> np.ndarray:
    """[level, n, k, v]: byte k of a CRC, with value v, moved on by n * 256 ** level bytes."""
    values = np.arange(256, dtype=np.uint32)
    same = np.stack([values << np.uint32(8 * k) for k in range(4)])
    unit = (same >> np.uint32(8)) ^ _BYTE[same & 0xFF]
    levels = []
    for _ in range(4):
        level = [same]
        for _ in range(255):
            level.append(_moved(unit, level[-1]))
        levels.append(np.stack(level))
        unit = _moved(unit, level[-1])
    return np.stack(levels)


def moved_on(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What each CRC contributes after `length` more bytes (below 4 GB)."""
    table = _shifts()
    for level in range(4):
        digit = (length >> (8 * level)) & 0xFF
        far = np.flatnonzero(digit) if level else slice(None)
        if level and not len(far):
            continue
        at, value = digit[far] * 1024, crc[far]
        flat = table[level].reshape(-1)
        moved = flat[at + (value & 0xFF)]
        for k in range(1, 4):
            moved ^= flat[at + 256 * k + ((value >> np.uint32(8 * k)) & 0xFF)]
        if level:
            crc = crc.copy()
            crc[far] = moved
        else:
            crc = moved
    return crc


def running_crcs(data: np.ndarray) -> np.ndarray:
    """CRC-32 of data[:p] for every p from 0 to len(data)."""
    n = len(data)
    blocks = -(-n // STEP)
    padded = np.zeros(blocks * STEP, np.uint8)
    padded[:n] = data
    view, crc, starts = memoryview(padded), 0, np.zeros(blocks, np.uint32)
    for k in range(blocks):
        starts[k] = crc
        crc = zlib.crc32(view[k * STEP : (k + 1) * STEP], crc)
    register, columns = ~starts, np.ascontiguousarray(padded.reshape(blocks, STEP).T)
    out = np.empty((STEP, blocks), np.uint32)
    for k in range(STEP):
        register = (register >> np.uint32(8)) ^ _BYTE[(register & 0xFF) ^ columns[k]]
        out[k] = register
    return np.concatenate([np.zeros(1, np.uint32), ~out.T.reshape(-1)[:n]])


def features(texts: pa.Array, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each number of words from 1 to max_words: the CRC-32 of all runs of so
    many words, text by text, and where each text's runs begin (one more entry
    than texts). A null text has no words."""
    none, blank = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    column = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), none), none, blank)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    normal = _NORMAL[np.frombuffer(data, np.uint8)[at[0] : at[-1]]]
    keep = normal != BLANK
    keep[1:] |= keep[:-1]  # one blank after each word: every text ends with one
    kept = np.concatenate([[0], np.cumsum(np.add.reduceat(keep, at[:-1] - at[0], dtype=np.int64))])
    words = normal[keep]
    end = np.flatnonzero(words == BLANK)
    start = np.concatenate([[0], end[:-1] + 1]).astype(np.int64)[: len(end)]
    first = np.searchsorted(end, kept)
    crcs = running_crcs(words)
    to_start, to_end = crcs[start], crcs[end]
    text = np.repeat(np.arange(len(column)), np.diff(first))
    for n in range(1, max_words + 1):
        last = np.arange(n - 1, len(end))
        inside = text[last] == text[last - n + 1]
        last = last[inside]
        begin = last - n + 1
        runs = np.maximum(np.diff(first) - n + 1, 0)
        yield to_end[last] ^ moved_on(to_start[begin], end[last] - start[begin]), np.concatenate([[0], np.cumsum(runs)])


def bucket_counts(texts: DataFrame, buckets: int, max_words: int) -> DataFrame:
    """(bucket, n): how many features of the column `text` fall into each bucket.
    Each task counts by itself, so at most `buckets` rows of it are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            for crc, _ in features(batch.column("text"), max_words):
                total += np.bincount(crc % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    parts = texts.select("text").mapInArrow(count, "bucket long, n long")
    return parts.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int, max_words: int) -> np.ndarray:
    """Each bucket's gain in thousandths, rounded down. One is added to every
    count, so buckets that one side lacks have a gain as well."""
    both = (
        docs.sparkSession.range(buckets).withColumnRenamed("id", "bucket")
        .join(bucket_counts(docs, buckets, max_words).withColumnRenamed("n", "s"), "bucket", "left")
        .join(bucket_counts(target, buckets, max_words).withColumnRenamed("n", "t"), "bucket", "left")
        .fillna(0).toPandas().sort_values("bucket")
    )
    s, t = both["s"].to_numpy(np.float64), both["t"].to_numpy(np.float64)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, max_words: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, n, total = None, 0, 0
            for crc, first in features(batch.column("text"), max_words):
                sums = np.concatenate([[0], np.cumsum(gains[crc % len(gains)])])
                words = np.diff(first) if words is None else words
                n, total = n + np.diff(first), total + np.diff(sums[first])
            weight = total // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words), pa.array(n), pa.array(weight)], names=["doc_id", "n_words", "n_features", "weight"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, max_words: int = 2, buckets: int = 10_000, seed: int = 7
) -> DataFrame:
    """docs: (doc_id, text, ...); target: (text, ...). Returns one row per
    document: doc_id, n_features, weight, score and rank.

    Of the documents with min_words words or more, `percent` in a hundred are
    drawn, those with the highest scores; rank counts them from 1 and is null for
    the others. Ties go to the smaller doc_id. A score is the weight plus noise
    that depends on seed and doc_id alone, so reruns draw the same documents.

    A null or empty text has no features and weight 0. Rows that share a doc_id
    are documents of their own with equal noise; a null doc_id counts as an empty
    one. An empty target makes rare features count; empty docs give no rows. Other
    columns are ignored. What is gathered from all texts is one count per bucket.
    """
    ws = Workspace(docs.sparkSession, "resample")
    weighed = ws.table(weigh(docs, bucket_gains(docs, target, buckets, max_words), max_words), "weighed")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    long_enough = F.col("n_words") >= min_words
    drawn = percent * weighed.filter(long_enough).count() // 100
    order = [long_enough.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_first(), F.col("n_features").asc(), F.col("weight").asc()]
    placed = global_positions(scored, order, "rank")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
