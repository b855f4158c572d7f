"""Quality classifier: a convolutional network over the bytes of a text.

Each filter looks at WIDTH bytes and learns one weight per position and byte
value. Its responses are computed at every byte of the document and max-pooled
over chunks of CHUNK positions; the windows of neighbouring chunks overlap, so
nothing is cut. The largest and the mean response of the chunks are combined
into one probability. Everything is numpy, in training and in scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuescope.llm.words import Texts, add_column
from venuescope.llm.workspace import Workspace

WIDTH, FILTERS, CHUNK = 6, 16, 256
#: Chunks whose responses are in memory at the same time.
STRETCH = 256


@dataclass
class ByteNetwork:
    filters: np.ndarray  # (WIDTH, 256, FILTERS)
    bias: np.ndarray
    out: np.ndarray  # weights of the largest, then of the mean responses
    level: float

    @cached_property
    def pairs(self) -> list[np.ndarray]:
        """The filters by pairs of neighbouring bytes, which halves the look-ups."""
        return [(self.filters[k][:, None] + self.filters[k + 1][None]).reshape(-1, FILTERS) for k in range(0, WIDTH, 2)]

    def _pooled(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """The largest response of every filter in each chunk, a stretch of chunks at a time."""
        n = len(text) // CHUNK + 1
        for at in range(0, n, STRETCH):
            size = min(STRETCH, n - at) * CHUNK
            part = np.zeros(size + WIDTH, np.uint8)
            piece = text[at * CHUNK : at * CHUNK + len(part)]
            part[: len(piece)] = piece
            pair = part[:-1].astype(np.int64) << 8 | part[1:]
            response = np.take(self.pairs[0], pair[:size], axis=0, mode="clip")
            for k in range(1, WIDTH // 2):
                response += np.take(self.pairs[k], pair[2 * k : 2 * k + size], axis=0, mode="clip")
            yield np.maximum(np.maximum.reduceat(response, np.arange(0, size, CHUNK), axis=0) + self.bias, 0)

    def hidden(self, text: np.ndarray) -> np.ndarray:
        most, total, n = np.zeros(FILTERS, np.float32), np.zeros(FILTERS), 0
        for pooled in self._pooled(text):
            most = np.maximum(most, pooled.max(axis=0))
            total += pooled.sum(axis=0, dtype=np.float64)
            n += len(pooled)
        return np.concatenate([most, total / n])

    def score(self, column: pa.Array) -> np.ndarray:
        texts = Texts(column)
        hidden = [self.hidden(texts.data[a:b]) for a, b in zip(texts.offsets, texts.offsets[1:])]
        return _sigmoid(np.array(hidden).reshape(-1, 2 * FILTERS) @ self.out + self.level)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _chunks(text: bytes) -> np.ndarray:
    """The text's chunks with the bytes that their last windows reach into."""
    n = len(text) // CHUNK + 1
    padded = np.zeros(n * CHUNK + WIDTH, np.uint8)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK + WIDTH - 1)[::CHUNK]


def _strongest(filters: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position and value of each filter's largest response in every chunk."""
    where, value = np.empty((len(x), FILTERS), np.int64), np.empty((len(x), FILTERS), np.float32)
    for a in range(0, len(x), STRETCH):
        part = x[a : a + STRETCH]
        response = filters[0][part[:, :CHUNK]]
        for k in range(1, WIDTH):
            response += filters[k][part[:, k : k + CHUNK]]
        where[a : a + STRETCH] = at = response.argmax(axis=1)
        value[a : a + STRETCH] = np.take_along_axis(response, at[:, None, :], axis=1)[:, 0]
    return where, value


def fit_network(
    texts: list[str | None], good: np.ndarray, epochs: int = 8, batch: int = 16, rate: float = 0.01, seed: int = 7
) -> ByteNetwork:
    """Adam on the log loss. Like scoring, training reads every byte of each text."""
    rng = np.random.default_rng(seed)
    share = min(max(float(np.mean(good)) if len(good) else 0.5, 0.01), 0.99)
    p = {
        "filters": rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), "bias": np.zeros(FILTERS, np.float32),
        "out": rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32), "level": np.full(1, np.log(share / (1 - share)), np.float32),
    }
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    pieces = [_chunks((t or "").encode()) for t in texts]
    step, total = 0, max(epochs * (len(pieces) // batch + 1), 1)
    for _ in range(epochs):
        order = rng.permutation(len(pieces))
        for a in range(0, len(order), batch):
            ids = order[a : a + batch]
            counts = np.array([len(pieces[i]) for i in ids])
            x = np.concatenate([pieces[i] for i in ids])
            doc = np.repeat(np.arange(len(ids)), counts)
            start = np.cumsum(counts) - counts
            where, value = _strongest(p["filters"], x)
            pooled = np.maximum(value + p["bias"], 0)
            most = np.maximum.reduceat(pooled, start, axis=0)
            hidden = np.concatenate([most, np.add.reduceat(pooled, start, axis=0) / counts[:, None]], axis=1)
            error = (_sigmoid(hidden @ p["out"] + p["level"]) - good[ids]) / len(ids)
            back = error[:, None] * p["out"][None, :]
            top = pooled == most[doc]
            slope = back[doc, :FILTERS] * top / np.maximum(np.add.reduceat(top, start, axis=0, dtype=np.float32), 1)[doc]
            slope = (slope + (back[:, FILTERS:] / counts[:, None])[doc]) * (pooled > 0)
            g = {"bias": slope.sum(axis=0), "out": hidden.T @ error, "level": error.sum(keepdims=True), "filters": np.zeros_like(p["filters"])}
            rows, columns = np.arange(len(x))[:, None], np.arange(FILTERS)[None, :]
            for k in range(WIDTH):
                np.add.at(g["filters"][k], (x[rows, where + k], columns), slope)
            step += 1
            pace = rate * (1 - 0.9 * step / total)
            for k in p:
                first[k] = 0.9 * first[k] + 0.1 * g[k]
                second[k] = 0.999 * second[k] + 0.001 * g[k] ** 2
                p[k] -= (pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return ByteNetwork(p["filters"], p["bias"], p["out"], float(p["level"][0]))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 3000, sample_bytes: int = 64 << 20) -> ByteNetwork:
    """docs: (doc_id, text); labels: (doc_id, quality), 1 for good. Fits on the
    whole texts of at most sample_rows labelled documents, drawn by a hash of
    their ids. A text that would take their sum beyond sample_bytes is passed
    over. A document with both labels counts once as good and once as bad."""
    ws = Workspace(docs.sparkSession, "quality")
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).filter("doc_id is not null and quality in (0, 1)")
    order = [F.xxhash64("doc_id"), "doc_id", "quality"]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).filter(F.octet_length("text") <= sample_bytes)
    rows = ws.table(rows.join(F.broadcast(labels.orderBy(*order).limit(sample_rows)), "doc_id"), "sample")
    texts, good, left = [], [], sample_bytes
    for row in rows.orderBy(*order, "text").limit(sample_rows).toLocalIterator():
        size = len(row["text"].encode())
        if size <= left:
            texts.append(row["text"])
            good.append(row["quality"])
            left -= size
    ws.drop("sample")
    return fit_network(texts, np.array(good, np.float32))


def score_quality(docs: DataFrame, model: ByteNetwork) -> DataFrame:
    """docs with `score`, the probability that a text is good, read from all its
    bytes (a column of that name is replaced). Null reads as an empty text."""
    return add_column(docs, "score", T.DoubleType(), lambda: lambda column: pa.array(model.score(column)), size=1 << 16)
