"""Whole Arrow columns of text as numpy arrays of word hashes.

The bytes of many texts lie in one buffer. A class table marks the bytes that
belong to words, and running sums of a polynomial hash give the hash of any
stretch of bytes by one subtraction, so nothing runs once per word in Python.
Batches are cut into slices of about a megabyte: memory stays bounded and the
arrays stay in cache. A single longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
#: `[^\x20\x09-\x0D]`: everything but a blank and the five white-space controls
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: letters, digits and every byte of a non-ASCII character
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
)

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits of the hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    """A random-looking odd value per byte; with fold_case A-Z count as a-z."""
    values = mixed((_BYTES + 1).astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)
    if fold_case:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; the table of a usual slice is kept."""
    have = _POWERS.get(base)
    if have is not None and len(have) >= n:
        return have[:n]
    size = max(n, SLICE_BYTES + 2)
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    np.multiply.accumulate(out, out=out)
    if size <= 4 * SLICE_BYTES:
        _POWERS[base] = out
    return out[:n]


class Texts:
    """The texts of one slice: their bytes, offsets and running hash."""

    def __init__(self, column: pa.Array, fold_case: bool = True):
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.data = whole[at[0] : at[-1]] if len(at) else whole[:0]
        self.offsets = at - at[0] if len(at) else np.zeros(1, np.int64)
        self.n = len(column)
        self._fold = fold_case
        self._running: np.ndarray | None = None

    @property
    def running(self) -> np.ndarray:
        if self._running is None:
            n = len(self.data)
            self._running = np.zeros(n + 1, np.uint64)
            np.cumsum(_byte_values(self._fold)[self.data] * _powers(_BASE, n), out=self._running[1:])
        return self._running

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range; equal texts have equal hashes."""
        back = _powers(_INVERSE, len(self.data) + 1)
        return mixed((self.running[end] - self.running[start]) * back[start] + (end - start).astype(np.uint64))

    def runs(self, inside: np.ndarray, breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each unbroken run of marked bytes within one text.
        breaks: positions at which a new run begins anyway."""
        n = len(inside)
        edge = np.zeros(n + 1, bool)
        edge[self.offsets] = True
        if breaks is not None:
            edge[breaks] = True
        start, end = inside.copy(), inside.copy()
        if n:
            start[1:] &= ~inside[:-1] | edge[1:n]
            end[:-1] &= ~inside[1:] | edge[1:n]
        return np.flatnonzero(start), np.flatnonzero(end) + 1

    def rows(self, start: np.ndarray) -> np.ndarray:
        """The text in which each position lies."""
        return np.searchsorted(self.offsets, start, side="right") - 1

    def words(self, kind: np.ndarray = NOT_SPACE) -> "Words":
        start, end = self.runs(kind[self.data])
        row = self.rows(start)
        first = np.searchsorted(row, np.arange(self.n + 1))
        return Words(row, start, end, self.hashes(start, end), first)


class Words(NamedTuple):
    row: np.ndarray  # text of each word
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray  # uint64 hash of each word
    first: np.ndarray  # first[i]:first[i + 1] are the words of text i

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of `width` words within one text."""
        n = len(self.key) - width + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        key = self.key[:n].copy()
        for k in range(1, width):
            key *= np.uint64(0xC2B2AE3D27D4EB4F)
            key += self.key[k : k + n]
        at = np.flatnonzero(self.row[:n] == self.row[width - 1 :])
        return at, mixed(key[at])


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct `width`-word shingles of each text, as (first, keys):
    keys[first[i]:first[i + 1]] is the set of text i in ascending order. A text
    with fewer words is one shingle; a text without words has an empty set."""
    n_texts, counts = len(words.first) - 1, words.counts()
    at, key = words.windows(width)
    row = words.row[at]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(width - 1):
            has = counts[short] > k
            whole[has] = whole[has] * np.uint64(0xC2B2AE3D27D4EB4F) + words.key[words.first[short[has]] + k]
        row = np.concatenate([row, short])
        key = np.concatenate([key, mixed(whole + np.uint64(width))])
        order = np.argsort(row, kind="stable")
        row, key = row[order], key[order]
    key = key.view(np.int64)
    first = np.searchsorted(row, np.arange(n_texts + 1))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        key[a:b].sort()
    keep = np.ones(len(key), bool)
    if len(key):
        keep[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    return np.concatenate([[0], np.cumsum(keep)])[first], key[keep]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows in order, cut so that each piece holds about `size` bytes of text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(at, to - at)
            at = to



def add_column(
    df: DataFrame, name: str, kind: DataType, prepare: Callable[[], Callable[[pa.Array], pa.Array]], size: int = SLICE_BYTES
) -> DataFrame:
    """df with a column computed from its `text`, a slice of rows at a time; a
    column of that name is replaced. prepare() runs once per task."""
    df = df.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = prepare()
        for batch in slices(batches, size=size):
            yield pa.RecordBatch.from_arrays([*batch.columns, values(batch.column("text"))], names=[*batch.schema.names, name])

    return df.mapInArrow(run, StructType([*df.schema.fields, StructField(name, kind)]))
