"""Toxicity severity by cumulative-link ordinal regression.

Grades run from 0 (clean) upwards. One weight per text feature is shared by all
grades, and ordered thresholds split the score: P(grade > k) = sigmoid(w.x - t_k).
The output is the expected severity, the sum of these probabilities.

Features are the words of a text and their first bytes, which catch inflected
and compound forms. The fit keeps those that occur clearly more often in toxic
documents, at most MAX_FEATURES of them, so the model that goes to the
executors has a fixed size and long clean texts gather no weight by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuescope.llm import words as W

PREFIXES = (4, 6)
MAX_FEATURES = 4096
#: Toxic documents that a feature must occur in; copies count once.
MIN_DOCUMENTS = 4
_BITS = np.uint64(44)  # the upper 20 bits index the table of known features


def feature_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of every word and word start in the texts."""
    texts = W.Texts(column)
    words = texts.words(W.ALPHANUMERIC)
    rows, keys = [words.row], [words.key]
    for length in PREFIXES:
        long = np.flatnonzero(words.end - words.start > length)
        rows.append(words.row[long])
        keys.append(texts.hashes(words.start[long], words.start[long] + length) + np.uint64(length))
    return np.concatenate(rows), np.concatenate(keys)


def _distinct_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in W.slices(batches):
        row, key = feature_keys(batch.column("text"))
        order = np.lexsort((key, row))
        row, key = row[order], key[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
        first = np.searchsorted(row[new], np.arange(batch.num_rows + 1))
        keys = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(key[new].view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("grade"), keys], names=["grade", "keys"])


@dataclass
class OrdinalModel:
    keys: np.ndarray  # uint64, ascending
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one per step between grades

    def severity(self, column: pa.Array) -> np.ndarray:
        known = np.zeros(1 << 20, bool)
        known[self.keys >> _BITS] = True
        row, key = feature_keys(column)
        at = np.flatnonzero(known[key >> _BITS])
        row, key = row[at], key[at]
        place = np.minimum(np.searchsorted(self.keys, key), max(len(self.keys) - 1, 0))
        hit = self.keys[place] == key if len(self.keys) else np.zeros(0, bool)
        seen = np.unique(row[hit] * MAX_FEATURES + place[hit])
        score = np.bincount(seen // MAX_FEATURES, self.weights[seen % MAX_FEATURES], minlength=len(column))
        return _above(score, self.thresholds).sum(axis=1)


def _above(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score[:, None] - thresholds[None, :], -30, 30)))


def _select(key: np.ndarray, toxic: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Features whose share of toxic documents is clearly above that of clean ones."""
    keys, place = np.unique(key, return_inverse=True)
    bad = np.bincount(place, toxic, minlength=len(keys))
    good = np.bincount(place, ~toxic, minlength=len(keys))
    odds = np.log((bad + 0.5) / (n_toxic + 1)) - np.log((good + 0.5) / (n_clean + 1))
    sure = odds / np.sqrt(1 / (bad + 0.5) + 1 / (good + 0.5))
    good_ones = np.flatnonzero((bad >= MIN_DOCUMENTS) & (odds > 2) & (sure > 2))
    return np.sort(keys[good_ones[np.argsort(-sure[good_ones], kind="stable")][:MAX_FEATURES]])


def _graded(toxic: np.ndarray, telling: np.ndarray) -> np.ndarray:
    """Grades 1 to 3 where raters only marked documents as toxic: by thirds of
    the number of telling features that they hold."""
    cuts = np.quantile(telling[toxic], [1 / 3, 2 / 3])
    grade = np.where(toxic, 1 + (telling > cuts[0]).astype(int) + (telling > cuts[1]), 0)
    return np.where(grade > 0, np.unique(grade, return_inverse=True)[1] + toxic.all(), 0)


def fit_ordinal(grade: np.ndarray, row: np.ndarray, key: np.ndarray, steps: int = 400, decay: float = 2e-3) -> OrdinalModel:
    """grade: of each document; (row, key): its distinct features."""
    sets = np.zeros(len(grade), np.uint64)
    np.add.at(sets, row, W.mixed(key))
    once = np.zeros(len(grade), bool)
    once[np.unique(sets, return_index=True)[1]] = True
    row, key = row[once[row]], key[once[row]]
    grade, row = grade[once], (np.cumsum(once) - 1)[row]
    n, toxic = len(grade), grade > 0
    if not n:
        return OrdinalModel(np.zeros(0, np.uint64), np.zeros(0), np.array([30.0]))
    keys = _select(key, toxic[row], int(toxic.sum()), int((~toxic).sum())) if len(key) else np.zeros(0, np.uint64)
    place = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
    hit = keys[place] == key if len(keys) else np.zeros(len(key), bool)
    row, place = row[hit], place[hit]
    if grade.max() == 1:
        grade = _graded(toxic, np.bincount(row, minlength=n))
    top = max(int(grade.max()), 1)
    # parameters: weights, the first threshold and the logarithms of the gaps above it
    x = np.concatenate([np.full(len(keys), 0.5), [1.0], np.zeros(top - 1)])
    first, second = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        gaps = np.exp(x[len(keys) + 1 :])
        thresholds = x[len(keys)] + np.concatenate([[0.0], np.cumsum(gaps)])
        p = _above(np.bincount(row, x[place], minlength=n), thresholds)
        bounds = np.concatenate([np.ones((n, 1)), p, np.zeros((n, 1))], axis=1)
        chance = np.maximum(bounds[np.arange(n), grade] - bounds[np.arange(n), grade + 1], 1e-9)
        slope = p * (1 - p) / chance[:, None] / n
        level = np.arange(top)[None, :]
        pull = np.where(level == grade[:, None] - 1, slope, 0) - np.where(level == grade[:, None], slope, 0)
        down = -pull.sum(axis=0)  # by how much a higher threshold lowers the likelihood
        g = np.concatenate([
            -np.bincount(place, pull.sum(axis=1)[row], minlength=len(keys)) + decay * x[: len(keys)] / max(len(keys), 1) ** 0.5,
            [-down.sum()], -gaps * np.cumsum(down[::-1])[::-1][1:],
        ])
        first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
        x -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return OrdinalModel(keys, x[: len(keys)], x[len(keys)] + np.concatenate([[0.0], np.cumsum(np.exp(x[len(keys) + 1 :]))]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> OrdinalModel:
    """docs: (doc_id, text); labels: (doc_id, grade), 0 for clean. Fits on at
    most sample_rows labelled documents, half of them toxic where there are
    enough; which ones depends on their ids alone."""
    labels = labels.select("doc_id", F.col("grade").cast("int").alias("grade")).filter("doc_id is not null and grade >= 0")
    drawn = [
        labels.filter(side).orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample_rows // 2) for side in ("grade > 0", "grade = 0")
    ]
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("grade", "text")
    table = texts.limit(sample_rows).mapInArrow(_distinct_keys, "grade int, keys array<long>").toArrow()
    first, keys = [0], []
    for chunk in table.column("keys").chunks:
        keys.append(chunk.flatten().to_numpy().view(np.uint64))
        first.extend((np.cumsum(chunk.value_lengths().to_numpy(zero_copy_only=False)) + first[-1]).tolist())
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    grade = table.column("grade").to_numpy().astype(np.int64)
    return fit_ordinal(grade, row, np.concatenate(keys) if keys else np.zeros(0, np.uint64))


def score_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """docs with `severity`, the expected grade of each whole text (a column of
    that name is replaced). Null and empty texts get the severity of a text
    without telling features, which is near 0."""
    return W.add_column(docs, "severity", T.DoubleType(), lambda: lambda column: pa.array(model.severity(column)))
