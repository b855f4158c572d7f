"""Quality rules: plain limits first, then robust multivariate outliers.

Every text gets a few counts. Texts that pass the plain limits are compared with
their own kind, the texts of one language and source. A minimum-covariance-
determinant estimate describes where most of them lie: starting from medians
and quartile ranges, each step keeps the TRIMMED share of documents nearest to
the current centre and takes their mean and covariance. Texts whose Mahalanobis
distance from the centre is beyond the cutoff are rejected.

Every source has an estimate of its own, whatever its size. Each figure in it is
averaged with that of its language, which counts as much as PRIOR documents, and
a language's with that of all documents. A small source is thus judged much like
its language, and its own habits count the more the larger it grows.

All documents take part in the estimates. A step is one approximate quantile
and one mean per group, both combined before the shuffle, so a group may hold
any share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuescope.llm import words as W
from venuescope.llm.workspace import Workspace

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 8
TRIMMED = 0.75
PRIOR = 100
#: Median of the chi-square distribution with as many degrees of freedom as there are features.
MEDIAN_DISTANCE = 3.3567
#: Least standard deviation of each feature, so that a constant one doesn't reject every deviation.
LEAST_SPREAD = (0.05, 0.05, 0.03, 0.03)

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_START = (np.arange(256) & 0xC0) != 0x80  # first byte of a character


def _repeats(row: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether an equal one comes earlier in its row, and
    whether there is another equal one at all."""
    tagged = W.mixed(key + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(tagged, kind="stable")
    same = tagged[order][1:] == tagged[order][:-1]
    later, any_ = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:][same]] = True
    any_[order[1:][same]] = any_[order[:-1][same]] = True
    return later, any_


def text_counts(column: pa.Array) -> list[np.ndarray]:
    """COUNTS of each text: words are `[^\\x20\\x09-\\x0D]+`."""
    texts = W.Texts(column, fold_case=False)
    words = texts.words()
    inside = W.NOT_SPACE[texts.data]

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[texts.offsets])

    start, end = texts.runs(texts.data != 0x0A)
    filled = np.concatenate([[0], np.cumsum(inside)])
    full = filled[end] > filled[start]
    start, end = start[full], end[full]
    line_row = texts.rows(start)
    again, _ = _repeats(line_row, texts.hashes(start, end))
    at, key = words.windows(WINDOW)
    _, repeated = _repeats(words.row[at], key)
    cover = np.zeros(len(words.key) + 1, np.int64)
    np.add.at(cover, at[repeated], 1)
    np.add.at(cover, at[repeated] + WINDOW, -1)
    covered = words.row[np.cumsum(cover)[:-1] > 0]
    return [
        words.counts(), per_text(inside & _START[texts.data]), per_text(_SYMBOL[texts.data]),
        np.bincount(line_row[again], minlength=texts.n), np.bincount(covered, minlength=texts.n),
    ]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in W.slices(batches):
        counts = [pa.array(x, pa.int64()) for x in text_counts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "lang", "source")), *counts], names=["doc_id", "lang", "source", *COUNTS])


def _features() -> list[Column]:
    """Word length, symbols, repeated lines and repeated words, on scales on which usual texts are about normal."""
    n = F.greatest("n_words", F.lit(1))
    return [F.log(F.greatest("word_chars", F.lit(1)) / n), F.log1p(F.col("n_symbols") / n), F.log1p(F.col("n_dup_lines") / F.sqrt(n)), F.col("n_repeat_words") / n]


def _by_group(ws: Workspace, name: str, points: DataFrame, figures: list[Column]) -> DataFrame:
    """(kind, figures): aggregates over the points of each source within a
    language, averaged with those of its language and of all documents. Points
    without `x` don't count."""
    figures = F.array(*[f.cast("double") for f in figures])
    levels = points.rollup("lang", "kind").agg(F.grouping_id().alias("level"), F.count("x").alias("n"), figures.alias("own"))
    levels = ws.table(levels, name)
    towards = lambda upper: F.zip_with(
        "own", upper, lambda a, b: (F.coalesce(a, F.lit(0.0)) * F.col("n") + b * PRIOR) / (F.col("n") + PRIOR)
    )
    every = levels.filter("level = 3").select("own").first()  # one row; none if there are no points
    overall = F.array(*[F.lit(v) for v in (every["own"] if every else [0.0])])
    langs = levels.filter("level = 1").select("lang", towards(overall).alias("upper"))
    return levels.filter("level = 0").join(langs, "lang").select("kind", towards("upper").alias("figures"))


def _estimates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean and inverse covariance from each group's mean features and products."""
    p = len(LEAST_SPREAD)
    floor = np.diag(np.square(LEAST_SPREAD))
    for batch in batches:
        moments = np.array(batch.column("figures").to_pylist(), float).reshape(-1, p + p * p)
        mean = moments[:, :p]
        spread = moments[:, p:].reshape(-1, p, p) - mean[:, :, None] * mean[:, None, :]
        inverse = np.linalg.inv(spread + floor)
        yield pa.RecordBatch.from_arrays(
            [batch.column("kind"), pa.array(mean.tolist(), pa.list_(pa.float64())), pa.array(inverse.reshape(-1, p * p).tolist(), pa.list_(pa.float64()))],
            names=["kind", "mean", "inverse"],
        )


def _distance() -> Column:
    """Squared Mahalanobis distance of `x` from `mean`."""
    p = len(LEAST_SPREAD)
    off = [F.col("x")[i] - F.col("mean")[i] for i in range(p)]
    return sum((off[i] * off[j] * F.col("inverse")[i * p + j] for i in range(p) for j in range(p)), F.lit(0.0))


def quality_rules(
    docs: DataFrame, min_words: int = 20, max_repeated_percent: int = 30, cutoff: float = 60.0, steps: int = 4
) -> DataFrame:
    """docs: (doc_id, text, lang, source). Returns one row per input row: doc_id,
    the COUNTS of the whole text, base_failed (too few words, or too many of
    them in repeated 8-word windows), distance (squared and robust; null if
    base_failed) and kept.

    Null and empty texts have no words and fail. Missing languages and sources
    form groups of their own. Other columns are ignored, and repeated rows are
    judged alike.
    """
    ws = Workspace(docs.sparkSession, "quality-rules")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    columns = [docs[c].cast(t).alias(c) for c, t in (("doc_id", "long"), ("text", "string"), ("lang", "string"), ("source", "string"))]
    counted = docs.select(*columns).mapInArrow(_count, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))
    # as JSON, missing languages and sources are keys like any other
    keys = [F.to_json(F.struct("lang", "source")).alias("kind"), F.to_json(F.struct("lang")).alias("lang")]
    counted = ws.table(counted.select("doc_id", *keys, *COUNTS, failed.alias("base_failed"), F.array(*_features()).alias("x")), "counted")
    fitted = counted.filter("not base_failed").select("lang", "kind", "x")

    p = range(len(LEAST_SPREAD))
    quartiles = [F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000) for i in p]
    start = _by_group(ws, "start", fitted, [q[k] for q in quartiles for k in range(3)])
    figure = lambda i, k: F.col("figures")[3 * i + k]
    variance = [F.pow((figure(i, 2) - figure(i, 0)) / 1.349, 2) + LEAST_SPREAD[i] ** 2 for i in p]
    model = ws.table(
        start.select(
            "kind", F.array(*[figure(i, 1) for i in p]).alias("mean"),
            F.array(*[1 / variance[i] if i == j else F.lit(0.0) for i in p for j in p]).alias("inverse"),
        ),
        "model0",
    )
    moments = [F.avg(F.col("x")[i]) for i in p] + [F.avg(F.col("x")[i] * F.col("x")[j]) for i in p for j in p]
    for step in range(1, steps + 1):
        measured = fitted.join(model, "kind").select("lang", "kind", "x", _distance().alias("d"))
        near = _by_group(ws, f"near{step}", measured, [F.percentile_approx("d", TRIMMED, 1000)])
        kept = measured.join(near, "kind").withColumn("x", F.when(F.col("d") <= F.col("figures")[0], F.col("x")))
        model = ws.table(_by_group(ws, f"moments{step}", kept, moments).mapInArrow(_estimates, "kind string, mean array<double>, inverse array<double>"), f"model{step}")
    # the nearest documents understate the spread; the median distance sets the scale right
    measured = fitted.join(model, "kind").select("lang", "kind", "x", _distance().alias("d"))
    scale = _by_group(ws, "middle", measured, [F.percentile_approx("d", 0.5, 1000)]).select("kind", F.col("figures")[0].alias("middle"))
    model = ws.table(model.join(scale, "kind"), "model")
    distance = F.when(~F.col("base_failed"), _distance() / F.greatest(F.col("middle") / MEDIAN_DISTANCE, F.lit(1.0)))
    return (
        counted.join(model, "kind", "left").withColumn("distance", distance)
        .select("doc_id", *COUNTS, "base_failed", "distance", (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)).alias("kept"))
    )
