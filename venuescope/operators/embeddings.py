"""Hashed TF-IDF text embeddings and an exact thresholded cosine top-k join.

Embedding. Text is lower-cased and split on non-alphanumerics; each token is
hashed (xxhash64) into one of `dim` buckets; bucket weights are term count x
IDF, with IDF = ln((N + 1) / (df + 1)) + 1 fitted on a corpus (document
frequency per bucket, one aggregate); vectors are L2-normalised. All steps
are built-in SQL expressions and aggregates -- no Python in the hot path.

Similarity join. Both sides are unit vectors with non-negative weights, so
cosine = dot product and a pair can only score if it shares a bucket. Prefix
filtering makes this exact *and* bounded: each corpus vector is split into a
suffix of its most common buckets whose largest possible contribution,
sum(w_b * max_query_weight_b), stays below the threshold, and a prefix of the
rest. A pair scoring above the threshold must share a bucket with the prefix,
so candidates come from an equi-join on (bucket) between the query buckets and
the corpus prefix buckets only -- ubiquitous words ("restaurant", "rated") sit
in the suffixes and never fan out. Candidates are then scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

DIM = 768

#: Turns texts into one vector each, as the rows of an array.
Model = Callable[[Sequence[str]], np.ndarray]


def tokens(text: Column) -> Column:
    t = F.split(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), " ")
    return F.filter(t, lambda x: x != "")


def bucket_counts(df: DataFrame, key: str, text: str, dim: int = DIM) -> DataFrame:
    """(key, bucket, tf) per document."""
    tok = df.select(key, F.explode(tokens(F.col(text))).alias("_tok"))
    b = tok.select(key, F.pmod(F.xxhash64("_tok"), F.lit(dim)).cast("int").alias("bucket"))
    return b.groupBy(key, "bucket").agg(F.count(F.lit(1)).cast("double").alias("tf"))


def fit_idf(corpus_counts: DataFrame, key: str) -> DataFrame:
    """(bucket, idf) over all `dim` buckets; bounded by `dim` rows."""
    n = corpus_counts.agg(F.countDistinct(key)).first()[0]  # corpus size, one scalar
    df = corpus_counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    spark = corpus_counts.sparkSession
    allb = spark.range(DIM).select(F.col("id").cast("int").alias("bucket"))
    return allb.join(df, "bucket", "left").select(
        "bucket",
        F.coalesce(F.col("df"), F.lit(0)).alias("df"),
        (F.log((F.lit(float(n)) + 1.0) / (F.coalesce(F.col("df"), F.lit(0)) + 1.0)) + 1.0).alias("idf"),
    )


def sparse_vectors(counts: DataFrame, idf: DataFrame, key: str) -> DataFrame:
    """(key, bucket, w) unit-normalised TF-IDF weights."""
    w = counts.join(F.broadcast(idf.select("bucket", "idf", "df")), "bucket").withColumn("w", F.col("tf") * F.col("idf"))
    norm = w.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("_norm"))
    return w.join(norm, key).select(key, "bucket", "df", (F.col("w") / F.col("_norm")).alias("w")).filter(F.col("w") > 0)


def dense(sparse: DataFrame, key: str, dim: int = DIM) -> DataFrame:
    """(key, vector array<float> of length dim)."""
    m = sparse.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("bucket", "w"))).alias("_m"))
    vec = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0)).cast("float"))
    return m.select(key, vec.alias("vector"))


def cosine(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda acc, v: acc + v)


def corpus_prefix(query_sparse: DataFrame, corpus_sparse: DataFrame, ckey: str, threshold: float) -> DataFrame:
    """(ckey, bucket): the buckets of which a query must share one to reach the threshold."""
    maxq = query_sparse.groupBy("bucket").agg(F.max("w").alias("_maxq"))
    c = corpus_sparse.join(F.broadcast(maxq), "bucket", "left").withColumn("_ub", F.col("w") * F.coalesce(F.col("_maxq"), F.lit(0.0)))
    # most common buckets first; the suffix is the longest common-first run whose bound stays below the threshold
    w = Window.partitionBy(ckey).orderBy(F.col("df").desc(), F.col("bucket").asc()).rowsBetween(Window.unboundedPreceding, 0)
    c = c.withColumn("_cum", F.sum("_ub").over(w))
    return c.filter(F.col("_cum") >= F.lit(threshold)).select(ckey, "bucket")


def prefix_candidates(query_sparse: DataFrame, qkey: str, corpus_sparse: DataFrame, ckey: str, threshold: float) -> DataFrame:
    """(qkey, ckey) pairs that can have dot product >= threshold (superset)."""
    prefix = corpus_prefix(query_sparse, corpus_sparse, ckey, threshold)
    return query_sparse.select(qkey, "bucket").join(prefix, "bucket").select(qkey, ckey).distinct()


@cache
def _loaded(load_model: Callable[[], Model]) -> Model:
    return load_model()


def embed_with_model(df: DataFrame, text: str, load_model: Callable[[], Model], out: str = "embedding", batch: int = 64) -> DataFrame:
    """df with the vectors (array<float>) of a supplied model for its column `text`.

    load_model runs on the workers. A function of an importable module is called
    once per Python worker, whose later tasks find the model loaded; one defined
    in a notebook is called once per task. The model gets `batch` texts at a time.
    A null text has a null vector; a column named `out` is replaced."""
    df = df.drop(out)
    schema = StructType([*df.schema.fields, StructField(out, ArrayType(FloatType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _loaded(load_model)
        for whole in batches:
            for at in range(0, whole.num_rows, batch):
                part = whole.slice(at, batch)
                texts = part.column(text).to_pylist()
                known = [k for k, t in enumerate(texts) if t is not None]
                vectors: list = [None] * len(texts)
                for k, vector in zip(known, model([texts[k] for k in known]) if known else []):
                    vectors[k] = np.asarray(vector, np.float32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(vectors, pa.list_(pa.float32()))], names=[*part.schema.names, out])

    return df.mapInArrow(run, schema)
