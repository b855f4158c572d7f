"""Exactly-once table sinks for `foreachBatch`.

Structured Streaming replays a micro-batch whose commit was not recorded in
the checkpoint, with the same batch id and the same input. Both sinks below
key their writes by batch id, so a replay overwrites exactly what the
interrupted attempt may have written:

* `SnapshotTable` (current-state tables, upserts): rows are spread over
  hash buckets of the key. Batch `id` rewrites only the buckets its keys
  fall into: `v=<id>/_bucket=<b>` holds the merge of bucket b's newest
  committed version before `id` with the batch's rows of that bucket.
  Readers take, per bucket, its newest committed version, so a micro-batch
  costs the size of the buckets it touches, not of the whole table.
* `BatchLog` (append-only tables): batch `id` writes `batch=<id>` holding
  only its new rows; readers union the committed batches.

A version or batch counts as committed once Spark's job commit has written
its `_SUCCESS` file. Nothing is deleted: superseded versions stay until an
operator removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def _committed(spark: SparkSession, root: str, prefix: str) -> list[tuple[int, str]]:
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            try:
                n = int(name[len(prefix):])
            except ValueError:
                continue
            full = st.getPath().toString()
            if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(full + "/_SUCCESS")):
                out.append((n, full))
    return sorted(out)


class SnapshotTable:
    """Current-state table bucketed by `key`. The bucket count is fixed when the
    table is created (`buckets`, else the session's shuffle partition count,
    which a cluster sizes to its data) and recorded under `<root>/_layout`."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: list[str], buckets: int | None = None):
        self.spark, self.root, self.schema, self.key = spark, root, schema, list(key)
        self.buckets = self._layout(buckets)

    def _layout(self, wanted: int | None) -> int:
        p, fs = _fs(self.spark, f"{self.root}/_layout")
        if fs.exists(p):
            for st in fs.listStatus(p):
                name = st.getPath().getName()
                if name.startswith("buckets="):
                    return int(name[len("buckets="):])
        n = int(wanted or self.spark.conf.get("spark.sql.shuffle.partitions", "200"))
        fs.mkdirs(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_layout/buckets={n}"))
        return n

    def bucket_of(self, df: DataFrame) -> DataFrame:
        from pyspark.sql import functions as F

        return df.withColumn("_bucket", F.pmod(F.xxhash64(*[F.col(k) for k in self.key]), F.lit(self.buckets)).cast("int"))

    def _paths(self, before: int | None, buckets: set[int] | None) -> list[str]:
        newest: dict[int, tuple[int, str]] = {}
        for v, path in _committed(self.spark, self.root, "v="):
            if before is not None and v >= before:
                continue
            p, fs = _fs(self.spark, path)
            for st in fs.listStatus(p):
                name = st.getPath().getName()
                if st.isDirectory() and name.startswith("_bucket="):
                    b = int(name[len("_bucket="):])
                    if (buckets is None or b in buckets) and (b not in newest or newest[b][0] < v):
                        newest[b] = (v, st.getPath().toString())
        return [p for _, p in newest.values()]

    def read(self, before: int | None = None, buckets: set[int] | None = None) -> DataFrame:
        paths = self._paths(before, buckets)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def merge_batch(
        self,
        prepare: Callable[[DataFrame], DataFrame],
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> Callable[[DataFrame, int], None]:
        """A foreachBatch function: rows = prepare(batch) (in the stored schema);
        each touched bucket's new version = merge(its previous version, rows)."""

        def fn(batch: DataFrame, batch_id: int) -> None:
            from pyspark import StorageLevel
            from pyspark.sql import functions as F

            # a micro-batch re-reads deterministically, so persisting only saves work
            rows = self.bucket_of(prepare(batch)).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                touched = {r[0] for r in rows.select("_bucket").distinct().collect()}
                if not touched:
                    return
                old = self.read(before=batch_id, buckets=touched)
                merged = merge(old, rows.drop("_bucket")).select(*self.schema.fieldNames())
                # one writer per bucket: one file per touched bucket and version
                out = self.bucket_of(merged).repartition(F.col("_bucket"))
                out.write.mode("overwrite").partitionBy("_bucket").parquet(f"{self.root}/v={batch_id}")
            finally:
                rows.unpersist()

        return fn


class BatchLog:
    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root, schema

    def read(self, before: int | None = None) -> DataFrame:
        bs = [b for b in _committed(self.spark, self.root, "batch=") if before is None or b[0] < before]
        if not bs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[p for _, p in bs])

    def append_batch(self, new_rows: Callable[[DataFrame, DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
        """A foreachBatch function: batch `id` stores new_rows(rows of earlier batches, batch)."""

        def fn(batch: DataFrame, batch_id: int) -> None:
            rows = new_rows(self.read(before=batch_id), batch)
            rows.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

        return fn


def table_glob(base_dir: str, name: str) -> str:
    """A streaming file source needs a folder or a glob; this glob matches
    exactly the one Parquet file (or folder) of table `name`."""
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


def run_available(
    spark: SparkSession,
    source: str,
    schema: str,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Stream every file available under `source` through `on_batch`, then
    stop. Progress lives in `checkpoint`, so a rerun after a stop resumes
    with the first uncommitted batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    if prepare is not None:
        stream = prepare(stream)
    q = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
