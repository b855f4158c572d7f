"""Intermediate tables of one run, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuescope.session import scratch_path


class Workspace:
    """Writes DataFrames as Parquet under the session's checkpoint folder and
    hands them back as plain file scans. That cuts the lineage, computes each
    step once, and a lost executor costs only the files it was writing.
    `drop` deletes a table that this workspace wrote and that is used up."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_path(spark, name)
        self._written: set[str] = set()

    def table(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in set(names) & self._written:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.discard(name)
