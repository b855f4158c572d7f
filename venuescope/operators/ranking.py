"""Distributed row numbers and percent ranks.

`row_number() OVER (ORDER BY ...)` without a partition key runs in a single
task, and a partitioned window puts a whole group into one task, so a key
holding a third of all rows would be sorted by one core. These operators
number rows with a range-partitioned sort instead:

1. range-partition on (group keys, order keys) and sort within partitions --
   a hot group spreads over several partitions like any other key range;
2. tag each row with its partition id and its position inside the partition
   (`monotonically_increasing_id` after the sort), then checkpoint so the
   sampled range boundaries and positions are fixed (and survive executor
   loss);
3. count rows per partition (one row per partition), prefix-sum the counts
   and broadcast them back -- a table bounded by the partition count;
4. global position = partition offset + position in partition; a rank within
   a group = global position - first position of the group + 1, where the
   first positions come from a grouped `min` (map-side combined).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuescope.session import checkpoint_dir


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_positions(df: DataFrame, order: Sequence[Column], out: str = "_pos", num_partitions: int | None = None) -> DataFrame:
    """Adds `out`: 1-based position of each row in the total order `order`
    (which must be a total order, e.g. end with a unique id), and `_n`: row count."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or _partitions(df)
    r = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    r = r.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    r = r.checkpoint(eager=True)
    counts = r.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(F.lit(1))).alias("_n"),
    )
    r = r.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return r.withColumn(out, F.col("_off") + local + 1).drop("_pid", "_mid", "_off")


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str, num_partitions: int | None = None) -> DataFrame:
    """row_number() OVER (PARTITION BY keys ORDER BY order), by a
    range-partitioned sort, so that no group is confined to one task."""
    key_order = [F.col(k).asc_nulls_first() for k in keys]
    pos = global_positions(df, key_order + list(order), "_pos", num_partitions).drop("_n")
    if not keys:
        return pos.withColumn(out, F.col("_pos").cast("int")).drop("_pos")
    firsts = pos.groupBy(*keys).agg(F.min("_pos").alias("_first"))
    firsts = firsts.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_first")
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_k{i}"))
        cond = c if cond is None else cond & c
    j = pos.join(firsts, cond, "inner").drop(*[f"_k{i}" for i in range(len(keys))])
    return j.withColumn(out, (F.col("_pos") - F.col("_first") + 1).cast("int")).drop("_pos", "_first")


def percent_rank(df: DataFrame, score: str, tiebreak: str, out: str, num_partitions: int | None = None) -> DataFrame:
    """(rank - 1) / (n - 1) with rank = 1 + number of rows with a strictly lower
    score (ascending, NULLs first as in SQL); 0 when n = 1."""
    order = [F.col(score).asc_nulls_first(), F.col(tiebreak).asc_nulls_first()]
    pos = global_positions(df, order, "_pos", num_partitions)
    firsts = pos.groupBy(score).agg(F.min("_pos").alias("_first")).withColumnRenamed(score, "_k")
    j = pos.join(firsts, F.col(score).eqNullSafe(F.col("_k")), "inner").drop("_k")
    pct = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise((F.col("_first") - 1) / (F.col("_n") - 1))
    return j.withColumn(out, pct.cast("double")).drop("_pos", "_first", "_n")
