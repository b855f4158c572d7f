"""Versioned venue history: what was known of a venue, and from when to when.

The history table keeps one row per venue and load time, bucketed by venue, and
marks the rows that open a version. A batch of snapshots rewrites only the
buckets of its venues. There the versions are marked anew from all snapshots, so
late snapshots may split, extend or merge versions, and the result is the same
whatever the order and cut of the loads. Reading the history is a plain filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuescope.functions import text as T
from venuescope.operators.dedup import keep_first_per_key
from venuescope.operators.incremental import append_report
from venuescope.streaming.sinks import SnapshotTable

TRACKED = ["restaurant_name", "primary_cuisine", "price_level", "rating", "is_closed"]
HISTORY_COLUMNS = ["restaurant_id", "valid_from", "valid_to", "is_current", *TRACKED]


def tracked_values(restaurants: DataFrame) -> DataFrame:
    """Raw snapshots with the tracked values cleaned as in the staged venues."""
    return restaurants.select(
        "restaurant_id", "loaded_at", "updated_at",
        T.collapse_upper(F.col("name")).alias("restaurant_name"),
        F.coalesce("primary_cuisine", F.split_part(F.col("category_aliases"), F.lit("|"), F.lit(1)), F.lit("UNKNOWN")).alias("primary_cuisine"),
        T.price_level(F.col("price_tier")).alias("price_level"),
        F.coalesce("rating", F.lit(0.0)).alias("rating"),
        F.coalesce("is_closed", F.lit(False)).alias("is_closed"),
    )


def mark_versions(snapshots: DataFrame) -> DataFrame:
    """One row per venue and load time, with opens_version (its values differ from
    those before) and, for those rows, valid_to (when the next version begins).

    Of rows with equal load times the latest update counts, null first, then the
    smallest values. That choice doesn't depend on which rows came together, so
    merging in any order keeps the same rows."""
    kept = keep_first_per_key(
        snapshots, ["restaurant_id", "loaded_at"], [F.col("updated_at").desc_nulls_first(), *[F.col(c).asc_nulls_first() for c in TRACKED]]
    )
    in_time = Window.partitionBy("restaurant_id").orderBy("loaded_at")
    values = F.struct(*TRACKED)
    opens = ~F.lag(values).over(in_time).eqNullSafe(values)
    marked = kept.withColumn("opens_version", opens).withColumn("_opened", F.when(F.col("opens_version"), F.col("loaded_at")))
    later = in_time.rowsBetween(1, Window.unboundedFollowing)
    return marked.withColumn("valid_to", F.when(F.col("opens_version"), F.min("_opened").over(later))).drop("_opened")


def load_history(restaurants: DataFrame, root: str, batch_id: int = 0) -> DataFrame:
    """Merges raw snapshots into the history table at `root`, as version
    `batch_id` of the buckets it touches, and returns the history. Loading rows
    again changes nothing. Snapshots without a load time have no place in time:
    they go to `<root>-undated`, and their number to the report beside the table."""
    spark = restaurants.sparkSession
    undated = restaurants.filter("loaded_at is null")
    undated.write.mode("overwrite").parquet(f"{root}-undated/batch={batch_id}")
    table = _table(spark, root, restaurants)

    def prepare(batch: DataFrame) -> DataFrame:
        return mark_versions(tracked_values(batch.filter("loaded_at is not null")))

    def merge(stored: DataFrame, fresh: DataFrame) -> DataFrame:
        marks = ["opens_version", "valid_to"]
        return mark_versions(stored.drop(*marks).unionByName(fresh.drop(*marks)))

    table.merge_batch(prepare, merge)(restaurants, batch_id)
    append_report(spark, root, {"batch": batch_id, "undated": spark.read.schema(restaurants.schema).parquet(f"{root}-undated/batch={batch_id}").count()})
    return history(table.read())


def _table(spark: SparkSession, root: str, restaurants: DataFrame) -> SnapshotTable:
    schema = mark_versions(tracked_values(spark.createDataFrame([], restaurants.schema))).schema
    return SnapshotTable(spark, root, schema, key=["restaurant_id"])


def history(marked: DataFrame) -> DataFrame:
    """One row per version: an unbroken run of a venue's snapshots with equal values."""
    versions = marked.filter("opens_version").withColumnRenamed("loaded_at", "valid_from")
    return versions.withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS)
