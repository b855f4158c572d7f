"""Streaming loads: each takes a source (folder or glob of Parquet files), a
target root and a checkpoint folder, streams all available files and
returns the target's current rows.

Merges are order-independent (each keeps, per key, the row that ranks first
under a total order with a fixed tie rule), so the final table does not
depend on how the input was cut into micro-batches or on restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuescope.operators.dedup import content_tiebreak, keep_first_per_key
from venuescope.plans import staging
from venuescope.plans.requests import classify_text
from venuescope.settings import DEFAULT_AS_OF
from venuescope.sources import payloads
from venuescope.sources.tables import SCHEMAS
from venuescope.streaming.sinks import BatchLog, SnapshotTable, run_available


def _schema_of(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def inspection_upsert(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    as_of: dt.date = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the staged, deduplicated inspection table current: per
    inspection_id the row with the latest violdttm (NULL earliest); a stored
    row stays on equal violdttm."""
    stored_cols = [*staging.STAGED_INSPECTION_COLUMNS, "violdttm"]
    sample = staging.clean_inspection_rows(spark.createDataFrame([], SCHEMAS["health_inspections"]), as_of)
    table = SnapshotTable(spark, target, sample.select(*stored_cols).schema, key=["inspection_id"])

    def prepare(batch: DataFrame) -> DataFrame:
        # within a micro-batch, the same choice as the staged table makes
        return staging.clean_inspection_rows(staging.latest_inspection_rows(batch), as_of).select(*stored_cols)

    def merge(old: DataFrame, fresh: DataFrame) -> DataFrame:
        both = old.withColumn("_old", F.lit(0)).unionByName(fresh.withColumn("_old", F.lit(1)))
        return keep_first_per_key(
            both, ["inspection_id"], [F.col("violdttm").desc_nulls_last(), F.col("_old").asc()]
        ).drop("_old")

    run_available(
        spark, source, SCHEMAS["health_inspections"], checkpoint, table.merge_batch(prepare, merge),
        max_files_per_trigger=max_files_per_trigger,
    )
    return table.read().select(*staging.STAGED_INSPECTION_COLUMNS)


def licence_rollup(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running per-licence counters. State is two tables: per-licence sums
    and the distinct (licence, result time) pairs behind n_inspections."""
    fail = F.upper(F.col("result")).isin("FAIL", "FAILED", "REJECTED", "HE_FAIL")
    counters = SnapshotTable(
        spark, f"{target}/counters",
        _schema_of(spark, "license_no string, n_rows bigint, n_fail_rows bigint, last_result_at timestamp"),
        key=["license_no"],
    )
    times = SnapshotTable(
        spark, f"{target}/times", _schema_of(spark, "license_no string, resultdttm timestamp"), key=["license_no"]
    )

    def licence_rows(batch: DataFrame) -> DataFrame:
        return batch.filter(F.col("licenseno").isNotNull()).withColumn("license_no", F.upper(F.trim("licenseno")))

    def partial_counts(batch: DataFrame) -> DataFrame:
        return licence_rows(batch).groupBy("license_no").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(fail, 1)).alias("n_fail_rows"),
            F.max("resultdttm").alias("last_result_at"),
        )

    def add_counts(old: DataFrame, part: DataFrame) -> DataFrame:
        return old.unionByName(part).groupBy("license_no").agg(
            F.sum("n_rows").alias("n_rows"), F.sum("n_fail_rows").alias("n_fail_rows"),
            F.max("last_result_at").alias("last_result_at"),
        )

    def result_times(batch: DataFrame) -> DataFrame:
        return licence_rows(batch).filter(F.col("resultdttm").isNotNull()).select("license_no", "resultdttm").distinct()

    update_counts = counters.merge_batch(partial_counts, add_counts)
    update_times = times.merge_batch(result_times, lambda old, new: old.unionByName(new).distinct())

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        update_times(batch, batch_id)
        update_counts(batch, batch_id)

    run_available(
        spark, source, SCHEMAS["health_inspections"], checkpoint, on_batch, max_files_per_trigger=max_files_per_trigger
    )
    n_insp = times.read().groupBy("license_no").agg(F.count(F.lit(1)).alias("n_inspections"))
    return counters.read().join(n_insp, "license_no", "left").select(
        "license_no", "n_rows", F.coalesce(F.col("n_inspections"), F.lit(0)).alias("n_inspections"),
        "n_fail_rows", "last_result_at",
    )


def request_classify(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append each request's verdict once (requests already logged are skipped)."""
    log = BatchLog(spark, target, _schema_of(spark, "request_id bigint, verdict string"))

    def new_rows(earlier: DataFrame, batch: DataFrame) -> DataFrame:
        v = batch.select("request_id", classify_text(F.col("query_text")).alias("verdict")).dropDuplicates(["request_id"])
        return v.join(earlier.select("request_id"), "request_id", "left_anti")

    run_available(
        spark, source, SCHEMAS["search_requests"], checkpoint, log.append_batch(new_rows),
        max_files_per_trigger=max_files_per_trigger,
    )
    return log.read()


RESTAURANT_STREAM_COLUMNS = [
    "restaurant_id", "name", "city", "zip_code", "latitude", "longitude", "rating", "is_closed", "loaded_at",
    "updated_at",
]


def restaurant_upsert(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Current raw row per venue: first by loaded_at DESC, updated_at DESC
    (NULLs first), remaining ties by row content -- a total order, so a late,
    lower-ranked snapshot never replaces the stored row and the result does
    not depend on batching or arrival order."""
    full = _schema_of(spark, SCHEMAS["restaurants"])
    table = SnapshotTable(spark, target, full, key=["restaurant_id"])

    def merge(old: DataFrame, batch: DataFrame) -> DataFrame:
        both = old.withColumn("_old", F.lit(0)).unionByName(batch.withColumn("_old", F.lit(1)))
        content = [c for c in full.fieldNames() if c not in ("restaurant_id", "loaded_at", "updated_at")]
        return keep_first_per_key(
            both, ["restaurant_id"],
            [F.col("loaded_at").desc_nulls_first(), F.col("updated_at").desc_nulls_first(), *content_tiebreak(content)],
        ).drop("_old")

    run_available(
        spark, source, SCHEMAS["restaurants"], checkpoint, table.merge_batch(lambda b: b, merge),
        max_files_per_trigger=max_files_per_trigger,
    )
    return table.read().select(*RESTAURANT_STREAM_COLUMNS)


def review_ingest(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keyed review table: a review is replaced only by a later collection."""
    from venuescope.plans.reviews import REVIEW_COLUMNS, normalise_reviews

    sample = normalise_reviews(spark.createDataFrame([], SCHEMAS["reviews"]))
    table = SnapshotTable(spark, target, sample.schema, key=["review_id"])

    def merge(old: DataFrame, fresh: DataFrame) -> DataFrame:
        both = old.withColumn("_old", F.lit(0)).unionByName(fresh.withColumn("_old", F.lit(1)))
        return keep_first_per_key(
            both, ["review_id"], [F.col("collected_at").desc_nulls_last(), F.col("_old").asc()]
        ).drop("_old").select(*REVIEW_COLUMNS)

    run_available(
        spark, source, SCHEMAS["reviews"], checkpoint, table.merge_batch(normalise_reviews, merge),
        max_files_per_trigger=max_files_per_trigger,
    )
    return table.read().select(
        "review_id", "restaurant_id", "source", "review_text", "rating", "review_ts", "collected_at"
    )


def search_page_ingest(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append each business id once, first sighting of its batch."""
    stored = payloads.sightings(spark.createDataFrame([], SCHEMAS["search_pages"])).select(*payloads.VENUE_COLUMNS)
    log = BatchLog(spark, target, stored.schema)

    def new_rows(earlier: DataFrame, batch: DataFrame) -> DataFrame:
        first = keep_first_per_key(payloads.sightings(batch), ["restaurant_id"], payloads.sighting_order())
        return first.select(*payloads.VENUE_COLUMNS).join(earlier.select("restaurant_id"), "restaurant_id", "left_anti")

    run_available(
        spark, source, SCHEMAS["search_pages"], checkpoint, log.append_batch(new_rows),
        max_files_per_trigger=max_files_per_trigger,
    )
    return log.read().select(
        "restaurant_id", "name", "latitude", "longitude", "primary_cuisine", "price_tier", "neighborhood"
    )


MAX_REVIEW_DELAY = "45 days"


def monthly_ratings(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None, max_delay: str = MAX_REVIEW_DELAY
) -> DataFrame:
    """Reviews and mean rating per venue and month. The source must bring reviews in
    order of collected_at.

    A review collected more than max_delay after it was written, or without a
    time, is late: it is appended to `<target>/late` and counts nowhere. Of rows
    with equal review_id and review_ts the earliest collected counts. To tell
    repeats, the table keeps single reviews, but only as long as an on-time row
    could still repeat them; then they are added to the sums of their month and
    forgotten. Both live in the same buckets and change together, so a replayed
    micro-batch counts nothing twice."""
    delay = F.expr(f"interval {max_delay}")
    late = BatchLog(spark, f"{target}/late", _schema_of(spark, SCHEMAS["reviews"]))
    table = SnapshotTable(
        spark, f"{target}/ratings",
        _schema_of(spark, "slot int, restaurant_id string, month_start date, review_id string, review_ts timestamp, collected_at timestamp, "
                          "rating double, n_reviews bigint, n_rated bigint, rating_sum double"),
        key=["slot"],
    )
    sums = ["n_reviews", "n_rated", "rating_sum"]
    written = F.try_to_timestamp(F.col("review_date"), F.lit("yyyy-MM-dd HH:mm:ss"))
    on_time = F.coalesce(F.col("collected_at") <= written + delay, F.lit(False))

    def prepare(batch: DataFrame) -> DataFrame:
        rows = batch.filter(on_time).select("review_id", "restaurant_id", "collected_at", "rating", written.alias("review_ts"))
        rated = F.col("rating") > 0
        return rows.select(
            F.pmod(F.xxhash64("review_id"), F.lit(table.buckets)).cast("int").alias("slot"), "restaurant_id",
            F.trunc("review_ts", "month").alias("month_start"), "review_id", "review_ts", "collected_at", "rating",
            F.lit(1).cast("long").alias("n_reviews"), rated.cast("long").alias("n_rated"), F.when(rated, F.col("rating")).otherwise(0.0).alias("rating_sum"),
        )

    def merge(stored: DataFrame, fresh: DataFrame) -> DataFrame:
        reached = fresh.agg(F.max("collected_at")).first()[0]
        single = keep_first_per_key(
            stored.filter("review_id is not null").unionByName(fresh), ["review_id", "review_ts"],
            [F.col("collected_at").asc(), F.col("rating").asc(), F.col("restaurant_id").asc()],
        )
        settled = F.col("review_ts") + delay < F.lit(reached)
        by_month = stored.filter("review_id is null").unionByName(single.filter(settled)).groupBy("slot", "restaurant_id", "month_start").agg(
            *[F.sum(c).alias(c) for c in sums]
        )
        return single.filter(~settled).unionByName(by_month, allowMissingColumns=True)

    keep_late, keep_ratings = late.append_batch(lambda _, batch: batch.filter(~on_time)), table.merge_batch(prepare, merge)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        keep_late(batch, batch_id)
        keep_ratings(batch, batch_id)

    run_available(spark, source, SCHEMAS["reviews"], checkpoint, on_batch, max_files_per_trigger=max_files_per_trigger)
    totals = table.read().groupBy("restaurant_id", "month_start").agg(*[F.sum(c).alias(c) for c in sums])
    mean = F.when(F.col("n_rated") > 0, F.col("rating_sum") / F.col("n_rated"))
    return totals.select("restaurant_id", "month_start", "n_reviews", mean.alias("mean_rating"))
