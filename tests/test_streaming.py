"""Streaming jobs give the batch result for any cut of the input into
micro-batches, for any file order (where the job allows any), and after a
restart from the checkpoint."""

import os
import tempfile

import random

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from venuescope import jobs
from venuescope.streaming import jobs as sj


def _split(src_file: str, n: int, order_col: str | None = None, seed: int = 0) -> list[str]:
    """Cut one Parquet table into n files (in `order_col` order, else shuffled);
    returns the file paths in arrival order, oldest modification time first."""
    t = pq.read_table(src_file)
    if order_col:
        idx = pc.sort_indices(t, sort_keys=[(order_col, "ascending")], null_placement="at_end")
    else:
        idx = pa.array(random.Random(seed).sample(range(t.num_rows), t.num_rows))
    t = t.take(idx)
    d = tempfile.mkdtemp(prefix="venuescope-stream-")
    paths = []
    step = (t.num_rows + n - 1) // n
    for i in range(n):
        p = os.path.join(d, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(p)
    return paths


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _run_in_two_steps(spark, fn, paths, **kw):
    """Stream the first half of the files, stop, add the rest, resume."""
    src = tempfile.mkdtemp(prefix="venuescope-src-")
    out = tempfile.mkdtemp(prefix="venuescope-out-")
    half = len(paths) // 2
    for p in paths[:half]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    fn(spark, src, f"{out}/table", f"{out}/ckpt", max_files_per_trigger=1, **kw)
    for p in paths[half:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    return fn(spark, src, f"{out}/table", f"{out}/ckpt", max_files_per_trigger=1, **kw)


@pytest.mark.parametrize("seed", [1, 2])
def test_inspection_upsert_equals_staged_table(spark, sf_small, seed):
    paths = _split(f"{sf_small}/health_inspections.parquet", 5, seed=seed)
    got = _run_in_two_steps(spark, sj.inspection_upsert, paths)
    exp = jobs.stage_health_inspections(spark, sf_small)
    assert got.count() == got.select("inspection_id").distinct().count()
    # rows tied on the latest violation time may keep either row; compare keys and stable columns
    cols = ["inspection_id", "license_no", "inspection_date", "violation_code"]
    assert _rows(got, cols) == _rows(exp, cols)


def test_review_ingest_equals_normalised_reviews(spark, sf_small):
    paths = _split(f"{sf_small}/reviews.parquet", 4, seed=3)
    got = _run_in_two_steps(spark, sj.review_ingest, paths)
    exp = jobs.normalise_reviews(spark, sf_small)
    cols = ["review_id", "restaurant_id", "source", "rating", "review_ts", "collected_at"]
    assert got.count() == got.select("review_id").distinct().count()
    assert _rows(got, cols) == _rows(exp, cols)


def test_restaurant_upsert_is_order_independent(spark, sf_small):
    a = _run_in_two_steps(spark, sj.restaurant_upsert, _split(f"{sf_small}/restaurants.parquet", 4, seed=4))
    b = _run_in_two_steps(spark, sj.restaurant_upsert, _split(f"{sf_small}/restaurants.parquet", 3, seed=5))
    assert _rows(a) == _rows(b)
    assert a.count() == a.select("restaurant_id").distinct().count()


def test_licence_rollup_is_order_independent(spark, sf_small):
    a = _run_in_two_steps(spark, sj.licence_rollup, _split(f"{sf_small}/health_inspections.parquet", 4, seed=6))
    out = tempfile.mkdtemp(prefix="venuescope-out-")
    one = os.path.dirname(_split(f"{sf_small}/health_inspections.parquet", 1)[0])
    b = sj.licence_rollup(spark, one, f"{out}/t", f"{out}/c")
    assert _rows(a) == _rows(b)


def test_request_classify_appends_each_request_once(spark, sf_small):
    got = _run_in_two_steps(spark, sj.request_classify, _split(f"{sf_small}/search_requests.parquet", 4, seed=7))
    exp = jobs.classify_requests(spark, sf_small)
    assert _rows(got) == _rows(exp)


def test_search_page_ingest_in_fetch_order_equals_batch_ingest(spark, sf_small):
    paths = _split(f"{sf_small}/search_pages.parquet", 5, order_col="fetched_at")
    got = _run_in_two_steps(spark, sj.search_page_ingest, paths)
    exp = jobs.ingest_search_pages(spark, sf_small).select(got.columns)
    assert _rows(got) == _rows(exp)


def test_replayed_batch_id_does_not_duplicate(spark, sf_small):
    from pyspark.sql import functions as F

    from venuescope.streaming.sinks import BatchLog

    out = tempfile.mkdtemp(prefix="venuescope-out-")
    log = BatchLog(spark, out, spark.createDataFrame([], "request_id bigint, verdict string").schema)
    fn = log.append_batch(lambda earlier, b: b.join(earlier.select("request_id"), "request_id", "left_anti"))
    batch = spark.range(5).select(F.col("id").alias("request_id"), F.lit("valid").alias("verdict"))
    fn(batch, 0)
    fn(batch, 0)  # the same micro-batch replayed after a failure
    fn(batch, 1)  # a later batch repeating the same requests
    assert log.read().count() == 5


def test_snapshot_batch_rewrites_only_the_buckets_it_touches(spark):
    import glob

    from pyspark.sql import functions as F

    from venuescope.streaming.sinks import SnapshotTable

    root = tempfile.mkdtemp(prefix="venuescope-snap-")
    schema = spark.createDataFrame([], "k string, v long").schema
    table = SnapshotTable(spark, root, schema, key=["k"], buckets=32)

    def keep_max(old, new):
        return old.unionByName(new).groupBy("k").agg(F.max("v").alias("v"))

    fn = table.merge_batch(lambda b: b, keep_max)
    fn(spark.range(1000).select(F.concat(F.lit("key"), F.col("id").cast("string")).alias("k"), F.col("id").alias("v")), 0)
    fn(spark.createDataFrame([("key7", 5000), ("new1", 1)], "k string, v long"), 1)
    touched = glob.glob(f"{root}/v=1/_bucket=*")
    assert 1 <= len(touched) <= 2
    rows = {r.k: r.v for r in table.read().collect()}
    assert len(rows) == 1001 and rows["key7"] == 5000 and rows["key8"] == 8 and rows["new1"] == 1
    assert SnapshotTable(spark, root, schema, key=["k"], buckets=7).buckets == 32  # the layout is kept


def test_monthly_ratings_for_any_cut(spark, odd_dir):
    source = f"{odd_dir}/reviews.parquet"
    whole = _rows(jobs.stream_monthly_ratings(spark, odd_dir))
    for n in (2, 7):
        assert _rows(_run_in_two_steps(spark, sj.monthly_ratings, _split(source, n, order_col="collected_at"))) == whole


def test_monthly_ratings_forget_settled_reviews(spark, odd_dir):
    out, paths = tempfile.mkdtemp(prefix="venuescope-out-"), _split(f"{odd_dir}/reviews.parquet", 5, order_col="collected_at")
    source = os.path.dirname(paths[0])
    sj.monthly_ratings(spark, source, f"{out}/table", f"{out}/ckpt", max_files_per_trigger=1)
    newest = spark.read.parquet(f"{out}/table/ratings/v=4")
    times = newest.selectExpr("max(collected_at) as reached", "min(review_ts) as oldest", "count(review_id) as single", "sum(n_reviews) as counted").first()
    assert (times.reached - times.oldest).days <= 45 and times.single < times.counted / 2
    late = spark.read.parquet(f"{out}/table/late/batch=*")
    assert late.count() and not late.filter("collected_at <= try_to_timestamp(review_date, 'yyyy-MM-dd HH:mm:ss') + interval 45 days").count()
