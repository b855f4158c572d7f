"""Distributed ranks equal window-function ranks, also with one hot group."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from venuescope.operators.ranking import percent_rank, rank_within


def _skewed(spark):
    # made-up rows: group 'hot' holds most rows; scores repeat; a few NULL scores and NULL groups
    rows = []
    for i in range(3000):
        g = "hot" if i % 10 < 7 else (None if i % 97 == 0 else f"g{i % 13}")
        score = None if i % 211 == 0 else float((i * 37) % 101) / 2.0
        rows.append((f"id{i:05d}", g, score))
    return spark.createDataFrame(rows, "id string, grp string, score double")


def test_rank_within_matches_row_number(spark):
    df = _skewed(spark)
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    got = rank_within(df, ["grp"], order, "r", num_partitions=7)
    exp = df.withColumn("e", F.row_number().over(Window.partitionBy("grp").orderBy(*order)))
    j = got.join(exp, "id")
    assert j.count() == df.count()
    assert j.filter(F.col("r") != F.col("e")).count() == 0


def test_global_rank_matches_row_number(spark):
    df = _skewed(spark)
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    got = rank_within(df, [], order, "r", num_partitions=5)
    exp = df.withColumn("e", F.row_number().over(Window.orderBy(*order)))
    assert got.join(exp, "id").filter(F.col("r") != F.col("e")).count() == 0


def test_percent_rank_matches_window(spark):
    df = _skewed(spark)
    got = percent_rank(df, "score", "id", "p", num_partitions=6)
    exp = df.withColumn("e", F.percent_rank().over(Window.orderBy(F.col("score").asc_nulls_first())))
    j = got.join(exp, "id")
    assert j.filter(F.abs(F.col("p") - F.col("e")) > 1e-12).count() == 0


def test_percent_rank_of_one_row_is_zero(spark):
    df = spark.createDataFrame([("a", 1.0)], "id string, score double")
    assert percent_rank(df, "score", "id", "p").first().p == 0.0


def test_ranks_of_an_empty_table_are_empty(spark):
    df = _skewed(spark).filter("id is null")
    assert rank_within(df, ["grp"], [F.col("id").asc()], "r").count() == 0
    assert percent_rank(df, "score", "id", "p").count() == 0
