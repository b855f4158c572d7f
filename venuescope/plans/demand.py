"""Demand for cuisines against what an area offers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.functions.geo import haversine_m
from venuescope.operators.ranking import rank_within
from venuescope.operators.spatial import true_radius_pairs

#: 1.5 miles
NEARBY_M = 2414.01


def cuisines_by_area(venues: DataFrame, areas: DataFrame, radius_m: float = NEARBY_M) -> DataFrame:
    """(area_id, offered, n): venues near each area's point by primary cuisine, in lower case."""
    points = areas.select("area_id", F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lng")).distinct()
    places = venues.select(F.lower("primary_cuisine").alias("offered"), F.col("latitude").alias("v_lat"), F.col("longitude").alias("v_lng"))
    near = true_radius_pairs(places, points, probe_lat="v_lat", probe_lng="v_lng", build_lat="a_lat", build_lng="a_lng", radius_m=radius_m)
    near = near.filter(haversine_m(F.col("v_lat"), F.col("v_lng"), F.col("a_lat"), F.col("a_lng")) <= radius_m)
    return near.groupBy("area_id", "offered").agg(F.count("*").alias("n"))


def unmet_demand(requests: DataFrame, open_venues: DataFrame, areas: DataFrame) -> DataFrame:
    """requests: (session_id, area_id, area_name, cuisine), one row per request.
    Per area and cuisine, how many requests ask for it and how many open venues
    near the area serve it; the widest gap has gap_rank 1."""
    asked = requests.groupBy("area_id", "cuisine").agg(
        F.min("area_name").alias("area_name"), F.count("*").alias("n_requests"), F.count_distinct("session_id").alias("n_sessions")
    )
    offer = cuisines_by_area(open_venues, areas).withColumnRenamed("area_id", "_area")
    serves = (F.col("area_id") == F.col("_area")) & F.col("offered").contains(F.lower("cuisine"))
    gaps = asked.join(offer, serves, "left").groupBy("area_id", "area_name", "cuisine", "n_requests", "n_sessions").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_venues")
    )
    gaps = gaps.withColumn("requests_per_venue", F.when(F.col("n_venues") > 0, F.col("n_requests") / F.col("n_venues")))
    width = F.coalesce("requests_per_venue", F.col("n_requests").cast("double"))
    return rank_within(gaps, [], [(F.col("n_venues") > 0).asc(), width.desc(), F.col("area_id").asc(), F.col("cuisine").asc()], "gap_rank").select(
        "area_id", "area_name", "cuisine", "n_requests", "n_sessions", "n_venues", "requests_per_venue", "gap_rank"
    )
