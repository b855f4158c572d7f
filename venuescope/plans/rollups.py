"""Intermediate layer: inspection rollups, transit access and venue scores."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.functions import scores as S
from venuescope.functions.geo import cosine_law_m
from venuescope.functions.numeric import round_half_away
from venuescope.operators.spatial import CELL, grid_pairs, strict_box, true_radius_pairs
from venuescope.plans.resolution import GROUP
from venuescope.session import checkpoint_dir


def rollup_matches(unified: DataFrame) -> DataFrame:
    """One row per venue with matches: counts, rates and dates.

    One aggregate computes all measures, in the tasks that hold the matches where
    `unified` has the columns GROUP."""
    def distinct(c):
        return F.size(F.collect_set(c))

    recent = F.col("days_since_inspection") <= 180
    res = F.col("inspection_result")
    agg = unified.groupBy(*[c for c in GROUP if c in unified.columns], "restaurant_id").agg(
        distinct("inspection_id").alias("total_inspections"),
        (F.avg(F.when(res == "PASS", 1.0).otherwise(0.0)) * 100.0).alias("raw_pass_rate"),
        distinct("violation_code").alias("unique_violation_types"),
        distinct(F.when(recent, F.col("inspection_id"))).alias("recent_inspection_count"),
        (F.avg(F.when(recent & (res == "PASS"), 1.0).when(recent & (res == "FAIL"), 0.0)) * 100.0).alias(
            "raw_recent_pass_rate"
        ),
        distinct(F.when(F.col("violation_severity") == "HIGH", F.col("violation_code"))).alias(
            "critical_violation_count"
        ),
        F.sum("violation_severity_score").cast("bigint").alias("total_violation_score"),
        F.min("days_since_inspection").alias("days_since_last_inspection"),
        F.max("inspection_date").alias("latest_inspection_date"),
        F.lit(True).alias("_has_rows"),
    )
    return agg.drop(*GROUP)


def inspection_aggregates(open_venues: DataFrame, unified: DataFrame) -> DataFrame:
    """One row per open venue with its inspection rollup and categories."""
    return with_categories(open_venues, rollup_matches(unified))


def with_categories(open_venues: DataFrame, rollup: DataFrame) -> DataFrame:
    """The rollup with its categories for every open venue. Venues without matches
    keep their row with zero counts."""
    j = open_venues.select("restaurant_id").join(rollup, "restaurant_id", "left")
    has = F.coalesce(F.col("_has_rows"), F.lit(False))
    n = F.coalesce(F.col("total_inspections"), F.lit(0))
    r = F.coalesce(F.col("raw_recent_pass_rate"), F.col("raw_pass_rate"))
    q = F.coalesce(F.col("raw_recent_pass_rate"), F.lit(100.0))
    crit = F.col("critical_violation_count")
    return j.select(
        "restaurant_id",
        n.cast("bigint").alias("total_inspections"),
        F.coalesce(F.col("raw_pass_rate"), F.lit(-1.0)).alias("pass_rate"),
        F.coalesce(F.col("unique_violation_types"), F.lit(0)).cast("bigint").alias("unique_violation_types"),
        F.coalesce(F.col("recent_inspection_count"), F.lit(0)).cast("bigint").alias("recent_inspection_count"),
        F.coalesce(F.col("raw_recent_pass_rate"), F.lit(-1.0)).alias("recent_pass_rate"),
        F.coalesce(crit, F.lit(0)).cast("bigint").alias("critical_violation_count"),
        F.coalesce(F.col("total_violation_score"), F.lit(0)).cast("bigint").alias("total_violation_score"),
        "days_since_last_inspection",
        "latest_inspection_date",
        F.when(~has, "NO_MATCH")
        .when(n < 3, "LOW_CONFIDENCE")
        .when(n < 10, "MEDIUM_CONFIDENCE")
        .otherwise("HIGH_CONFIDENCE")
        .alias("match_confidence"),
        F.when(~has, "NO_DATA")
        .when(r >= 95, "EXCELLENT")
        .when(r >= 85, "GOOD")
        .when(r >= 70, "SATISFACTORY")
        .when(r >= 50, "NEEDS_IMPROVEMENT")
        .otherwise("POOR")
        .alias("performance_category"),
        F.when(~has, "UNKNOWN_RISK")
        .when((crit == 0) & (q >= 90), "LOW_RISK")
        .when((crit <= 2) & (q >= 70), "MEDIUM_RISK")
        .otherwise("HIGH_RISK")
        .alias("health_risk_level"),
    )


TRANSIT_BOX_DEG = 0.015
MAX_TRANSIT_M = 1500.0


def transit_access(open_venues: DataFrame, stops: DataFrame, max_m: float = MAX_TRANSIT_M, exact_radius: bool = False) -> DataFrame:
    """Venue x stop pairs inside the 0.015-degree box and within `max_m` metres,
    ranked per venue by distance (grid join on 0.015-degree cells).

    The box is part of the definition: at 42 degrees north 0.015 degrees of
    longitude is about 1,230 m, so it clips some pairs under 1,500 m east and
    west. `exact_radius=True` drops the box and keeps every stop within
    `max_m` (a true-radius grid join)."""
    v = open_venues.select("restaurant_id", F.col("latitude").alias("v_lat"), F.col("longitude").alias("v_lng"))
    s = stops.select(
        "stop_id",
        "stop_name",
        "is_wheelchair_accessible",
        F.col("latitude").alias("s_lat"),
        F.col("longitude").alias("s_lng"),
    )
    if exact_radius or max_m < 1000:
        # a metre more than asked for, as the formula below is inexact for near points
        pairs = true_radius_pairs(
            v, s, probe_lat="v_lat", probe_lng="v_lng", build_lat="s_lat", build_lng="s_lng", radius_m=max_m + 1,
            share_by="restaurant_id",
        )
    else:
        pairs = grid_pairs(
            v, s, probe_lat="v_lat", probe_lng="v_lng", build_lat="s_lat", build_lng="s_lng",
            lat_half_deg=TRANSIT_BOX_DEG, lng_half_deg=TRANSIT_BOX_DEG, share_by="restaurant_id",
        )
    if not exact_radius:
        pairs = pairs.filter(strict_box(F.col("v_lat"), F.col("v_lng"), F.col("s_lat"), F.col("s_lng"), TRANSIT_BOX_DEG))
    raw = cosine_law_m(F.col("v_lat"), F.col("v_lng"), F.col("s_lat"), F.col("s_lng"))
    pairs = pairs.withColumn("_raw_m", raw).withColumn("distance_meters", round_half_away(F.col("_raw_m"), 2)).filter(
        F.col("distance_meters") <= max_m
    )
    from pyspark.sql import Window

    # a venue lies in one cell, so its stops are ranked where the cell join puts them
    w = Window.partitionBy(*CELL, "restaurant_id").orderBy("distance_meters", "stop_id", "stop_name")
    return pairs.select(
        "restaurant_id",
        "stop_id",
        "stop_name",
        "is_wheelchair_accessible",
        "distance_meters",
        round_half_away(F.col("_raw_m") / 75.0, 1).alias("walking_time_minutes"),
        F.row_number().over(w).alias("proximity_rank"),
        S.access_band(F.col("distance_meters")).alias("accessibility_category"),
    )


SUMMARY_STOPS = 10


def nearest_stops(access: DataFrame, k: int = SUMMARY_STOPS) -> DataFrame:
    """Each venue's `k` nearest stops, all that scores and summaries look at."""
    return access.filter(F.col("proximity_rank") <= k)


def search_nearest_stops(open_venues: DataFrame, stops: DataFrame, k: int = SUMMARY_STOPS) -> DataFrame:
    """The rows of `nearest_stops(transit_access(open_venues, stops))` without pairing
    every venue with all its stops: a venue with `k` stops within a small radius is
    done, the others are searched again with three times the radius."""
    checkpoint_dir(stops.sparkSession)
    # the number of stops only sets where the search begins
    radius = MAX_TRANSIT_M * math.sqrt(4 * k / max(stops.count(), 4 * k))
    left, found = open_venues.select("restaurant_id", "latitude", "longitude"), []
    while radius < MAX_TRANSIT_M / 2:
        near = nearest_stops(transit_access(left, stops, radius), k).checkpoint()
        full = near.filter(F.col("proximity_rank") == k).select("restaurant_id")
        found.append(near.join(full, "restaurant_id", "left_semi"))
        left = left.join(full, "restaurant_id", "left_anti").checkpoint()
        radius *= 3
    return reduce(DataFrame.unionByName, found, nearest_stops(transit_access(left, stops), k))


def transit_summary(access: DataFrame, k: int = SUMMARY_STOPS) -> DataFrame:
    """Per venue over its `k` nearest stops: nearest distance and walk, distinct
    stops, distinct accessible stops, distinct stops within 500 m, nearest name."""
    return nearest_stops(access, k).groupBy("restaurant_id").agg(
        F.min("distance_meters").alias("nearest_stop_distance"),
        F.min("walking_time_minutes").alias("nearest_stop_walk_time_min"),
        F.countDistinct("stop_id").alias("nearby_stops_count"),
        F.countDistinct(F.when(F.col("is_wheelchair_accessible"), F.col("stop_id"))).alias("accessible_stops_count"),
        F.countDistinct(F.when(F.col("distance_meters") <= 500, F.col("stop_id"))).alias("very_close_stops"),
        F.min_by("stop_name", "proximity_rank").alias("nearest_stop_name"),
    )


def restaurant_scores(open_venues: DataFrame, aggregates: DataFrame, access: DataFrame) -> DataFrame:
    """Safety, accessibility, popularity, value, overall score and tier per open venue."""
    a = aggregates.withColumn("_has_rollup", F.lit(True))
    t = transit_summary(access)
    j = (
        open_venues.select("restaurant_id", "rating", "review_count", "price_level")
        .join(a, "restaurant_id", "left")
        .join(t, "restaurant_id", "left")
    )
    has = F.coalesce(F.col("_has_rollup"), F.lit(False))
    safety = S.safety_score(
        has,
        F.col("total_inspections"),
        F.col("days_since_last_inspection"),
        F.col("pass_rate"),
        F.col("critical_violation_count"),
        F.col("total_violation_score"),
        F.col("rating"),
    )
    access_s = S.accessibility_score(F.col("nearest_stop_distance"), F.coalesce(F.col("very_close_stops"), F.lit(0)))
    pop = S.popularity_score(F.col("rating"), F.col("review_count"))
    val = S.value_score(F.col("price_level"), F.col("rating"))
    j = (
        j.withColumn("safety_score", safety)
        .withColumn("accessibility_score", access_s)
        .withColumn("popularity_score", pop)
        .withColumn("value_score", val)
    )
    raw = S.weighted_overall(F.col("safety_score"), F.col("accessibility_score"), F.col("popularity_score"), F.col("value_score"))
    quality = S.data_quality(has, F.col("total_inspections"))
    return j.select(
        "restaurant_id",
        "safety_score",
        "accessibility_score",
        "popularity_score",
        "value_score",
        round_half_away(raw, 2).alias("overall_score"),
        quality.alias("inspection_data_quality"),
        S.recommendation_tier(raw, quality).alias("recommendation_tier"),
        "nearest_stop_distance",
        F.col("nearby_stops_count").cast("bigint").alias("nearby_stops_count"),
    )
