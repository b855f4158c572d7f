"""Gold layer: dimension, ranked fact, search master, dashboard, features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.operators.dedup import content_tiebreak, keep_first_per_key
from venuescope.operators.ranking import percent_rank, rank_within
from venuescope.plans.rollups import transit_summary

_SCORE_COLS = ["safety_score", "accessibility_score", "popularity_score", "value_score"]


def restaurant_dimension(venues: DataFrame, scores: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Every staged venue with surrogate key, point, defaulted scores and summaries."""
    s = scores.withColumn("_has_scores", F.lit(True))
    a = aggregates.select(
        "restaurant_id", "total_inspections", "pass_rate", "health_risk_level", "days_since_last_inspection"
    )
    j = venues.join(s, "restaurant_id", "left").join(a, "restaurant_id", "left")
    has = F.coalesce(F.col("_has_scores"), F.lit(False))
    return j.select(
        F.lower(F.md5("restaurant_id")).alias("restaurant_key"),
        "restaurant_id",
        "restaurant_name",
        "neighborhood",
        "primary_cuisine",
        "price_tier",
        "price_level",
        "is_closed",
        F.struct(F.col("longitude").alias("lng"), F.col("latitude").alias("lat")).alias("geo_point"),
        *[F.coalesce(F.col(c), F.lit(50.0)).alias(c) for c in _SCORE_COLS],
        F.coalesce(F.col("overall_score"), F.lit(50.0)).alias("overall_recommendation_score"),
        "recommendation_tier",
        F.coalesce(F.col("total_inspections"), F.lit(0)).cast("bigint").alias("total_inspections"),
        F.col("pass_rate").alias("inspection_pass_rate"),
        "health_risk_level",
        "days_since_last_inspection",
        F.col("nearest_stop_distance").alias("nearest_transit_meters"),
        F.col("nearby_stops_count").alias("nearby_stops"),
        F.when(has, "COMPLETE").when(F.col("rating").isNotNull(), "PARTIAL").otherwise("MINIMAL").alias(
            "data_completeness"
        ),
    )


FACT_COLUMNS = [
    "restaurant_id",
    "recommendation_date",
    "neighborhood",
    "primary_cuisine",
    "price_tier",
    "overall_recommendation_score",
    "recommendation_tier",
    "city_rank",
    "neighborhood_rank",
    "cuisine_rank",
    "price_tier_rank",
    "overall_percentile",
    "safety_percentile",
    "popularity_percentile",
    "is_best_value",
    "is_recently_inspected_excellent",
    "is_top5_in_neighborhood",
]


def recommendations_fact(dimension: DataFrame, recommendation_date: dt.date) -> DataFrame:
    """Ranked, flagged fact rows for one date (all eligible venues, every run)."""
    rows = dimension.filter(~F.col("is_closed") & F.col("overall_recommendation_score").isNotNull()).select(
        "restaurant_id",
        "neighborhood",
        "primary_cuisine",
        "price_tier",
        "price_level",
        "overall_recommendation_score",
        "recommendation_tier",
        "safety_score",
        "popularity_score",
        "days_since_last_inspection",
    )
    by_score = [F.col("overall_recommendation_score").desc_nulls_last(), F.col("restaurant_id").asc()]
    r = rank_within(rows, [], by_score, "city_rank")
    r = rank_within(r, ["neighborhood"], by_score, "neighborhood_rank")
    r = rank_within(r, ["primary_cuisine"], by_score, "cuisine_rank")
    r = rank_within(r, ["price_tier"], by_score, "price_tier_rank")
    r = percent_rank(r, "overall_recommendation_score", "restaurant_id", "overall_percentile")
    r = percent_rank(r, "safety_score", "restaurant_id", "safety_percentile")
    r = percent_rank(r, "popularity_score", "restaurant_id", "popularity_percentile")
    return r.select(
        "restaurant_id",
        F.lit(recommendation_date).alias("recommendation_date"),
        "neighborhood",
        "primary_cuisine",
        "price_tier",
        "overall_recommendation_score",
        "recommendation_tier",
        "city_rank",
        "neighborhood_rank",
        "cuisine_rank",
        "price_tier_rank",
        "overall_percentile",
        "safety_percentile",
        "popularity_percentile",
        F.coalesce((F.col("overall_recommendation_score") >= 85) & (F.col("price_level") <= 2), F.lit(False)).alias(
            "is_best_value"
        ),
        F.coalesce((F.col("safety_score") >= 90) & (F.col("days_since_last_inspection") <= 90), F.lit(False)).alias(
            "is_recently_inspected_excellent"
        ),
        (F.col("neighborhood_rank") <= 5).alias("is_top5_in_neighborhood"),
    )


def _risk_phrase(risk):
    return (
        F.when(risk == "LOW_RISK", "Excellent safety record. ")
        .when(risk == "MEDIUM_RISK", "Good safety record. ")
        .when(risk == "HIGH_RISK", "Some safety concerns. ")
        .otherwise("")
    )


def search_description(name, cuisine, neighborhood, city, price_tier, rating, review_count, titles, tier, risk, nearest_m):
    """Searchable description sentence of a venue."""
    price = F.when(price_tier.isNotNull() & (F.trim(price_tier) != ""), F.concat(F.lit("Price range: "), price_tier, F.lit(". "))).otherwise("")
    cats = F.when(titles.isNull() | (titles == ""), F.lit("General dining")).otherwise(titles)
    tier_p = F.when(tier == "HIGHLY_RECOMMENDED", "Highly recommended. ").when(tier == "RECOMMENDED", "Recommended. ").otherwise("")
    transit_p = F.when(nearest_m <= 200, "Very close to public transit. ").when(nearest_m <= 500, "Near public transit. ").otherwise("")
    return F.concat(
        name, F.lit(". A "), cuisine, F.lit(" restaurant in "), neighborhood, F.lit(", "), city, F.lit(". "),
        price,
        F.lit("Rated "), rating.cast("string"), F.lit(" stars with "), review_count.cast("string"), F.lit(" reviews. Categories: "),
        cats, F.lit(". "),
        tier_p, _risk_phrase(risk), transit_p,
    )


def gold_master(open_venues: DataFrame, scores: DataFrame, aggregates: DataFrame, access: DataFrame) -> DataFrame:
    """Wide per-venue search master with a description sentence."""
    t = transit_summary(access)
    s = scores.select("restaurant_id", "overall_score", "recommendation_tier", "safety_score")
    a = aggregates.select("restaurant_id", "health_risk_level")
    j = open_venues.join(s, "restaurant_id", "left").join(a, "restaurant_id", "left").join(t, "restaurant_id", "left")
    return j.select(
        "restaurant_id",
        "restaurant_name",
        "city",
        "neighborhood",
        "primary_cuisine",
        "price_level",
        "overall_score",
        "recommendation_tier",
        "safety_score",
        "health_risk_level",
        "nearest_stop_name",
        F.col("nearest_stop_distance").alias("nearest_stop_distance_m"),
        "nearest_stop_walk_time_min",
        F.coalesce(F.col("nearby_stops_count"), F.lit(0)).cast("bigint").alias("nearby_stops_count"),
        F.coalesce(F.col("accessible_stops_count"), F.lit(0)).cast("bigint").alias("accessible_stops_count"),
        search_description(
            F.col("restaurant_name"), F.col("primary_cuisine"), F.col("neighborhood"), F.col("city"),
            F.col("price_tier"), F.col("rating"), F.col("review_count"), F.col("category_titles"),
            F.col("recommendation_tier"), F.col("health_risk_level"), F.col("nearest_stop_distance"),
        ).alias("search_description"),
        # kept for downstream search jobs, dropped from the published master
        F.col("latitude").alias("_lat"),
        F.col("longitude").alias("_lng"),
        F.col("rating").alias("_rating"),
    )


GOLD_COLUMNS = [
    "restaurant_id", "restaurant_name", "city", "neighborhood", "primary_cuisine", "price_level", "overall_score",
    "recommendation_tier", "safety_score", "health_risk_level", "nearest_stop_name", "nearest_stop_distance_m",
    "nearest_stop_walk_time_min", "nearby_stops_count", "accessible_stops_count", "search_description",
]


def safety_dashboard(dimension: DataFrame, aggregates: DataFrame, sentinels_as_null: bool = False) -> DataFrame:
    """Per venue: inspection status band, attention flag and trend, attention first.

    The rollup writes -1 for a rate without data, so by default a venue with no
    recent inspection counts as below 50 and as declining; `sentinels_as_null`
    reads -1 as missing instead."""
    a = aggregates.select("restaurant_id", "critical_violation_count", "recent_pass_rate", F.col("pass_rate").alias("_pass"))
    j = dimension.join(a, "restaurant_id", "left")
    d = F.col("days_since_last_inspection")
    recent, passr = F.col("recent_pass_rate"), F.col("_pass")
    if sentinels_as_null:
        recent, passr = F.when(recent >= 0, recent), F.when(passr >= 0, passr)
    attention = F.coalesce(
        (F.col("health_risk_level") == "HIGH_RISK") | (F.col("critical_violation_count") > 3) | (recent < 50),
        F.lit(False),
    )
    out = j.select(
        "restaurant_id",
        "restaurant_name",
        "neighborhood",
        "safety_score",
        "health_risk_level",
        "inspection_pass_rate",
        "total_inspections",
        "days_since_last_inspection",
        F.when(d.isNull(), "NO_INSPECTION_DATA")
        .when(d <= 90, "RECENTLY_INSPECTED")
        .when(d <= 180, "STANDARD_SCHEDULE")
        .when(d <= 365, "INSPECTION_DUE")
        .otherwise("OVERDUE_FOR_INSPECTION")
        .alias("inspection_status"),
        attention.alias("requires_attention"),
        F.when(recent > passr + 10, "IMPROVING").when(recent < passr - 10, "DECLINING").otherwise("STABLE").alias(
            "performance_trend"
        ),
    )
    return out.orderBy(F.col("requires_attention").desc(), F.col("safety_score").asc_nulls_last())


def feature_store(dimension: DataFrame, venues: DataFrame, fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Model-ready feature row per open venue."""
    f = fact.filter(F.col("recommendation_date") == F.lit(as_of)).select("restaurant_id", "city_rank")
    v = venues.select("restaurant_id", "rating", "review_count")
    j = dimension.filter(~F.col("is_closed")).join(v, "restaurant_id", "left").join(f, "restaurant_id", "left")

    def onehot(cond):
        return F.coalesce(cond, F.lit(False)).cast("int")

    nb, cu, pt, risk = F.col("neighborhood"), F.lower(F.col("primary_cuisine")), F.col("price_tier"), F.col("health_risk_level")
    return j.select(
        "restaurant_id",
        "rating",
        F.log(F.col("review_count") + 1.0).alias("log_review_count"),
        "price_level",
        (F.col("safety_score") / 100.0).alias("safety_score_norm"),
        (F.col("accessibility_score") / 100.0).alias("accessibility_score_norm"),
        (F.col("popularity_score") / 100.0).alias("popularity_score_norm"),
        (F.col("value_score") / 100.0).alias("value_score_norm"),
        (F.col("overall_recommendation_score") / 100.0).alias("overall_score_norm"),
        (F.col("nearest_transit_meters") / 1000.0).alias("nearest_transit_km"),
        "nearby_stops",
        F.coalesce(F.col("days_since_last_inspection") / 365.0, F.lit(1.0)).alias("years_since_inspection"),
        F.month(F.lit(as_of)).alias("current_month"),
        (F.dayofweek(F.lit(as_of)) - 1).alias("current_day_of_week"),
        onehot(nb == "Back Bay").alias("neighborhood_back_bay"),
        onehot(nb == "North End").alias("neighborhood_north_end"),
        onehot(nb == "South End").alias("neighborhood_south_end"),
        onehot(nb == "Cambridge").alias("neighborhood_cambridge"),
        onehot(nb == "Allston").alias("neighborhood_allston"),
        onehot(cu.contains("italian")).alias("cuisine_italian"),
        onehot(cu.contains("chinese")).alias("cuisine_chinese"),
        onehot(cu.contains("mexican")).alias("cuisine_mexican"),
        onehot(cu.contains("american")).alias("cuisine_american"),
        onehot(cu.contains("japanese")).alias("cuisine_japanese"),
        onehot(pt == "$").alias("price_tier_1"),
        onehot(pt == "$$").alias("price_tier_2"),
        onehot(pt == "$$$").alias("price_tier_3"),
        onehot(pt == "$$$$").alias("price_tier_4"),
        onehot(risk == "HIGH_RISK").alias("is_high_risk"),
        onehot(risk == "LOW_RISK").alias("is_low_risk"),
        onehot(F.col("city_rank") <= 50).alias("is_top_50"),
    )


SEARCH_FLAGS = [
    "open_now", "serves_vegetarian", "outdoor_seating", "reservable", "delivery", "takeout", "dine_in",
    "good_for_children", "good_for_groups", "allows_dogs", "serves_coffee", "serves_breakfast", "serves_lunch",
    "serves_dinner",
]


def place_details_target(place_details: DataFrame) -> DataFrame:
    """The loaded place-details table: one row per venue, earliest enrichment."""
    return keep_first_per_key(
        place_details,
        ["restaurant_id"],
        [F.try_to_timestamp(F.col("enriched_at")).asc_nulls_last(), *content_tiebreak([c for c in place_details.columns if c != "restaurant_id"])],
    )


def search_ready_venues(gold: DataFrame, places: DataFrame) -> DataFrame:
    """Gold master with place-detail flags for attribute search (left join)."""
    p = places.select(
        "restaurant_id", *SEARCH_FLAGS, F.col("wheelchair_accessible_entrance").alias("is_wheelchair_accessible"),
        "google_rating", "live_music",
    )
    return gold.join(p, "restaurant_id", "left").select(
        "restaurant_id", "restaurant_name", "city", "neighborhood", "primary_cuisine", "price_level",
        "overall_score", "safety_score", *SEARCH_FLAGS, "is_wheelchair_accessible", "google_rating", "live_music",
        "_lat", "_lng", "_rating",
    )


SEARCH_READY_COLUMNS = [
    "restaurant_id", "restaurant_name", "city", "neighborhood", "primary_cuisine", "price_level", "overall_score",
    "safety_score", *SEARCH_FLAGS, "is_wheelchair_accessible", "google_rating", "live_music",
]
