"""Reporting jobs over staged and built tables: counts, frequencies, zone
assignment and coverage, licence and case watches, leaderboards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuescope.functions import scores as S
from venuescope.functions.text import collapse_upper
from venuescope.operators.dedup import keep_first_per_key, top_k_per_key
from venuescope.operators.spatial import radius_pairs
from venuescope.plans.staging import active_licence_rows


def stop_value_counts(stops: DataFrame, k: int = 20) -> DataFrame:
    g = stops.groupBy("municipality").agg(F.count(F.lit(1)).alias("n_stops"))
    order = [F.col("n_stops").desc(), F.col("municipality").asc_nulls_last()]
    top = g.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "municipality", "n_stops")


def route_type_counts(routes: DataFrame) -> DataFrame:
    return routes.groupBy("route_type_description", "transit_mode").agg(F.count(F.lit(1)).alias("n_routes"))


def enrichment_match_stats(places: DataFrame) -> DataFrame:
    st = F.col("match_status")
    g = places.agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count(F.when(st == "found", 1)).alias("n_found"),
        F.count(F.when(st == "not_found", 1)).alias("n_not_found"),
        F.count(F.when(st == "error", 1)).alias("n_error"),
    )
    return g.select(
        "n_total", "n_found", "n_not_found", "n_error",
        (F.col("n_total") - F.col("n_found") - F.col("n_not_found") - F.col("n_error")).alias("n_other"),
        F.when(F.col("n_total") > 0, F.col("n_found") * 100.0 / F.col("n_total")).alias("success_pct"),
    )


def load_dedup_counts(restaurants: DataFrame) -> DataFrame:
    """Per load day: rows, distinct venues, repeats, new and already-known venues.
    The NULL day sorts after every dated day."""
    r = restaurants.select("restaurant_id", F.to_date("loaded_at").alias("load_day"))
    per_day = r.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("restaurant_id").alias("n_distinct")
    )
    # first day per id: earliest dated day, NULL only when the id has no dated row
    first = r.groupBy("restaurant_id").agg(
        F.min("load_day").alias("_first"), F.count(F.lit(1)).alias("_n")
    ).select("_first")
    new = first.groupBy("_first").agg(F.count(F.lit(1)).alias("n_new"))
    j = per_day.join(new, per_day["load_day"].eqNullSafe(new["_first"]), "left")
    n_new = F.coalesce(F.col("n_new"), F.lit(0))
    return j.select(
        "load_day",
        "n_rows",
        "n_distinct",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
        n_new.alias("n_new"),
        (F.col("n_distinct") - n_new).alias("n_known"),
    )


def violation_code_frequency(inspections: DataFrame) -> DataFrame:
    return inspections.groupBy("violation_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("license_no").alias("n_licences"),
        F.countDistinct("license_no", "inspection_date").alias("n_inspections"),
        F.count(F.when(F.col("violation_severity") == "HIGH", 1)).alias("n_high"),
        F.max("violation_severity_score").alias("max_severity_score"),
        F.min("inspection_date").alias("first_date"),
        F.max("inspection_date").alias("last_date"),
    )


def licence_expiry_watch(health: DataFrame, as_of: dt.date, horizon_days: int = 30) -> DataFrame:
    rows = active_licence_rows(health).select(
        F.upper(F.trim("licenseno")).alias("license_no"),
        collapse_upper(F.col("businessname"), "UNKNOWN_BUSINESS").alias("business_name"),
        "resultdttm",
        F.coalesce(
            F.to_date("expdttm"), F.add_months(F.to_date("issdttm"), 12), F.add_months(F.lit(as_of), 12)
        ).alias("expiry"),
    )
    expiry = rows.groupBy("license_no").agg(F.max("expiry").alias("expiry_date"))
    names = keep_first_per_key(
        rows, ["license_no"], [F.col("resultdttm").desc_nulls_last(), F.col("business_name").asc_nulls_last()]
    ).select("license_no", "business_name")
    j = expiry.join(names, "license_no")
    days = F.datediff(F.col("expiry_date"), F.lit(as_of))
    status = F.when(F.col("expiry_date") < F.lit(as_of), "EXPIRED").when(days <= horizon_days, "EXPIRING")
    return j.select("license_no", "business_name", "expiry_date", days.alias("days_left"), status.alias("status")).filter(
        F.col("status").isNotNull()
    )


# Ordered (keywords, category) rules over the lower-cased primary cuisine.
CUISINE_CATEGORY_RULES = [
    (["italian"], "Italian"), (["chinese"], "Chinese"), (["mexican"], "Mexican"), (["japanese", "sushi"], "Japanese"),
    (["thai"], "Thai"), (["indian"], "Indian"), (["american", "burger"], "American"), (["pizza"], "Pizza"),
    (["vietnamese", "pho"], "Vietnamese"), (["korean"], "Korean"), (["mediterranean", "greek"], "Mediterranean"),
]


def cuisine_category(venues: DataFrame) -> DataFrame:
    c = F.lower(F.col("primary_cuisine"))
    cat = F.lit("Other")
    for words, label in reversed(CUISINE_CATEGORY_RULES):
        hit = F.lit(False)
        for w in words:
            hit = hit | c.contains(w)
        cat = F.when(F.coalesce(hit, F.lit(False)), F.lit(label)).otherwise(cat)
    return venues.select("restaurant_id", "primary_cuisine", cat.alias("cuisine_category"))


def macro_safety_score(open_venues: DataFrame, unified: DataFrame) -> DataFrame:
    res = F.col("inspection_result")
    agg = unified.groupBy("restaurant_id").agg(
        F.countDistinct(F.when(res == "PASS", F.col("inspection_id"))).alias("pass_count"),
        F.countDistinct(F.when(res == "FAIL", F.col("inspection_id"))).alias("fail_count"),
        F.sum("violation_severity_score").cast("bigint").alias("violation_points"),
        F.min("days_since_inspection").alias("_d"),
    )
    j = open_venues.select("restaurant_id").join(agg, "restaurant_id", "left")
    p = F.coalesce(F.col("pass_count"), F.lit(0)).cast("bigint")
    f = F.coalesce(F.col("fail_count"), F.lit(0)).cast("bigint")
    v = F.coalesce(F.col("violation_points"), F.lit(0)).cast("bigint")
    return j.select(
        "restaurant_id", p.alias("pass_count"), f.alias("fail_count"), v.alias("violation_points"),
        S.macro_safety(p, f, v, F.col("_d")).alias("macro_safety"),
    )


# Badge labels of venue flags, in display order.
BADGES = [
    ("serves_vegetarian", "Vegetarian"), ("is_wheelchair_accessible", "Accessible"), ("good_for_groups", "Groups"),
    ("allows_dogs", "Pet-friendly"), ("outdoor_seating", "Outdoor"),
]


def venue_badges(search_ready: DataFrame) -> DataFrame:
    arr = F.array(*[F.when(F.col(flag), F.lit(label)) for flag, label in BADGES])
    return search_ready.select(
        "restaurant_id",
        F.filter(arr, lambda x: x.isNotNull()).alias("badges"),
        F.repeat(F.lit("$"), F.coalesce(F.col("price_level"), F.lit(0))).alias("price_display"),
    )


def unresolved_cases_aging(cases: DataFrame, as_of: dt.date, overdue_days: int = 90) -> DataFrame:
    g = cases.groupBy("inspection_id").agg(
        F.max(F.col("is_resolved").cast("int")).alias("_any_resolved"),
        F.min("establishment_name").alias("establishment_name"),
        F.min("case_open_date").alias("open_date"),
        F.countDistinct("code_number").alias("n_codes"),
        F.max("violation_severity_score").alias("max_severity_score"),
    )
    days = F.datediff(F.lit(as_of), F.col("open_date"))
    return g.filter(F.col("_any_resolved") == 0).select(
        "inspection_id", "establishment_name", "open_date", days.alias("days_open"), "n_codes",
        "max_severity_score", F.coalesce(days > overdue_days, F.lit(False)).alias("overdue"),
    )


def neighborhood_scorecard(scores: DataFrame, venues: DataFrame, aggregates: DataFrame) -> DataFrame:
    j = scores.join(venues.select("restaurant_id", "neighborhood"), "restaurant_id").join(
        aggregates.select("restaurant_id", "health_risk_level"), "restaurant_id", "left"
    )
    best_key = F.struct(F.coalesce(-F.col("overall_score"), F.lit(float("inf"))).alias("k"), F.col("restaurant_id"))
    return j.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("n_venues"),
        F.avg("overall_score").alias("mean_overall"),
        F.avg("safety_score").alias("mean_safety"),
        F.count(F.when(F.col("health_risk_level") == "HIGH_RISK", 1)).alias("n_high_risk"),
        F.count(F.when(F.col("recommendation_tier") == "HIGHLY_RECOMMENDED", 1)).alias("n_highly_recommended"),
        F.min(best_key)["restaurant_id"].alias("best_restaurant_id"),
    )


def cuisine_neighborhood_leaders(scores: DataFrame, venues: DataFrame, k: int = 3) -> DataFrame:
    j = scores.select("restaurant_id", "overall_score").join(
        venues.select("restaurant_id", "neighborhood", "primary_cuisine"), "restaurant_id"
    )
    top = top_k_per_key(
        j, ["neighborhood", "primary_cuisine"],
        [F.col("overall_score").desc_nulls_last(), F.col("restaurant_id").asc()], k, rank_col="position",
    )
    return top.select("neighborhood", "primary_cuisine", F.col("position").cast("int"), "restaurant_id", "overall_score")


def venue_inspection_history(open_venues: DataFrame, unified: DataFrame) -> DataFrame:
    """Per open venue, its unified inspection rows as one ordered list."""
    days = F.datediff(F.col("inspection_date"), F.lit(dt.date(1970, 1, 1)))
    item = F.struct(
        F.col("inspection_date").isNull().alias("k0"),
        (-days).alias("k1"),
        F.col("violation_code").alias("k2"),
        F.struct("inspection_date", "inspection_result", "violation_code", "violation_severity", "data_source").alias("v"),
    )
    agg = unified.groupBy("restaurant_id").agg(
        F.sort_array(F.collect_list(item)).alias("_items"),
        F.min("inspection_date").alias("first_date"),
        F.max("inspection_date").alias("last_date"),
    )
    j = open_venues.select("restaurant_id").join(agg, "restaurant_id", "left")
    hist = F.coalesce(
        F.transform("_items", lambda x: x["v"]),
        F.array().cast(
            "array<struct<inspection_date:date,inspection_result:string,violation_code:string,"
            "violation_severity:string,data_source:string>>"
        ),
    )
    return j.select(
        "restaurant_id", F.size(hist).cast("int").alias("n_entries"), "first_date", "last_date", hist.alias("history")
    )


def zones_of(areas: DataFrame) -> DataFrame:
    return areas.filter(F.col("kind") == "zone")


def assign_search_zone(venues: DataFrame, areas: DataFrame) -> DataFrame:
    """First covering zone (lowest ordinal) per venue; grid join on the zone's
    own radius, so each venue meets only zones whose circle can reach it."""
    z = zones_of(areas).select(
        F.col("name").alias("zone_name"), "zone_group", "ordinal", "radius_m",
        F.col("latitude").alias("z_lat"), F.col("longitude").alias("z_lng"),
    )
    v = venues.select("restaurant_id", F.col("latitude").alias("v_lat"), F.col("longitude").alias("v_lng"))
    pairs = radius_pairs(
        v, z, probe_lat="v_lat", probe_lng="v_lng", centre_lat="z_lat", centre_lng="z_lng",
        radius_m=F.col("radius_m").cast("double"),
    )
    covering = pairs.filter(F.col("distance_m") <= F.col("radius_m"))
    best = covering.groupBy("restaurant_id").agg(
        F.min(F.struct("ordinal", "zone_name", "zone_group", "distance_m")).alias("_z")
    )
    j = venues.select("restaurant_id").join(best, "restaurant_id", "left")
    return j.select(
        "restaurant_id", F.col("_z.zone_name").alias("zone_name"), F.col("_z.zone_group").alias("zone_group"),
        F.col("_z.distance_m").alias("distance_m"),
    )


def zone_coverage_report(open_venues: DataFrame, assignment: DataFrame, areas: DataFrame, normalised_reviews: DataFrame) -> DataFrame:
    reviewed = normalised_reviews.select("restaurant_id").distinct().withColumn("_rev", F.lit(1))
    v = (
        open_venues.select("restaurant_id", "rating")
        .join(assignment.select("restaurant_id", "zone_name"), "restaurant_id")
        .filter(F.col("zone_name").isNotNull())
        .join(reviewed, "restaurant_id", "left")
    )
    per_zone = v.groupBy("zone_name").agg(
        F.count(F.lit(1)).alias("n_venues"),
        F.avg(F.when(F.col("rating") > 0, F.col("rating"))).alias("mean_rating"),
        F.count(F.col("_rev")).alias("n_reviewed"),
    )
    zones = zones_of(areas).select(F.col("name").alias("zone_name")).distinct()
    j = zones.join(per_zone, "zone_name", "left")
    n = F.coalesce(F.col("n_venues"), F.lit(0))
    return j.select(
        "zone_name", n.alias("n_venues"), "mean_rating", F.coalesce(F.col("n_reviewed"), F.lit(0)).alias("n_reviewed"),
        F.when(n > 0, F.coalesce(F.col("n_reviewed"), F.lit(0)) / n).alias("reviewed_share"),
    )


def approx_distinct_violations(inspections: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimates per postal code (1% standard error),
    merged map-side; exact row counts."""
    return inspections.groupBy("postal_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("violation_code", rsd).cast("double").alias("approx_codes"),
        F.approx_count_distinct("license_no", rsd).cast("double").alias("approx_licences"),
    )


def approx_score_quantiles(scores: DataFrame, venues: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile sketches of overall score per neighborhood
    (rank error 1/accuracy), merged map-side."""
    j = scores.select("restaurant_id", "overall_score").join(venues.select("restaurant_id", "neighborhood"), "restaurant_id")
    q = F.percentile_approx("overall_score", [0.25, 0.5, 0.75, 0.9], accuracy)
    g = j.groupBy("neighborhood").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select(
        "neighborhood", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75", "q90"])]
    )


def review_coverage(open_venues: DataFrame, normalised_reviews: DataFrame) -> DataFrame:
    """Per neighborhood: open venues, those with at least one review, their
    share and the number of reviews they hold."""
    per_venue = normalised_reviews.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("_n"))
    j = open_venues.select("restaurant_id", "neighborhood").join(per_venue, "restaurant_id", "left")
    g = j.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("n_venues"),
        F.count("_n").alias("n_reviewed"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_reviews"),
    )
    return g.withColumn("reviewed_share", F.col("n_reviewed") / F.col("n_venues"))


def inspection_match_coverage(open_venues: DataFrame, rollup: DataFrame) -> DataFrame:
    """Per staged city: open venues and how many have at least one matched
    inspection from each source (and from either), with the matched share."""
    src = rollup.select("restaurant_id", F.col("in_first_city").alias("_b"), F.col("in_second_city").alias("_c"))
    j = open_venues.select("restaurant_id", "city").join(src, "restaurant_id", "left")
    g = j.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_venues"),
        F.count(F.when(F.col("_b"), 1)).alias("n_matched_first_city"),
        F.count(F.when(F.col("_c"), 1)).alias("n_matched_second_city"),
        F.count(F.when(F.col("_b") | F.col("_c"), 1)).alias("n_matched"),
    )
    return g.withColumn("matched_share", F.col("n_matched") / F.col("n_venues"))
