"""What the search service shows for its requests, and how often it succeeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuescope.functions.geo import haversine_m
from venuescope.operators.dedup import top_k_per_key
from venuescope.operators.joins import join_null_safe
from venuescope.plans import search
from venuescope.session import checkpoint_dir
from venuescope.settings import METRES_PER_MILE

#: Conditions a request can give up, in the order in which ties are suggested.
CONDITIONS = ["cuisine", "attributes", "location", "price", "open_now"]


def relaxation_suggestions(valid: DataFrame, answered: DataFrame, search_ready: DataFrame) -> DataFrame:
    """valid: resolved requests; answered: rows with the request_id of those that
    found a venue. For each other request and each condition it sets, the number
    of venues that meet all its other conditions, the most helpful one first.

    Counts are made once per distinct set of conditions, by lookups in the cube of
    venue counts, not by testing venues against requests."""
    checkpoint_dir(valid.sparkSession)
    failed = search.request_signatures(valid.join(answered.select("request_id").distinct(), "request_id", "left_anti"))
    is_set = {
        "cuisine": F.col("s_cuisine").isNotNull(), "attributes": F.col("s_mask") != 0, "location": F.col("s_mode") != "none",
        "price": F.col("s_price").isNotNull(), "open_now": F.col("s_open"),
    }
    variants = F.array_compact(F.array(*[
        F.when(is_set[name], F.struct(F.lit(name).alias("name"), search.conditions(*[c for c in CONDITIONS if c != name]).alias("signature")))
        for name in CONDITIONS
    ]))
    counts = search.count_variants(failed, search.venue_attributes(search_ready), variants)
    rows = join_null_safe(failed, counts, search.SIGNATURE_COLS)
    by_help = Window.partitionBy("request_id").orderBy(F.col("n").desc(), F.array_position(F.array(*map(F.lit, CONDITIONS)), F.col("name")))
    return rows.select("request_id", F.col("name").alias("condition"), F.col("n").alias("n_venues"), F.row_number().over(by_help).alias("suggestion_rank"))


def request_answer_cards(
    valid: DataFrame, search_ready: DataFrame, badges: DataFrame, digests: DataFrame, min_safety: float = 50, k: int = 10
) -> DataFrame:
    """The k best venues for each resolved request, with what their cards show.

    Venues below min_safety, or without a safety score, are left out before the
    search, so a request gets k cards whenever k safe venues meet its conditions.
    Only the venues on cards are joined with their badges and digests."""
    safe = search_ready.filter(F.col("safety_score") >= min_safety)
    signatures = search.request_signatures(valid)
    best = search.blocked_top_k(signatures, search.venue_attributes(safe), k)
    hits = join_null_safe(signatures, best, search.SIGNATURE_COLS).select("request_id", "restaurant_id", "overall_score")
    ranked = top_k_per_key(hits, ["request_id"], [F.col("overall_score").desc_nulls_last(), F.col("restaurant_id").asc()], k, rank_col="card_rank")
    shown = (
        ranked.drop("overall_score").join(search_ready.select("restaurant_id", "restaurant_name", "overall_score", "safety_score", "_lat", "_lng"), "restaurant_id")
        .join(badges, "restaurant_id", "left").join(digests.select("restaurant_id", F.col("summary").alias("review_summary")), "restaurant_id", "left")
        .join(valid.select("request_id", "user_point"), "request_id")
    )
    metres = haversine_m(F.col("user_point.latitude"), F.col("user_point.longitude"), F.col("_lat"), F.col("_lng"))
    return shown.select(
        "request_id", "card_rank", "restaurant_id", "restaurant_name", "overall_score", "safety_score", "price_display", "badges",
        "review_summary", (metres / METRES_PER_MILE).alias("distance_miles"),
    )


def request_success_daily(requests: DataFrame, verdicts: DataFrame, answered: DataFrame, best_drafts: DataFrame) -> DataFrame:
    """Requests per day by how far they got: rejected, no venue found, no answer
    draft, answered; with the share and the mean score of the answered."""
    found = answered.select("request_id", F.lit(True).alias("_found")).distinct()
    drafts = best_drafts.select("request_id", "best_score", "passed", F.lit(True).alias("_draft"))
    rows = requests.select("request_id", F.to_date("asked_at").alias("request_date")).join(verdicts, "request_id", "left")
    rows = rows.join(found, "request_id", "left").join(drafts, "request_id", "left")
    outcome = (
        F.when(~F.col("verdict").eqNullSafe("valid"), "rejected").when(F.col("_found").isNull(), "no_venue")
        .when(F.col("_draft").isNull(), "no_draft").otherwise("answered")
    )
    is_answered = F.col("outcome") == "answered"
    return rows.withColumn("outcome", outcome).groupBy("request_date").agg(
        F.count("*").alias("n_requests"),
        *[F.count_if(F.col("outcome") == name).alias(f"n_{name}") for name in ("rejected", "no_venue", "no_draft", "answered")],
        F.count_if(is_answered & F.col("passed")).alias("n_passed"), (100 * F.count_if(is_answered) / F.count("*")).alias("success_pct"),
        F.avg(F.when(is_answered, F.col("best_score"))).alias("mean_best_score"),
    )
