"""Runnable jobs: each takes (spark, base_dir) -- the folder holding the raw
Parquet tables -- and returns the job's result as a lazy DataFrame.

Jobs of one session share the persisted intermediate layers of
`Layers.shared`, so running many jobs over the same tables computes the
staged, matched and scored layers once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuescope.plans import resolution, staging
from venuescope.plans.layers import Layers


def stage_restaurants(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers.shared(spark, base_dir).venues


def stage_health_inspections(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers.shared(spark, base_dir).inspections


def stage_sanitary_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers.shared(spark, base_dir).cases


def stage_transit_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers.shared(spark, base_dir).stops


def stage_transit_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers.shared(spark, base_dir).routes


def match_health_inspections(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers.shared(spark, base_dir).city1_matches.select(*resolution.MATCH_HEALTH_COLUMNS)


def match_sanitary_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers.shared(spark, base_dir).city2_matches.drop("restaurant_name")


def unify_inspections(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers.shared(spark, base_dir).unified.select(*resolution.UNIFIED_COLUMNS)


def inspection_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers.shared(spark, base_dir).aggregates


def transit_access(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers.shared(spark, base_dir).transit


def restaurant_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers.shared(spark, base_dir).scores


def restaurant_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers.shared(spark, base_dir).dimension


def recommendations_fact(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Rank the day's venues and merge them into the date-partitioned fact table
    at `target` (a fresh folder under the checkpoint folder by default);
    returns the table's rows for the date."""
    from venuescope.operators.incremental import replace_partitions
    from venuescope.plans.marts import FACT_COLUMNS
    from venuescope.session import scratch_path

    layers = Layers.shared(spark, base_dir)
    path = target or scratch_path(spark, "recommendations_fact")
    replace_partitions(layers.fact.select(*FACT_COLUMNS), path, "recommendation_date")
    out = spark.read.parquet(path).filter(F.col("recommendation_date") == F.lit(layers.as_of))
    return out.select(*FACT_COLUMNS)


def gold_master(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans.marts import GOLD_COLUMNS

    return Layers.shared(spark, base_dir).gold.select(*GOLD_COLUMNS)


def safety_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans.marts import safety_dashboard as build

    layers = Layers.shared(spark, base_dir)
    return build(layers.dimension, layers.aggregates)


def feature_store(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Build the feature rows, write them keyed by restaurant_id, verify the key
    is unique and return the written table."""
    from venuescope.plans.marts import feature_store as build
    from venuescope.session import scratch_path

    layers = Layers.shared(spark, base_dir)
    path = target or scratch_path(spark, "feature_store")
    build(layers.dimension, layers.venues, layers.fact, layers.as_of).write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    dup = out.groupBy("restaurant_id").count().filter(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError("feature table has repeated restaurant_id")
    return out


def search_ready_venues(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans.marts import SEARCH_READY_COLUMNS

    return Layers.shared(spark, base_dir).search_ready.select(*SEARCH_READY_COLUMNS)


# ---- search requests -------------------------------------------------------


def parse_request_json(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import requests as rq

    return rq.parse_request_json(Layers.shared(spark, base_dir).raw.search_requests)


def resolve_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers.shared(spark, base_dir).resolved_requests


def classify_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import requests as rq

    return rq.classify_requests(Layers.shared(spark, base_dir).raw.search_requests)


def extract_request_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import requests as rq

    return rq.extract_request_rules(Layers.shared(spark, base_dir).raw.search_requests)


def detect_cuisine_keyword(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import requests as rq

    return rq.detect_cuisine_keyword(Layers.shared(spark, base_dir).raw.search_requests)


def locate_request_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers.shared(spark, base_dir).request_areas


# ---- reviews ---------------------------------------------------------------


def normalise_reviews(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the raw reviews into the keyed review table at `target` (fresh
    under the checkpoint folder by default), verify its key and return it."""
    from venuescope.plans import loads
    from venuescope.session import scratch_path

    path = target or scratch_path(spark, "reviews")
    return loads.upsert_reviews(Layers.shared(spark, base_dir).raw.reviews, path, batch_id=0)


def review_stats_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import reviews as rv

    return rv.review_stats_by_source(Layers.shared(spark, base_dir).reviews)


def review_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import reviews as rv

    layers = Layers.shared(spark, base_dir)
    return rv.review_digest(layers.open_venues, layers.reviews)


def review_pros_cons(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import reviews as rv

    layers = Layers.shared(spark, base_dir)
    return rv.review_pros_cons(layers.open_venues, layers.reviews)


def most_reviewed_venues(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import reviews as rv

    return rv.most_reviewed_venues(Layers.shared(spark, base_dir).reviews)


# ---- drafts ----------------------------------------------------------------


def parse_draft_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import drafts

    return drafts.parse_draft_grades(Layers.shared(spark, base_dir).raw.draft_grades)


def best_draft_per_request(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import drafts

    return drafts.best_draft_per_request(drafts.parse_draft_grades(Layers.shared(spark, base_dir).raw.draft_grades))


# ---- reports ---------------------------------------------------------------


def stop_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import reports

    return reports.stop_value_counts(Layers.shared(spark, base_dir).stops)


def route_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import reports

    return reports.route_type_counts(Layers.shared(spark, base_dir).routes)


def enrichment_match_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import reports

    return reports.enrichment_match_stats(Layers.shared(spark, base_dir).places)


def load_dedup_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import reports

    return reports.load_dedup_counts(Layers.shared(spark, base_dir).raw.restaurants)


def violation_code_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import reports

    return reports.violation_code_frequency(Layers.shared(spark, base_dir).inspections)


def licence_expiry_watch(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import reports

    layers = Layers.shared(spark, base_dir)
    return reports.licence_expiry_watch(layers.raw.health_inspections, layers.as_of)


def cuisine_category(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import reports

    return reports.cuisine_category(Layers.shared(spark, base_dir).venues)


def macro_safety_score(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import reports

    layers = Layers.shared(spark, base_dir)
    return reports.macro_safety_score(layers.open_venues, layers.unified)


def venue_badges(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import reports

    return reports.venue_badges(Layers.shared(spark, base_dir).search_ready)


def unresolved_cases_aging(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import reports

    layers = Layers.shared(spark, base_dir)
    return reports.unresolved_cases_aging(layers.cases, layers.as_of)


def neighborhood_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import reports

    layers = Layers.shared(spark, base_dir)
    return reports.neighborhood_scorecard(layers.scores, layers.venues, layers.aggregates)


def cuisine_neighborhood_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import reports

    layers = Layers.shared(spark, base_dir)
    return reports.cuisine_neighborhood_leaders(layers.scores, layers.venues)


def venue_inspection_history(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import reports

    layers = Layers.shared(spark, base_dir)
    return reports.venue_inspection_history(layers.open_venues, layers.unified)


def assign_search_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers.shared(spark, base_dir).zone_assignment


def zone_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import reports

    layers = Layers.shared(spark, base_dir)
    return reports.zone_coverage_report(layers.open_venues, layers.zone_assignment, layers.raw.search_areas, layers.reviews)


def approx_distinct_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import reports

    return reports.approx_distinct_violations(Layers.shared(spark, base_dir).inspections)


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import reports

    layers = Layers.shared(spark, base_dir)
    return reports.approx_score_quantiles(layers.scores, layers.venues)


# ---- quality ---------------------------------------------------------------


def quality_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import quality

    layers = Layers.shared(spark, base_dir)
    tables = {
        "restaurants": layers.raw.restaurants,
        "transit_stops": layers.raw.transit_stops,
        "transit_routes": layers.raw.transit_routes,
        "sanitary_cases": layers.raw.sanitary_cases,
        "stage_restaurants": layers.venues,
        "stage_health_inspections": layers.inspections,
        "restaurant_scores": layers.scores,
        "recommendations_fact": layers.fact,
    }
    return quality.quality_suite(tables)


def source_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    import datetime as dt

    from venuescope.plans import quality

    layers = Layers.shared(spark, base_dir)
    as_of = dt.datetime.combine(layers.as_of, dt.time())
    return quality.source_freshness(layers.raw.health_inspections, layers.raw.sanitary_cases, as_of)


# ---- proximity and graphs --------------------------------------------------


def nearest_stops_to_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers.shared(spark, base_dir).user_stops


def stop_venue_density(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import spatial_reports as sr

    layers = Layers.shared(spark, base_dir)
    return sr.stop_venue_density(layers.stops, layers.open_venues)


def duplicate_venue_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import spatial_reports as sr

    return sr.duplicate_venue_candidates(Layers.shared(spark, base_dir).venues)


def venue_duplicate_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import spatial_reports as sr

    layers = Layers.shared(spark, base_dir)
    return sr.venue_duplicate_clusters(layers.venues, sr.duplicate_venue_candidates(layers.venues))


def licence_venue_components(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import spatial_reports as sr

    layers = Layers.shared(spark, base_dir)
    return sr.components_by_evidence(layers.venues, resolution.inspected_licences(layers.inspections, layers.as_of))


def radius_filter_nearby(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import spatial_reports as sr

    layers = Layers.shared(spark, base_dir)
    return sr.radius_filter_nearby(layers.resolved_requests, layers.request_areas, layers.search_ready)


# ---- search ----------------------------------------------------------------


def attribute_recommend(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers.shared(spark, base_dir).recommendations


def recommend_funnel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import search

    layers = Layers.shared(spark, base_dir)
    return search.recommend_funnel_counts(layers.resolved_requests, layers.search_ready)


def followup_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import search

    layers = Layers.shared(spark, base_dir)
    return search.followup_answers(
        layers.raw.followup_intents, layers.resolved_requests, layers.raw.search_areas, layers.recommendations,
        layers.search_ready,
    )


def distance_sort_from_user(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import search

    layers = Layers.shared(spark, base_dir)
    return search.distance_sort_from_user(layers.resolved_requests, layers.recommendations, layers.search_ready)


def transit_trip_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import search

    layers = Layers.shared(spark, base_dir)
    return search.transit_trip_estimate(layers.resolved_requests, layers.recommendations, layers.user_stops, layers.nearest_stops)


def name_search(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import search

    layers = Layers.shared(spark, base_dir)
    return search.name_search(layers.raw.search_requests, layers.gold)


# ---- semantic search -------------------------------------------------------


def description_embeddings(spark: SparkSession, base_dir: str, load_model=None) -> DataFrame:
    """Hashed description vectors, or those of the model that load_model returns."""
    from venuescope.plans import semantic

    layers = Layers.shared(spark, base_dir)
    return semantic.description_embeddings(layers.gold, layers.venue_vectors, load_model)


def hybrid_semantic_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return Layers.shared(spark, base_dir).hybrid


def approx_vector_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import semantic

    layers = Layers.shared(spark, base_dir)
    return semantic.approx_vector_topk(layers.raw.search_requests, layers.venue_vectors, layers.description_idf)


def batch_recommend(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import semantic

    layers = Layers.shared(spark, base_dir)
    return semantic.batch_recommend(layers.hybrid, layers.resolved_requests, layers.search_ready)


# ---- loads -----------------------------------------------------------------


def ingest_search_pages(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Flatten the raw pages and append new ids to the bronze venue table at
    `target` (fresh under the checkpoint folder by default); returns the table."""
    from venuescope.operators.incremental import read_target
    from venuescope.plans import loads
    from venuescope.session import scratch_path

    path, pages = target or scratch_path(spark, "bronze_venues"), Layers.shared(spark, base_dir).raw.search_pages
    loads.ingest_search_pages(pages, path)
    return read_target(spark, path, loads.first_sightings(pages).schema)


def load_new_restaurants(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Incremental snapshot load, one batch per calendar day; returns the target."""
    from venuescope.operators.incremental import read_target
    from venuescope.plans import loads
    from venuescope.session import scratch_path

    path, rows = target or scratch_path(spark, "venue_snapshots"), Layers.shared(spark, base_dir).raw.restaurants
    loads.load_new_restaurants(rows, path)
    return read_target(spark, path, rows.select(*loads.RESTAURANT_LOAD_COLUMNS).schema)


def load_place_details(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Checkpointed load in batches of 100 venues; returns the target's main columns."""
    from venuescope.operators.incremental import read_target
    from venuescope.plans import loads
    from venuescope.session import scratch_path

    path, rows = target or scratch_path(spark, "place_details"), Layers.shared(spark, base_dir).raw.place_details
    loads.load_place_details(rows, path)
    return read_target(spark, path, rows.schema).select(*loads.PLACE_COLUMNS)


def export_stops_csv(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    from venuescope.plans import loads
    from venuescope.session import scratch_path

    return loads.export_stops_csv(Layers.shared(spark, base_dir).stops, folder or scratch_path(spark, "stops_csv"))


def daily_refresh(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    from venuescope.plans import refresh
    from venuescope.session import scratch_path

    layers = Layers.shared(spark, base_dir)
    return refresh.daily_refresh(spark, base_dir, root or scratch_path(spark, "refresh"), layers.as_of)


# ---- streaming -------------------------------------------------------------


def _stream(spark: SparkSession, base_dir: str, table: str, name: str, fn) -> DataFrame:
    from venuescope.session import scratch_path
    from venuescope.streaming.sinks import table_glob

    root = scratch_path(spark, name)
    return fn(spark, table_glob(base_dir, table), f"{root}/table", f"{root}/checkpoint")


def stream_inspection_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.streaming import jobs as sj

    return _stream(spark, base_dir, "health_inspections", "stream_inspections", sj.inspection_upsert)


def stream_licence_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.streaming import jobs as sj

    return _stream(spark, base_dir, "health_inspections", "stream_licences", sj.licence_rollup)


def stream_request_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.streaming import jobs as sj

    return _stream(spark, base_dir, "search_requests", "stream_verdicts", sj.request_classify)


def stream_restaurant_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.streaming import jobs as sj

    return _stream(spark, base_dir, "restaurants", "stream_venues", sj.restaurant_upsert)


def stream_review_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.streaming import jobs as sj

    return _stream(spark, base_dir, "reviews", "stream_reviews", sj.review_ingest)


def stream_search_page_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.streaming import jobs as sj

    return _stream(spark, base_dir, "search_pages", "stream_pages", sj.search_page_ingest)


def stream_monthly_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.streaming import jobs as sj

    return _stream(spark, base_dir, "reviews", "stream_ratings", sj.monthly_ratings)


def review_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import reports

    layers = Layers.shared(spark, base_dir)
    return reports.review_coverage(layers.open_venues, layers.reviews)


def inspection_match_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import reports

    layers = Layers.shared(spark, base_dir)
    return reports.inspection_match_coverage(layers.open_venues, layers.rollup)


def trip_directions(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import search

    layers = Layers.shared(spark, base_dir)
    trips = search.transit_trip_estimate(
        layers.resolved_requests, layers.recommendations, layers.user_stops, layers.nearest_stops
    )
    dist = search.distance_sort_from_user(layers.resolved_requests, layers.recommendations, layers.search_ready)
    return search.trip_directions(trips, dist, layers.nearest_stops)


# ---- histories and forecasts -------------------------------------------------


def venue_change_history(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load all snapshots into the versioned history at `target` (fresh under the
    checkpoint folder by default); returns its versions."""
    from venuescope.plans.history import load_history
    from venuescope.session import scratch_path

    return load_history(Layers.shared(spark, base_dir).raw.restaurants, target or scratch_path(spark, "venue_history"))


def recurring_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import inspections

    return inspections.recurring_violations(Layers.shared(spark, base_dir).raw.health_inspections)


def inspection_failure_forecast(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Score the latest year's inspections by a model of all earlier ones; the
    model, the scores and a report of their quality are kept at `target`."""
    from venuescope.plans import forecast, inspections
    from venuescope.session import scratch_path

    layers = Layers.shared(spark, base_dir)
    first_day = layers.as_of.replace(year=layers.as_of.year - 1)
    events = inspections.inspection_events(layers.raw.health_inspections)
    return forecast.forecast_failures(events, first_day, layers.as_of, target or scratch_path(spark, "failure_forecast"))


# ---- answers and directories -------------------------------------------------


def _valid_requests(layers: Layers) -> DataFrame:
    from venuescope.plans import requests as rq

    valid = rq.classify_requests(layers.raw.search_requests).filter("verdict = 'valid'")
    return layers.resolved_requests.join(valid.select("request_id"), "request_id", "left_semi")


def relaxation_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import answers

    layers = Layers.shared(spark, base_dir)
    return answers.relaxation_suggestions(_valid_requests(layers), layers.recommendations, layers.search_ready)


def request_answer_cards(spark: SparkSession, base_dir: str, min_safety: float = 50) -> DataFrame:
    from venuescope.plans import answers, reports
    from venuescope.plans import requests as rq
    from venuescope.plans import reviews as rv

    layers = Layers.shared(spark, base_dir)
    valid = rq.with_older_filters(_valid_requests(layers), layers.raw.search_requests)
    digests = rv.review_digest(layers.open_venues, layers.reviews)
    return answers.request_answer_cards(valid, layers.search_ready, reports.venue_badges(layers.search_ready), digests, min_safety)


def request_success_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import answers, drafts
    from venuescope.plans import requests as rq

    layers = Layers.shared(spark, base_dir)
    best = drafts.best_draft_per_request(drafts.parse_draft_grades(layers.raw.draft_grades))
    requests = layers.raw.search_requests
    return answers.request_success_daily(requests, rq.classify_requests(requests), layers.recommendations, best)


def establishment_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import directory

    layers = Layers.shared(spark, base_dir)
    licences = resolution.inspected_licences(layers.inspections, layers.as_of)
    return directory.establishment_directory(layers.venues, layers.raw.health_inspections, licences)


def venue_master(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Merge duplicate listings into master records, kept at `target` with the
    crosswalk from listings to masters."""
    from venuescope.plans import directory
    from venuescope.plans import spatial_reports as sr
    from venuescope.session import scratch_path

    venues = Layers.shared(spark, base_dir).venues
    clusters = sr.venue_duplicate_clusters(venues, sr.duplicate_venue_candidates(venues))
    return directory.write_venue_master(venues, clusters, target or scratch_path(spark, "venue_master"))


def open_venues_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    from venuescope.plans import hours

    layers = Layers.shared(spark, base_dir)
    return hours.open_venues_by_hour(layers.open_venues, layers.places)


def unmet_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid requests for a cuisine in a known area, against the open venues there."""
    from venuescope.plans import demand
    from venuescope.plans import requests as rq

    layers = Layers.shared(spark, base_dir)
    wanted = _valid_requests(layers).filter("lower(location_mode) is distinct from 'exclude'").select("request_id")
    cuisines = rq.detect_cuisine_keyword(layers.raw.search_requests).filter("cuisine is not null").select("request_id", "cuisine")
    placed = layers.request_areas.filter("matched").select("request_id", "area_id", "area_name")
    sessions = layers.raw.search_requests.select("request_id", "session_id")
    requests = wanted.join(cuisines, "request_id").join(placed, "request_id").join(sessions, "request_id")
    return demand.unmet_demand(requests, layers.open_venues, layers.raw.search_areas)
