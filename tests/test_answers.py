"""Relaxed searches, answer cards and their safety floor, older filter names."""

import json

from pyspark.sql import functions as F

from venuescope import jobs
from venuescope.plans import search
from venuescope.plans import requests as rq

from .test_search_blocks import _brute, _signatures, _venues


def test_counts_equal_brute_force(spark):
    venues, signatures = _venues(spark), _signatures(spark)
    found = {tuple(r)[:-1]: r.n for r in search.count_matching(signatures, venues).collect()}
    assert found == {key: len(ids) for key, ids in _brute(venues.collect(), signatures.collect(), 10_000).items()}


def test_dropping_the_only_condition_frees_all_venues(spark, sf_small):
    rows = jobs.relaxation_suggestions(spark, sf_small)
    n_all = jobs.search_ready_venues(spark, sf_small).count()
    only = rows.groupBy("request_id").agg(F.count("*").alias("n"), F.max("n_venues").alias("most")).filter("n = 1").collect()
    assert only and all(r.most == n_all for r in only)


def test_a_higher_floor_never_adds_a_venue(spark, sf_small):
    low, high = jobs.request_answer_cards(spark, sf_small, 50), jobs.request_answer_cards(spark, sf_small, 70)
    assert high.agg(F.min("safety_score")).first()[0] >= 70
    per_low = {r.request_id: (r.n, r.last) for r in low.groupBy("request_id").agg(F.count("*").alias("n"), F.min("overall_score").alias("last")).collect()}
    shown = {(r.request_id, r.restaurant_id) for r in low.select("request_id", "restaurant_id").collect()}
    for r in high.collect():
        n, last = per_low[r.request_id]
        # a venue is new only where safer ones make room below a full page
        assert (r.request_id, r.restaurant_id) in shown or (n == 10 and r.overall_score <= last)
    # the floor applies before the cut: pages are as full as the safe venues allow
    assert high.groupBy("request_id").count().filter("count = 10").count() > 0


def test_older_filter_names_stand_in(spark):
    # made-up analyst answers that use older names for two of the lists
    filters = [
        {"service": ["Takeout ", None], "special": "dogs"}, {"service": "delivery", "service_type": ["outdoor"]},
        {"service": "outdoor", "service_type": []}, {"special": None}, None,
    ]
    rows = [(k, json.dumps({"cuisine": "thai", "filters": f})) for k, f in enumerate(filters)] + [(9, "no json {"), (10, None)]
    requests = spark.createDataFrame(
        [(k, text, None, None, None, None) for k, text in rows],
        "request_id long, analyst_output string, ui_price_level int, search_area string, user_latitude double, user_longitude double",
    )
    resolved = rq.with_older_filters(rq.resolve_requests(requests, rq.parse_request_json(requests)), requests)
    found = {r.request_id: (r.service_type, r.special_needs) for r in resolved.collect()}
    assert found == {0: (["takeout"], ["dogs"]), 1: (["outdoor"], []), 2: (["outdoor"], []), 3: ([], []), 4: ([], []), 9: ([], []), 10: ([], [])}
