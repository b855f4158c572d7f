"""Request text rules on made-up request rows, including odd ones."""

from pyspark.sql import functions as F

from venuescope.plans import drafts, requests


def _reqs(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "request_id bigint, query_text string")


def test_classify_text_branches(spark):
    # made-up request texts
    texts = [None, " a ", "x" * 501, "sushi in seattle", "thai food in thailand", "trip to thailand", "hello there",
             "cheap pizza near the park"]
    got = [r.verdict for r in requests.classify_requests(_reqs(spark, texts)).orderBy("request_id").collect()]
    assert got == ["too_short", "too_short", "too_long", "out_of_area", "valid", "out_of_area", "no_keywords", "valid"]


def test_rules_extract_whole_words(spark):
    # made-up request texts
    texts = ["vegan brunch not in Back Bay under $25 open now", "cheap tacos near me with patio, to-go",
             "$$$ dinner at the harbor", "cozy $$5 spot", "expensive kids and family friendly cafe with live music"]
    rows = requests.extract_request_rules(_reqs(spark, texts)).orderBy("request_id").collect()
    assert rows[0].location_mode == "exclude" and rows[0].max_dollars == 25 and rows[0].open_now is True
    assert rows[0].dietary == ["vegan"]
    assert rows[1].location_mode == "include_nearby" and rows[1].radius_miles == 1.5 and rows[1].max_price_level == 2
    assert rows[1].service_type == ["outdoor", "takeout"]
    assert rows[2].location_mode == "include_strict" and rows[2].max_price_level == 3 and rows[2].meal_time == ["dinner"]
    assert rows[3].max_price_level is None
    assert rows[4].max_price_level == 4 and rows[4].accessibility == ["children"]
    assert rows[4].special_needs == ["coffee_shop", "live_music"]


def test_cuisine_typos_are_fixed_as_whole_words(spark):
    # made-up request texts
    texts = ["best meican tacos", "japanes ramen", "thiamine", None]
    rows = requests.detect_cuisine_keyword(_reqs(spark, texts)).orderBy("request_id").collect()
    assert [r.cuisine for r in rows] == ["Mexican", "Japanese", None, None]
    assert rows[2].corrected_text == "thiamine"


def test_fenced_json_and_defaults(spark):
    # made-up analyst outputs
    outs = ['Here you go:\n```json\n{"cuisine": "Thai", "filters": {"dietary": ["Vegan "]}}\n```', '{"cuisine": "x", "loc',
            None, "  ", '```\n{"location": {"name": "Fenway"}}', "[1, 2]"]
    df = spark.createDataFrame([(i, o) for i, o in enumerate(outs)], "request_id bigint, analyst_output string")
    rows = requests.parse_request_json(df).orderBy("request_id").collect()
    assert [r.parsed_ok for r in rows] == [True, False, False, False, True, False]
    assert rows[0].cuisine == "Thai" and rows[0].filters.dietary == ["Vegan "] and rows[0].filters.meal_time == []
    assert rows[1].location.mode == "none" and rows[1].cuisine is None
    assert rows[4].location.name == "Fenway" and rows[4].location.mode == "none"


def test_grade_scores_and_fallbacks(spark):
    # made-up grader outputs
    texts = ["OVERALL: 8\nFEEDBACK:  clear ", "I would rate this 9/10.", "overall - 12", "Score 5 overall", "no number",
             "", None, "room 101 was 0/10"]
    df = spark.createDataFrame([(1, i, t) for i, t in enumerate(texts)], "request_id bigint, iteration int, grade_text string")
    rows = drafts.parse_draft_grades(df).orderBy("iteration").collect()
    assert [r.score for r in rows] == [8, 9, 10, 5, 7, 7, 7, 1]
    assert rows[0].feedback == "clear" and rows[1].feedback is None


def test_best_draft_stops_at_first_pass_and_prefers_earliest(spark):
    rows = [(1, 1, "5"), (1, 2, "9"), (1, 3, "10"), (2, 1, "6"), (2, 2, "6"), (3, 1, "3"), (3, 1, "8")]
    df = spark.createDataFrame(rows, "request_id bigint, iteration int, grade_text string")
    got = {r.request_id: r for r in drafts.best_draft_per_request(drafts.parse_draft_grades(df)).collect()}
    assert (got[1].best_iteration, got[1].best_score, got[1].iterations_used, got[1].passed) == (2, 9, 2, True)
    assert (got[2].best_iteration, got[2].best_score, got[2].iterations_used, got[2].passed) == (1, 6, 2, False)
    assert (got[3].best_iteration, got[3].best_score, got[3].iterations_used, got[3].passed) == (1, 8, 1, True)
    assert F is not None


def test_word_match_gate_rejects_substring_hits(spark):
    # made-up request texts: "pain" contains "in", "chat" contains "at"
    texts = ["back pain relief", "let us chat", "dinner in town"]
    loose = [r.verdict for r in requests.classify_requests(_reqs(spark, texts)).orderBy("request_id").collect()]
    strict = [r.verdict for r in requests.classify_requests(_reqs(spark, texts), word_match=True).orderBy("request_id").collect()]
    assert loose == ["valid", "valid", "valid"]
    assert strict == ["no_keywords", "no_keywords", "valid"]


def test_request_json_is_one_object_and_keeps_given_nulls(spark):
    from venuescope.plans.requests import parse_request_json

    # made-up model answers
    bodies = {
        '{"cuisine":"Thai"}': (True, "Thai", "none"),
        '{"cuisine":"Thai"} hope this helps': (False, None, "none"),
        '{"cuisine":"Thai"}, {"cuisine":"Greek"}': (False, None, "none"),
        '{"cuisine":"Thai"}] x': (False, None, "none"),
        '{"cuisine":"Thai"}} x': (False, None, "none"),
        '{"location":{"mode":null}}': (True, None, None),
        '{"location":{"name":"Fenway"}}': (True, None, "none"),
        "[1]": (False, None, "none"),
    }
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id int, analyst_output string")
    got = {r.request_id: (r.parsed_ok, r.cuisine, r.location.mode) for r in parse_request_json(df).collect()}
    assert got == dict(enumerate(bodies.values()))
