"""Search-request processing: structured-request extraction, UI precedence,
gating, deterministic request rules, cuisine detection and geocoding.

All of it is column expressions over the requests table (one row in, one row
out), so a batch of millions of requests is a single narrow map stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuescope.functions.text import is_one_object, word_regex
from venuescope.operators.lookup import substring_matches
from venuescope.settings import DEFAULT_CENTRE_LAT, DEFAULT_CENTRE_LNG

FILTER_LISTS = ["dietary", "meal_time", "accessibility", "service_type", "special_needs"]

REQUEST_SCHEMA = (
    "cuisine string, location struct<name:string, mode:string, radius_miles:double>, "
    "budget struct<max_price_level:int, max_dollars:int>, open_now boolean, "
    "filters struct<" + ", ".join(f"{f}:array<string>" for f in FILTER_LISTS) + ">"
)


def fenced_body(text: Column) -> Column:
    """The JSON body inside a fenced block, or the whole (trimmed) text."""
    t = F.trim(text)
    return F.trim(
        F.when(t.contains("```json"), F.substring_index(_after_first(t, "```json"), "```", 1))
        .when(t.contains("```"), F.substring_index(_after_first(t, "```"), "```", 1))
        .otherwise(t)
    )


def _after_first(t: Column, marker: str) -> Column:
    return F.substr(t, F.instr(t, marker) + F.lit(len(marker)))


def parse_request_json(requests: DataFrame) -> DataFrame:
    """One row per request with the parsed structured request and parsed_ok. A
    missing location mode is 'none'; one given as null stays null."""
    body = fenced_body(F.col("analyst_output"))
    ok = is_one_object(body)
    has_mode = F.array_contains(F.json_object_keys(F.get_json_object(body, "$.location")), "mode")
    parsed = F.from_json(body, REQUEST_SCHEMA)
    r = requests.select("request_id", ok.alias("parsed_ok"), parsed.alias("p"), (ok & F.coalesce(has_mode, F.lit(False))).alias("has_mode"))
    p = F.when(F.col("parsed_ok"), F.col("p"))
    return r.select(
        "request_id",
        "parsed_ok",
        p["cuisine"].alias("cuisine"),
        F.struct(
            p["location"]["name"].alias("name"),
            F.when(F.col("has_mode"), p["location"]["mode"]).otherwise("none").alias("mode"),
            p["location"]["radius_miles"].alias("radius_miles"),
        ).alias("location"),
        F.struct(
            p["budget"]["max_price_level"].alias("max_price_level"),
            p["budget"]["max_dollars"].alias("max_dollars"),
        ).alias("budget"),
        p["open_now"].alias("open_now"),
        F.struct(
            *[F.coalesce(p["filters"][f], F.array().cast("array<string>")).alias(f) for f in FILTER_LISTS]
        ).alias("filters"),
    )


def _clean_tokens(arr: Column) -> Column:
    cleaned = F.transform(F.coalesce(arr, F.array().cast("array<string>")), lambda x: F.lower(F.trim(x)))
    return F.filter(cleaned, lambda x: x.isNotNull() & (x != ""))


def resolve_requests(requests: DataFrame, parsed: DataFrame) -> DataFrame:
    """UI precedence over the parsed request: UI price wins, chosen area
    overrides the extracted place, user point kept separate."""
    j = requests.select(
        "request_id", "ui_price_level", "search_area", "user_latitude", "user_longitude"
    ).join(parsed, "request_id")
    return j.select(
        "request_id",
        "cuisine",
        F.coalesce(F.col("search_area"), F.col("location.name")).alias("location_name"),
        F.coalesce(F.col("location.mode"), F.lit("none")).alias("location_mode"),
        F.coalesce(F.col("location.radius_miles"), F.lit(1.5)).alias("radius_miles"),
        F.coalesce(F.col("ui_price_level"), F.col("budget.max_price_level")).cast("int").alias("effective_price_level"),
        "open_now",
        *[_clean_tokens(F.col(f"filters.{f}")).alias(f) for f in FILTER_LISTS],
        F.when(
            F.col("user_latitude").isNotNull() & F.col("user_longitude").isNotNull(),
            F.struct(F.col("user_latitude").alias("latitude"), F.col("user_longitude").alias("longitude")),
        ).alias("user_point"),
    )


#: Names that older requests use for two of the filter lists.
OLDER_FILTER_NAMES = {"service_type": "service", "special_needs": "special"}


def with_older_filters(resolved: DataFrame, requests: DataFrame) -> DataFrame:
    """Resolved requests in which the older filter names, a list or one string,
    stand in for lists that are absent or empty."""
    body = fenced_body(F.col("analyst_output"))

    def tokens(name: str) -> Column:
        value = F.when(is_one_object(body), F.get_json_object(body, f"$.filters.{name}"))
        return _clean_tokens(F.coalesce(F.from_json(value, "array<string>"), F.array(value)))

    older = requests.select("request_id", *[tokens(old).alias(f"_{new}") for new, old in OLDER_FILTER_NAMES.items()])
    lists = {new: F.when(F.size(new) > 0, F.col(new)).otherwise(F.col(f"_{new}")) for new in OLDER_FILTER_NAMES}
    return resolved.join(older, "request_id").withColumns(lists).select(*resolved.columns)


# Places outside the covered area, matched as blank-padded words.
OUT_OF_AREA_PLACES = [
    "alaska", "seattle", "portland oregon", "new york city", "new york", "nyc", "chicago", "los angeles",
    "san francisco", "miami", "texas", "california", "florida", "washington state", "cambodia", "thailand",
    "vietnam", "china", "japan", "korea", "france", "italy", "spain", "mexico", "canada", "austin", "denver",
]
# Countries that name a cuisine; skipped when the text also names food.
CUISINE_COUNTRIES = ["cambodia", "thailand", "vietnam", "china", "japan", "korea", "france", "italy", "spain", "mexico"]
FOOD_CONTEXT_WORDS = ["restaurant", "food", "cuisine", "place", "spot"]
# Any of these substrings marks a text as a food request.
FOOD_KEYWORDS = [
    "food", "restaurant", "eat", "dining", "dinner", "lunch", "breakfast", "cuisine", "mexican", "italian",
    "chinese", "thai", "indian", "pizza", "burger", "sushi", "cafe", "coffee", "vegan", "vegetarian", "place",
    "spot", "friendly", "caffe", "cofee", "cofe", "foosd", "fo0d", "fod", "resturant", "restarant", "eating",
    "meican", "near", "in", "at", "around",
]


def _any_contains(text: Column, words: list[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def classify_text(query_text: Column, word_match: bool = False) -> Column:
    """Verdict of a request text. Keywords match as plain substrings, so short
    ones ("in", "at") accept almost any text; `word_match=True` requires
    whole words instead."""
    q = F.lower(F.coalesce(query_text, F.lit("")))
    padded = F.concat(F.lit(" "), q, F.lit(" "))
    food_context = _any_contains(q, FOOD_CONTEXT_WORDS)
    out_of_area = F.lit(False)
    for p in OUT_OF_AREA_PLACES:
        hit = padded.contains(f" {p} ")
        if p in CUISINE_COUNTRIES:
            hit = hit & ~food_context
        out_of_area = out_of_area | hit
    return (
        F.when(F.length(F.trim(q)) < 2, "too_short")
        .when(F.length(q) > 500, "too_long")
        .when(out_of_area, "out_of_area")
        .when(~(q.rlike(word_regex(FOOD_KEYWORDS)) if word_match else _any_contains(q, FOOD_KEYWORDS)), "no_keywords")
        .otherwise("valid")
    )


def classify_requests(requests: DataFrame, word_match: bool = False) -> DataFrame:
    return requests.select("request_id", classify_text(F.col("query_text"), word_match).alias("verdict"))


def _has_word(q: Column, *words: str) -> Column:
    return q.rlike(word_regex(list(words)))


# (token, words that trigger it) per filter list, in output order.
RULE_TOKENS = {
    "dietary": [("vegetarian", ["vegetarian"]), ("vegan", ["vegan"])],
    "meal_time": [("breakfast", ["breakfast"]), ("lunch", ["lunch"]), ("dinner", ["dinner"])],
    "accessibility": [
        ("wheelchair", ["wheelchair", "accessible"]),
        ("groups", ["group", "groups"]),
        ("children", ["kids", "children", "family"]),
    ],
    "service_type": [
        ("outdoor", ["outdoor", "patio"]),
        ("takeout", ["takeout", "to-go"]),
        ("delivery", ["delivery"]),
        ("reservations", ["reservations"]),
    ],
    "special_needs": [
        ("pet_friendly", ["pet friendly", "dog friendly"]),
        ("coffee_shop", ["cafe", "coffee shop"]),
        ("live_music", ["live music"]),
    ],
}


def extract_request_rules(requests: DataFrame) -> DataFrame:
    """Rule-based request fields from the raw text (whole-word matches)."""
    q = F.lower(F.coalesce(F.col("query_text"), F.lit("")))
    mode = (
        F.when(_has_word(q, "not in", "excluding"), "exclude")
        .when(_has_word(q, "near", "around", "by"), "include_nearby")
        .when(_has_word(q, "in", "at"), "include_strict")
        .otherwise("none")
    )
    runs = F.regexp_extract_all(q, F.lit(r"(?<!\$)\$++(?![0-9])"), 0)
    longest = F.array_max(F.transform(runs, lambda x: F.length(x)))
    price = (
        F.when(_has_word(q, "expensive", "costly"), 4)
        .when(_has_word(q, "cheap"), 2)
        .when(longest.isNotNull(), F.least(longest, F.lit(4)))
        .cast("int")
    )
    dollars = F.regexp_extract(q, r"(?<![A-Za-z0-9_])under \$([0-9]+)", 1)
    lists = {}
    for name, rules in RULE_TOKENS.items():
        lists[name] = F.filter(
            F.array(*[F.when(_has_word(q, *words), F.lit(tok)) for tok, words in rules]), lambda x: x.isNotNull()
        )
    return requests.select(
        "request_id",
        mode.alias("location_mode"),
        F.when(mode == "include_nearby", F.lit(1.5)).alias("radius_miles"),
        price.alias("max_price_level"),
        F.when(dollars != "", dollars.try_cast("int")).alias("max_dollars"),
        F.when(_has_word(q, "open now", "currently open"), F.lit(True)).alias("open_now"),
        *[lists[n].alias(n) for n in RULE_TOKENS],
    )


# Whole-word misspellings and their corrections, applied in this order.
CUISINE_TYPOS = [
    ("meican", "mexican"), ("mexian", "mexican"), ("itailan", "italian"), ("itallian", "italian"),
    ("chinease", "chinese"), ("chineese", "chinese"), ("thia", "thai"), ("japenese", "japanese"),
    ("japanes", "japanese"), ("koren", "korean"), ("vietnames", "vietnamese"),
]
# Cuisine keywords (substring) and their labels, first hit wins.
CUISINE_KEYWORDS = [
    ("mexican", "Mexican"), ("italian", "Italian"), ("chinese", "Chinese"), ("indian", "Indian"), ("thai", "Thai"),
    ("japanese", "Japanese"), ("korean", "Korean"), ("vietnamese", "Vietnamese"), ("pizza", "Pizza"),
]


def detect_cuisine_keyword(requests: DataFrame) -> DataFrame:
    text = F.lower(F.coalesce(F.col("query_text"), F.lit("")))
    for wrong, right in CUISINE_TYPOS:
        text = F.regexp_replace(text, word_regex([wrong]), right)
    r = requests.select("request_id", text.alias("corrected_text"))
    label = F.lit(None).cast("string")
    for kw, lab in reversed(CUISINE_KEYWORDS):
        label = F.when(F.col("corrected_text").contains(kw), F.lit(lab)).otherwise(label)
    return r.withColumn("cuisine", label)


def locate_request_area(resolved: DataFrame, areas: DataFrame) -> DataFrame:
    """Gazetteer lookup of each request's location_name: the area (zone or
    landmark) with the lowest ordinal whose name occurs in it, else the
    default centre."""
    texts = resolved.select("request_id", F.lower(F.col("location_name")).alias("_q"))
    gaz = areas.select(
        F.lower("name").alias("_key"),
        F.struct("ordinal", "area_id", F.col("name").alias("area_name"), "latitude", "longitude").alias("_a"),
    )
    hits = substring_matches(texts, "_q", gaz, "_key")
    best = hits.groupBy("request_id").agg(F.min("_a").alias("_a"))
    j = resolved.select("request_id").join(best, "request_id", "left")
    m = F.col("_a").isNotNull()
    return j.select(
        "request_id",
        F.col("_a.area_id").alias("area_id"),
        F.col("_a.area_name").alias("area_name"),
        F.when(m, F.col("_a.latitude")).otherwise(F.lit(DEFAULT_CENTRE_LAT)).alias("latitude"),
        F.when(m, F.col("_a.longitude")).otherwise(F.lit(DEFAULT_CENTRE_LNG)).alias("longitude"),
        m.alias("matched"),
    )
