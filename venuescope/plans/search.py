"""Attribute search over search-ready venues for batches of requests.

A request's conditions are: cuisine (equality ignoring case), location mode
(strict: city equal to the place or neighborhood starting with it; exclude:
neither), effective price ceiling, required attribute flags and open-now.

Requests are first collapsed to distinct *signatures* (the tuple of their
conditions); all work is per signature and joined back to requests at the end.

Top-k answers (`attribute_recommend`). Venues are numbered in score order
within blocks: all venues, each cuisine, each strict-mode place and each
attribute flag. A signature scans the narrowest block that holds every venue
it can accept -- its cuisine, else its strict place, else its rarest required
flag, else all venues. The scan runs in rounds over slices of the block: round 1 reads slice 1, round 2
slices 2-4, round 3 slices 5-16 and so on, as an equi-join on (block, slice).
A signature leaves the loop once it has k qualifying venues or has read its
whole block, so it reads about k / selectivity venues instead of every venue,
and no request x venue product is ever formed.

Counts (`count_matching`). Venues that are alike are counted, and each kind is
expanded into the cells of a small cube -- (cuisine or *, strict-place key or *,
price class or *, satisfied flag set, open or *). The count of any signature is
one lookup (exclude mode: a difference of two lookups). Place keys are restricted
to places some request names; flag sets to the sets requests ask for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuescope.operators.joins import join_null_safe
from venuescope.operators.ranking import rank_within
from venuescope.session import checkpoint_dir

# (request list, token) -> venue flag column; tokens are lower-cased and trimmed.
TOKEN_FLAGS = {
    "dietary": {"vegetarian": "serves_vegetarian", "vegan": "serves_vegetarian"},
    "meal_time": {"breakfast": "serves_breakfast", "lunch": "serves_lunch", "dinner": "serves_dinner"},
    "accessibility": {
        "wheelchair": "is_wheelchair_accessible", "group": "good_for_groups", "groups": "good_for_groups",
        "children": "good_for_children", "kids": "good_for_children", "family": "good_for_children",
    },
    "service_type": {
        "outdoor": "outdoor_seating", "takeout": "takeout", "delivery": "delivery", "reservations": "reservable",
        "reservable": "reservable",
    },
    "special_needs": {
        "coffee_shop": "serves_coffee", "cafe": "serves_coffee", "pet_friendly": "allows_dogs", "dogs": "allows_dogs",
        "live_music": "live_music",
    },
}
FLAG_BITS = {
    f: i
    for i, f in enumerate(
        [
            "serves_vegetarian", "serves_breakfast", "serves_lunch", "serves_dinner", "is_wheelchair_accessible",
            "good_for_groups", "good_for_children", "outdoor_seating", "takeout", "delivery", "reservable",
            "serves_coffee", "allows_dogs", "live_music",
        ]
    )
}

SIGNATURE_COLS = ["s_cuisine", "s_mode", "s_place", "s_price", "s_open", "s_mask"]


def _bit_or(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a.bitwiseOR(b), cols, F.lit(0).cast("long"))


def request_mask(resolved: DataFrame) -> Column:
    parts = []
    for lst, mapping in TOKEN_FLAGS.items():
        for tok, flag in mapping.items():
            bit = 1 << FLAG_BITS[flag]
            parts.append(F.when(F.array_contains(F.col(lst), tok), F.lit(bit).cast("long")).otherwise(F.lit(0).cast("long")))
    return _bit_or(parts)


def request_signatures(resolved: DataFrame) -> DataFrame:
    """(request_id, signature columns). Mode other than strict/exclude has no
    place condition; price classes are clamped to -1..4 (levels run 0..4)."""
    mode = F.when(F.col("location_mode").isin("include_strict", "exclude"), F.col("location_mode")).otherwise("none")
    return resolved.select(
        "request_id",
        F.lower("cuisine").alias("s_cuisine"),
        mode.alias("s_mode"),
        F.when(mode != "none", F.lower("location_name")).alias("s_place"),
        F.when(
            F.col("effective_price_level").isNotNull(),
            F.greatest(F.lit(-1), F.least(F.lit(4), F.col("effective_price_level"))),
        ).cast("int").alias("s_price"),
        F.coalesce(F.col("open_now"), F.lit(False)).alias("s_open"),
        request_mask(resolved).alias("s_mask"),
    )


def venue_attributes(search_ready: DataFrame) -> DataFrame:
    mask = _bit_or(
        [F.when(F.col(f), F.lit(1 << b).cast("long")).otherwise(F.lit(0).cast("long")) for f, b in FLAG_BITS.items()]
    )
    return search_ready.select(
        "restaurant_id", "overall_score", "price_level",
        F.lower("primary_cuisine").alias("v_cuisine"),
        F.lower("city").alias("v_city"),
        F.lower("neighborhood").alias("v_nbhd"),
        F.coalesce(F.col("open_now"), F.lit(False)).alias("v_open"),
        mask.alias("v_mask"),
    )


def place_match(place: Column) -> Column:
    """Strict-mode place test on venue attributes (NULL place never matches)."""
    return F.coalesce((F.col("v_city") == place) | F.col("v_nbhd").startswith(place), F.lit(False))


def qualifies() -> Column:
    """All conditions of a signature row against a venue row."""
    cuisine_ok = F.col("s_cuisine").isNull() | (F.col("v_cuisine") == F.col("s_cuisine"))
    pm = place_match(F.col("s_place"))
    loc_ok = (
        F.when(F.col("s_mode") == "include_strict", pm).when(F.col("s_mode") == "exclude", ~pm).otherwise(F.lit(True))
    )
    price_ok = F.col("s_price").isNull() | (F.col("price_level") <= F.col("s_price")) | (F.col("price_level") == 0)
    flags_ok = F.col("v_mask").bitwiseAND(F.col("s_mask")) == F.col("s_mask")
    open_ok = ~F.col("s_open") | F.col("v_open")
    return F.coalesce(cuisine_ok & loc_ok & price_ok & flags_ok & open_ok, F.lit(False))


def _place_keys(venues: DataFrame) -> DataFrame:
    """(restaurant_id, key): the place names a venue matches in strict mode --
    its city and every prefix of its neighborhood (the empty one included)."""
    prefixes = F.transform(
        F.sequence(F.lit(0), F.coalesce(F.length("v_nbhd"), F.lit(-1))), lambda n: F.substring(F.col("v_nbhd"), 1, n)
    )
    keys = F.array_distinct(F.filter(F.concat(F.array(F.col("v_city")), prefixes), lambda x: x.isNotNull()))
    return venues.select("restaurant_id", F.explode(keys).alias("_p"))


def _flag_counts(venues: DataFrame) -> dict[int, int]:
    """Venues holding each flag (one aggregate, one value per flag)."""
    row = venues.agg(
        *[F.count(F.when(F.col("v_mask").bitwiseAND(F.lit(1 << b)) != 0, 1)).alias(f"b{b}") for b in FLAG_BITS.values()]
    ).first()
    return {b: row[f"b{b}"] for b in FLAG_BITS.values()}


def _signature_block(sigs: DataFrame, flag_counts: dict[int, int]) -> Column:
    """The narrowest block that holds every venue a signature can accept:
    its cuisine; else its strict place; else its rarest required flag; else all."""
    rarest = F.lit(None).cast("string")
    for b in sorted(flag_counts, key=lambda x: (-flag_counts[x], x)):
        rarest = F.when(F.col("s_mask").bitwiseAND(F.lit(1 << b)) != 0, F.lit(f"f:{b}")).otherwise(rarest)
    return (
        F.when(F.col("s_cuisine").isNotNull(), F.concat(F.lit("c:"), F.col("s_cuisine")))
        .when((F.col("s_mode") == "include_strict") & F.col("s_place").isNotNull(), F.concat(F.lit("p:"), F.col("s_place")))
        .when(F.col("s_mask") != 0, rarest)
        .otherwise(F.lit("*"))
    )


def _ordered_blocks(venues: DataFrame, blocks_used: DataFrame, slice_size: int) -> DataFrame:
    """Venue rows per block they belong to -- all venues ('*'), their cuisine,
    each strict place they match and each flag they hold, restricted to the
    blocks some signature uses -- numbered in score order within the block,
    with slice id and block size."""
    order = [F.col("overall_score").desc_nulls_last(), F.col("restaurant_id").asc()]
    g = venues.withColumn("_block", F.lit("*"))
    c = venues.withColumn("_block", F.concat(F.lit("c:"), F.coalesce(F.col("v_cuisine"), F.lit("\u0000null"))))
    p = venues.join(_place_keys(venues), "restaurant_id").withColumn("_block", F.concat(F.lit("p:"), F.col("_p"))).drop("_p")
    held = F.array(*[F.when(F.col("v_mask").bitwiseAND(F.lit(1 << b)) != 0, F.lit(b)) for b in FLAG_BITS.values()])
    f = venues.withColumn("_bit", F.explode(F.filter(held, lambda x: x.isNotNull()))).withColumn(
        "_block", F.concat(F.lit("f:"), F.col("_bit").cast("string"))
    ).drop("_bit")
    allb = g.unionByName(c).unionByName(p).unionByName(f).join(blocks_used, "_block", "left_semi")
    ranked = rank_within(allb, ["_block"], order, "_bpos")
    sizes = ranked.groupBy("_block").agg(F.max("_bpos").alias("_bsize"))
    return ranked.join(sizes, "_block").withColumn("_slice", ((F.col("_bpos") - 1) / slice_size).cast("long") + 1)


def blocked_top_k(signatures: DataFrame, venues: DataFrame, k: int, slice_size: int = 64) -> DataFrame:
    """(signature columns, restaurant_id, overall_score, _bpos) of the first k
    qualifying venues per distinct signature, in global score order."""
    spark = signatures.sparkSession
    checkpoint_dir(spark)
    sigs = signatures.select(*SIGNATURE_COLS).distinct()
    sigs = sigs.withColumn("_block", _signature_block(sigs, _flag_counts(venues)))
    blocks = _ordered_blocks(venues, sigs.select("_block").distinct(), slice_size).checkpoint(eager=True)
    sizes = blocks.select("_block", "_bsize").distinct()
    sigs = sigs.join(sizes, "_block", "left").withColumn("_bsize", F.coalesce(F.col("_bsize"), F.lit(0)))
    sigs = sigs.withColumn("_sid", F.xxhash64(*[F.col(c) for c in SIGNATURE_COLS])).checkpoint(eager=True)
    open_sigs = sigs.filter(F.col("_bsize") > 0)
    found: DataFrame | None = None
    lo, hi = 1, 1
    while True:
        probe = open_sigs.withColumn("_slice", F.explode(F.sequence(F.lit(lo), F.lit(hi)).cast("array<long>")))
        pairs = probe.join(blocks, ["_block", "_slice"]).filter(qualifies())
        hits = pairs.select("_sid", *SIGNATURE_COLS, "restaurant_id", "overall_score", "_bpos")
        found = hits if found is None else found.unionByName(hits)
        found = found.checkpoint(eager=True)
        have = found.groupBy("_sid").agg(F.count(F.lit(1)).alias("_n"))
        scanned_to = hi * slice_size
        open_sigs = (
            open_sigs.join(have, "_sid", "left")
            .filter((F.coalesce(F.col("_n"), F.lit(0)) < k) & (F.col("_bsize") > scanned_to))
            .drop("_n")
            .checkpoint(eager=True)
        )
        if open_sigs.limit(1).count() == 0:
            break
        lo, hi = hi + 1, hi * 4
    from venuescope.operators.dedup import top_k_per_key

    # block positions follow the global score order, so the first k by position are the top k
    return top_k_per_key(found, ["_sid"], [F.col("overall_score").desc_nulls_last(), F.col("restaurant_id").asc()], k).drop("_sid")


def attribute_recommend(resolved: DataFrame, search_ready: DataFrame, k: int = 20) -> DataFrame:
    sigs = request_signatures(resolved)
    top = blocked_top_k(sigs, venue_attributes(search_ready), k)
    j = join_null_safe(sigs, top, SIGNATURE_COLS).select("request_id", "restaurant_id", "overall_score", "_bpos")
    from venuescope.operators.dedup import top_k_per_key

    ranked = top_k_per_key(
        j, ["request_id"], [F.col("overall_score").desc_nulls_last(), F.col("restaurant_id").asc()], k, rank_col="rank"
    )
    return ranked.select("request_id", F.col("rank").cast("int"), "restaurant_id", "overall_score")


# ---- counts ------------------------------------------------------------------

_STAR = "*"
NO_CONDITION = {"s_cuisine": "string", "s_mode": "string", "s_place": "string", "s_price": "int", "s_open": "boolean", "s_mask": "long"}


def conditions(*keep: str) -> Column:
    """A signature with only the named conditions of the row's signature: cuisine,
    location, price, attributes, open_now."""
    none = {"s_mode": F.lit("none"), "s_open": F.lit(False), "s_mask": F.lit(0)}
    part_of = {"s_cuisine": "cuisine", "s_mode": "location", "s_place": "location", "s_price": "price", "s_open": "open_now", "s_mask": "attributes"}
    return F.struct(*[
        (F.col(c) if part_of[c] in keep else none.get(c, F.lit(None))).cast(kind).alias(c) for c, kind in NO_CONDITION.items()
    ])


def count_matching(signatures: DataFrame, venues: DataFrame) -> DataFrame:
    """(signature columns, n): how many venues meet all conditions of each distinct
    signature, 0 included. Looked up in a cube of venue counts, so no signature
    meets single venues."""
    sigs = signatures.select(*SIGNATURE_COLS).distinct()
    cube = _venue_cells(venues, sigs).groupBy("c", "l", "p", "r", "o").agg(F.sum("w").alias("w"))
    everywhere, there = F.lit(_STAR), F.concat(F.lit("S:"), F.col("s_place"))
    places = F.when(F.col("s_mode") == "include_strict", F.array(F.struct(F.lit(1).alias("sign"), there.alias("l")))).when(
        F.col("s_mode") == "exclude",
        F.array(F.struct(F.lit(1).alias("sign"), everywhere.alias("l")), F.struct(F.lit(-1).alias("sign"), there.alias("l"))),
    ).otherwise(F.array(F.struct(F.lit(1).alias("sign"), everywhere.alias("l"))))
    cells = sigs.select(
        *SIGNATURE_COLS, F.inline(places), F.coalesce("s_cuisine", F.lit(_STAR)).alias("c"),
        F.coalesce(F.col("s_price").cast("string"), F.lit(_STAR)).alias("p"), F.col("s_mask").alias("r"),
        F.when(F.col("s_open"), F.lit("T")).otherwise(F.lit(_STAR)).alias("o"),
    )
    looked_up = cells.join(cube, ["c", "l", "p", "r", "o"], "left")
    return looked_up.groupBy(*SIGNATURE_COLS).agg(F.sum(F.col("sign") * F.coalesce("w", F.lit(0))).alias("n"))


def count_variants(signatures: DataFrame, venues: DataFrame, variants: Column) -> DataFrame:
    """variants: an array of (name, signature) per row. Returns the distinct
    signatures, each variant's name and its number of matching venues."""
    asked = signatures.select(*SIGNATURE_COLS).distinct().select(F.struct(*SIGNATURE_COLS).alias("_of"), F.explode(variants).alias("_v"))
    asked = asked.select("_of", "_v.name", "_v.signature.*").checkpoint(eager=True)
    counted = join_null_safe(asked, count_matching(asked, venues), SIGNATURE_COLS)
    return counted.select("_of.*", "name", "n")


FUNNEL = ["cuisine", "location", "price", "attributes", "open_now"]


def recommend_funnel_counts(resolved: DataFrame, search_ready: DataFrame, k: int = 20) -> DataFrame:
    """Venues left after each step of the attribute search, one more condition at a time."""
    checkpoint_dir(resolved.sparkSession)
    sigs = request_signatures(resolved)
    steps = ["n_all", "n_cuisine", "n_location", "n_price", "n_attributes", "n_open"]
    variants = F.array(*[F.struct(F.lit(name).alias("name"), conditions(*FUNNEL[:i]).alias("signature")) for i, name in enumerate(steps)])
    counts = count_variants(sigs, venue_attributes(search_ready), variants)
    per = counts.groupBy(*SIGNATURE_COLS).pivot("name", steps).agg(F.sum("n"))
    j = join_null_safe(sigs, per, SIGNATURE_COLS).select("request_id", *[F.col(name).cast("bigint").alias(name) for name in steps])
    return j.withColumn("n_final", F.least(F.col("n_open"), F.lit(k)).cast("bigint"))


def _venue_cells(venues: DataFrame, sigs: DataFrame) -> DataFrame:
    """The cells of the cube that venues fall into, with their number w. Venues
    that are alike in all conditions are counted first, so the rows that are
    expanded depend on how many kinds of venues there are. One dimension is
    expanded per projection (Spark allows one generator per select)."""
    kinds = venues.groupBy("v_cuisine", "v_city", "v_nbhd", "price_level", "v_mask", "v_open").agg(F.count("*").alias("w"))
    places = sigs.filter(F.col("s_place").isNotNull()).select(F.col("s_place").alias("_p")).distinct()
    prefixes = F.transform(
        F.sequence(F.lit(0), F.coalesce(F.length("v_nbhd"), F.lit(-1))), lambda n: F.substring(F.col("v_nbhd"), 1, n)
    )
    names = F.array_distinct(F.filter(F.concat(F.array(F.col("v_city")), prefixes), lambda x: x.isNotNull()))
    here = venues.select("v_city", "v_nbhd").distinct().select("v_city", "v_nbhd", F.explode(names).alias("_p")).join(places, "_p", "left_semi")
    located = here.groupBy("v_city", "v_nbhd").agg(F.collect_set(F.concat(F.lit("S:"), F.col("_p"))).alias("_locs"))
    # flag sets asked for: at most 2^14 distinct values, expanded as a literal array
    wanted = sorted(r[0] for r in sigs.select("s_mask").distinct().collect())
    masks = F.filter(F.array(*[F.lit(int(m)).cast("long") for m in wanted]), lambda m: F.col("v_mask").bitwiseAND(m) == m)
    price_classes = F.filter(
        F.array(*[F.lit(c) for c in range(-1, 5)]), lambda c: (F.col("price_level") <= c) | (F.col("price_level") == 0)
    )
    v = join_null_safe(kinds, located, ["v_city", "v_nbhd"], "left").select(
        "w",
        F.array(F.coalesce(F.col("v_cuisine"), F.lit("\u0000null")), F.lit(_STAR)).alias("_cs"),
        F.concat(F.array(F.lit(_STAR)), F.coalesce(F.col("_locs"), F.array().cast("array<string>"))).alias("_ls"),
        F.concat(F.array(F.lit(_STAR)), F.transform(price_classes, lambda c: c.cast("string"))).alias("_ps"),
        F.coalesce(masks, F.array().cast("array<long>")).alias("_rs"),
        F.when(F.col("v_open"), F.array(F.lit(_STAR), F.lit("T"))).otherwise(F.array(F.lit(_STAR))).alias("_os"),
    )
    for name in "clpro":
        v = v.withColumn(name, F.explode(f"_{name}s")).drop(f"_{name}s")
    return v


# ---- follow-ups over earlier answers ----------------------------------------

FAR_M = 999999.0


def _landmark_targets(followups: DataFrame, areas: DataFrame) -> DataFrame:
    """(followup_id, t_lat, t_lng): the landmark with the lowest ordinal whose
    lower-cased name occurs in lower(target)."""
    from venuescope.operators.lookup import substring_matches

    texts = followups.select("followup_id", F.lower("target").alias("_q"))
    gaz = areas.filter(F.col("kind") == "landmark").select(
        F.lower("name").alias("_key"), F.struct("ordinal", "latitude", "longitude").alias("_a")
    )
    hits = substring_matches(texts, "_q", gaz, "_key")
    best = hits.groupBy("followup_id").agg(F.min("_a").alias("_a"))
    return best.select("followup_id", F.col("_a.latitude").alias("t_lat"), F.col("_a.longitude").alias("t_lng"))


def followup_answers(
    followups: DataFrame,
    resolved: DataFrame,
    areas: DataFrame,
    recommended: DataFrame,
    search_ready: DataFrame,
) -> DataFrame:
    """Closest three / cheapest five / safest five / re-sorted five of each
    follow-up's earlier result list (at most k rows per request, so the join
    is bounded by k per follow-up)."""
    from venuescope.functions.geo import haversine_m
    from venuescope.operators.dedup import top_k_per_key

    f = followups.select("followup_id", "request_id", F.lower("intent_type").alias("intent"), "target", F.lower("sort_by").alias("sort_by"))
    f = f.filter(F.col("intent").isin("closest", "cheapest", "safest", "filter"))
    lm = _landmark_targets(f, areas)
    users = resolved.select("request_id", "user_point")
    f = f.join(lm, "followup_id", "left").join(users, "request_id", "left")
    f = f.withColumn("t_lat", F.coalesce(F.col("t_lat"), F.col("user_point.latitude"))).withColumn(
        "t_lng", F.coalesce(F.col("t_lng"), F.col("user_point.longitude"))
    )
    by_distance = (F.col("intent") == "closest") | ((F.col("intent") == "filter") & (F.col("sort_by") == "distance"))
    # distance orderings need a target point; without one they answer nothing
    f = f.filter(~by_distance | F.col("t_lat").isNotNull())
    lst = recommended.select("request_id", "rank", "restaurant_id").join(
        search_ready.select("restaurant_id", "price_level", "safety_score", "overall_score", "_rating", "_lat", "_lng"),
        "restaurant_id",
    )
    j = f.join(lst, "request_id")
    dist = F.coalesce(haversine_m(F.col("t_lat"), F.col("t_lng"), F.col("_lat"), F.col("_lng")), F.lit(FAR_M))
    intent, sort_by = F.col("intent"), F.col("sort_by")
    # one ascending numeric key per follow-up kind
    key = (
        F.when(by_distance, dist)
        .when(intent == "cheapest", F.col("price_level").cast("double"))
        .when(intent == "safest", -F.col("safety_score"))
        .when(sort_by == "price", F.col("price_level").cast("double"))
        .when(sort_by == "safety", -F.col("safety_score"))
        .when(sort_by == "rating", -F.col("_rating"))
        .otherwise(-F.col("overall_score"))
    )
    k = F.when(intent == "closest", 3).otherwise(5)
    j = j.withColumn("_key", key).withColumn("_k", k)
    top = top_k_per_key(j, ["followup_id"], [F.col("_key").asc_nulls_last(), F.col("rank").asc()], 5, rank_col="answer_rank")
    return top.filter(F.col("answer_rank") <= F.col("_k")).select(
        "followup_id", F.col("answer_rank").cast("int"), "restaurant_id"
    )


def distance_sort_from_user(resolved: DataFrame, recommended: DataFrame, search_ready: DataFrame) -> DataFrame:
    from venuescope.functions.geo import haversine_m
    from venuescope.operators.dedup import top_k_per_key
    from venuescope.settings import METRES_PER_MILE

    users = resolved.filter(F.col("user_point").isNotNull()).select("request_id", "user_point")
    j = recommended.join(users, "request_id").join(
        search_ready.select("restaurant_id", "_lat", "_lng"), "restaurant_id"
    )
    d = haversine_m(F.col("user_point.latitude"), F.col("user_point.longitude"), F.col("_lat"), F.col("_lng"))
    j = j.withColumn("distance_m", d)
    ranked = top_k_per_key(
        j, ["request_id"], [F.col("distance_m").asc_nulls_last(), F.col("rank").asc()], 1 << 30, rank_col="distance_rank"
    )
    return ranked.select(
        "request_id", F.col("distance_rank").cast("int"), "restaurant_id", "distance_m",
        (F.col("distance_m") / F.lit(METRES_PER_MILE)).alias("distance_miles"),
    )


# Ordered (line, station-name keywords); first line with a keyword in the
# origin or destination stop name wins.
LINE_KEYWORDS = [
    ("Red Line", ["harvard", "central", "kendall", "park street", "downtown", "south station", "broadway", "andrew", "jfk"]),
    ("Orange Line", ["oak grove", "sullivan", "community", "north station", "haymarket", "state", "chinatown", "tufts",
                     "back bay", "massachusetts", "ruggles", "roxbury", "jackson", "stony brook", "green street",
                     "forest hills"]),
    ("Green Line", ["government", "boylston", "arlington", "copley", "hynes", "kenmore", "fenway"]),
    ("Blue Line", ["wonderland", "revere", "beachmont", "suffolk", "orient", "wood island", "airport", "maverick",
                   "aquarium"]),
]
RIDE_MINUTES = 10


def transit_trip_estimate(
    resolved: DataFrame, recommended: DataFrame, user_stops: DataFrame, access: DataFrame, top_n: int = 5
) -> DataFrame:
    users = resolved.filter(F.col("user_point").isNotNull()).select("request_id")
    pairs = recommended.filter(F.col("rank") <= top_n).join(users, "request_id")
    origin = user_stops.filter(F.col("stop_rank") == 1).select(
        "request_id", F.col("stop_name").alias("origin_stop"), F.col("distance_m").alias("_o_m")
    )
    dest = access.filter(F.col("proximity_rank") == 1).select(
        "restaurant_id", F.col("stop_name").alias("destination_stop"), F.col("walking_time_minutes").alias("_d_walk")
    )
    j = pairs.join(origin, "request_id").join(dest, "restaurant_id")
    o = F.lower("origin_stop")
    d = F.lower("destination_stop")
    line = F.lit("MBTA")
    for name, words in reversed(LINE_KEYWORDS):
        hit = F.lit(False)
        for w in words:
            hit = hit | o.contains(w) | d.contains(w)
        line = F.when(hit, F.lit(name)).otherwise(line)
    ow = F.floor(F.col("_o_m") / 80).cast("int")
    dw = F.floor(F.col("_d_walk")).cast("int")
    return j.select(
        "request_id", "restaurant_id", "origin_stop", "destination_stop", ow.alias("origin_walk_min"),
        dw.alias("dest_walk_min"), line.alias("line"), (ow + F.lit(RIDE_MINUTES) + dw).cast("int").alias("total_min"),
    )


def name_search(requests: DataFrame, gold: DataFrame, k: int = 5) -> DataFrame:
    """Venues whose lower-cased name contains each request's lower-cased,
    trimmed text: exact, then prefix, then substring; best scores first."""
    from venuescope.operators.dedup import top_k_per_key
    from venuescope.operators.lookup import substring_matches

    terms = requests.select("request_id", F.lower(F.trim("query_text")).alias("_t")).filter(
        F.col("_t").isNotNull() & (F.col("_t") != "")
    )
    names = gold.select("restaurant_id", "overall_score", F.lower("restaurant_name").alias("_n"))
    hits = substring_matches(names, "_n", terms, "_t").select("request_id", "restaurant_id", "overall_score", "_n", "_t").distinct()
    kind = F.when(F.col("_n") == F.col("_t"), 1).when(F.col("_n").startswith(F.col("_t")), 2).otherwise(3)
    hits = hits.withColumn("match_kind", kind.cast("int"))
    top = top_k_per_key(
        hits, ["request_id"],
        [F.col("match_kind").asc(), F.col("overall_score").desc_nulls_last(), F.col("restaurant_id").asc()], k,
        rank_col="hit_rank",
    )
    return top.select("request_id", F.col("hit_rank").cast("int"), "restaurant_id", "match_kind", "overall_score")


def trip_directions(trips: DataFrame, distances: DataFrame, access: DataFrame) -> DataFrame:
    """Readable transit directions per (request, venue) trip estimate, with the
    straight-line distance and a drive estimate of 20 minutes per mile
    (truncated)."""
    dest = access.filter(F.col("proximity_rank") == 1).select("restaurant_id", "accessibility_category")
    d = distances.select("request_id", "restaurant_id", "distance_miles")
    j = trips.join(d, ["request_id", "restaurant_id"], "left").join(dest, "restaurant_id", "left")
    text = F.concat(
        F.lit("Walk to "), F.col("origin_stop"), F.lit(" (~"), F.col("origin_walk_min").cast("string"), F.lit(" min). "),
        F.lit("Take "), F.col("line"), F.lit(". "),
        F.lit("Walk from "), F.col("destination_stop"), F.lit(" (~"), F.col("dest_walk_min").cast("string"), F.lit(" min). "),
        F.lit("Total transit time: ~"), F.col("total_min").cast("string"), F.lit(" minutes. "),
        F.lit("Accessibility: "), F.coalesce(F.col("accessibility_category"), F.lit("Unknown")), F.lit("."),
    )
    return j.select(
        "request_id", "restaurant_id", "distance_miles",
        F.floor(F.col("distance_miles") * 20).cast("int").alias("drive_min"),
        "total_min", text.alias("directions"),
    )
