"""Proximity jobs: nearest stops of users, venue density around stops,
probable duplicate venues and their clusters, licence-venue components and
radius search around request centres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuescope.functions.geo import cosine_law_m, lat_degrees_for
from venuescope.functions.numeric import round_half_away
from venuescope.operators.graph import connected_components
from venuescope.operators.joins import join_null_safe
from venuescope.operators.spatial import nearest_k, radius_pairs, true_radius_pairs
from venuescope.plans.resolution import match_evidence
from venuescope.session import checkpoint_dir
from venuescope.settings import METRES_PER_MILE


def nearest_stops_to_users(requests: DataFrame, stops: DataFrame, k: int = 3) -> DataFrame:
    pts = requests.filter(F.col("user_latitude").isNotNull() & F.col("user_longitude").isNotNull()).select(
        "request_id", F.col("user_latitude").alias("u_lat"), F.col("user_longitude").alias("u_lng")
    )
    t = stops.select("stop_id", "stop_name", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lng"))
    near = nearest_k(
        pts, t, point_key="request_id", point_lat="u_lat", point_lng="u_lng", target_lat="s_lat", target_lng="s_lng",
        k=k, order_tail=[F.col("stop_id").asc(), F.col("stop_name").asc()], rank_col="stop_rank",
    )
    return near.select(
        "request_id", F.col("stop_rank").cast("int"), "stop_id", "stop_name", "distance_m",
        F.floor(F.col("distance_m") / 80).cast("int").alias("walk_minutes"),
    )


def venue_blocks(venues: DataFrame, side_deg: float) -> DataFrame:
    """Blocks of `side_deg` degrees with their middle, number of venues, and `spots`:
    the places in them with the number of venues at each."""
    spots = venues.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).groupBy("latitude", "longitude").agg(F.count("*").alias("n"))
    block = F.struct(F.floor(F.col("latitude") / side_deg).alias("y"), F.floor(F.col("longitude") / side_deg).alias("x"))
    return spots.groupBy(block.alias("block")).agg(
        F.sum("n").alias("n_block"), F.collect_list(F.struct(F.col("latitude").alias("v_lat"), F.col("longitude").alias("v_lng"), "n")).alias("spots")
    ).withColumn("b_lat", (F.col("block.y") + 0.5) * side_deg).withColumn("b_lng", (F.col("block.x") + 0.5) * side_deg)


def stop_venue_density(stops: DataFrame, open_venues: DataFrame, near_m: float = 500.0, far_m: float = 1500.0) -> DataFrame:
    """Per staged stop row, open venues within `near_m` and `far_m` (true radii).

    Identical stop rows get identical counts, so the counting runs once per
    distinct row and the result is expanded back by multiplicity. Venues are counted
    by small blocks: only those of a block that a circle cuts are measured one by one."""
    keys = ["stop_id", "stop_name", "latitude", "longitude"]
    s = stops.groupBy(*keys).agg(F.count(F.lit(1)).alias("_mult"))
    sb = s.select(*keys, F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lng"))
    # the more venues, the smaller the blocks, so that few venues lie in those on an edge
    side_m = 2 * far_m / max(open_venues.count(), 1) ** (1 / 3)
    blocks = venue_blocks(open_venues, lat_degrees_for(side_m))
    reach = 0.75 * side_m + 1  # no venue is farther from the middle of its block
    pairs = true_radius_pairs(
        blocks, sb, probe_lat="b_lat", probe_lng="b_lng", build_lat="s_lat", build_lng="s_lng", radius_m=far_m + reach, share_by="block",
    )
    middle = F.col("_middle")
    pairs = pairs.withColumn("_middle", cosine_law_m(F.col("s_lat"), F.col("s_lng"), F.col("b_lat"), F.col("b_lng"))).filter(middle <= far_m + reach)
    cut = (F.abs(middle - near_m) <= reach) | (F.abs(middle - far_m) <= reach)
    whole = F.array(F.struct(F.lit(None).cast("double").alias("v_lat"), F.lit(None).cast("double").alias("v_lng"), F.col("n_block").alias("n")))
    pairs = pairs.select(*keys, "s_lat", "s_lng", "_middle", F.inline(F.when(cut, F.col("spots")).otherwise(whole)))
    d = round_half_away(cosine_law_m(F.col("s_lat"), F.col("s_lng"), F.col("v_lat"), F.col("v_lng")), 2)
    counts = pairs.withColumn("_d", F.coalesce(d, middle)).groupBy(*keys).agg(
        F.sum(F.when(F.col("_d") <= near_m, F.col("n"))).alias("n_venues_500"),
        F.sum(F.when(F.col("_d") <= far_m, F.col("n"))).alias("n_venues_1500"),
    )
    j = join_null_safe(s, counts, keys, "left")
    j = j.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_mult").cast("int"))))
    return j.select(
        "stop_id", "stop_name",
        F.coalesce(F.col("n_venues_500"), F.lit(0)).cast("bigint").alias("n_venues_500"),
        F.coalesce(F.col("n_venues_1500"), F.lit(0)).cast("bigint").alias("n_venues_1500"),
    )


def duplicate_venue_candidates(venues: DataFrame, max_m: float = 50.0) -> DataFrame:
    """Pairs a < b of staged venues within `max_m` with strongly similar names."""
    a = venues.select(
        F.col("restaurant_id").alias("restaurant_id_a"), F.col("restaurant_name").alias("name_a"),
        F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lng"),
    )
    b = venues.select(
        F.col("restaurant_id").alias("restaurant_id_b"), F.col("restaurant_name").alias("name_b"),
        F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lng"),
    )
    pairs = true_radius_pairs(a, b, probe_lat="a_lat", probe_lng="a_lng", build_lat="b_lat", build_lng="b_lng", radius_m=max_m)
    pairs = pairs.filter(F.col("restaurant_id_a") < F.col("restaurant_id_b"))
    pairs = pairs.withColumn("distance_m", round_half_away(cosine_law_m(F.col("a_lat"), F.col("a_lng"), F.col("b_lat"), F.col("b_lng")), 2))
    pairs = pairs.filter(F.col("distance_m") <= max_m)
    na, nb = F.col("name_a"), F.col("name_b")
    lev = F.levenshtein(na, nb, 3)
    sim = (
        F.when(na == nb, 100)
        .when(na.contains(nb) | nb.contains(na), 90)
        .when((lev >= 0) & (lev <= 3), 80)
    )
    return pairs.withColumn("name_similarity", sim.cast("int")).filter(F.col("name_similarity").isNotNull()).select(
        "restaurant_id_a", "restaurant_id_b", "distance_m", "name_similarity"
    )


def venue_duplicate_clusters(venues: DataFrame, candidates: DataFrame) -> DataFrame:
    v = venues.select(F.col("restaurant_id").alias("id"))
    e = candidates.select(F.col("restaurant_id_a").alias("src"), F.col("restaurant_id_b").alias("dst"))
    comp = connected_components(v, e)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("restaurant_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def licence_venue_components(city1_matches: DataFrame) -> DataFrame:
    """Components of the venue-licence graph of matched first-city inspections."""
    edges = city1_matches.select("restaurant_id", "license_no").filter(F.col("license_no").isNotNull()).distinct()
    return _licence_components(edges.select(_node("0", "restaurant_id").alias("src"), _node("1", "license_no").alias("dst")))


def components_by_evidence(venues: DataFrame, licences: DataFrame) -> DataFrame:
    """The rows of `licence_venue_components` over all matches, without making them:
    venues and licences are linked with the evidence by which they match.
    licences: business columns and license_no."""
    v, b = match_evidence(venues, licences)
    evidence = _node("2", "evidence").alias("dst")
    edges = v.select(_node("0", "restaurant_id").alias("src"), evidence).unionByName(b.select(_node("1", "license_no").alias("src"), evidence))
    return _licence_components(edges.distinct())


def _node(kind: str, column: str) -> Column:
    """Venue ids ("0") sort before licence ids ("1") and evidence ("2"), so a
    component's smallest vertex is its smallest venue."""
    return F.concat(F.lit(kind), F.col(column))


def _licence_components(edges: DataFrame) -> DataFrame:
    checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint()
    comp = connected_components(edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))), edges)
    comp = comp.filter(~F.col("id").startswith("2")).select(
        F.when(F.col("id").startswith("0"), "venue").otherwise("licence").alias("node_type"),
        F.substring("id", 2, 1 << 30).alias("node_id"),
        F.substring("component", 2, 1 << 30).alias("component_id"),
    )
    sizes = comp.groupBy("component_id").agg(
        F.count(F.when(F.col("node_type") == "venue", 1)).alias("n_venues"),
        F.count(F.when(F.col("node_type") == "licence", 1)).alias("n_licences"),
    )
    return comp.join(sizes, "component_id").select("node_type", "node_id", "component_id", "n_venues", "n_licences")


def radius_filter_nearby(resolved: DataFrame, located: DataFrame, search_ready: DataFrame) -> DataFrame:
    """Search-ready venues within each 'near' request's radius of its centre."""
    r = resolved.filter(F.col("location_mode") == "include_nearby").join(
        located.select("request_id", F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lng")), "request_id"
    )
    c = r.select(
        "request_id",
        F.coalesce(F.col("user_point.latitude"), F.col("a_lat")).alias("c_lat"),
        F.coalesce(F.col("user_point.longitude"), F.col("a_lng")).alias("c_lng"),
        (F.col("radius_miles") * F.lit(METRES_PER_MILE)).alias("_radius"),
    )
    v = search_ready.select("restaurant_id", F.col("_lat").alias("v_lat"), F.col("_lng").alias("v_lng"))
    pairs = radius_pairs(v, c, probe_lat="v_lat", probe_lng="v_lng", centre_lat="c_lat", centre_lng="c_lng", radius_m=F.col("_radius"))
    return pairs.filter(F.col("distance_m") <= F.col("_radius")).select("request_id", "restaurant_id", "distance_m")
