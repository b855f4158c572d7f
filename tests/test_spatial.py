"""Grid, radius and nearest-k joins against brute force on made-up points."""

import math
import random

from pyspark.sql import functions as F

from venuescope.functions.geo import haversine_m
from venuescope.operators.spatial import grid_pairs, nearest_k, radius_pairs, strict_box, true_radius_pairs
from venuescope.plans import spatial_reports


def _points(spark, n, seed, name, lat0=42.35, lng0=-71.07, spread=0.05):
    rnd = random.Random(seed)
    rows = [(f"{name}{i}", lat0 + rnd.uniform(-spread, spread), lng0 + rnd.uniform(-spread, spread)) for i in range(n)]
    rows += [(f"{name}_null", None, -71.0), (f"{name}_far", 60.0, 10.0)]
    return spark.createDataFrame(rows, f"{name}_id string, {name}_lat double, {name}_lng double")


def _hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(h))


def test_grid_pairs_equal_the_box_cross_join(spark):
    a, b = _points(spark, 300, 1, "a"), _points(spark, 200, 2, "b")
    half = 0.015
    got = grid_pairs(a, b, probe_lat="a_lat", probe_lng="a_lng", build_lat="b_lat", build_lng="b_lng",
                     lat_half_deg=half, lng_half_deg=half)
    got = got.filter(strict_box(F.col("a_lat"), F.col("a_lng"), F.col("b_lat"), F.col("b_lng"), half))
    exp = a.crossJoin(b).filter(strict_box(F.col("a_lat"), F.col("a_lng"), F.col("b_lat"), F.col("b_lng"), half))
    key = ["a_id", "b_id"]
    assert sorted(got.select(*key).collect()) == sorted(exp.select(*key).collect())
    assert got.count() == got.select(*key).distinct().count()


def test_true_radius_pairs_find_every_pair_within_the_radius(spark):
    a, b = _points(spark, 300, 3, "a"), _points(spark, 200, 4, "b")
    r = 1500.0
    got = true_radius_pairs(a, b, probe_lat="a_lat", probe_lng="a_lng", build_lat="b_lat", build_lng="b_lng", radius_m=r)
    got = got.filter(haversine_m(F.col("a_lat"), F.col("a_lng"), F.col("b_lat"), F.col("b_lng")) <= r)
    exp = a.crossJoin(b).filter(haversine_m(F.col("a_lat"), F.col("a_lng"), F.col("b_lat"), F.col("b_lng")) <= r)
    assert sorted(got.select("a_id", "b_id").collect()) == sorted(exp.select("a_id", "b_id").collect())


def test_radius_pairs_with_per_centre_radii(spark):
    pts = _points(spark, 400, 5, "p")
    rnd = random.Random(6)
    centres = spark.createDataFrame(
        [(f"c{i}", 42.35 + rnd.uniform(-0.04, 0.04), -71.07 + rnd.uniform(-0.04, 0.04), rnd.choice([50.0, 700.0, 2400.0, 9000.0]))
         for i in range(30)],
        "c_id string, c_lat double, c_lng double, radius double",
    )
    got = radius_pairs(pts, centres, probe_lat="p_lat", probe_lng="p_lng", centre_lat="c_lat", centre_lng="c_lng",
                       radius_m=F.col("radius")).filter(F.col("distance_m") <= F.col("radius"))
    exp = pts.crossJoin(centres).filter(
        haversine_m(F.col("p_lat"), F.col("p_lng"), F.col("c_lat"), F.col("c_lng")) <= F.col("radius")
    )
    assert sorted(got.select("p_id", "c_id").collect()) == sorted(exp.select("p_id", "c_id").collect())


def test_nearest_k_matches_brute_force(spark):
    pts = _points(spark, 60, 7, "u", spread=0.3)
    tg = _points(spark, 40, 8, "t", spread=0.02)
    got = nearest_k(pts, tg, point_key="u_id", point_lat="u_lat", point_lng="u_lng", target_lat="t_lat",
                    target_lng="t_lng", k=3, order_tail=[F.col("t_id").asc()], start_m=200.0)
    got = {(r.u_id, r.rank): r.t_id for r in got.collect()}
    tl = [r for r in tg.collect() if r.t_lat is not None]
    for p in pts.collect():
        if p.u_lat is None:
            assert not any(k[0] == p.u_id for k in got)
            continue
        order = sorted(tl, key=lambda t: (_hav(p.u_lat, p.u_lng, t.t_lat, t.t_lng), t.t_id))[:3]
        for i, t in enumerate(order, start=1):
            assert got[(p.u_id, i)] == t.t_id


def test_exact_radius_transit_access_keeps_what_the_box_clips(spark, sf_small):
    from venuescope.plans import staging
    from venuescope.plans.rollups import transit_access
    from venuescope.sources.tables import RawTables

    raw = RawTables(spark, sf_small)
    venues = staging.open_restaurants(staging.stage_restaurants(raw.restaurants))
    stops = staging.stage_transit_stops(raw.transit_stops)
    box = {(r.restaurant_id, r.stop_id, r.stop_name) for r in transit_access(venues, stops).collect()}
    exact = transit_access(venues, stops, exact_radius=True).collect()
    keys = {(r.restaurant_id, r.stop_id, r.stop_name) for r in exact}
    assert box <= keys and len(keys) > len(box)
    assert max(r.distance_meters for r in exact) <= 1500


def test_nearest_k_meets_few_targets_in_a_crowd(spark, monkeypatch):
    from venuescope.operators import spatial

    met, pairs_of = [], spatial.true_radius_pairs

    def counted(*args, **kwargs):
        pairs = pairs_of(*args, **kwargs)
        met.append(pairs.count())
        return pairs

    monkeypatch.setattr(spatial, "true_radius_pairs", counted)
    points = spark.createDataFrame([(i, 42.36 + i * 1e-4, -71.06) for i in range(20)], "p long, p_lat double, p_lng double")
    targets = spark.createDataFrame([(i, 42.355 + i * 2e-5, -71.06) for i in range(600)], "t long, t_lat double, t_lng double")
    got = spatial.nearest_k(
        points, targets, point_key="p", point_lat="p_lat", point_lng="p_lng", target_lat="t_lat", target_lng="t_lng", k=3,
        order_tail=[F.col("t").asc()],
    )
    assert {(r.p, r.t) for r in got.collect() if r["rank"] == 1} == {(i, 250 + 5 * i) for i in range(20)}
    assert sum(met) < 20 * 600 / 10


def test_nearest_stops_are_found_without_pairing_all_stops(spark, monkeypatch):
    from venuescope.plans import rollups

    met, access = [], rollups.transit_access

    def counted(*args):
        pairs = access(*args)
        met.append(pairs.count())
        return pairs

    # made up: a line of 3,000 stops with 20 venues on it and one venue far from all
    stops = spark.range(3000).selectExpr("'s' || id stop_id", "'Stop' stop_name", "true is_wheelchair_accessible", "42.35 + id * 4e-6 latitude", "-71.06D longitude")
    venues = spark.range(21).selectExpr("'v' || id restaurant_id", "if(id = 20, 42.371, 42.351 + id * 5e-4) latitude", "-71.06D longitude")
    every = rollups.nearest_stops(access(venues, stops))
    monkeypatch.setattr(rollups, "transit_access", counted)
    got = rollups.search_nearest_stops(venues, stops)
    assert got.count() == every.count() == 210 and got.exceptAll(every).count() == 0
    assert sum(met) < 21 * 3000 / 3


def test_stop_density_counts_crowded_blocks_as_a_whole(spark, monkeypatch):
    venues = spark.sql("select 42.3 + (id % 60) * 0.0003 latitude, -71.1 + floor(id / 60) * 0.0004 longitude from range(3600)")
    stops = spark.sql("select 's' || id stop_id, 'Stop' stop_name, 42.3 + id * 0.002 latitude, -71.095 + id * 0.001 longitude from range(8)")
    sides, pairs_of = [], spatial_reports.true_radius_pairs
    monkeypatch.setattr(spatial_reports, "true_radius_pairs", lambda probe, build, **how: sides.append(probe) or pairs_of(probe, build, **how))
    got = {r.stop_id: (r.n_venues_500, r.n_venues_1500) for r in spatial_reports.stop_venue_density(stops, venues).collect()}
    places = [(r.latitude, r.longitude) for r in venues.collect()]
    for s in stops.collect():
        a = math.radians(s.latitude)
        away = [
            6371000 * math.acos(min(1.0, math.sin(a) * math.sin(math.radians(y)) + math.cos(a) * math.cos(math.radians(y)) * math.cos(math.radians(x - s.longitude))))
            for y, x in places
        ]
        assert got[s.stop_id] == (sum(round(d, 2) <= 500 for d in away), sum(round(d, 2) <= 1500 for d in away))
    assert sides[0].count() < len(places) / 10
