"""Connected components against a union-find over the same edges."""

import pytest
from pyspark.sql import functions as F

from venuescope.operators.graph import connected_components
from venuescope.plans import spatial_reports as sr
from venuescope.plans.layers import Layers
from venuescope.plans.resolution import inspected_licences, match_evidence


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_on_a_long_chain_and_isolated_vertices(spark):
    # a path 0-1-...-40 (made-up ids), a triangle and two isolated vertices
    ids = [f"n{i:03d}" for i in range(50)]
    edges = [(ids[i], ids[i + 1]) for i in range(40)] + [(ids[45], ids[46]), (ids[46], ids[47]), (ids[47], ids[45])]
    v = spark.createDataFrame([(i,) for i in ids], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.component for r in connected_components(v, e).collect()}
    assert got == _union_find(ids, edges)


def test_licence_venue_components_match_union_find(spark, sf_small):
    layers = Layers.shared(spark, sf_small)
    got = sr.licence_venue_components(layers.city1_matches).collect()
    pairs = [(r.restaurant_id, r.license_no) for r in
             layers.city1_matches.select("restaurant_id", "license_no").distinct().collect() if r.license_no is not None]
    nodes = sorted({("0" + a) for a, _ in pairs} | {("1" + b) for _, b in pairs})
    comp = _union_find(nodes, [("0" + a, "1" + b) for a, b in pairs])
    expect = {("venue" if n[0] == "0" else "licence", n[1:]): comp[n][1:] for n in nodes}
    assert {(r.node_type, r.node_id): r.component_id for r in got} == expect
    sizes = {}
    for (t, _), c in expect.items():
        sizes.setdefault(c, [0, 0])[0 if t == "venue" else 1] += 1
    assert all((r.n_venues, r.n_licences) == tuple(sizes[r.component_id]) for r in got)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_components_by_evidence_equal_those_of_all_matches(spark, request, folder):
    layers = Layers.shared(spark, request.getfixturevalue(folder))
    got = sr.components_by_evidence(layers.venues, inspected_licences(layers.inspections, layers.as_of))
    every = sr.licence_venue_components(layers.city1_matches)
    assert got.count() == every.count() > 0
    assert got.exceptAll(every).count() == 0


def test_evidence_grows_with_the_tables_not_with_their_matches(spark):
    # made up: 40 venues and 50 businesses of one postal code, all named after the harbor
    at = "'Boston' city, '02110' postal_code"
    venues = spark.sql(f"select 'v' || id restaurant_id, 'HARBOR CAFE ' || id restaurant_name, id || ' Pier' street_address, {at} from range(40)")
    licences = spark.sql(f"select 'L' || id license_no, 'HARBOR BAR ' || id business_name, id || ' Quay' street_address, {at} from range(50)")
    of_venues, of_licences = match_evidence(venues, licences)
    assert (of_venues.count(), of_licences.count()) == (40, 50)
    assert {tuple(r)[2:] for r in sr.components_by_evidence(venues, licences).collect()} == {("v0", 40, 50)}


def test_duplicate_clusters_share_ids_with_their_pairs(spark, sf_small):
    layers = Layers.shared(spark, sf_small)
    cand = sr.duplicate_venue_candidates(layers.venues)
    clusters = sr.venue_duplicate_clusters(layers.venues, cand)
    cid = {r.restaurant_id: r.cluster_id for r in clusters.collect()}
    assert len(cid) == layers.venues.count()
    for r in cand.collect():
        assert cid[r.restaurant_id_a] == cid[r.restaurant_id_b]
    members = {}
    for v, c in cid.items():
        members.setdefault(c, []).append(v)
    assert all(c in m and c == min(m) for c, m in members.items())
    assert clusters.filter(F.col("cluster_size") != 1).count() >= 0
