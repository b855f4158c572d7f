"""Master records keep every listing once and the best known values."""

import tempfile

import pytest
from pyspark.sql import functions as F

from venuescope import jobs
from venuescope.plans import directory, resolution
from venuescope.plans.layers import Layers


def _master(members):
    members = sorted(members, key=lambda v: (v.is_closed, -v.review_count, v.loaded_at is None, -(v.loaded_at.timestamp() if v.loaded_at else 0), v.restaurant_id))

    def known(column):
        return next((v[column] for v in members if v[column] not in directory.UNKNOWN[column]), members[0][column])

    first = members[0]
    return {
        "member_ids": sorted(v.restaurant_id for v in members), "restaurant_name": first.restaurant_name, "latitude": first.latitude,
        "longitude": first.longitude, **{c: known(c) for c in directory.UNKNOWN}, "review_count": max(v.review_count for v in members),
        "is_closed": all(v.is_closed for v in members),
    }


def test_masters_against_a_plain_version(spark, odd_dir):
    path = f"{tempfile.mkdtemp(prefix='venuescope-master-')}/t"
    venues = {v.restaurant_id: v for v in jobs.stage_restaurants(spark, odd_dir).collect()}
    # besides the true duplicates, unrelated venues are merged, so that values differ
    some = sorted(venues)
    clusters = spark.createDataFrame([(v, some[k - k % 3]) for k, v in enumerate(some)], "restaurant_id string, cluster_id string")
    masters = directory.write_venue_master(Layers.shared(spark, odd_dir).venues, clusters, path)
    found = {r.master_id: {k: v for k, v in r.asDict().items() if k != "master_id"} for r in masters.collect()}
    assert found == {some[k]: _master([venues[v] for v in some[k : k + 3]]) for k in range(0, len(some), 3)}
    assert spark.read.parquet(f"{path}/crosswalk").count() == len(venues)
    with pytest.raises(ValueError):
        directory.write_venue_master(Layers.shared(spark, odd_dir).venues, clusters.limit(5), path)


def test_every_licence_is_in_the_directory(spark, sf_small):
    rows = jobs.establishment_directory(spark, sf_small).collect()
    staged = {r.license_no for r in jobs.stage_health_inspections(spark, sf_small).select("license_no").distinct().collect()}
    assert {x for r in rows for x in r.licences} == staged
    assert len({(r.kind, r.establishment_id) for r in rows}) == len(rows)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_licences_of_venues_are_those_of_all_matches(spark, request, folder):
    layers = Layers.shared(spark, request.getfixturevalue(folder))
    every = {}
    for r in layers.city1_matches.select("restaurant_id", "license_no").distinct().collect():
        every.setdefault(r.restaurant_id, []).append(r.license_no)
    rows = jobs.establishment_directory(spark, layers.base_dir).filter("kind = 'venue'").collect()
    assert {r.establishment_id: r.licences for r in rows if r.licences} == {v: sorted(found) for v, found in every.items()} != {}


def test_lists_of_licences_are_made_where_the_matches_arise(spark, sf_small):
    layers = Layers.shared(spark, sf_small)
    licences = resolution.inspected_licences(layers.inspections, layers.as_of).withColumn("categories", F.array(F.lit("Food Service")))
    plan = resolution.licences_of_venues(layers.venues, licences)._jdf.queryExecution().executedPlan().toString()
    above = plan.split("== Initial Plan ==")[-1].split("Join")[0]
    assert "Aggregate" in above and "Exchange" not in above
