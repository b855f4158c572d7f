"""Physical plan shapes: no pairwise joins, map-side top-k, pushed filters,
pruned scans."""

import pytest
from pyspark.sql import functions as F

from venuescope import jobs
from venuescope.plans import evidence, resolution, rollups, staging
from venuescope.plans.layers import Layers
from venuescope.plans.rollups import transit_access
from venuescope.sources.tables import RawTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["transit", "city1_matches", "city2_matches", "zone_assignment", "request_areas"])
def test_no_pairwise_joins_in_layers(spark, sf_small, name):
    plan = _plan(getattr(Layers(spark, sf_small), name))  # not materialised: the plan down to the raw tables
    assert "Join" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["stop_venue_density", "duplicate_venue_candidates", "radius_filter_nearby", "name_search", "recommend_funnel_counts"])
def test_no_pairwise_joins(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_latest_snapshot_is_cut_before_the_shuffle(spark, sf_small):
    raw = RawTables(spark, sf_small)
    plan = _plan(staging.stage_restaurants(raw.restaurants))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_staging_filters_reach_the_scan_and_columns_are_pruned(spark, sf_small):
    raw = RawTables(spark, sf_small)
    stops = staging.stage_transit_stops(raw.transit_stops)
    text = stops._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(stop_id), IsNotNull(stop_name), IsNotNull(latitude), IsNotNull(longitude)" in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    read_cols = scan.split("FileScan parquet [")[1].split("]")[0]
    assert "platform_name" not in read_cols and "zone_id" not in read_cols and "stop_id" in read_cols


def test_grid_join_is_an_equi_join_on_cells(spark, sf_small):
    raw = RawTables(spark, sf_small)
    venues = staging.open_restaurants(staging.stage_restaurants(raw.restaurants))
    plan = _plan(transit_access(venues, staging.stage_transit_stops(raw.transit_stops)))
    assert "_cy" in plan and "_cx" in plan and ("HashJoin" in plan or "SortMergeJoin" in plan)


def _above_the_pairs(df) -> str:
    """The plan's steps after the topmost join, which makes the pairs."""
    lines = _plan(df).split("== Initial Plan ==")[-1].splitlines()
    return "\n".join(lines[: next(i for i, line in enumerate(lines) if "Join" in line)])


@pytest.mark.parametrize("name", ["transit", "nearest_stops", "city1_matches", "unified"])
def test_pairs_are_not_shuffled(spark, sf_small, name):
    steps = _above_the_pairs(getattr(Layers(spark, sf_small), name))
    assert "Exchange" not in steps


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_best_inspections_equal_those_of_all_matches(spark, request, folder):
    layers = Layers(spark, request.getfixturevalue(folder))
    every = resolution.unify_inspections(layers.city1_matches, layers.city2_matches)
    best = layers.unified.select(*resolution.UNIFIED_COLUMNS)
    assert best.count() == every.count() > 0
    assert best.exceptAll(every).count() == 0


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_shared_evidence_gives_the_rollup_of_all_matches(spark, request, folder):
    layers = Layers(spark, request.getfixturevalue(folder))
    every = rollups.inspection_aggregates(layers.open_venues, layers.unified)
    assert layers.aggregates.count() == every.count() > 0
    assert layers.aggregates.exceptAll(every).count() == 0


def test_venues_that_share_a_word_share_their_findings(spark):
    # made up: 40 venues and 50 businesses of one postal code, all named after the harbor
    venues = spark.sql(
        "select 'v' || id restaurant_id, 'HARBOR CAFE ' || id restaurant_name, id || ' Pier' street_address, 'Boston' city, '02110' postal_code from range(40)"
    )
    rows = spark.sql(
        "select 'i' || id inspection_id, 'HARBOR BAR ' || id business_name, 'L' || id license_no, date'2026-11-01' - int(id) inspection_date, "
        "'PASS' inspection_result, 'C1' violation_code, 'HIGH' violation_severity, 3 violation_severity_score, id || ' Quay' street_address, "
        "'Boston' city, '02110' postal_code from range(50)"
    ).withColumn("days_since_inspection", F.lit(30)).withColumn("data_source", F.lit("BOSTON")).withColumn("w", F.lit("HARBOR"))
    shared = evidence.shared_findings(evidence.with_shared_evidence(venues, rows), rows)
    assert shared.count() == 50


def test_venues_of_one_name_share_its_findings(spark):
    # made up: 40 branches of a chain and their 50 licences, all in one postal code
    venues = spark.sql("select 'v' || id restaurant_id, 'HARBOR CO' restaurant_name, id || ' Pier' street_address, 'Boston' city, '02110' postal_code from range(40)")
    rows = spark.sql(
        "select 'i' || id inspection_id, 'HARBOR CO' business_name, date'2026-11-01' - int(id) inspection_date, 30 days_since_inspection, 'BOSTON' data_source, "
        "'PASS' inspection_result, 'C1' violation_code, 'HIGH' violation_severity, 3 violation_severity_score, id || ' Quay' street_address, "
        "'Boston' city, '02110' postal_code, 'HARBOR' w from range(50)"
    )
    own = evidence.own_targets(evidence.with_shared_evidence(venues, rows), evidence.businesses(rows))
    assert evidence.best_findings(rows, own).count() == 50


def test_coverage_needs_no_table_of_matches(spark, sf_small, monkeypatch):
    every = Layers(spark, sf_small).unified.select("restaurant_id", "data_source").distinct()
    monkeypatch.setattr(resolution, "unified_inspections", None)
    covered = Layers(spark, sf_small).rollup
    for source, flag in (("BOSTON", "in_first_city"), ("CAMBRIDGE", "in_second_city")):
        found = {r[0] for r in covered.filter(flag).select("restaurant_id").collect()}
        open_ids = Layers(spark, sf_small).open_venues.select("restaurant_id")
        expected = every.filter(F.col("data_source") == source).join(open_ids, "restaurant_id")
        assert found == {r[0] for r in expected.select("restaurant_id").collect()} != set()


def test_establishments_are_compared_once_for_all_their_violations(spark, sf_small, monkeypatch):
    sides, pairs_of = [], resolution.grid_pairs
    monkeypatch.setattr(resolution, "grid_pairs", lambda v, c, **how: sides.append(c) or pairs_of(v, c, **how))
    layers = Layers(spark, sf_small)
    assert layers.city2_matches.count() > 0
    assert sides[0].count() == layers.cases.select("establishment_name", "latitude", "longitude").distinct().count() < layers.cases.count()
