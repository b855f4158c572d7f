"""Approximate aggregates stay inside their stated error bounds."""

import math

from pyspark.sql import functions as F

from venuescope import jobs


def test_distinct_estimates_within_five_percent(spark, sf_small):
    got = jobs.approx_distinct_violations(spark, sf_small)
    staged = jobs.stage_health_inspections(spark, sf_small)
    exact = staged.groupBy("postal_code").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("violation_code").alias("c"), F.countDistinct("license_no").alias("l")
    )
    j = got.join(exact, "postal_code").collect()
    assert len(j) == exact.count()
    for r in j:
        assert r.n_rows == r.n
        assert abs(r.approx_codes - r.c) <= 0.05 * r.c
        assert abs(r.approx_licences - r.l) <= 0.05 * r.l


def test_score_quantiles_within_rank_error(spark, sf_small):
    got = {r.neighborhood: r for r in jobs.approx_score_quantiles(spark, sf_small).collect()}
    scores = jobs.restaurant_scores(spark, sf_small).join(
        jobs.stage_restaurants(spark, sf_small).select("restaurant_id", "neighborhood"), "restaurant_id"
    )
    groups = {}
    for r in scores.collect():
        groups.setdefault(r.neighborhood, []).append(r.overall_score)
    assert set(groups) == set(got)
    for nb, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[nb].n == n
        for q, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")]:
            v = getattr(got[nb], col)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(q * n)
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)
