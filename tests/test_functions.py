"""Every branch of the column rules, on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from venuescope.functions import scores as S
from venuescope.functions import text as T
from venuescope.functions.geo import cosine_law_m, haversine_m
from venuescope.functions.numeric import round_half_away
from venuescope.plans.staging import code_severity, inspection_result


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_postal_code_branches(spark):
    rows = [(None,), ("",), ("  ",), ("2134",), (" 2134 ",), ("02134-1234",), ("02134",), (" 02134",), ("ABCDE",), ("123",)]
    got = _one(spark, T.postal_code(F.col("z")), rows, "z string")
    assert got == ["00000", "00000", "00000", "02134", "02134", "02134", "02134", "02134", "99999", "99999"]


def test_price_level_and_names(spark):
    got = _one(spark, T.price_level(F.col("p")), [("$",), ("$$$$",), ("",), (None,), ("$$$$$",)], "p string")
    assert got == [1, 4, 0, 0, 0]
    names = _one(spark, T.collapse_upper(F.col("n"), "UNKNOWN"), [("  a \t b  ",), (None,)], "n string")
    assert names == ["A B", "UNKNOWN"]


def test_mdy_dates_accept_one_or_two_digits_only(spark):
    rows = [("1/5/2024",), ("01/05/2024",), ("13/45/2024",), ("2024-01-05",), ("",), (None,), ("2/30/2024",)]
    got = _one(spark, T.parse_mdy(F.col("d")), rows, "d string")
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None, None]


def test_result_and_severity_rules(spark):
    rows = [("HE_Pass",), ("passed",), ("HE_Fail",), ("Conditional Pass",), (None,), ("HE_Filed",)]
    assert _one(spark, inspection_result(F.col("r")), rows, "r string") == [
        "PASS", "PASS", "FAIL", "CONDITIONAL", "NO_RESULT", "OTHER"]
    label, score = code_severity(F.col("c"))
    rows = [("4.602.13",), ("5.1",), ("8.0",), ("MISC",), (None,), (" 2.1",), ("10.2",)]
    assert _one(spark, label, rows, "c string") == ["HIGH", "MEDIUM", "LOW", "MEDIUM", "MEDIUM", "MEDIUM", "MEDIUM"]
    assert _one(spark, score, rows, "c string") == [10, 5, 2, 5, 5, 5, 5]


def test_safety_score_branches(spark):
    schema = "has boolean, n long, d int, p double, c long, v long, r double"
    rows = [
        (False, None, None, None, None, None, 4.6),  # no rollup: rating proxy
        (False, None, None, None, None, None, 3.0),
        (True, 0, None, -1.0, 0, 0, 4.0),  # no inspections
        (True, 5, 465, 80.0, 1, 10, 4.0),  # stale: 40 - 10
        (True, 5, 900, 80.0, 1, 10, 4.0),  # very stale: floored at 0
        (True, 5, 30, 100.0, 0, 0, 4.0),  # 70 + 30
        (True, 5, 30, 0.0, 30, 50, 4.0),  # clamped at 0
    ]
    expr = S.safety_score(F.col("has"), F.col("n"), F.col("d"), F.col("p"), F.col("c"), F.col("v"), F.col("r"))
    assert _one(spark, expr, rows, schema) == [70.0, 40.0, 50.0, 30.0, 0.0, 100.0, 0.0]


def test_access_popularity_value(spark):
    acc = _one(spark, S.accessibility_score(F.col("d"), F.col("k")), [(None, 0), (150.0, 10), (600.0, 0), (5000.0, 1)],
               "d double, k long")
    assert acc == pytest.approx([0.0, 76.0, 39.0, 25.6])
    pop = _one(spark, S.popularity_score(F.col("r"), F.col("n")), [(5.0, 0), (5.0, 600), (4.0, 50), (1.0, 150)],
               "r double, n int")
    assert pop == pytest.approx([0.0, 100.0, 60.0, 36.0])
    val = _one(spark, S.value_score(F.col("p"), F.col("r")), [(0, 5.0), (None, 1.0), (1, 5.0), (4, 2.0)], "p int, r double")
    assert val == pytest.approx([50.0, 50.0, 90.0, 15.0])


def test_tiers_include_the_limited_data_branch(spark):
    rows = [(85.0, "NO_INSPECTIONS"), (85.0, "LIMITED_DATA"), (60.0, "SUFFICIENT_DATA"), (40.0, "X"), (39.99, "X")]
    got = _one(spark, S.recommendation_tier(F.col("s"), F.col("q")), rows, "s double, q string")
    assert got == ["RECOMMENDED_LIMITED_DATA", "HIGHLY_RECOMMENDED", "RECOMMENDED", "AVERAGE", "BELOW_AVERAGE"]
    q = _one(spark, S.data_quality(F.col("h"), F.col("n")), [(False, None), (True, 0), (True, 2), (True, 3)], "h boolean, n long")
    assert q == ["NO_INSPECTION_DATA", "NO_INSPECTIONS", "LIMITED_DATA", "SUFFICIENT_DATA"]


def test_distances_are_null_safe_and_agree(spark):
    rows = [(42.35, -71.06, 42.36, -71.05), (42.35, None, 42.36, -71.05), (42.35, -71.06, 42.35, -71.06)]
    schema = "a double, b double, c double, d double"
    law = _one(spark, cosine_law_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")), rows, schema)
    hav = _one(spark, haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")), rows, schema)
    assert law[1] is None and hav[1] is None
    assert law[2] == 0.0 and hav[2] == 0.0
    assert abs(law[0] - hav[0]) < 0.01 and 1300 < hav[0] < 1450


def test_rounding_is_decimal_like(spark):
    rows = [(0.35 * 78.5 + 0.15 * 24.0 + 0.35 * 42.0 + 0.15 * 70.0,), (2.5,), (-2.5,), (1.005,)]
    assert _one(spark, round_half_away(F.col("x"), 2), rows, "x double")[1:3] == [2.5, -2.5]
    assert _one(spark, round_half_away(F.col("x"), 0), rows, "x double")[1:3] == [3.0, -3.0]


def test_dashboard_sentinel_option(spark, sf_small):
    from venuescope.plans.layers import Layers
    from venuescope.plans.marts import safety_dashboard

    layers = Layers.shared(spark, sf_small)
    plain = {r.restaurant_id: r for r in safety_dashboard(layers.dimension, layers.aggregates).collect()}
    strict = {r.restaurant_id: r for r in safety_dashboard(layers.dimension, layers.aggregates, sentinels_as_null=True).collect()}
    no_recent = {r.restaurant_id for r in layers.aggregates.filter("recent_pass_rate = -1 AND pass_rate > 20").collect()}
    assert no_recent
    assert all(plain[v].performance_trend == "DECLINING" for v in no_recent)
    assert all(strict[v].performance_trend == "STABLE" for v in no_recent)
    assert sum(r.requires_attention for r in strict.values()) <= sum(r.requires_attention for r in plain.values())


def test_placeholder_streets_can_be_excluded_from_matching(spark, sf_small):
    from venuescope.plans.layers import Layers
    from venuescope.plans.resolution import match_health_inspections

    layers = Layers.shared(spark, sf_small)
    plain = match_health_inspections(layers.venues, layers.inspections, layers.as_of)
    strict = match_health_inspections(layers.venues, layers.inspections, layers.as_of, skip_placeholders=True)
    key = ["restaurant_id", "inspection_id"]
    p = {tuple(r) for r in plain.select(*key).collect()}
    s = {tuple(r) for r in strict.select(*key).collect()}
    assert s <= p and len(s) < len(p)
    v = layers.venues.select("restaurant_id", F.col("street_address").alias("vs"))
    j = strict.join(v, "restaurant_id").filter((F.col("match_confidence") == 90) & (F.col("vs") == "NO_ADDRESS"))
    assert j.count() == 0
