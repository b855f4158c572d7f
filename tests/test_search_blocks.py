"""Blocked top-k search equals brute force on skewed made-up venues."""

import random

from pyspark.sql import functions as F

from venuescope.plans import search


def _venues(spark):
    # made-up venues: a third share one cuisine; flags are rare or common; some scores tie or are NULL
    rnd = random.Random(11)
    rows = []
    for i in range(900):
        cuisine = "pizza" if i % 3 == 0 else rnd.choice(["thai", "sushi", "tacos", None])
        city = rnd.choice(["boston", "cambridge", "somerville"])
        nbhd = rnd.choice(["back bay", "north end", "south end", "central square", "unknown"])
        mask = 0
        for bit in range(14):
            if rnd.random() < (0.02 if bit in (12, 13) else 0.4):
                mask |= 1 << bit
        score = None if i % 97 == 0 else float(rnd.randint(0, 40))
        rows.append((f"v{i:04d}", score, rnd.randint(0, 4), cuisine, city, nbhd, rnd.random() < 0.5, mask))
    schema = ("restaurant_id string, overall_score double, price_level int, v_cuisine string, v_city string, "
              "v_nbhd string, v_open boolean, v_mask long")
    return spark.createDataFrame(rows, schema)


def _signatures(spark):
    rows = [
        ("pizza", "none", None, None, False, 0),
        (None, "include_strict", "back", 2, False, 0),
        (None, "exclude", "boston", None, True, 0),
        (None, "none", None, None, False, (1 << 12) | (1 << 3)),
        (None, "none", None, 1, True, 1 << 13),
        ("thai", "include_strict", "cambridge", 3, False, 1 << 5),
        ("nothing", "none", None, None, False, 0),
        (None, "none", None, -1, False, 0),
    ]
    return spark.createDataFrame(
        rows, "s_cuisine string, s_mode string, s_place string, s_price int, s_open boolean, s_mask long"
    )


def _brute(v, s, k):
    out = {}
    for sig in s:
        ok = []
        for r in v:
            if sig.s_cuisine is not None and r.v_cuisine != sig.s_cuisine:
                continue
            place = sig.s_place
            pm = place is not None and (r.v_city == place or r.v_nbhd.startswith(place))
            if sig.s_mode == "include_strict" and not pm:
                continue
            if sig.s_mode == "exclude" and pm:
                continue
            if sig.s_price is not None and not (r.price_level <= sig.s_price or r.price_level == 0):
                continue
            if r.v_mask & sig.s_mask != sig.s_mask:
                continue
            if sig.s_open and not r.v_open:
                continue
            ok.append(r)
        ok.sort(key=lambda r: (r.overall_score is None, -(r.overall_score or 0), r.restaurant_id))
        out[tuple(sig)] = [r.restaurant_id for r in ok[:k]]
    return out


def test_blocked_top_k_equals_brute_force(spark):
    v, s = _venues(spark), _signatures(spark)
    got = search.blocked_top_k(s, v, 20, slice_size=8)
    rows = got.orderBy(F.col("overall_score").desc_nulls_last(), "restaurant_id").collect()
    per = {}
    for r in rows:
        key = (r.s_cuisine, r.s_mode, r.s_place, r.s_price, r.s_open, r.s_mask)
        per.setdefault(key, []).append(r.restaurant_id)
    exp = _brute(v.collect(), s.collect(), 20)
    for key, ids in exp.items():
        assert per.get(key, []) == ids, key
