"""Pros and cons follow the ratings, also those not used to find them."""

import random

from venuescope.plans import reviews as rv


def _reviews(noise, n):
    """Made-up reviews: some phrases stand mostly in good ones, some in bad ones."""
    good, bad, any_ = ["friendly staff", "crisp crust"], ["sticky tables", "rude host"], ["corner table", "the menu", "on monday"]
    rows = []
    for k in range(n):
        rating = float(noise.choice([1, 2, 3, 4, 5, 5]))
        own = good if rating + noise.choice([-1, 0, 0, 1]) > 3 else bad
        text = ". ".join(noise.sample(own + any_, 3)) + "!"
        rows.append((f"r{k}", f"v{k % 9}", rating, text))
    return rows


SCHEMA = "review_id string, restaurant_id string, rating double, review_text string"


def test_held_out_ratings_confirm_the_phrases(spark):
    noise = random.Random(5)
    odd = [("a", "v0", 0.0, "sticky tables"), ("b", "v0", 5.0, None), ("c", "quiet", 5.0, ""), ("d", "quiet", 4.0, "Yes")]
    venues = spark.createDataFrame([(f"v{k}",) for k in range(9)] + [("quiet",), ("new",)], "restaurant_id string")
    found = {r.restaurant_id: r for r in rv.review_pros_cons(venues, spark.createDataFrame(_reviews(noise, 900) + odd, SCHEMA)).collect()}
    assert found["quiet"].pros == found["new"].pros == found["new"].cons == []
    held_out = _reviews(noise, 900)

    def mean(phrases, venue):
        ratings = [r[2] for r in held_out if r[1] == venue and any(p in r[3] for p in phrases)]
        return sum(ratings) / len(ratings)

    for venue in (f"v{k}" for k in range(9)):
        assert set(found[venue].pros[:2]) == {"friendly staff", "crisp crust"} and set(found[venue].cons) == {"sticky tables", "rude host"}
        assert mean(found[venue].pros[:2], venue) > mean(found[venue].cons, venue) + 1


def test_phrases_stay_within_a_clause(spark):
    rows = spark.createDataFrame([("r", "v", 5.0, "Great food, slow bar.\nGreat food at 5"), ("s", "v", 1.0, "")], SCHEMA)
    assert sorted(r.phrase for r in rv.review_phrases(rows).collect()) == ["great food", "slow bar"]
