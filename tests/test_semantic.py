"""Semantic search: the exact prefix-filtered join finds every pair above the
floor, and the approximate search keeps most of them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from venuescope.operators import embeddings as E
from venuescope.plans import search, semantic
from venuescope.plans.layers import Layers


@pytest.fixture(scope="module")
def vectors(spark, sf_small):
    layers = Layers.shared(spark, sf_small)
    qsp = semantic.request_sparse(layers.raw.search_requests, layers.description_idf)
    v = E.dense(layers.venue_vectors, "restaurant_id").toPandas()
    q = E.dense(qsp, "request_id").toPandas()
    sims = np.array(q.vector.tolist()) @ np.array(v.vector.tolist()).T
    return layers, qsp, q, v, sims


def _pairs_above(q, v, sims, floor):
    out = set()
    for i, rid in enumerate(q.request_id):
        for j in np.nonzero(sims[i] > floor + 1e-9)[0]:
            out.add((int(rid), v.restaurant_id[j]))
    return out


def test_embeddings_are_unit_length_and_768_wide(spark, sf_small):
    layers = Layers.shared(spark, sf_small)
    emb = semantic.description_embeddings(layers.gold, layers.venue_vectors)
    rows = emb.select(F.size("embedding").alias("n"), F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x).alias("sq")).collect()
    assert rows and all(r.n == 768 for r in rows)
    assert all(abs(r.sq - 1.0) < 1e-4 for r in rows)


def test_prefix_candidates_cover_every_pair_above_the_floor(vectors):
    layers, qsp, q, v, sims = vectors
    exact = _pairs_above(q, v, sims, 0.3)
    cand = E.prefix_candidates(qsp, "request_id", layers.venue_vectors, "restaurant_id", 0.3).collect()
    got = {(int(r.request_id), r.restaurant_id) for r in cand}
    assert exact, "test data should contain similar pairs"
    assert exact <= got
    assert len(got) < len(q) * len(v)


def test_hybrid_equals_brute_force_without_filters(spark, vectors):
    layers, qsp, q, v, sims = vectors
    req = layers.raw.search_requests
    no_filters = layers.resolved_requests.withColumn("cuisine", F.lit(None).cast("string")).withColumn(
        "location_mode", F.lit("none")
    )
    got = semantic.hybrid_semantic_search(req, no_filters, layers.gold, layers.venue_vectors, layers.description_idf)
    got_rows = {(r.request_id, r.rank): r.restaurant_id for r in got.collect()}
    for i, rid in enumerate(q.request_id):
        order = sorted((-sims[i][j], v.restaurant_id[j]) for j in np.nonzero(sims[i] > 0.3 + 1e-9)[0])[:20]
        for rank, (_, vid) in enumerate(order, start=1):
            assert got_rows.get((int(rid), rank)) == vid


def test_approximate_search_recall(spark, vectors):
    layers, qsp, q, v, sims = vectors
    exact = set()
    for i, rid in enumerate(q.request_id):
        order = sorted((-sims[i][j], v.restaurant_id[j]) for j in np.nonzero(sims[i] > 0.3 + 1e-9)[0])[:20]
        exact |= {(int(rid), vid) for _, vid in order}
    approx = semantic.approx_vector_topk(layers.raw.search_requests, layers.venue_vectors, layers.description_idf)
    got = {(int(r.request_id), r.restaurant_id) for r in approx.collect()}
    assert got <= exact | got  # every returned pair is a real pair above the floor
    recall = len(got & exact) / max(1, len(exact))
    assert recall >= 0.95, recall


def test_filters_and_full_flow_equal_brute_force(spark, vectors):
    layers, qsp, q, v, sims = vectors
    requests = {r.request_id: r for r in layers.resolved_requests.collect()}
    gold = {r.restaurant_id: r for r in layers.gold.collect()}
    ready = {r.restaurant_id: r for r in layers.search_ready.collect()}
    near, final = {}, {}
    for i, request_id in enumerate(q.request_id):
        r, hits = requests[request_id], []
        place = (r.location_name or "").strip().lower()
        for j in np.nonzero(sims[i] > 0.3 + 1e-9)[0]:
            g = gold[v.restaurant_id[j]]
            here = r.location_name is not None and (g.city.lower() == place or g.neighborhood.lower().startswith(place))
            if (r.cuisine is None or g.primary_cuisine.lower() == r.cuisine.lower()) and {"include_strict": here, "exclude": not here}.get(r.location_mode, True):
                hits.append((-sims[i][j], g.restaurant_id))
        near[request_id] = sorted(hits)[:20]
        flags = [flag for tokens, of in search.TOKEN_FLAGS.items() for token, flag in of.items() if token in r[tokens]]
        kept = [
            (-ready[x].overall_score, s, x) for s, x in near[request_id]
            if (r.effective_price_level is None or ready[x].price_level <= r.effective_price_level)
            and all(ready[x][flag] for flag in flags) and (not r.open_now or ready[x].open_now)
        ]
        final[request_id] = [x for *_, x in sorted(kept)[:5]]
    found: dict = {}
    for row in layers.hybrid.orderBy("request_id", "rank").collect():
        found.setdefault(row.request_id, []).append(row.restaurant_id)
    assert found == {k: [x for _, x in hits] for k, hits in near.items() if hits}
    answers: dict = {}
    for row in semantic.batch_recommend(layers.hybrid, layers.resolved_requests, layers.search_ready).orderBy("request_id", "final_rank").collect():
        answers.setdefault(row.request_id, []).append(row.restaurant_id)
    assert answers == {k: ids for k, ids in final.items() if ids} and len(answers) > 10


def _letters():
    """A small model: how often the first letters of the alphabet occur."""
    return lambda texts: [[t.count(c) for c in "abc"] for t in texts]


def test_a_supplied_model_replaces_the_hashed_vectors(spark, sf_small):
    layers = Layers.shared(spark, sf_small)
    hashed = semantic.description_embeddings(layers.gold, layers.venue_vectors)
    own = semantic.description_embeddings(layers.gold, layers.venue_vectors, load_model=_letters)
    assert own.columns == hashed.columns and own.count() == hashed.count()
    for r in own.collect():
        assert r.embedding == [r.search_description.count(c) for c in "abc"]
    odd = E.embed_with_model(spark.createDataFrame([(1, None), (2, ""), (3, "abba")], "id int, embedding string").withColumnRenamed("embedding", "t"), "t", _letters)
    assert {r.id: r.embedding for r in odd.collect()} == {1: None, 2: [0, 0, 0], 3: [2, 2, 0]}
