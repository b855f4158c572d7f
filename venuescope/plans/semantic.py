"""Description embeddings and semantic (vector) search for requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuescope.operators import embeddings as E
from venuescope.operators.dedup import top_k_per_key

SIMILARITY_FLOOR = 0.3
#: Stands for every cuisine, where a request names none.
ANY = "*"


def description_counts(gold: DataFrame) -> DataFrame:
    """(restaurant_id, bucket, tf) of the venues' search descriptions."""
    g = gold.filter(F.col("search_description").isNotNull())
    return E.bucket_counts(g.select("restaurant_id", "search_description"), "restaurant_id", "search_description")


def description_idf(counts: DataFrame) -> DataFrame:
    return E.fit_idf(counts, "restaurant_id")


def venue_vectors(counts: DataFrame, idf: DataFrame) -> DataFrame:
    """(restaurant_id, bucket, df, w): unit TF-IDF weights of the descriptions."""
    return E.sparse_vectors(counts, idf, "restaurant_id")


def description_embeddings(gold: DataFrame, vectors: DataFrame, load_model: Callable[[], E.Model] | None = None) -> DataFrame:
    """(restaurant_id, search_description, embedding array<float>); rows with a
    NULL description are dropped. The embeddings are the hashed `vectors`, 768
    wide, or those of a supplied model (see `embeddings.embed_with_model`)."""
    g = gold.filter(F.col("search_description").isNotNull())
    if load_model:
        return E.embed_with_model(g.select("restaurant_id", "search_description"), "search_description", load_model)
    vec = E.dense(vectors, "restaurant_id")
    return g.select("restaurant_id", "search_description").join(vec, "restaurant_id").withColumnRenamed("vector", "embedding")


def request_sparse(requests: DataFrame, idf: DataFrame) -> DataFrame:
    counts = E.bucket_counts(requests.select("request_id", "query_text"), "request_id", "query_text")
    return E.sparse_vectors(counts, idf, "request_id")


def _location_ok(mode, name, city, nbhd):
    n = F.lower(F.trim(name))
    m = F.coalesce((F.lower(city) == n) | F.lower(nbhd).startswith(n), F.lit(False))
    return F.when(mode == "include_strict", m).when(mode == "exclude", ~m).otherwise(F.lit(True))


def hybrid_semantic_search(
    requests: DataFrame, resolved: DataFrame, gold: DataFrame, vsp: DataFrame, idf: DataFrame, k: int = 20,
    floor: float = SIMILARITY_FLOOR,
) -> DataFrame:
    """Per request: top k venues by cosine similarity above `floor` between the
    request text and venue descriptions, among venues passing the request's
    cuisine (equal ignoring case) and location-mode filters (strict: city is
    the place or the neighborhood starts with it; exclude: neither)."""
    qsp = request_sparse(requests, idf)
    req = resolved.select("request_id", F.coalesce(F.lower("cuisine"), F.lit(ANY)).alias("_cuisine"), "location_mode", "location_name")
    venues = gold.filter(F.col("search_description").isNotNull()).select(
        "restaurant_id", "city", "neighborhood", F.explode(F.array_compact(F.array(F.lit(ANY), F.lower("primary_cuisine")))).alias("_cuisine")
    )
    # only venues of the cuisine and place a request asks for become candidates
    cand = (
        qsp.select("request_id", "bucket").join(req, "request_id")
        .join(E.corpus_prefix(qsp, vsp, "restaurant_id", floor).join(venues, "restaurant_id"), ["bucket", "_cuisine"])
        .filter(_location_ok(F.col("location_mode"), F.col("location_name"), F.col("city"), F.col("neighborhood")))
        .select("request_id", "restaurant_id").distinct()
    )
    # exact dot product of the candidate pairs from their sparse weights
    qv = qsp.select("request_id", "bucket", F.col("w").alias("qw"))
    vv = vsp.select("restaurant_id", "bucket", F.col("w").alias("vw"))
    scored = (
        cand.join(qv, "request_id")
        .join(vv, ["restaurant_id", "bucket"])
        .groupBy("request_id", "restaurant_id")
        .agg(F.sum(F.col("qw") * F.col("vw")).alias("similarity"))
        .filter(F.col("similarity") > floor)
    )
    top = top_k_per_key(
        scored, ["request_id"], [F.col("similarity").desc(), F.col("restaurant_id").asc()], k, rank_col="rank"
    )
    shown = top.join(gold.select("restaurant_id", "overall_score"), "restaurant_id")
    return shown.select("request_id", F.col("rank").cast("int"), "restaurant_id", "similarity", "overall_score")


def approx_vector_topk(
    requests: DataFrame,
    venue_vectors: DataFrame,
    idf: DataFrame,
    k: int = 20,
    floor: float = SIMILARITY_FLOOR,
    query_terms: int = 3,
    venue_terms: int = 8,
) -> DataFrame:
    """Approximate top-k by cosine: candidates are pairs sharing one of the
    query's `query_terms` heaviest buckets and one of the venue's
    `venue_terms` heaviest buckets (a pruned inverted index); candidates are
    scored exactly. Pairs whose overlap lies only in light buckets are missed,
    which trades recall for far fewer candidate pairs."""
    qsp = request_sparse(requests, idf)
    wq = Window.partitionBy("request_id").orderBy(F.col("w").desc(), F.col("bucket"))
    wv = Window.partitionBy("restaurant_id").orderBy(F.col("w").desc(), F.col("bucket"))
    qtop = qsp.withColumn("_r", F.row_number().over(wq)).filter(F.col("_r") <= query_terms).select("request_id", "bucket")
    vtop = venue_vectors.withColumn("_r", F.row_number().over(wv)).filter(F.col("_r") <= venue_terms).select(
        "restaurant_id", "bucket"
    )
    cand = qtop.join(vtop, "bucket").select("request_id", "restaurant_id").distinct()
    qv = qsp.select("request_id", "bucket", F.col("w").alias("qw"))
    vv = venue_vectors.select("restaurant_id", "bucket", F.col("w").alias("vw"))
    scored = (
        cand.join(qv, "request_id")
        .join(vv, ["restaurant_id", "bucket"])
        .groupBy("request_id", "restaurant_id")
        .agg(F.sum(F.col("qw") * F.col("vw")).alias("similarity"))
        .filter(F.col("similarity") > floor)
    )
    top = top_k_per_key(scored, ["request_id"], [F.col("similarity").desc(), F.col("restaurant_id").asc()], k, rank_col="rank")
    return top.select("request_id", F.col("rank").cast("int"), "restaurant_id", "similarity")


def batch_recommend(hybrid: DataFrame, resolved: DataFrame, search_ready: DataFrame, k: int = 5) -> DataFrame:
    """Full request flow: semantic top-20 (with cuisine and location filters),
    enriched with place details, then the price ceiling, attribute flags and
    open-now filters, ranked by overall score (similarity breaks ties) and cut
    to k."""
    from venuescope.plans.search import TOKEN_FLAGS

    req = resolved.select(
        "request_id", "effective_price_level", F.col("open_now").alias("want_open"), *TOKEN_FLAGS.keys()
    )
    flags = sorted({f for m in TOKEN_FLAGS.values() for f in m.values()})
    v = search_ready.select("restaurant_id", "price_level", F.col("open_now").alias("is_open"), *flags)
    j = hybrid.join(req, "request_id").join(v, "restaurant_id")
    ok = F.col("effective_price_level").isNull() | (F.col("price_level") <= F.col("effective_price_level"))
    for lst, mapping in TOKEN_FLAGS.items():
        for tok, flag in mapping.items():
            ok = ok & (~F.array_contains(F.col(lst), tok) | F.coalesce(F.col(flag), F.lit(False)))
    ok = ok & (~F.coalesce(F.col("want_open"), F.lit(False)) | F.coalesce(F.col("is_open"), F.lit(False)))
    kept = j.filter(ok)
    top = top_k_per_key(
        kept, ["request_id"],
        [F.col("overall_score").desc_nulls_last(), F.col("similarity").desc(), F.col("restaurant_id").asc()], k,
        rank_col="final_rank",
    )
    return top.select("request_id", F.col("final_rank").cast("int"), "restaurant_id", "overall_score", "similarity")
