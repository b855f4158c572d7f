"""Review normalisation, statistics and per-venue digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuescope.functions.numeric import round_half_away
from venuescope.operators.dedup import content_tiebreak, keep_first_per_key, top_k_per_key

REVIEW_COLUMNS = [
    "review_id", "restaurant_id", "restaurant_name", "source", "review_text", "rating", "review_ts", "user_name",
    "collected_at",
]


# raw review columns the keyed table is built from (tie-break among equal collection times)
REVIEW_CONTENT = ["restaurant_id", "restaurant_name", "source", "review_text", "rating", "review_date", "user_name"]


def normalise_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id (latest collection) with the review time parsed."""
    latest = keep_first_per_key(
        reviews,
        ["review_id"],
        [F.col("collected_at").desc_nulls_last(), *content_tiebreak(REVIEW_CONTENT)],
    )
    return latest.select(
        "review_id",
        "restaurant_id",
        "restaurant_name",
        "source",
        "review_text",
        "rating",
        F.try_to_timestamp(F.col("review_date"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("review_ts"),
        "user_name",
        "collected_at",
    )


def review_stats_by_source(normalised: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return normalised.groupBy("source").agg(
        n.alias("n_reviews"),
        F.countDistinct("restaurant_id").alias("n_venues"),
        (n / F.countDistinct("restaurant_id")).alias("reviews_per_venue"),
        F.avg(F.when(F.col("rating") > 0, F.col("rating"))).alias("mean_rating"),
        F.count(F.when(F.col("rating") == 0, F.lit(1))).alias("n_unrated"),
    )


def review_digest(open_venues: DataFrame, normalised: DataFrame, k: int = 5) -> DataFrame:
    """Five latest substantial reviews per open venue, joined, with a summary.

    The latest-k cut runs as a window-group limit before the shuffle, so a
    venue with a very large number of reviews contributes at most k rows per
    map task; the per-venue list is then bounded by k."""
    r = normalised.filter(F.col("review_text").isNotNull() & (F.length("review_text") > 10))
    latest = top_k_per_key(
        r, ["restaurant_id"], [F.col("review_ts").desc_nulls_last(), F.col("review_id").asc()], k, rank_col="_rk"
    )
    entry = F.concat(F.lit("Rating "), F.format_string("%.1f", F.col("rating")), F.lit("/5: "), F.col("review_text"))
    per = latest.groupBy("restaurant_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_rk"), entry.alias("e")))).alias("_entries"),
        F.avg("rating").alias("mean_rating"),
        F.count(F.lit(1)).alias("_n"),
    )
    j = open_venues.select("restaurant_id").join(per, "restaurant_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("int")
    return j.select(
        "restaurant_id",
        n.alias("n_reviews"),
        "mean_rating",
        F.when(n > 0, F.array_join(F.transform("_entries", lambda x: x["e"]), "\n\n")).alias("digest"),
        F.when(
            n > 0,
            F.concat(
                F.lit("Based on "), n.cast("string"), F.lit(" reviews with average rating of "),
                F.format_string("%.1f", round_half_away(F.col("mean_rating"), 1)), F.lit("/5"),
            ),
        )
        .otherwise(F.lit("No reviews available yet"))
        .alias("summary"),
    )


def most_reviewed_venues(normalised: DataFrame, k: int = 10) -> DataFrame:
    """Top-k venues by distinct reviews (a distributed take-ordered)."""
    g = normalised.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.min("restaurant_name").alias("restaurant_name")
    )
    top = g.orderBy(F.col("n_reviews").desc(), F.col("restaurant_id").asc()).limit(k)
    w = Window.orderBy(F.col("n_reviews").desc(), F.col("restaurant_id").asc())
    return top.select(
        F.row_number().over(w).alias("position"), "restaurant_id", "restaurant_name", "n_reviews"
    )


#: Clauses end at these; a phrase never crosses them.
CLAUSE_ENDS = r"[.!?;:,\n\r()\"]+"
#: How many average reviews are added to what is known of a phrase.
PHRASE_PRIOR = 10.0


def review_phrases(reviews: DataFrame) -> DataFrame:
    """(review columns, phrase): each pair of neighbouring words of a review once.
    Words of one or two letters are skipped."""
    clauses = F.split(F.lower("review_text"), CLAUSE_ENDS)
    words = F.transform(clauses, lambda c: F.regexp_extract_all(c, F.lit(r"[\p{L}'\-]{3,}"), 0))
    pairs = F.transform(words, lambda w: F.zip_with(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b)))
    return reviews.withColumn("phrase", F.explode(F.array_distinct(F.flatten(pairs))))


def phrase_polarity(phrases: DataFrame) -> DataFrame:
    """(phrase, polarity): how much better than average reviews rate that use a
    phrase. Rare phrases stay near 0. phrases: (phrase, rating)."""
    mean = phrases.agg(F.avg("rating").alias("_mean"))
    sums = phrases.groupBy("phrase").agg(F.sum("rating").alias("_sum"), F.count("*").alias("_n"))
    polarity = (F.col("_sum") - F.col("_n") * F.col("_mean")) / (F.col("_n") + PHRASE_PRIOR)
    return sums.join(F.broadcast(mean)).select("phrase", polarity.alias("polarity"))


def review_pros_cons(open_venues: DataFrame, normalised: DataFrame, n_pros: int = 3, n_cons: int = 2) -> DataFrame:
    """What reviewers praise and criticise in each open venue, as phrases of their
    own reviews. No list of good and bad words is used: whether a phrase is praise
    is learned from the ratings of all reviews that use it, and of those of the
    venue, compared with the venue's mean.

    A pro stands in a review of the venue with 4 stars or more, a con in one with 3
    or fewer. Reviews without a text or rating are left out, and venues without
    such phrases get empty lists. Phrases are counted per venue before anything is
    joined, so a venue with very many reviews adds one row per phrase."""
    rated = normalised.filter("rating > 0 and review_text is not null").select("restaurant_id", "rating", "review_text")
    phrases = review_phrases(rated).select("restaurant_id", "phrase", "rating")
    here = phrases.groupBy("restaurant_id", "phrase").agg(
        F.sum("rating").alias("_sum"), F.count("*").alias("n_reviews"), F.max("rating").alias("_best"), F.min("rating").alias("_worst")
    )
    means = rated.groupBy("restaurant_id").agg(F.avg("rating").alias("_mean"))
    known = here.join(phrase_polarity(phrases), "phrase").join(means, "restaurant_id")
    own = (F.col("_sum") - F.col("n_reviews") * F.col("_mean")) / (F.col("n_reviews") + PHRASE_PRIOR)
    scored = known.withColumn("_score", F.col("polarity") + own)

    def best(rows: DataFrame, order: Column, k: int, name: str) -> DataFrame:
        top = top_k_per_key(rows, ["restaurant_id"], [order, F.col("n_reviews").desc(), F.col("phrase").asc()], k, rank_col="_rank")
        return top.groupBy("restaurant_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("_rank", "phrase"))), lambda x: x["phrase"]).alias(name))

    pros = best(scored.filter("_score > 0 and _best >= 4"), F.col("_score").desc(), n_pros, "pros")
    cons = best(scored.filter("_score < 0 and _worst <= 3"), F.col("_score").asc(), n_cons, "cons")
    none = F.array().cast("array<string>")
    joined = open_venues.select("restaurant_id").join(pros, "restaurant_id", "left").join(cons, "restaurant_id", "left")
    return joined.select("restaurant_id", F.coalesce("pros", none).alias("pros"), F.coalesce("cons", none).alias("cons"))
