"""Directories of food businesses: who is where, under which licence or listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuescope.functions import text as T
from venuescope.plans.resolution import licences_of_venues, match_evidence
from venuescope.plans.staging import active_licence_rows

#: Words in a licence category and the kind of business they stand for, first match wins.
LICENCE_KINDS = [("food", "Food Service"), ("retail", "Retail Food"), ("mobile", "Mobile Food")]


def licence_category(category: Column) -> Column:
    kind = F.when(category.isNull(), "Unknown")
    for word, name in LICENCE_KINDS:
        kind = kind.when(F.lower(category).contains(word), name)
    return kind.otherwise("Other")


def full_address(street: Column, city: Column, state: Column, postal_code: Column) -> Column:
    return F.concat(street, F.lit(", "), city, F.lit(", "), state, F.lit(" "), postal_code)


def most_frequent(rows: DataFrame, key: str, value: str) -> DataFrame:
    """(key, value): each key's most frequent value, the smallest on ties. Counts
    are made per key and value first, so a key with very many rows is no burden."""
    counted = rows.groupBy(key, value).agg(F.count("*").alias("_n"))
    return counted.groupBy(key).agg(F.min(F.struct(-F.col("_n"), value))[value].alias(value))


def establishment_directory(venues: DataFrame, health: DataFrame, inspected: DataFrame) -> DataFrame:
    """All staged venues with the licences matched to them, and every active licence
    that no venue is matched to, under its most frequent name and address.
    inspected: the businesses that venues can match, with their license_no."""
    rows = active_licence_rows(health).select(
        F.upper(F.trim("licenseno")).alias("license_no"), T.collapse_upper(F.col("businessname"), "UNKNOWN_BUSINESS").alias("name"),
        full_address(
            F.coalesce(F.trim("address"), F.lit("NO_ADDRESS")), T.title_city(F.col("city")),
            F.coalesce(F.upper(F.trim("state")), F.lit("MA")), T.postal_code(F.col("zip")),
        ).alias("full_address"),
        licence_category(F.col("licensecat")).alias("category"),
    )
    categories = rows.groupBy("license_no").agg(F.array_sort(F.collect_set("category")).alias("categories"))
    places = venues.select(
        "restaurant_id", "restaurant_name", "street_address", "city", "postal_code",
        full_address(F.col("street_address"), F.col("city"), F.col("state"), F.col("postal_code")).alias("full_address"),
    )
    listed = licences_of_venues(places, inspected.join(categories, "license_no")).select(
        F.lit("venue").alias("kind"), F.col("restaurant_id").alias("establishment_id"), F.col("restaurant_name").alias("name"),
        "full_address", "licences", "licence_categories",
    )
    _, matched = match_evidence(venues, inspected)
    alone = rows.join(matched.select("license_no").distinct(), "license_no", "left_anti")
    unlisted = (
        most_frequent(alone, "license_no", "name").join(most_frequent(alone, "license_no", "full_address"), "license_no")
        .join(categories.withColumnRenamed("categories", "licence_categories"), "license_no")
        .select(F.lit("licence").alias("kind"), F.col("license_no").alias("establishment_id"), "name", "full_address", F.array("license_no").alias("licences"), "licence_categories")
    )
    return listed.unionByName(unlisted)


#: Values of staged venues that stand for "not known".
UNKNOWN = {
    "street_address": ["NO_ADDRESS"], "postal_code": ["00000", "99999"], "neighborhood": ["UNKNOWN"], "primary_cuisine": ["UNKNOWN"],
    "price_level": [0], "rating": [0.0],
}


def venue_master(venues: DataFrame, clusters: DataFrame) -> DataFrame:
    """One record per real place: the listings of a cluster merged, each value taken
    from the first listing that knows it. Open listings come first, then those
    with more reviews, later loads and smaller ids."""
    closed_first = F.col("is_closed").cast("int")
    rank = F.struct(
        closed_first.alias("closed"), (-F.col("review_count")).alias("reviews"),
        F.coalesce(-F.unix_micros("loaded_at"), F.lit((1 << 63) - 1)).alias("age"), F.col("restaurant_id").alias("id"),
    )
    members = venues.join(clusters.select("restaurant_id", "cluster_id"), "restaurant_id").withColumn("_rank", rank)

    def first(column: str) -> Column:
        known = F.when(~F.col(column).isin(UNKNOWN[column]), F.col("_rank")) if column in UNKNOWN else F.col("_rank")
        return F.coalesce(F.min_by(column, known), F.min_by(column, "_rank")).alias(column)

    return members.groupBy(F.col("cluster_id").alias("master_id")).agg(
        F.array_sort(F.collect_set("restaurant_id")).alias("member_ids"),
        *[first(c) for c in ("restaurant_name", "street_address", "postal_code", "neighborhood", "latitude", "longitude", "primary_cuisine", "price_level", "rating")],
        F.max("review_count").alias("review_count"), F.min("is_closed").alias("is_closed"),
    )


def write_venue_master(venues: DataFrame, clusters: DataFrame, path: str) -> DataFrame:
    """Writes the master records and, beside them, the crosswalk from every listing
    to its master. Raises where a staged venue is lost or has two masters."""
    spark = venues.sparkSession
    venue_master(venues, clusters).write.mode("overwrite").parquet(f"{path}/masters")
    masters = spark.read.parquet(f"{path}/masters")
    masters.select(F.explode("member_ids").alias("restaurant_id"), "master_id").write.mode("overwrite").parquet(f"{path}/crosswalk")
    crosswalk = spark.read.parquet(f"{path}/crosswalk").groupBy("restaurant_id").agg(F.count("*").alias("_n"))
    wrong = venues.select("restaurant_id").join(crosswalk, "restaurant_id", "full").filter("_n is null or _n != 1").limit(1).count()
    if wrong:
        raise ValueError("the crosswalk must hold every staged venue once")
    return masters
