"""Entity resolution: venues to first-city inspection rows and second-city
sanitary cases, and the unified best-match table.

First city. The match predicate (same city and postal code, and equal names,
or the venue name containing the licence name's first word, or the same
street) has an OR with a substring test, which a plain join on (city, postal
code) would evaluate for every venue x licence pair of a postal code. Instead
venues are grouped by place and first name word, and each inspection row is
sent to the groups that can hold a match of 70 points or more. Equi-joins on
distinct texts find them:

* the licence name's first word w equals the group's word. Equal names imply
  that, and so do equal first five characters when w is shorter than five;
* w, longer than four characters, equals a substring (of length five or more)
  of a word of a venue name in the group -- w has no blank, so "name contains
  w" means exactly that w lies inside one word of the name;
* equal street addresses.

The exact rule then runs within the group. A popular word matches many venues
to many inspections, but only the inspections are shuffled, not the pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuescope.functions.geo import cosine_law_m
from venuescope.functions.numeric import round_half_away
from venuescope.functions.text import first_word
from venuescope.operators.dedup import content_tiebreak, keep_first_per_key
from venuescope.operators.joins import join_tasks
from venuescope.operators.spatial import grid_pairs, strict_box

_BKEY = ["city", "postal_code", "business_name", "street_address"]


def word_substrings(names: DataFrame, min_len: int) -> DataFrame:
    """The other columns and `sub`: distinct substrings of length >= min_len of each
    blank-separated word of restaurant_name."""
    keys = [c for c in names.columns if c != "restaurant_name"]
    words = names.select(*keys, F.explode(F.split("restaurant_name", " ", -1)).alias("word")).distinct()
    # all (start, length) windows of the word with length >= min_len
    windows = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.length("word") - F.lit(min_len - 1)),
            lambda i: F.transform(
                F.sequence(F.lit(min_len), F.length("word") - i + 1),
                lambda n: F.substring(F.col("word"), i, n),
            ),
        )
    )
    return words.filter(F.length("word") >= min_len).select(*keys, F.explode(windows).alias("sub")).distinct()


PLACEHOLDER_STREET = "NO_ADDRESS"


def match_confidence_city1(rn, bn, w, v_street, b_street, v_postal, b_postal, skip_placeholders: bool = False):
    same_street = (v_street == b_street) & (v_postal == b_postal)
    if skip_placeholders:
        same_street = same_street & (v_street != PLACEHOLDER_STREET)
    return (
        F.when(rn == bn, 100)
        .when(rn.contains(w) & (F.length(w) > 4), 85)
        .when(same_street, 90)
        .when(F.substring(rn, 1, 5) == F.substring(bn, 1, 5), 70)
        .otherwise(50)
        .cast("int")
    )


#: Venues of one place whose names begin with the same word, dealt out in shares:
#: what inspection rows are matched and compared within.
GROUP = ["_city", "_postal", "_lead", "_share"]
VENUES_PER_SHARE = 250


def _grouped_venues(venues: DataFrame) -> DataFrame:
    v = venues.select(
        "restaurant_id", "restaurant_name", F.col("street_address").alias("v_street"), F.col("city").alias("_city"),
        F.col("postal_code").alias("_postal"), first_word(F.col("restaurant_name")).alias("_lead"),
    )
    sizes = v.groupBy("_city", "_postal", "_lead").agg(F.ceil(F.count("*") / VENUES_PER_SHARE).cast("int").alias("_shares"))
    return v.join(sizes, ["_city", "_postal", "_lead"]).withColumn(
        "_share", F.pmod(F.xxhash64("restaurant_id"), F.col("_shares")).cast("int")
    )


def _groups_of_businesses(v: DataFrame, biz: DataFrame, skip_placeholders: bool) -> DataFrame:
    """(business key, group): the groups that may hold a venue matching the business."""
    place = ["_city", "_postal"]
    b = biz.select(*_BKEY, F.col("city").alias("_city"), F.col("postal_code").alias("_postal"), first_word(F.col("business_name")).alias("w"))
    lead = v.select(*place, "_lead").distinct().withColumn("w", F.col("_lead"))
    inside = word_substrings(v.select(*place, "_lead", "restaurant_name"), 5).withColumnRenamed("sub", "w")
    street = v.select(*place, "_lead", F.col("v_street").alias("street_address")).distinct()
    if skip_placeholders:
        street = street.filter(F.col("street_address") != PLACEHOLDER_STREET)
    keys = [*_BKEY, *place, "_lead"]
    found = (
        b.join(lead, [*place, "w"]).select(*keys)
        .unionByName(b.join(inside, [*place, "w"]).select(*keys))
        .unionByName(b.join(street, [*place, "street_address"]).select(*keys))
        .distinct()
    )
    shares = v.select(*place, "_lead", "_shares").distinct()
    return found.join(shares, [*place, "_lead"]).withColumn(
        "_share", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))
    ).drop("_shares")


def _matches(
    venues: DataFrame, rows: DataFrame, skip_placeholders: bool = False, located: DataFrame | None = None
) -> DataFrame:
    """Venues x inspection rows with confidence >= 70, with the columns GROUP.

    The rows are sent to the groups of venues that can match them, so the many
    pairs arise there and are never shuffled. `located` holds rows that are
    matched already (restaurant_id, match_confidence); they join their venue."""
    v = _grouped_venues(venues)
    tasks, _ = join_tasks(v)
    r = rows.join(_groups_of_businesses(v, rows.select(*_BKEY).distinct(), skip_placeholders), _BKEY)
    r = r.drop("city", "postal_code").withColumn("_venue", F.lit(None).cast("string")).withColumn("_known", F.lit(None).cast("int"))
    if located is not None:
        own = located.drop("restaurant_name").join(v.select("restaurant_id", *GROUP), "restaurant_id")
        own = own.withColumnsRenamed({"restaurant_id": "_venue", "match_confidence": "_known"})
        r = r.unionByName(own, allowMissingColumns=True)
    name, w = F.col("restaurant_name"), first_word(F.col("business_name"))
    score = match_confidence_city1(
        name, F.col("business_name"), w, F.col("v_street"), F.col("street_address"), F.col("_postal"), F.col("_postal"), skip_placeholders
    )
    # equal beginnings count only where the name also contains the first word
    by_start = name.contains(w) & (w != "") if skip_placeholders else name.contains(w)
    score = F.when((score > 70) | ((score == 70) & by_start), score)
    pairs = r.repartition(tasks, *GROUP).join(v.drop("_shares").repartition(tasks, *GROUP), GROUP)
    pairs = pairs.filter(F.col("_venue").isNull() | (F.col("_venue") == F.col("restaurant_id")))
    pairs = pairs.withColumn("match_confidence", F.when(F.col("_venue").isNull(), score).otherwise(F.col("_known")))
    return pairs.filter(F.col("match_confidence").isNotNull())


def match_evidence(venues: DataFrame, businesses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(restaurant_id, evidence) of the venues and the businesses' columns with
    `evidence`. A venue and a business match with 70 points or more if they have a
    piece of evidence in common: a name, a street, a word of the venue's name that
    begins the business's name or, for short such words, the first five characters.
    Pieces that only one side has are left out. Rows stay in proportion to the
    tables, where matches grow with venues times businesses."""
    place = ["city", "postal_code"]

    def of(kind: str, value: Column) -> Column:
        return F.to_json(F.array(F.lit(kind), *place, value))

    name, street, w = F.col("restaurant_name"), F.col("street_address"), first_word(F.col("business_name"))
    by_word = F.length(w) > 4
    first = F.when(by_word, of("word", w)).otherwise(of("start", F.substring("business_name", 1, 5)))
    b = businesses.withColumn("evidence", F.explode(F.array(of("name", F.col("business_name")), of("street", street), first)))
    leads = businesses.filter(by_word).select(*place, w.alias("sub")).distinct()
    names = venues.select(*place, "restaurant_name", name.alias("_name")).distinct()
    words = word_substrings(names, 5).join(leads, [*place, "sub"]).withColumnRenamed("_name", "restaurant_name")
    words = venues.select("restaurant_id", *place, "restaurant_name").join(words, [*place, "restaurant_name"])
    own = F.array(of("name", name), of("street", street), of("start", F.substring(name, 1, 5)))
    v = venues.select("restaurant_id", F.explode(own).alias("evidence")).unionByName(words.select("restaurant_id", of("word", F.col("sub")).alias("evidence")))
    return v.join(b.select("evidence"), "evidence", "left_semi"), b.join(v.select("evidence"), "evidence", "left_semi")


def recent_inspections(inspections: DataFrame, as_of: dt.date) -> DataFrame:
    return inspections.filter(F.col("inspection_date") >= F.add_months(F.lit(as_of), -36)).withColumn(
        "days_since_inspection", F.datediff(F.lit(as_of), F.col("inspection_date"))
    )


def match_health_inspections(
    venues: DataFrame, inspections: DataFrame, as_of: dt.date, skip_placeholders: bool = False
) -> DataFrame:
    """Staged venues x staged first-city inspection rows with confidence >= 70.

    By default placeholders match like any text ('NO_ADDRESS' equals
    'NO_ADDRESS', an empty first word is contained in every name), which links
    unrelated venues of a postal code at confidence 90. `skip_placeholders`
    stops placeholder streets and empty first words from counting as evidence."""
    return _matches(venues, recent_inspections(inspections, as_of), skip_placeholders).select(*MATCH_HEALTH_COLUMNS, "license_no")


def inspected_licences(inspections: DataFrame, as_of: dt.date) -> DataFrame:
    """(business columns, license_no) of the rows that venues are matched to, each once."""
    return recent_inspections(inspections, as_of).filter(F.col("license_no").isNotNull()).select(*_BKEY, "license_no").distinct()


def licences_of_venues(venues: DataFrame, licences: DataFrame) -> DataFrame:
    """Every venue with `licences` and `licence_categories`, ascending lists of those of
    its matched businesses. licences: business columns, license_no, categories.

    The lists are made in the tasks where the matches arise, so no match is shuffled.
    The columns of `venues` come along with a row of each venue's own."""
    kept = [c for c in venues.columns if c not in ("restaurant_id", "restaurant_name")]
    own = venues.select("restaurant_id", "restaurant_name", F.lit(100).alias("match_confidence"), F.struct(*kept).alias("_own"))
    pairs = _matches(venues, licences, located=own)
    lists = pairs.groupBy(*GROUP, "restaurant_id", "restaurant_name").agg(
        F.first("_own", ignorenulls=True).alias("_own"), F.array_sort(F.collect_set("license_no")).alias("licences"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("categories")))).alias("licence_categories"),
    )
    return lists.select("restaurant_id", "restaurant_name", "_own.*", "licences", "licence_categories")


MATCH_HEALTH_COLUMNS = [
    "restaurant_id",
    "restaurant_name",
    "inspection_id",
    "match_confidence",
    "inspection_date",
    "days_since_inspection",
    "inspection_result",
    "violation_code",
    "violation_severity",
    "violation_severity_score",
]


def name_similarity_city2(a, b):
    """100 equal, 90 containment, 80/70 by edit distance <= 3 / <= 5, else 50. Takes
    names in upper case, as they are; blanks around them count for the distance only."""
    ta, tb = F.trim(a), F.trim(b)
    by_edits = F.get(F.array(*map(F.lit, [80, 80, 80, 80, 70, 70])), F.levenshtein(a, b, 5))
    return F.when(ta == tb, 100).when(ta.contains(tb) | tb.contains(ta), 90).otherwise(F.coalesce(by_edits, F.lit(50))).cast("int")


def distance_score(d):
    return F.when(d <= 25, 100).when(d <= 50, 90).when(d <= 100, 80).when(d <= 200, 70).otherwise(50).cast("int")


def match_sanitary_cases(venues: DataFrame, cases: DataFrame) -> DataFrame:
    """Open second-city venues x staged case rows within 200 m, confidence >= 70.

    Keeps restaurant_name for the unified table."""
    v = venues.filter(F.upper("city").isin("CAMBRIDGE", "SOMERVILLE") & ~F.col("is_closed")).select(
        "restaurant_id",
        "restaurant_name",
        F.col("latitude").alias("v_lat"),
        F.col("longitude").alias("v_lng"),
        F.upper("restaurant_name").alias("v_name"),
    )
    c = cases.withColumnRenamed("latitude", "c_lat").withColumnRenamed("longitude", "c_lng")
    site = ["establishment_name", "c_lat", "c_lng"]
    # a case has a row per violation, but its establishment is compared once
    sites = c.select(*site).distinct().withColumn("c_name", F.upper("establishment_name"))
    half = 0.002
    pairs = grid_pairs(
        v, sites, probe_lat="v_lat", probe_lng="v_lng", build_lat="c_lat", build_lng="c_lng",
        lat_half_deg=half, lng_half_deg=half, share_by="restaurant_id",
    ).filter(strict_box(F.col("v_lat"), F.col("v_lng"), F.col("c_lat"), F.col("c_lng"), half))
    # names that differ reach a confidence of 65 at most, and few neighbours have similar ones
    name_s = name_similarity_city2(F.col("v_name"), F.col("c_name"))
    pairs = pairs.filter(name_s > 50)
    pairs = pairs.withColumn(
        "distance_meters", round_half_away(cosine_law_m(F.col("v_lat"), F.col("v_lng"), F.col("c_lat"), F.col("c_lng")), 2)
    ).filter(F.col("distance_meters") <= 200)
    dist_s = distance_score(F.col("distance_meters"))
    scored = pairs.withColumn("match_confidence", round_half_away((name_s * 7 + dist_s * 3) / F.lit(10.0), 0).cast("int")).filter(
        F.col("match_confidence") >= 70
    )
    return scored.join(c, site).select(
        "restaurant_id",
        "restaurant_name",
        "inspection_id",
        "match_confidence",
        "distance_meters",
        F.col("case_open_date").alias("inspection_date"),
        F.col("days_since_case_opened").alias("days_since_inspection"),
        F.col("code_number").alias("violation_code"),
        "violation_severity",
        "violation_severity_score",
        "is_resolved",
        F.when(F.col("is_resolved"), "PASS")
        .when(~F.col("is_resolved") & (F.col("days_since_case_opened") > 90), "FAIL")
        .otherwise("PASS")
        .alias("inspection_result"),
        "data_source",
    )


UNIFIED_COLUMNS = [
    "restaurant_id",
    "restaurant_name",
    "inspection_id",
    "match_confidence",
    "inspection_date",
    "days_since_inspection",
    "violation_code",
    "violation_severity",
    "violation_severity_score",
    "inspection_result",
    "data_source",
]


def best_first() -> list[Column]:
    return [
        F.col("match_confidence").desc_nulls_last(),
        F.col("days_since_inspection").asc_nulls_last(),
        F.col("inspection_id").asc_nulls_last(),
        F.col("data_source").asc_nulls_last(),
        # free choice among the remaining ties, fixed for reproducibility
        *content_tiebreak(["inspection_result", "violation_severity", "violation_severity_score"]),
    ]


def unify_inspections(city1: DataFrame, city2: DataFrame) -> DataFrame:
    """Both cities' matches, best match per (venue, date, violation code)."""
    a = city1.withColumn("data_source", F.lit("BOSTON")).select(*UNIFIED_COLUMNS)
    b = city2.select(*UNIFIED_COLUMNS)
    return keep_first_per_key(a.unionByName(b), ["restaurant_id", "inspection_date", "violation_code"], best_first())


def unified_inspections(venues: DataFrame, inspections: DataFrame, city2: DataFrame, as_of: dt.date) -> DataFrame:
    """The rows of `unify_inspections`, with the columns GROUP, without a table of all
    first-city matches: the best match is picked where the matches arise. All rows
    of one business match a venue equally well, so only its best one per date and
    violation code is compared."""
    finding = ["inspection_date", "violation_code"]
    ties = [F.col("inspection_id").asc_nulls_last(), *content_tiebreak(["inspection_result", "violation_severity", "violation_severity_score"])]
    rows = keep_first_per_key(recent_inspections(inspections, as_of), [*_BKEY, *finding], ties).withColumn("data_source", F.lit("BOSTON"))
    pairs = _matches(venues, rows.drop("license_no"), located=city2.select(*UNIFIED_COLUMNS))
    return keep_first_per_key(pairs.select(*GROUP, *UNIFIED_COLUMNS), [*GROUP, "restaurant_id", *finding], best_first())
