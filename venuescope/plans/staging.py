"""Silver layer: cleaning, deduplication and standardisation of raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.functions import text as T
from venuescope.operators.dedup import content_tiebreak, keep_first_per_key
from venuescope.settings import METRO_LAT_MAX, METRO_LAT_MIN, METRO_LNG_MAX, METRO_LNG_MIN


def _in_metro_box(lat, lng):
    return lat.between(METRO_LAT_MIN, METRO_LAT_MAX) & lng.between(METRO_LNG_MIN, METRO_LNG_MAX)


# columns that staged venues are built from (tie-break among equal load times)
SNAPSHOT_CONTENT = [
    "name", "address", "city", "state", "zip_code", "neighborhood", "latitude", "longitude", "primary_cuisine",
    "category_aliases", "category_titles", "rating", "review_count", "price_tier", "is_closed",
]


def latest_restaurant_snapshot(restaurants: DataFrame) -> DataFrame:
    """Newest raw snapshot per venue: loaded_at DESC then updated_at DESC, NULLs first."""
    return keep_first_per_key(
        restaurants,
        ["restaurant_id"],
        [
            F.col("loaded_at").desc_nulls_first(),
            F.col("updated_at").desc_nulls_first(),
            *content_tiebreak(SNAPSHOT_CONTENT),
        ],
    )


def stage_restaurants(restaurants: DataFrame) -> DataFrame:
    """Latest snapshot per venue, cleaned, inside the metro bounding box."""
    r = latest_restaurant_snapshot(restaurants)
    r = r.filter(
        F.col("name").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & _in_metro_box(F.col("latitude"), F.col("longitude"))
    )
    return r.select(
        "restaurant_id",
        T.collapse_upper(F.col("name")).alias("restaurant_name"),
        F.coalesce(F.trim("address"), F.lit("NO_ADDRESS")).alias("street_address"),
        T.title_city(F.col("city")).alias("city"),
        F.coalesce(F.upper(F.trim("state")), F.lit("MA")).alias("state"),
        T.postal_code(F.col("zip_code")).alias("postal_code"),
        F.coalesce(T.blank_to_null(F.trim("neighborhood")), F.lit("UNKNOWN")).alias("neighborhood"),
        "latitude",
        "longitude",
        F.coalesce(
            F.col("primary_cuisine"), F.split_part(F.col("category_aliases"), F.lit("|"), F.lit(1)), F.lit("UNKNOWN")
        ).alias("primary_cuisine"),
        "category_titles",
        F.coalesce(F.col("rating"), F.lit(0.0)).alias("rating"),
        F.coalesce(F.col("review_count"), F.lit(0)).cast("int").alias("review_count"),
        "price_tier",
        T.price_level(F.col("price_tier")).alias("price_level"),
        F.coalesce(F.col("is_closed"), F.lit(False)).alias("is_closed"),
        "loaded_at",
    )


def open_restaurants(staged: DataFrame) -> DataFrame:
    return staged.filter(~F.col("is_closed"))


def inspection_result(result) -> object:
    """Normalised inspection outcome from the raw result code."""
    u = F.upper(result)
    return (
        F.when(u.isin("PASS", "PASSED", "APPROVED", "HE_PASS"), "PASS")
        .when(u.isin("FAIL", "FAILED", "REJECTED", "HE_FAIL"), "FAIL")
        .when(u.contains("CONDITION"), "CONDITIONAL")
        .when(u.isNull(), "NO_RESULT")
        .otherwise("OTHER")
    )


def active_licence_rows(health: DataFrame) -> DataFrame:
    """Rows under an active licence (status compared untrimmed, NULL inactive)."""
    return health.filter((F.upper(F.col("licstatus")) == "ACTIVE") & F.col("licenseno").isNotNull())


def clean_inspection_rows(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Per-row standardisation of raw first-city inspection rows (no dedup).

    Keeps `violdttm` so that callers can decide which duplicate survives."""
    lvl = F.col("viol_level")
    return rows.select(
        T.md5_of_parts(
            F.col("licenseno"), F.date_format("resultdttm", "yyyy-MM-dd HH:mm:ss"), F.col("violation")
        ).alias("inspection_id"),
        T.collapse_upper(F.col("businessname"), "UNKNOWN_BUSINESS").alias("business_name"),
        F.upper(F.trim("licenseno")).alias("license_no"),
        F.coalesce(F.to_date("resultdttm"), F.to_date("issdttm"), F.lit(as_of)).alias("inspection_date"),
        inspection_result(F.col("result")).alias("inspection_result"),
        F.coalesce(F.col("violation"), F.lit("NO_VIOLATION")).alias("violation_code"),
        F.when(lvl == "*", "LOW").when(lvl == "**", "MEDIUM").when(lvl == "***", "HIGH").otherwise("NONE").alias(
            "violation_severity"
        ),
        F.when(lvl == "*", 1).when(lvl == "**", 2).when(lvl == "***", 3).otherwise(0).cast("int").alias(
            "violation_severity_score"
        ),
        F.coalesce(F.trim("address"), F.lit("NO_ADDRESS")).alias("street_address"),
        T.title_city(F.col("city")).alias("city"),
        T.postal_code(F.col("zip")).alias("postal_code"),
        "violdttm",
    )


STAGED_INSPECTION_COLUMNS = [
    "inspection_id",
    "business_name",
    "license_no",
    "inspection_date",
    "inspection_result",
    "violation_code",
    "violation_severity",
    "violation_severity_score",
    "street_address",
    "city",
    "postal_code",
]


# columns that staged inspection rows are built from, besides the dedup key
INSPECTION_CONTENT = ["businessname", "issdttm", "result", "viol_level", "address", "city", "zip"]


def latest_inspection_rows(health: DataFrame) -> DataFrame:
    """Raw active-licence rows, one per (licence, result time, violation): the
    latest violation time, remaining ties broken by row content."""
    return keep_first_per_key(
        active_licence_rows(health),
        ["licenseno", "resultdttm", "violation"],
        [F.col("violdttm").desc_nulls_last(), *content_tiebreak(INSPECTION_CONTENT)],
    )


def stage_health_inspections(health: DataFrame, as_of: dt.date) -> DataFrame:
    """Active-licence violation rows, one per (licence, result time, violation),
    the latest violation time winning."""
    return clean_inspection_rows(latest_inspection_rows(health), as_of).select(*STAGED_INSPECTION_COLUMNS)


def code_severity(code):
    """(label, score) of a sanitary code number by its leading chapter."""
    label = (
        F.when(code.rlike(r"^[234]\."), "HIGH")
        .when(code.rlike(r"^[56]\."), "MEDIUM")
        .when(code.rlike(r"^[78]\."), "LOW")
        .otherwise("MEDIUM")
    )
    score = (
        F.when(code.rlike(r"^[234]\."), 10)
        .when(code.rlike(r"^[56]\."), 5)
        .when(code.rlike(r"^[78]\."), 2)
        .otherwise(5)
        .cast("int")
    )
    return label, score


def stage_sanitary_cases(cases: DataFrame, as_of: dt.date) -> DataFrame:
    """Every named, located case row with parsed dates, severity and resolved flag."""
    c = cases.filter(
        F.col("establishment_name").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    opened = T.parse_mdy(F.col("case_open_date"))
    closed = T.parse_mdy(F.col("case_closed_date"))
    corrected = T.parse_mdy(F.col("date_corrected"))
    label, score = code_severity(F.col("code_number"))
    return c.select(
        F.col("case_number").alias("inspection_id"),
        "establishment_name",
        "latitude",
        "longitude",
        "code_number",
        F.col("code_case_status").alias("case_status"),
        opened.alias("case_open_date"),
        closed.alias("case_closed_date"),
        corrected.alias("date_corrected"),
        F.datediff(F.lit(as_of), opened).alias("days_since_case_opened"),
        F.datediff(closed, opened).alias("days_to_resolve"),
        label.alias("violation_severity"),
        score.alias("violation_severity_score"),
        (
            closed.isNotNull()
            | corrected.isNotNull()
            | F.coalesce(F.upper(F.col("code_case_status")).isin("CLOSED", "COMPLETE"), F.lit(False))
        ).alias("is_resolved"),
        F.lit("CAMBRIDGE").alias("data_source"),
    )


def stage_transit_stops(stops: DataFrame) -> DataFrame:
    """Located, named stops inside the metro box; ids upper-cased and trimmed."""
    s = stops.filter(
        F.col("stop_id").isNotNull()
        & F.col("stop_name").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & _in_metro_box(F.col("latitude"), F.col("longitude"))
    )
    wb = F.col("wheelchair_boarding")
    return s.select(
        F.upper(F.trim("stop_id")).alias("stop_id"),
        F.trim("stop_name").alias("stop_name"),
        "latitude",
        "longitude",
        F.initcap(F.trim("municipality")).alias("municipality"),
        F.coalesce(wb, F.lit(False)).alias("is_wheelchair_accessible"),
        F.when(wb, "ACCESSIBLE").when(~wb, "NOT_ACCESSIBLE").otherwise("UNKNOWN").alias("accessibility_status"),
    )


def stage_transit_routes(routes: DataFrame) -> DataFrame:
    """Routes with labelled type codes, transit mode and '#'-prefixed colours."""
    t = F.col("route_type")
    return routes.filter(F.col("route_id").isNotNull()).select(
        F.upper(F.trim("route_id")).alias("route_id"),
        F.col("route_short_name").alias("route_code"),
        F.col("route_long_name").alias("route_name"),
        F.col("route_type").alias("route_type_id"),
        F.when(t == "0", "Light Rail")
        .when(t == "1", "Heavy Rail")
        .when(t == "2", "Commuter Rail")
        .when(t == "3", "Bus")
        .when(t == "4", "Ferry")
        .otherwise("Other")
        .alias("route_type_description"),
        F.when(t.isin("0", "1"), "RAIL").when(t == "3", "BUS").when(t == "4", "FERRY").otherwise("OTHER").alias(
            "transit_mode"
        ),
        F.concat(F.lit("#"), F.upper("route_color")).alias("route_color_hex"),
        F.concat(F.lit("#"), F.upper("route_text_color")).alias("route_text_color_hex"),
        F.col("route_sort_order").alias("display_order"),
    )
