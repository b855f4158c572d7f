"""Declared schemas of the raw tables and a reader that never infers.

Every table is read with an explicit schema so that a malformed file fails
loudly instead of silently changing a column type, and so that Parquet
column pruning and filter pushdown apply from the first operator on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PLACE_FLAGS = (
    "serves_coffee serves_dessert serves_breakfast serves_lunch serves_dinner serves_beer serves_wine "
    "serves_vegetarian dine_in takeout delivery reservable outdoor_seating wheelchair_accessible_entrance "
    "wheelchair_accessible_parking wheelchair_accessible_restroom wheelchair_accessible_seating "
    "good_for_children good_for_groups allows_dogs live_music has_restroom"
).split()

SCHEMAS: dict[str, str] = {
    "restaurants": (
        "restaurant_id string, name string, phone string, url string, address string, address2 string, "
        "city string, state string, zip_code string, neighborhood string, full_address string, "
        "latitude double, longitude double, primary_cuisine string, category_aliases string, "
        "category_titles string, rating double, review_count int, price_tier string, is_closed boolean, "
        "api_key_used int, search_location string, loaded_at timestamp, updated_at timestamp"
    ),
    "health_inspections": (
        "businessname string, licenseno string, licstatus string, licensecat string, descript string, "
        "result string, violation string, viol_level string, violdesc string, viol_status string, "
        "comments string, address string, city string, state string, zip string, property_id string, "
        "location string, issdttm timestamp, expdttm timestamp, resultdttm timestamp, violdttm timestamp, "
        "status_date timestamp"
    ),
    "sanitary_cases": (
        "case_number string, establishment_name string, address string, street string, latitude double, "
        "longitude double, code_number string, code_description string, code_case_status string, "
        "case_open_date string, case_closed_date string, date_corrected string, mbl string, "
        "viewpoint_id string, load_timestamp timestamp"
    ),
    "transit_stops": (
        "stop_id string, stop_name string, stop_code string, platform_name string, latitude double, "
        "longitude double, zone_id string, address string, municipality string, wheelchair_boarding boolean, "
        "parent_station string, platform_code string, loaded_at timestamp"
    ),
    "transit_routes": (
        "route_id string, route_short_name string, route_long_name string, route_type string, "
        "route_color string, route_text_color string, route_sort_order int, loaded_at timestamp"
    ),
    "place_details": (
        "restaurant_id string, match_status string, google_place_id string, google_name string, "
        "google_address string, google_rating double, google_review_count bigint, google_price_level string, "
        "business_status string, place_types string, opening_hours_text string, open_now boolean, "
        + ", ".join(f"{f} boolean" for f in _PLACE_FLAGS)
        + ", enriched_at string"
    ),
    "reviews": (
        "review_id string, restaurant_id string, restaurant_name string, source string, review_text string, "
        "rating double, review_date string, user_name string, collected_at timestamp"
    ),
    "search_pages": (
        "page_id bigint, zone_name string, page_no int, fetched_at timestamp, http_status int, body string"
    ),
    "search_requests": (
        "request_id bigint, session_id string, asked_at timestamp, query_text string, ui_price_level int, "
        "user_latitude double, user_longitude double, search_area string, analyst_output string"
    ),
    "followup_intents": (
        "followup_id bigint, request_id bigint, asked_at timestamp, followup_text string, intent_type string, "
        "target string, sort_by string"
    ),
    "draft_grades": (
        "request_id bigint, iteration int, graded_at timestamp, grade_text string, draft_text string"
    ),
    "search_areas": (
        "area_id int, kind string, name string, latitude double, longitude double, radius_m int, "
        "zone_group int, ordinal int"
    ),
}

def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table `name` from folder `base_dir` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class RawTables:
    """Lazy accessor: `RawTables(spark, base).restaurants` reads on first use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
