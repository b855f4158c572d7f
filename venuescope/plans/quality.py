"""The project's declared quality suite and source-freshness report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.operators.quality import Check, run_checks

ACCEPTED_TIERS = ["HIGHLY_RECOMMENDED", "RECOMMENDED", "AVERAGE", "BELOW_AVERAGE"]


def declared_checks() -> list[Check]:
    """The project's declared checks (built on call: they hold Column expressions)."""
    return [
        Check("raw_restaurant_id_unique", "restaurants", "unique", ("restaurant_id",)),
        Check("raw_restaurant_id_not_null", "restaurants", "not_null", ("restaurant_id",)),
        Check("raw_name_not_null", "restaurants", "not_null", ("name",)),
        Check("raw_latitude_not_null", "restaurants", "not_null", ("latitude",)),
        Check("raw_longitude_not_null", "restaurants", "not_null", ("longitude",)),
        Check("raw_stop_id_unique", "transit_stops", "unique", ("stop_id",)),
        Check("raw_route_id_unique", "transit_routes", "unique", ("route_id",)),
        Check("raw_case_number_not_null", "sanitary_cases", "not_null", ("case_number",)),
        Check("raw_establishment_name_not_null", "sanitary_cases", "not_null", ("establishment_name",)),
        Check("stg_restaurant_id_unique", "stage_restaurants", "unique", ("restaurant_id",)),
        Check("stg_rating_range", "stage_restaurants", "range", ("rating",), {"min": 1.0, "max": 5.0}),
        Check(
            "stg_coordinates_box", "stage_restaurants", "expression", (),
            {"failing": ~F.col("latitude").between(42.2, 42.5) | ~F.col("longitude").between(-71.2, -70.9)},
        ),
        Check("stg_inspection_id_unique", "stage_health_inspections", "unique", ("inspection_id",)),
        Check(
            "scores_tier_values", "restaurant_scores", "expression", (),
            {"failing": F.col("recommendation_tier").isNull() | ~F.col("recommendation_tier").isin(*ACCEPTED_TIERS)},
        ),
        Check("scores_overall_range", "restaurant_scores", "range", ("overall_score",), {"min": 0.0, "max": 100.0}),
        Check("fact_key_unique", "recommendations_fact", "unique_combination", ("restaurant_id", "recommendation_date")),
    ]


def quality_suite(tables: dict[str, DataFrame]) -> DataFrame:
    return run_checks(tables, declared_checks())


def source_freshness(health: DataFrame, cases: DataFrame, as_of: dt.datetime, warn_days: float = 7, error_days: float = 14) -> DataFrame:
    def one(name: str, df: DataFrame, col: str) -> DataFrame:
        return df.agg(F.max(col).alias("max_loaded")).select(F.lit(name).alias("source_table"), "max_loaded")

    u = one("health_inspections", health, "resultdttm").unionByName(one("sanitary_cases", cases, "load_timestamp"))
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("max_loaded"))) / F.lit(86400e6)
    u = u.withColumn("age_days", age.cast("double"))
    return u.withColumn(
        "status",
        F.when(F.col("age_days").isNull(), "ERROR")
        .when(F.col("age_days") > error_days, "ERROR")
        .when(F.col("age_days") > warn_days, "WARN")
        .otherwise("PASS"),
    )
