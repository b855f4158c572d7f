"""Scoring and categorisation rules as Column expressions.

Each score is clamped into 0..100. The inputs are the per-venue inspection
rollup, the transit summary and the venue's own rating, review count and
price level.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp100(x: Column) -> Column:
    return F.greatest(F.lit(0.0), F.least(F.lit(100.0), x))


def safety_score(has_rollup: Column, total_inspections, days_since_last, pass_rate, critical, violation_score, rating):
    proxy = (
        F.when(rating >= 4.5, 70.0).when(rating >= 4.0, 60.0).when(rating >= 3.5, 50.0).otherwise(40.0)
    )
    return (
        F.when(~has_rollup, proxy)
        .when(total_inspections == 0, F.lit(50.0))
        .when(days_since_last > 365, F.greatest(F.lit(0.0), F.lit(40.0) - (days_since_last - 365) / F.lit(10.0)))
        .otherwise(clamp100(F.lit(70.0) + F.lit(0.3) * pass_rate - F.lit(5.0) * critical - F.lit(0.1) * violation_score))
        .cast("double")
    )


def accessibility_score(nearest_m: Column, very_close_stops: Column) -> Column:
    band = (
        F.when(nearest_m <= 200, 100.0).when(nearest_m <= 500, 85.0).when(nearest_m <= 1000, 65.0).otherwise(40.0)
    )
    return F.when(nearest_m.isNull(), F.lit(0.0)).otherwise(
        clamp100(F.lit(0.6) * band + F.lit(1.6) * very_close_stops)
    ).cast("double")


def popularity_score(rating: Column, review_count: Column) -> Column:
    volume = (
        F.when(review_count >= 500, 100.0)
        .when(review_count >= 200, 80.0)
        .when(review_count >= 100, 60.0)
        .otherwise(F.lit(0.6) * review_count)
    )
    return F.when(review_count == 0, F.lit(0.0)).otherwise(
        clamp100(F.lit(12.0) * rating + F.lit(0.4) * volume)
    ).cast("double")


def value_score(price_level: Column, rating: Column) -> Column:
    p = price_level
    return F.when(p.isNull() | (p == 0), F.lit(50.0)).otherwise(
        clamp100(F.lit(10.0) * (F.lit(5) - p) + F.lit(10.0) * rating / p)
    ).cast("double")


def weighted_overall(safety, access, popularity, value) -> Column:
    """Unrounded overall score."""
    return F.lit(0.35) * safety + F.lit(0.15) * access + F.lit(0.35) * popularity + F.lit(0.15) * value


def data_quality(has_rollup: Column, total_inspections: Column) -> Column:
    return (
        F.when(~has_rollup, "NO_INSPECTION_DATA")
        .when(total_inspections == 0, "NO_INSPECTIONS")
        .when(total_inspections < 3, "LIMITED_DATA")
        .otherwise("SUFFICIENT_DATA")
    )


def recommendation_tier(raw_overall: Column, quality: Column) -> Column:
    return (
        F.when(
            raw_overall >= 80,
            F.when(quality.isin("LIMITED_DATA", "SUFFICIENT_DATA"), "HIGHLY_RECOMMENDED").otherwise(
                "RECOMMENDED_LIMITED_DATA"
            ),
        )
        .when(raw_overall >= 60, "RECOMMENDED")
        .when(raw_overall >= 40, "AVERAGE")
        .otherwise("BELOW_AVERAGE")
    )


def access_band(d: Column) -> Column:
    return (
        F.when(d <= 200, "IMMEDIATE").when(d <= 500, "VERY_CLOSE").when(d <= 1000, "WALKABLE").otherwise("ACCESSIBLE")
    )


def macro_safety(pass_count, fail_count, violation_points, days_since_last) -> Column:
    """60 + 10p - 15f - 0.5v - 0.05 max(0, d - 180), clamped; NULL when d is NULL."""
    raw = (
        F.lit(60.0)
        + F.lit(10.0) * pass_count
        - F.lit(15.0) * fail_count
        - F.lit(0.5) * violation_points
        - F.lit(0.05) * F.greatest(F.lit(0), days_since_last - 180)
    )
    return F.when(days_since_last.isNotNull(), clamp100(raw))
