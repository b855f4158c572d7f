"""Great-circle distances as Column expressions, with explicit NULL guards.

Spark's `least` skips NULL arguments, so an unguarded law-of-cosines formula
would turn a missing coordinate into `acos(1) = 0`, i.e. distance zero. Both
formulas below return NULL when any coordinate is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuescope.settings import EARTH_RADIUS_M


def _all_present(*cols: Column) -> Column:
    cond = cols[0].isNotNull()
    for c in cols[1:]:
        cond = cond & c.isNotNull()
    return cond


def cosine_law_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Spherical law of cosines, argument capped at 1, metres (unrounded)."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    arg = F.cos(phi1) * F.cos(phi2) * F.cos(F.radians(lng2) - F.radians(lng1)) + F.sin(phi1) * F.sin(phi2)
    dist = F.lit(EARTH_RADIUS_M) * F.acos(F.least(F.lit(1.0), arg))
    return F.when(_all_present(lat1, lng1, lat2, lng2), dist)


def haversine_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine (asin form), metres."""
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlmb / 2), 2)
    dist = F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))
    return F.when(_all_present(lat1, lng1, lat2, lng2), dist)


def lat_degrees_for(metres: float) -> float:
    """Latitude span in degrees of an arc of `metres` (upper bound, any latitude)."""
    import math

    return math.degrees(metres / EARTH_RADIUS_M) * 1.000001


def lng_degrees_for(metres: float | Column, lat_col: Column) -> Column:
    """Largest longitude difference, in degrees, of any point within `metres`
    of a point at latitude `lat_col`: asin(sin(d/R) / cos(lat)), slightly
    widened; 180 degrees when the circle reaches a pole."""
    d = metres if isinstance(metres, Column) else F.lit(float(metres))
    ratio = F.sin(d / F.lit(EARTH_RADIUS_M)) / F.cos(F.radians(lat_col))
    return F.when(ratio < 1.0, F.degrees(F.asin(ratio)) * F.lit(1.000001) + F.lit(1e-9)).otherwise(F.lit(180.0))


def lat_degrees_col(metres: Column) -> Column:
    return F.degrees(metres / F.lit(EARTH_RADIUS_M)) * F.lit(1.000001) + F.lit(1e-9)
