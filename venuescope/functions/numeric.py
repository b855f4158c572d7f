"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, digits: int) -> Column:
    """Round to `digits` decimals, halves away from zero, on the scaled value.

    Spark's `round` rounds the exact binary value of a double, so a sum such as
    0.35 * 78.5 + ... that is 56.275 in decimal but 56.27499999999999 in binary
    rounds to 56.27. Scaling first (x * 10^d, itself rounded to the nearest
    double) absorbs that representation noise and gives the decimal answer."""
    m = float(10 ** digits)
    return F.round(x * F.lit(m), 0) / F.lit(m)
