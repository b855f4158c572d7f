"""Cuts a table of long texts down before it is shuffled for a join.

The keys of the small side set bits in a bitmap of fixed size. Rows whose bit is
not set have no partner for certain and needn't move. The others, the partners
and a few more, take part in the exact join. The bitmap is a table of 64-bit
words, at most BITS / 64 rows however many keys there are, so it can always be
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def _bit(*keys: Column | str) -> Column:
    return F.xxhash64(*[(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]).bitwiseAND(F.lit(BITS - 1))


def bitmap(keys: DataFrame) -> DataFrame:
    """The bitmap of all columns of `keys`, to be used by `may_match`."""
    bit = keys.select(_bit(*keys.columns).alias("bit"))
    mask = F.expr("shiftleft(1L, cast(bit & 63 as int))")
    return bit.groupBy(F.shiftright("bit", 6).alias("_word")).agg(F.bit_or(mask).alias("_mask"))


def may_match(df: DataFrame, bits: DataFrame, *keys: str, matching: bool = True) -> DataFrame:
    """The rows of df that may have a partner, or with matching=False the rest."""
    bit = _bit(*[df[k] for k in keys])
    here = (F.shiftright(bit, 6) == bits["_word"]) & (F.getbit(bits["_mask"], bit.bitwiseAND(F.lit(63)).cast("int")) == 1)
    return df.join(F.broadcast(bits), here, "left_semi" if matching else "left_anti")
