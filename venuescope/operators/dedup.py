"""Keep-one-row-per-key and top-k-per-key operators.

Both are a `row_number()` window followed by a filter on the rank. Spark
plans this as a partial `WindowGroupLimit` before the shuffle and a final one
after it, so even a key holding a large share of all rows is cut to k rows per
map task before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(xs: Sequence[str | Column]) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column],
    k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """The first `k` rows per key in `order`; `rank_col` keeps the 1-based rank."""
    name = rank_col or "_rank"
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def keep_first_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in `order` (NULL key values group together)."""
    return top_k_per_key(df, keys, order, 1)


def content_tiebreak(columns: Sequence[str]) -> list[Column]:
    """Ascending, NULLs-first sort keys over `columns`, appended after the real
    ordering where the choice among tied rows is free: the pick becomes
    reproducible from run to run. Pass the columns the result is built from,
    so that rows tied on all of them give the same output whichever survives,
    and the scan still reads only the columns it needs."""
    return [F.col(f"`{c}`").asc_nulls_first() for c in columns]
