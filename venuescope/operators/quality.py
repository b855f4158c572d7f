"""Declarative data-quality checks.

A check is (name, table, kind, args). All row-level checks on one table are
fused into a single aggregate pass (one scan, `count_if` per check); each
uniqueness check adds one grouped count. The result is one row per check:
(check_name, n_failed, status), where status is PASS when nothing failed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    name: str
    table: str
    kind: str  # not_null | unique | unique_combination | range | accepted_values | expression
    columns: tuple[str, ...] = ()
    args: dict = field(default_factory=dict)


def _row_failure(check: Check) -> Column:
    c = F.col(check.columns[0]) if check.columns else None
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "range":
        lo, hi = check.args["min"], check.args["max"]
        return c.isNotNull() & ~c.between(lo, hi)
    if check.kind == "accepted_values":
        return c.isNotNull() & ~c.isin(*check.args["values"])
    if check.kind == "expression":
        return F.coalesce(check.args["failing"], F.lit(False))
    raise ValueError(check.kind)


def _duplicate_rows(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Number of rows whose non-NULL key occurs more than once."""
    keyed = df.select(*cols)
    for c in cols:
        keyed = keyed.filter(F.col(c).isNotNull())
    counts = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return counts.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_failed"))


def run_checks(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for ch in checks:
        if ch.kind in ("unique", "unique_combination"):
            d = _duplicate_rows(tables[ch.table], ch.columns)
            parts.append(d.select(F.lit(ch.name).alias("check_name"), "n_failed"))
        else:
            by_table.setdefault(ch.table, []).append(ch)
    for table, chs in by_table.items():
        agg = tables[table].agg(*[F.count_if(_row_failure(ch)).alias(f"c{i}") for i, ch in enumerate(chs)])
        stacked = agg.select(
            F.explode(
                F.array(*[F.struct(F.lit(ch.name).alias("check_name"), F.col(f"c{i}").cast("bigint").alias("n_failed"))
                          for i, ch in enumerate(chs)])
            ).alias("r")
        ).select("r.*")
        parts.append(stacked)
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("status", F.when(F.col("n_failed") == 0, "PASS").otherwise("FAIL"))
