"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on `keys` with NULL equal to NULL (`<=>`), keeping the left key
    columns once. Safe when both sides derive from the same DataFrame."""
    renamed = right
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"_rk{i}")
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_rk{i}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_rk{i}" for i in range(len(keys))])


def join_tasks(rows: DataFrame, rows_per_task: int = 1000) -> tuple[int, int]:
    """(tasks, number of rows) for a join that makes thousands of pairs of each row.
    Its inputs are small, so the number of tasks must follow the pairs instead."""
    n = rows.count()
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), n // rows_per_task), n
