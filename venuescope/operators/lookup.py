"""Dictionary lookup by substring, as an equi-join.

"Which dictionary keys occur inside this text?" is a non-equi predicate
(`contains`) that would otherwise need a nested-loop join against the whole
dictionary. Here every text is cut into its substrings of exactly the lengths
that dictionary keys have, and the substrings are equi-joined to the keys. The
fan-out per text is at most (text length) x (number of distinct key lengths),
independent of the dictionary size, and the join is an ordinary hash join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def substring_matches(texts: DataFrame, text_col: str, dictionary: DataFrame, key_col: str) -> DataFrame:
    """Rows of `texts` x `dictionary` where dictionary[key_col] is a non-empty
    substring of texts[text_col] (case-sensitive; lower-case both sides first
    for case-insensitive matching), one row per occurrence. Output: all
    columns of both inputs."""
    keys = dictionary.filter(F.col(key_col).isNotNull() & (F.length(key_col) > 0))
    lengths = [r[0] for r in keys.select(F.length(key_col)).distinct().collect()]
    if not lengths:
        return texts.join(keys, F.lit(False), "inner")
    t = texts.filter(F.col(text_col).isNotNull())
    t = t.withColumn("_len", F.explode(F.array(*[F.lit(int(n)) for n in sorted(lengths)])))
    t = t.filter(F.length(text_col) >= F.col("_len"))
    t = t.withColumn("_start", F.explode(F.sequence(F.lit(1), F.length(text_col) - F.col("_len") + 1)))
    t = t.withColumn("_sub", F.expr(f"substring(`{text_col}`, _start, _len)")).drop("_len", "_start")
    j = t.join(keys, t["_sub"] == keys[key_col], "inner").drop("_sub")
    return j
