"""Grading of answer drafts: score parsing and best-draft selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASS_THRESHOLD = 8


def _num(text: Column, pattern: str) -> Column:
    v = F.regexp_extract(text, pattern, 1)
    return F.when(v != "", v.cast("int"))


def grade_score(grade_text: Column) -> Column:
    """1..10 from a grade text: 'OVERALL: n', else 'n/10', else the first
    standalone 1..10, else 7; NULL or blank text gives 7."""
    t = F.trim(grade_text)
    found = F.coalesce(
        _num(t, r"(?i)OVERALL\s*[:\-]\s*([0-9]{1,2})"),
        _num(t, r"([0-9]{1,2})\s*/\s*10"),
        _num(t, r"\b(10|[1-9])\b"),
    )
    score = F.when(found.isNotNull(), F.greatest(F.lit(1), F.least(F.lit(10), found))).otherwise(F.lit(7))
    return F.when(grade_text.isNull() | (t == ""), F.lit(7)).otherwise(score).cast("int")


def grade_feedback(grade_text: Column) -> Column:
    has = grade_text.rlike(r"(?i)FEEDBACK:")
    return F.when(has, F.trim(F.regexp_extract(grade_text, r"(?is)FEEDBACK:(.*)", 1)))


def parse_draft_grades(grades: DataFrame) -> DataFrame:
    return grades.select(
        "request_id", "iteration", grade_score(F.col("grade_text")).alias("score"),
        grade_feedback(F.col("grade_text")).alias("feedback"),
    )


def best_draft_per_request(parsed: DataFrame, threshold: int = PASS_THRESHOLD) -> DataFrame:
    """Best draft per request over the iterations up to the first passing one."""
    per_iter = parsed.groupBy("request_id", "iteration").agg(F.max("score").alias("score"))
    first_pass = per_iter.groupBy("request_id").agg(
        F.min(F.when(F.col("score") >= threshold, F.col("iteration"))).alias("_stop")
    )
    considered = per_iter.join(first_pass, "request_id").filter(
        F.col("_stop").isNull() | (F.col("iteration") <= F.col("_stop"))
    )
    best = considered.groupBy("request_id").agg(
        F.max(F.struct(F.col("score"), (-F.col("iteration")).alias("neg_it"))).alias("_b"),
        F.count(F.lit(1)).alias("iterations_used"),
    )
    return best.select(
        "request_id",
        (-F.col("_b.neg_it")).cast("int").alias("best_iteration"),
        F.col("_b.score").cast("int").alias("best_score"),
        F.col("iterations_used").cast("int"),
        (F.col("_b.score") >= threshold).alias("passed"),
    )
