"""Inspections of the first city as events of a licence in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuescope.plans.staging import active_licence_rows, inspection_result


def dated_rows(health: DataFrame) -> DataFrame:
    """Raw rows under an active licence with a result time, by license_no and
    inspection_date. A licence is inspected once on a date."""
    rows = active_licence_rows(health).filter("resultdttm is not null")
    return rows.withColumn("license_no", F.upper(F.trim("licenseno"))).withColumn("inspection_date", F.to_date("resultdttm"))


def inspection_events(health: DataFrame) -> DataFrame:
    """One row per licence and date: whether it failed, how many violations it
    recorded and how severe they were, and the licence's category at that time.
    Repeated rows change nothing."""
    severity = F.when(F.col("viol_level").isin("*", "**", "***"), F.length("viol_level")).otherwise(0)
    return dated_rows(health).groupBy("license_no", "inspection_date").agg(
        F.max((F.coalesce(inspection_result(F.col("result")), F.lit("")) == "FAIL").cast("int")).alias("failed"),
        F.size(F.collect_set("violation")).alias("n_violations"), F.max(severity).alias("worst_severity"),
        F.coalesce(F.min("licensecat"), F.lit("UNKNOWN")).alias("category"),
    )


def recurring_violations(health: DataFrame, min_run: int = 2) -> DataFrame:
    """Violation codes that a licence's consecutive inspections found again, with
    the longest run of such inspections (the latest on ties) and the current one.

    Duplicates go before anything else, so a licence with very many rows is down
    to its codes per day when its inspections are numbered. Numbers of
    inspections minus numbers of findings are constant within a run."""
    found = dated_rows(health).select("license_no", "inspection_date", F.col("violation").alias("violation_code")).distinct()
    licence = Window.partitionBy("license_no")
    numbered = found.withColumn("_visit", F.dense_rank().over(licence.orderBy("inspection_date")))
    numbered = numbered.withColumn("_latest", F.max("_visit").over(licence)).filter("violation_code is not null")
    code = Window.partitionBy("license_no", "violation_code").orderBy("_visit")
    runs = numbered.withColumn("_run", F.col("_visit") - F.row_number().over(code)).groupBy("license_no", "violation_code", "_run").agg(
        F.count("*").cast("int").alias("length"), F.min("inspection_date").alias("run_start"), F.max("inspection_date").alias("run_end"),
        (F.max("_visit") == F.max("_latest")).alias("goes_on"),
    )
    longest = F.max(F.struct("length", "run_end", "run_start")).alias("longest")
    current = F.coalesce(F.max(F.when(F.col("goes_on"), F.col("length"))), F.lit(0)).alias("current_run")
    per_code = runs.groupBy("license_no", "violation_code").agg(longest, current, F.sum("length").alias("n_inspections"))
    return per_code.filter(F.col("longest.length") >= min_run).select(
        "license_no", "violation_code", F.col("longest.length").alias("longest_run"), "longest.run_start", "longest.run_end",
        "current_run", "n_inspections",
    )
