"""Inspection rollups of venues that share their evidence.

In a large city a common name word ("HARBOR") links thousands of venues of a postal
code to the same thousands of inspection rows. Such shared evidence -- a common word,
a common beginning, no address on either side -- is rolled up once per set of it.
What a venue has of its own (businesses of its name or street, cases nearby) is then
counted in: a finding replaces the shared one of the same date and violation code
where it is the better match. The work grows with the rows and the sets, not with
venues times rows. Each inspection row is sent once to the tasks of its place and date,
with a list of the sets, names and venues it counts for; the many findings arise there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuescope.functions.text import first_word
from venuescope.operators.joins import join_tasks
from venuescope.plans.resolution import PLACEHOLDER_STREET, recent_inspections, word_substrings
from venuescope.session import checkpoint_dir

PLACE = ["city", "postal_code"]
CELL = ["inspection_date", "days_since_inspection", "violation_code"]
BUSINESS = [*PLACE, "business_name", "street_address"]
#: Whom a finding counts for: all venues of a set of shared evidence, those of one name in it
#: or, if both are given, one venue.
TARGET = ["evidence", "name", "venue"]
#: A finding, so that the better match of two is the smaller one.
FOUND = ["distance", "inspection_id", "data_source", "inspection_result", "violation_severity", "violation_severity_score"]


def with_shared_evidence(venues: DataFrame, rows: DataFrame) -> DataFrame:
    """Venues with `words` (all businesses' first words of over four letters that the name
    contains), `start` (a beginning it shares with a business of a shorter first word),
    `homeless` (no address) and `evidence`, one text for the place and these three."""
    names = venues.select("restaurant_id", *PLACE, "restaurant_name")
    leads = rows.select(*PLACE, "w").filter(F.length("w") > 4).distinct()
    words = word_substrings(names, 5).withColumnRenamed("sub", "w").join(leads, [*PLACE, "w"])
    words = words.groupBy("restaurant_id").agg(F.sort_array(F.collect_set("w")).alias("words"))
    starts = rows.filter((F.length("w") <= 4) & (F.col("w") != "")).select(*PLACE, F.substring("business_name", 1, 5).alias("_start"))
    v = venues.withColumn("_start", F.substring("restaurant_name", 1, 5)).join(
        starts.distinct().withColumn("start", F.col("_start")), [*PLACE, "_start"], "left"
    ).join(words, "restaurant_id", "left")
    v = v.withColumn("homeless", F.col("street_address") == PLACEHOLDER_STREET)
    return v.withColumn("evidence", F.to_json(F.struct(*PLACE, "words", "start", "homeless"))).drop("_start")


def shared_targets(v: DataFrame, biz: DataFrame) -> DataFrame:
    """Which sets of shared evidence a business counts for."""
    sets = v.select("evidence", *PLACE, "words", "start", "homeless").distinct()
    by_word = sets.withColumn("w", F.explode("words")).join(biz, [*PLACE, "w"]).withColumn("match_confidence", F.lit(85))
    short = biz.filter(F.length("w") <= 4).withColumn("start", F.substring("business_name", 1, 5))
    by_start = sets.join(short, [*PLACE, "start"]).withColumn("match_confidence", F.lit(70))
    # a business whose first word the name contains counts by that word
    known = F.coalesce(F.array_contains("words", F.col("w")), F.lit(False))
    by_street = sets.filter("homeless").join(biz.filter(F.col("street_address") == PLACEHOLDER_STREET), PLACE)
    by_street = by_street.filter(~known).withColumn("match_confidence", F.lit(90))
    none = F.lit(None).cast("string")
    found = [part.select(*BUSINESS, "evidence", none.alias("name"), none.alias("venue"), "match_confidence") for part in (by_word, by_start, by_street)]
    return found[0].unionByName(found[1]).unionByName(found[2])


def own_targets(v: DataFrame, biz: DataFrame) -> DataFrame:
    """The names equal to a business's and the venues at its address."""
    names = v.select("evidence", *PLACE, F.col("restaurant_name").alias("name")).distinct().withColumn("business_name", F.col("name"))
    by_name = names.join(biz, [*PLACE, "business_name"]).withColumn("venue", F.lit(None).cast("string"))
    homes = v.filter(~F.col("homeless")).select(
        "evidence", *PLACE, "street_address", F.col("restaurant_name").alias("name"), F.col("restaurant_id").alias("venue")
    )
    by_street = homes.join(biz, [*PLACE, "street_address"]).filter(~(F.col("name").contains(F.col("w")) & (F.length("w") > 4)))
    return by_name.withColumn("match_confidence", F.lit(100)).select(*BUSINESS, *TARGET, "match_confidence").unionByName(
        by_street.withColumn("match_confidence", F.lit(90)).select(*BUSINESS, *TARGET, "match_confidence")
    )


def best_findings(rows: DataFrame, targets: DataFrame, located: DataFrame | None = None) -> DataFrame:
    """The best row (`found`) per target, date and violation code. `located` holds rows
    that have their targets already."""
    to = F.struct(*TARGET, "match_confidence")
    row = [*PLACE, *CELL, *FOUND[1:]]
    sent = rows.join(targets.groupBy(*BUSINESS).agg(F.collect_list(to).alias("targets")), BUSINESS).select(*row, "targets")
    if located is not None:
        sent = sent.unionByName(located.select(*row, F.array(to).alias("targets")))
    # a date's rows are dealt out before they are repeated for their targets
    tasks, _ = join_tasks(rows, 50_000)
    each = sent.repartition(tasks, *PLACE, "inspection_date").select(*row, F.inline("targets"))
    found = F.struct((-F.col("match_confidence")).alias("distance"), *FOUND[1:])
    return each.groupBy(*PLACE, *CELL, *TARGET).agg(F.min(found).alias("found"))


def shared_findings(v: DataFrame, rows: DataFrame) -> DataFrame:
    """The best row per set of shared evidence, date and violation code."""
    return best_findings(rows, shared_targets(v, businesses(rows)))


def businesses(rows: DataFrame) -> DataFrame:
    return rows.select(*BUSINESS, "w").distinct()


def _changes(best: DataFrame) -> DataFrame:
    """What each finding adds to the sums of its target: all of it, or the difference to
    the finding it replaces. Those that are no better than a more widely shared one go."""
    cell = [*PLACE, *CELL, "evidence"]
    of_set = F.min(F.when(F.col("name").isNull(), F.col("found"))).over(Window.partitionBy(*cell))
    of_name = F.min(F.when(F.col("name").isNotNull() & F.col("venue").isNull(), F.col("found"))).over(Window.partitionBy(*cell, "name"))
    old = F.when(F.col("venue").isNotNull(), F.least("of_set", "of_name")).when(F.col("name").isNotNull(), F.col("of_set"))
    best = best.withColumn("of_name", of_name).withColumn("of_set", of_set).withColumn("old", old)
    best = best.filter(F.col("old").isNull() | (F.col("found") < F.col("old")))
    recent, is_new = F.col("days_since_inspection") <= 180, F.col("old").isNull()

    def change(measure) -> Column:
        return F.coalesce(measure("found").cast("long"), F.lit(0)) - F.coalesce(measure("old").cast("long"), F.lit(0))

    # a first-city id belongs to one date and code, so it is simply counted; a case may have several
    case = F.col("found.data_source") != "BOSTON"
    ids = F.when(case, F.when(is_new, 0).otherwise(-1)).otherwise(is_new.cast("int"))
    return best.select(
        *TARGET, "violation_code", F.col("days_since_inspection").alias("days"), F.col("inspection_date").alias("latest"),
        is_new.cast("long").alias("n"), ids.alias("n_ids"), F.when(recent, ids).otherwise(0).alias("n_recent_ids"),
        change(lambda f: F.col(f"{f}.inspection_result") == "PASS").alias("passed"),
        change(lambda f: recent & (F.col(f"{f}.inspection_result") == "PASS")).alias("recent_passed"),
        change(lambda f: recent & (F.col(f"{f}.inspection_result") == "FAIL")).alias("recent_failed"),
        change(lambda f: F.col(f"{f}.violation_severity_score")).alias("score"),
        change(lambda f: F.col(f"{f}.violation_severity") == "HIGH").alias("high"),
        F.when(case, F.col("found.inspection_id")).alias("case_id"), F.when(case & recent, F.col("found.inspection_id")).alias("recent_case_id"),
    )


SUMS = ["n", "n_ids", "n_recent_ids", "passed", "recent_passed", "recent_failed", "score"]


def _per_target(changes: DataFrame) -> DataFrame:
    """One row per target: all sums, the latest date, its violation codes, and by how
    much each code's number of severe findings changes."""
    codes = changes.groupBy(*TARGET, "violation_code").agg(
        *[F.sum(c).alias(c) for c in [*SUMS, "high"]], F.min("days").alias("days"), F.max("latest").alias("latest"),
        F.collect_set("case_id").alias("cases"), F.collect_set("recent_case_id").alias("recent_cases"),
    )

    def distinct(c):
        return F.size(F.array_distinct(F.flatten(F.collect_list(c))))

    severe = F.when(F.col("violation_code").isNotNull() & (F.col("high") != 0), F.struct("violation_code", "high"))
    return codes.groupBy(*TARGET).agg(
        *[F.sum(c).alias(c) for c in SUMS], F.min("days").alias("days"), F.max("latest").alias("latest"),
        distinct("cases").alias("n_cases"), distinct("recent_cases").alias("n_recent_cases"),
        F.collect_list("violation_code").alias("codes"), F.map_from_entries(F.collect_list(severe)).alias("severe"),
    )


def rollup_by_evidence(open_venues: DataFrame, inspections: DataFrame, city2: DataFrame, as_of: dt.date) -> DataFrame:
    """The rows of `rollups.rollup_matches` over all unified inspections of the open venues,
    and from which city's sources they come."""
    rows = recent_inspections(inspections, as_of).withColumn("w", first_word(F.col("business_name"))).withColumn("data_source", F.lit("BOSTON"))
    checkpoint_dir(inspections.sparkSession)
    v = with_shared_evidence(open_venues.select("restaurant_id", "restaurant_name", "street_address", *PLACE), rows).checkpoint()
    biz = businesses(rows)
    ids = v.select(*PLACE, "evidence", F.col("restaurant_name").alias("name"), F.col("restaurant_id").alias("venue"))
    cases = city2.withColumn("venue", F.col("restaurant_id")).join(ids, "venue")
    best = best_findings(rows, shared_targets(v, biz).unionByName(own_targets(v, biz)), cases)
    sums = _per_target(_changes(best)).checkpoint()

    measures = [c for c in sums.columns if c not in TARGET]
    levels = {"v": ["evidence", "name", "venue"], "n": ["evidence", "name"], "s": ["evidence"]}
    both = ids
    for level, keys in levels.items():
        part = sums.filter(F.col(keys[-1]).isNotNull())
        for c in TARGET[len(keys):]:
            part = part.filter(F.col(c).isNull())
        both = both.join(part.select(*keys, *[F.col(c).alias(f"{level}_{c}") for c in measures]), keys, "left")

    def each(name: str) -> list[Column]:
        return [F.col(f"{level}_{name}") for level in levels]

    def total(*names: str) -> Column:
        return sum((F.coalesce(c, F.lit(0)) for name in names for c in each(name)), F.lit(0))

    def all_of(lists: list[Column]) -> Column:
        first, *others = [F.coalesce(c, F.array().cast("array<string>")) for c in lists]
        for c in others:
            first = F.array_union(first, c)
        return first

    def n_severe(code: Column) -> Column:
        return sum((F.coalesce(F.try_element_at(c, code), F.lit(0)) for c in each("severe")), F.lit(0))

    judged = total("recent_passed", "recent_failed")
    return both.filter(total("n") > 0).select(
        F.col("venue").alias("restaurant_id"),
        total("n_ids", "n_cases").alias("total_inspections"),
        (total("passed") / total("n") * 100.0).alias("raw_pass_rate"),
        F.size(all_of(each("codes"))).alias("unique_violation_types"),
        total("n_recent_ids", "n_recent_cases").alias("recent_inspection_count"),
        F.when(judged > 0, total("recent_passed") / judged * 100.0).alias("raw_recent_pass_rate"),
        F.size(F.filter(all_of([F.map_keys(c) for c in each("severe")]), lambda code: n_severe(code) > 0)).alias("critical_violation_count"),
        total("score").alias("total_violation_score"),
        F.least(*each("days")).alias("days_since_last_inspection"),
        F.greatest(*each("latest")).alias("latest_inspection_date"),
        F.lit(True).alias("_has_rows"),
        (total("n_ids") > 0).alias("in_first_city"),
        (total("n_cases") > 0).alias("in_second_city"),
    )
