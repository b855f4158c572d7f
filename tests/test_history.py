"""Venue versions don't depend on how snapshots are loaded; runs of violations."""

import datetime as dt
import random
import tempfile
from itertools import groupby

from pyspark.sql import functions as F

from venuescope.plans import history, inspections
from venuescope.sources.tables import SCHEMAS, read_table


def _root() -> str:
    return f"{tempfile.mkdtemp(prefix='venuescope-history-')}/t"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_any_order_and_cut_of_loads_gives_the_same_versions(spark, odd_dir):
    raw = read_table(spark, odd_dir, "restaurants").cache()
    whole = _rows(history.load_history(raw, _root()))
    assert len(whole) > raw.select("restaurant_id").distinct().count() * 0.9
    for seed in (1, 2):
        root = _root()
        part = F.pmod(F.xxhash64("loaded_at", "name", "rating", F.lit(seed)), F.lit(3))
        for batch_id, batch in enumerate((2, 0, 1, 0)):  # one is loaded twice
            versions = history.load_history(raw.filter(part == batch), root, batch_id)
        assert _rows(versions) == whole


def test_late_snapshots_split_and_merge_versions(spark):
    def snapshot(day, name, updated=None):
        row = dict.fromkeys(n.split()[0] for n in SCHEMAS["restaurants"].split(", "))
        at = day and dt.datetime(2026, 1, day)
        return row | {"restaurant_id": "v", "name": name, "loaded_at": at, "updated_at": updated and dt.datetime(2026, 1, updated)}

    root = _root()

    def load(batch, *rows):
        out = history.load_history(spark.createDataFrame(list(rows), SCHEMAS["restaurants"]), root, batch)
        return [(r.restaurant_name, r.valid_from.day, r.valid_to and r.valid_to.day) for r in out.orderBy("valid_from").collect()]

    assert load(0, snapshot(2, "a"), snapshot(9, "A "), snapshot(None, "lost")) == [("A", 2, None)]
    assert load(1, snapshot(5, "b", 1)) == [("A", 2, 5), ("B", 5, 9), ("A", 9, None)]
    assert load(2, snapshot(5, "a", 2), snapshot(12, None)) == [("A", 2, 12), (None, 12, None)]
    assert [r.value for r in spark.read.text(f"{root}-report").collect() if '"batch": 0' in r.value] == ['{"batch": 0, "undated": 1}']


def test_longest_runs_against_a_plain_loop(spark):
    noise = random.Random(3)
    day = dt.datetime(2026, 1, 1, 9)
    rows = []
    for licence in range(20):
        for visit in range(noise.randint(1, 12)):
            codes = noise.sample(["a", "b", "c"], noise.randint(0, 3)) or [None]
            rows += [(f"l{licence} ", "Active", day + dt.timedelta(visit * 30, noise.randint(0, 9)), c) for c in codes * noise.randint(1, 2)]
    health = spark.createDataFrame(rows, "licenseno string, licstatus string, resultdttm timestamp, violation string")
    found = {(r.license_no, r.violation_code): tuple(r)[2:] for r in inspections.recurring_violations(health).collect()}
    expected = {}
    for licence in {r[0] for r in rows}:
        visits = sorted({r[2].date() for r in rows if r[0] == licence})
        for code in "abc":
            has = {r[2].date() for r in rows if r[0] == licence and r[3] == code}
            runs = [list(g) for recorded, g in groupby(visits, has.__contains__) if recorded]
            if runs and max(map(len, runs)) > 1:
                best = max(runs, key=lambda g: (len(g), g[-1]))
                current = len(runs[-1]) if runs[-1][-1] == visits[-1] else 0
                expected[licence.strip().upper(), code] = (len(best), best[0], best[-1], current, len(has))
    assert found == expected and len(expected) > 10
