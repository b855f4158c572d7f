"""Opening hours and unmet demand against plain loops."""

import math
import re
from collections import defaultdict

import pytest

from venuescope import jobs
from venuescope.plans import hours
from venuescope.plans.layers import Layers


def _week(text):
    """Open hours of the week of a well-formed timetable, by a plain loop."""
    open_ = set()
    for day in text.split("|"):
        name, body = re.sub(r"\s", "", day).replace("–", "-").split(":", 1)
        first = hours.WEEKDAYS.index(name.lower()) * 24
        if body == "Open24hours":
            open_ |= {first + h for h in range(24)}
        for start, end in (x.split("-") for x in body.split(",") if "-" in x):
            def clock(t, half):
                hour, _, minute = t[: -2 if t[-1] == "M" else None].partition(":")
                return int(hour) % 12 * 60 + int(minute or 0) + 720 * (half == "PM")

            a, b = clock(start, start[-2:] if start[-1] == "M" else end[-2:]), clock(end, end[-2:])
            b += 1440 * (b <= a)
            open_ |= {(first + h) % 168 for h in range(48) if a <= h * 60 < b}
    return open_


def test_timetables(spark):
    # made-up timetables
    texts = {
        "Monday: 9:30 AM – 5:00 PM": set(range(10, 17)),
        "SUNDAY: 10 pm—2 am": {166, 167, 0, 1},
        "Tuesday: 1:00 - 3:00 PM, 6 PM - 6:01 PM | Wednesday: Closed": {37, 38, 42},
        "Friday: Open 24 hours | Friday: Open 24 hours": set(range(96, 120)),
        "Monday: Closed": set(), "Monday: 12:00 AM - 12:00 AM": set(range(24)),
        "Monday: 13:00 PM - 2 PM | Tuesday: 1 PM - 2 PM": {37}, "Monday: 1 PM - 2 PM, soon": None, "Someday: Closed": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", hours.weekly_hours("text").alias("h")).collect()
    assert {r.text: r.h if r.h is None else set(r.h) for r in rows} == texts


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_open_venues_by_hour(spark, folder, request):
    path = request.getfixturevalue(folder)
    layers = Layers.shared(spark, path)
    text = {r.restaurant_id: r.opening_hours_text for r in layers.places.collect()}
    expected, known = defaultdict(int), defaultdict(int)
    for v in layers.open_venues.collect():
        if text.get(v.restaurant_id):
            known[v.neighborhood] += 1
            for hour in _week(text[v.restaurant_id]):
                expected[v.neighborhood, hour // 24 + 1, hour % 24] += 1
    rows = jobs.open_venues_by_hour(spark, path).collect()
    assert len(rows) == 168 * len(known)
    assert all((r.n_venues, r.n_open) == (known[r.neighborhood], expected[r.neighborhood, r.weekday, r.hour]) for r in rows)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_unmet_demand(spark, folder, request):
    path = request.getfixturevalue(folder)
    by_id = lambda df: {r.request_id: r for r in df.collect()}
    verdict, cuisine = by_id(jobs.classify_requests(spark, path)), by_id(jobs.detect_cuisine_keyword(spark, path))
    area, resolved = by_id(jobs.locate_request_area(spark, path)), by_id(jobs.resolve_requests(spark, path))
    asked = defaultdict(list)
    for r in Layers.shared(spark, path).raw.search_requests.select("request_id", "session_id").collect():
        k = r.request_id
        if verdict[k].verdict == "valid" and cuisine[k].cuisine and area[k].matched and (resolved[k].location_mode or "").lower() != "exclude":
            asked[area[k].area_id, cuisine[k].cuisine].append((r.session_id, area[k]))
    venues = Layers.shared(spark, path).open_venues.select("latitude", "longitude", "primary_cuisine").collect()

    def metres(v, a):
        p, q = math.radians(v.latitude), math.radians(a.latitude)
        h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(v.longitude - a.longitude) / 2) ** 2
        return 2 * 6371000 * math.asin(math.sqrt(h))

    expected = []
    for (area_id, wanted), found in asked.items():
        n = sum(wanted.lower() in v.primary_cuisine.lower() and metres(v, found[0][1]) <= 2414.01 for v in venues)
        expected.append((n > 0, -len(found) / (n or 1), area_id, wanted, len(found), len({s for s, _ in found}), n))
    expected.sort()
    rows = sorted(jobs.unmet_demand(spark, path).collect(), key=lambda r: r.gap_rank)
    assert [r.gap_rank for r in rows] == list(range(1, len(rows) + 1)) and rows
    assert [(r.area_id, r.cuisine, r.n_requests, r.n_sessions, r.n_venues) for r in rows] == [e[2:] for e in expected]


def test_hours_are_compared_with_times_read_before(spark):
    spans = spark.createDataFrame([("9am-5pm",)], "text string").select(hours.weekly_hours("text"))
    compared = spans._jdf.queryExecution().analyzed().toString().split("* 60) >= ")[1:]
    assert compared and all(".start" in c[:60] and "regexp" not in c[:60] for c in compared)
