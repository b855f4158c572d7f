"""Opening hours: weekly timetables read from text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
WEEK = 7 * 24
#: A time span on the 12-hour clock, in lower case and without white space.
SPAN = r"^(0?[1-9]|1[0-2])(?::([0-5]\d))?(am|pm)?-(0?[1-9]|1[0-2])(?::([0-5]\d))?(am|pm)$"


def _minutes(span: Column, group: int, half: Column) -> Column:
    """Minutes since midnight of the clock time in groups `group` and `group` + 1."""
    minute = F.regexp_extract(span, SPAN, group + 1)
    hour = F.regexp_extract(span, SPAN, group).try_cast("int") % 12
    return 60 * (hour + F.when(half == "pm", 12).otherwise(0)) + F.when(minute == "", 0).otherwise(minute.try_cast("int"))


def _span_hours(span: Column) -> Column:
    """Full hours within a span, counted from the midnight before it; 24 and more are on the next day."""
    end_half, own_half = F.regexp_extract(span, SPAN, 6), F.regexp_extract(span, SPAN, 3)
    start, end = _minutes(span, 1, F.when(own_half == "", end_half).otherwise(own_half)), _minutes(span, 4, end_half)
    end = F.when(end > start, end).otherwise(end + 24 * 60)
    # kept in an array, so that the text is read once and not again for every hour
    times = F.array(F.struct(start.alias("start"), end.alias("end")))
    return F.flatten(F.transform(times, lambda t: F.filter(
        F.sequence(F.lit(0), F.lit(47)), lambda hour: (hour * 60 >= t["start"]) & (hour * 60 < t["end"])
    )))


def _day_hours(day: Column) -> Column:
    """Open hours of one day's entry as hours of the week, or null if it can't be read."""
    name, body = F.substring_index(day, ":", 1), F.regexp_replace(day, "^[^:]*:", "")
    number = F.array_position(F.array(*map(F.lit, WEEKDAYS)), name).cast("int") - 1
    spans = F.split(body, ",")
    hours = (
        F.when(body == "closed", F.array().cast("array<int>"))
        .when(body == "open24hours", F.sequence(F.lit(0), F.lit(23)))
        .when(F.forall(spans, lambda span: span.rlike(SPAN)), F.flatten(F.transform(spans, _span_hours)))
    )
    return F.when(number >= 0, F.transform(hours, lambda hour: (number * 24 + hour) % WEEK))


def weekly_hours(text: Column) -> Column:
    """The hours of the week, 0 for Monday at midnight to 167, at which a venue is
    open; null if no day of the text can be read. Unreadable days count as closed."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), r"[\s\p{Z}]+", ""), r"[\p{Pd}−]", "-")
    days = F.filter(F.transform(F.split(plain, r"\|"), _day_hours), lambda hours: hours.isNotNull())
    return F.when(F.size(days) > 0, F.array_distinct(F.flatten(days)))


def open_venues_by_hour(open_venues: DataFrame, places: DataFrame) -> DataFrame:
    """Per neighborhood and hour of the week, how many of the venues with known hours are open."""
    known = places.select("restaurant_id", weekly_hours(F.col("opening_hours_text")).alias("hours")).filter("hours is not null")
    slots = open_venues.select("restaurant_id", "neighborhood").join(known, "restaurant_id").select(
        "neighborhood", "hours", F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))).alias("slot")
    )
    counts = slots.groupBy("neighborhood", "slot").agg(
        F.count("*").alias("n_venues"), F.count_if(F.array_contains("hours", F.col("slot"))).alias("n_open")
    )
    return counts.select(
        "neighborhood", (F.floor(F.col("slot") / 24) + 1).cast("int").alias("weekday"), (F.col("slot") % 24).alias("hour"),
        "n_venues", "n_open", (F.col("n_open") / F.col("n_venues")).alias("open_share"),
    )
