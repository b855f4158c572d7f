"""String cleaning and parsing expressions shared by the staging jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def collapse_upper(c: Column, default: str | None = None) -> Column:
    """upper(trim(c)) with every run of white space replaced by one blank."""
    base = F.coalesce(c, F.lit(default)) if default is not None else c
    return F.regexp_replace(F.upper(F.trim(base)), r"\s+", " ")


def blank_to_null(c: Column) -> Column:
    return F.when(F.trim(c) != "", c)


def title_city(c: Column, default: str = "Boston") -> Column:
    """trim + title case, NULL -> default."""
    return F.coalesce(F.initcap(F.trim(c)), F.lit(default))


def postal_code(c: Column) -> Column:
    """Five-character postal code: NULL/blank '00000'; 4 digits padded;
    ZIP+4 cut to its first 5 characters (of the untrimmed value); five digits
    kept; anything else '99999'."""
    t = F.trim(c)
    return (
        F.when(c.isNull() | (t == ""), F.lit("00000"))
        .when(F.length(t) == 4, F.lpad(t, 5, "0"))
        .when((F.length(t) == 10) & t.contains("-"), F.substring(c, 1, 5))
        .when(t.rlike(r"^[0-9]{5}$"), t)
        .otherwise(F.lit("99999"))
    )


def price_level(tier: Column) -> Column:
    """'$'..'$$$$' -> 1..4, anything else 0."""
    return (
        F.when(tier == "$", 1).when(tier == "$$", 2).when(tier == "$$$", 3).when(tier == "$$$$", 4).otherwise(0)
    ).cast("int")


def md5_of_parts(*parts: Column) -> Column:
    """md5 hex of the parts joined by '|', with 'NA' standing for NULL parts."""
    return F.md5(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("NA")) for p in parts]))


def parse_mdy(c: Column) -> Column:
    """Month/day/year with 1-2 digit month and day; anything else NULL."""
    return F.when(c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(c, "M/d/yyyy"))


def first_word(c: Column) -> Column:
    """Text up to the first blank (the whole text when there is none)."""
    return F.substring_index(c, " ", 1)


def word_regex(words: list[str]) -> str:
    """Regex matching any of `words` as a whole word (non-word neighbours)."""
    import re

    alts = "|".join(re.escape(w) for w in words)
    return rf"(?<![A-Za-z0-9_])(?:{alts})(?![A-Za-z0-9_])"


def is_one_object(body: Column) -> Column:
    """Whether the text is a JSON object and nothing else. The JSON functions stop
    reading at the end of a value. What follows the object must therefore close
    an array around it and also an object around it, which only its end does."""
    alone = (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1) & F.json_object_keys(
        F.concat(F.lit('{"value":'), body, F.lit("}"))
    ).isNotNull()
    return F.coalesce(F.json_object_keys(body).isNotNull() & alone, F.lit(False))
