"""Small derived fields: categories, review days and text clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_from_source_file(source_file: str | Column = "source_file") -> Column:
    """``Camping_Gear_5.json`` -> ``Camping_Gear``: the corpus file names the category."""
    return F.regexp_replace(_col(source_file), r"_5\.json$", "")


def category_from_seed_file(seed_file: str | Column = "seed_file") -> Column:
    """``Camping_Gear_5.json.csv`` -> ``Camping_Gear``."""
    return F.regexp_replace(_col(seed_file), r"_5\.json\.csv$", "")


def review_day(unix_seconds: str | Column = "unixReviewTime") -> Column:
    """UTC calendar day of epoch seconds, independent of the session time zone."""
    days = F.floor(_col(unix_seconds) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def review_day_text(day: str | Column) -> Column:
    """A review day as ``yyyy MM dd`` (formatting a DATE does not use the time zone)."""
    return F.date_format(_col(day), "yyyy MM dd")


def normalize_text(text: str | Column = "reviewText") -> Column:
    """Lower-cases the text and nothing else: no trimming or folding."""
    return F.lower(_col(text))


def strip_whitespace(text: str | Column) -> Column:
    """Removes leading and trailing Unicode white space, newlines included."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")
