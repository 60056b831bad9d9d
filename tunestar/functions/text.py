"""Text rules used by matching and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(c) -> Column:
    """Lower-case every letter (Unicode included) and strip outer white space.

    The Greek sigma has two small forms; both become the common one, so the case
    of a name never matters.

    Inner text is kept as is.  ``\\s`` with the Unicode flag covers the white
    space characters that ``trim`` (spaces only) would miss.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.replace(F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", "")), F.lit("ς"), F.lit("σ"))


def region_of_location(c) -> Column:
    """Text after the last ', ' of a 'City, REGION' location; null when absent."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.instr(c, ", ") > 0, F.substring_index(c, ", ", -1))


# Client platforms named in a user agent, tested in this order; the first
# case-sensitive substring match wins and anything else is 'Other'.
PLATFORM_RULES = [
    ("iPhone", "iOS"),
    ("Android", "Android"),
    ("Macintosh", "Mac"),
    ("Windows", "Windows"),
    ("Linux", "Linux"),
]


def platform_of_agent(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    expr = F.lit("Other")
    for needle, name in reversed(PLATFORM_RULES):
        expr = F.when(F.coalesce(c.contains(needle), F.lit(False)), F.lit(name)).otherwise(expr)
    return expr
