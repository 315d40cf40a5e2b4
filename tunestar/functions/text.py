"""Text rules over log fields, as built-in string expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Client families by case-sensitive substring of the user agent; first rule wins.
CLIENT_FAMILY_RULES = [
    ("iPhone", "iphone"),
    ("Firefox/", "firefox"),
    ("Chrome/", "chrome"),
    ("Safari/", "safari"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def client_family(user_agent: Column | str) -> Column:
    ua = _col(user_agent)
    expr = F.when(ua.isNull(), F.lit("unknown"))
    for needle, family in CLIENT_FAMILY_RULES:
        expr = expr.when(ua.contains(needle), F.lit(family))
    return expr.otherwise(F.lit("other"))


def state_codes(location: Column | str) -> Column:
    """Distinct state codes of a "City, ST" or "City-City, ST-ST" location.

    The state part is the text after the last comma, trimmed, split on '-'.
    A null location or one without a comma gives an empty array.
    """
    loc = _col(location)
    state_part = F.trim(F.substring_index(loc, ",", -1))
    codes = F.array_distinct(F.split(state_part, "-"))
    return F.when(loc.isNotNull() & loc.contains(","), codes).otherwise(F.array().cast("array<string>"))
