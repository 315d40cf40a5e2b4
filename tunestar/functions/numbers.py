"""Number conversions used when typing staged values.

Raw JSON values reach these expressions as text: integers as their digits,
floats in Java notation (``1.540919166796E12``) and strings as given. A whole
number is accepted in any of those forms; a non-zero fraction or a value out
of the target range is rejected rather than silently rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_RANGES = {
    "smallint": (-32768, 32767),
    "int": (-(2**31), 2**31 - 1),
    "bigint": (-(2**63), 2**63 - 1),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_whole(text: Column | str, target: str) -> tuple[Column, Column]:
    """Parse decimal text into the integer type ``target``.

    Returns ``(value, ok)``: ``value`` is null for null or empty text, and
    ``ok`` is false when the text is neither empty nor a whole number that fits.
    """
    t = _col(text)
    lo, hi = INT_RANGES[target]
    as_dec = t.try_cast("decimal(38,8)")
    whole = is_whole(t) & (as_dec >= F.lit(lo)) & (as_dec <= F.lit(hi))
    empty = t.isNull() | (t == F.lit(""))
    ok = empty | whole
    value = F.when(~empty & whole, as_dec.cast(target))
    return value, ok


def is_whole(text: Column | str) -> Column:
    """Whether number text has no fraction; false for other text, null for null.

    The decimal rounds to 8 places, so smaller fractions are found in the text itself
    or, in exponent form, by comparing with the double.
    """
    t = _col(text)
    as_dec = t.try_cast("decimal(38,8)")
    exact = (as_dec == F.floor(as_dec)) & (as_dec.cast("double") == t.try_cast("double"))
    return F.when(t.isNotNull(), F.coalesce(exact, F.lit(False)) & ~t.rlike(r"\.[0-9]*[1-9][0-9]*\s*$"))


def parse_real(text: Column | str) -> tuple[Column, Column]:
    """Parse number text into a double; empty text gives null."""
    t = _col(text)
    empty = t.isNull() | (t == F.lit(""))
    as_double = F.trim(t).try_cast("double")
    ok = empty | as_double.isNotNull()
    return F.when(~empty, as_double), ok


def truncate_whole_decimal(c: Column | str, precision: int = 18) -> Column:
    """Truncate a number toward zero to a whole-number ``decimal(precision,0)``.

    NaN, infinite and too large values give null.
    """
    return _col(c).cast("double").try_cast("long").try_cast(f"decimal({precision},0)")


def convert_length(c: Column | str, scale: int = 0, rounding: str = "down") -> Column:
    """A length in seconds with ``scale`` decimals, from its shortest decimal text.

    ``rounding`` is ``down`` (toward zero) or ``half_up`` (to nearest, halves away from zero).
    Null, NaN, infinite and too large lengths give null.
    """
    if rounding not in ("down", "half_up"):
        raise ValueError(f"unknown rounding: {rounding!r}")
    if scale == 0 and rounding == "down":
        return truncate_whole_decimal(c)
    exact = _col(c).cast("string").try_cast("decimal(38,18)")
    unit = F.lit(f"1e-{scale}").cast(f"decimal({scale + 1},{scale})")
    short = exact - exact % unit if rounding == "down" else F.round(exact, scale)
    return short.try_cast(f"decimal(18,{scale})")


def truncate_whole_long(c: Column | str) -> Column:
    """Truncate a number toward zero to a ``bigint``; the join key for lengths."""
    return _col(c).cast("double").cast("long")


def round_half_away(c: Column | str, precision: int = 10) -> Column:
    """Round to whole units, halves away from zero, as ``decimal(precision,0)``."""
    return F.round(_col(c), 0).cast(f"decimal({precision},0)")


def user_id_int(c: Column | str, target: str = "int") -> Column:
    """Account id text as an integer; empty text and null give null."""
    t = _col(c)
    return F.when(t.isNotNull() & (t != F.lit("")), t.cast(target))
