"""Epoch-millisecond conversions and calendar parts, free of the session zone.

Log times are UTC epoch milliseconds. Converting through ``TIMESTAMP_NTZ``
arithmetic keeps wall-clock UTC values whatever ``spark.sql.session.timeZone``
is, and never meets daylight-saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_second_ntz(ms: Column | str) -> Column:
    """1970-01-01 plus floor(ms / 1000) seconds, as ``timestamp_ntz``."""
    seconds = F.floor(_col(ms) / F.lit(1000))
    return F.timestamp_add("SECOND", seconds, _epoch())


def epoch_ms_to_ntz(ms: Column | str) -> Column:
    """Epoch milliseconds as ``timestamp_ntz`` keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(ms), _epoch())


def utc_date(ms: Column | str) -> Column:
    """The UTC calendar date of an epoch-millisecond value."""
    return F.to_date(epoch_ms_to_ntz(ms))


def hour_start(ts_ntz: Column | str) -> Column:
    """A ``timestamp_ntz`` with minutes and seconds set to zero."""
    t = _col(ts_ntz)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def week_monday(d: Column | str) -> Column:
    """The Monday that starts the Monday-to-Sunday week holding date ``d``."""
    day = _col(d)
    # dayofweek: Sunday 1 ... Saturday 7; days back to Monday: (dow + 5) mod 7.
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))


def calendar_parts(ts_ntz: Column | str) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, year and weekday (Sunday 0) as smallints."""
    t = _col(ts_ntz)
    return {
        "t_hour": F.hour(t).cast("smallint"),
        "t_day": F.dayofmonth(t).cast("smallint"),
        "t_week": F.weekofyear(t).cast("smallint"),
        "t_month": F.month(t).cast("smallint"),
        "t_year": F.year(t).cast("smallint"),
        "t_weekday": (F.dayofweek(t) - F.lit(1)).cast("smallint"),
    }
