"""Column expressions shared by the plans. All are JVM-side built-ins."""

from tunestar.functions.timefn import (
    epoch_ms_to_ntz,
    epoch_ms_to_second_ntz,
    hour_start,
    utc_date,
    week_monday,
)
from tunestar.functions.numbers import (
    parse_whole,
    round_half_away,
    truncate_whole_decimal,
    user_id_int,
)

__all__ = [
    "epoch_ms_to_ntz",
    "epoch_ms_to_second_ntz",
    "hour_start",
    "utc_date",
    "week_monday",
    "parse_whole",
    "round_half_away",
    "truncate_whole_decimal",
    "user_id_int",
]
