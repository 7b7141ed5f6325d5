"""Column expressions shared by the operators."""

from homescope.functions.text import (
    WHITESPACE,
    blank_to_null,
    is_plain_decimal,
    plain_decimal,
    strip_ws,
)
from homescope.functions.numeric import div_round_half_away, mean_half_away
from homescope.functions.timecols import utc_date, utc_week_start, parse_utc_timestamp

__all__ = [
    "WHITESPACE",
    "blank_to_null",
    "is_plain_decimal",
    "plain_decimal",
    "strip_ws",
    "div_round_half_away",
    "mean_half_away",
    "utc_date",
    "utc_week_start",
    "parse_utc_timestamp",
]
