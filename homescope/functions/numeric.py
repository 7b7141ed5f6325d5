"""Exact rounding half away from zero.

Means and ratios are computed from exact decimal sums and integer counts and
rounded once with integral division, so the result does not depend on the
order in which partial sums are combined, nor on binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Decimal places that numerators and divisors may have.
PLACES = 6


def rounded_units(num: Column, den: Column, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero, in units of 10**-scale, as a whole decimal.

    Both may have up to ``PLACES`` decimal places: they are scaled by the same
    power of ten to whole numbers first. A zero or null divisor gives null.
    """
    n = (num.try_cast("decimal(30,6)") * F.lit(10 ** (scale + PLACES))).try_cast("decimal(37,0)")
    d = F.nullif((den.try_cast("decimal(30,6)") * F.lit(10**PLACES)).try_cast("decimal(36,0)"), F.lit(0).cast("decimal(36,0)"))
    # floor((2|n| + |d|) / 2|d|) is |n/d| rounded half up; taking the remainder off first makes the division exact.
    top = (F.abs(n) * F.lit(2) + F.abs(d)).cast("decimal(38,0)")
    bottom = (F.abs(d) * F.lit(2)).cast("decimal(38,0)")
    q = ((top - top % bottom) / bottom).try_cast("decimal(32,0)")
    return F.when((n < 0) != (d < 0), -q).otherwise(q)


def div_round_half_away(num: Column, den: Column, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, as a double."""
    return rounded_units(num, den, scale).cast("double") / F.lit(float(10**scale))


def mean_half_away(total: Column, count: Column, scale: int = 2) -> Column:
    """Mean from an exact sum and a count, rounded half away from zero."""
    return div_round_half_away(total, count, scale)
