"""Text cleaning expressions: white-space trimming and plain decimal parsing.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by trimming: ASCII white space and the ideographic space U+3000.
WHITESPACE = " \t\n\r\f\u000b　"

# A plain decimal: optional sign, ASCII digits, optional point followed by digits.
PLAIN_DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# The same without a sign, for values that must be positive amounts.
UNSIGNED_DECIMAL_RE = r"^[0-9]+(\.[0-9]+)?$"

PRICE_TYPE = "decimal(18,2)"
# Numbers that are multiplied before they are rounded to a price.
UNROUNDED_TYPE = "decimal(28,12)"
# Prices while they are compared and summed; narrowed only in output columns.
EXACT_PRICE_TYPE = "decimal(28,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space (including U+3000) from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    """Trim, and turn an empty result into null."""
    t = strip_ws(c)
    return F.when(t != "", t)


def is_plain_decimal(c: Column | str, signed: bool = True) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return strip_ws(c).rlike(PLAIN_DECIMAL_RE if signed else UNSIGNED_DECIMAL_RE)


def plain_decimal(c: Column | str, signed: bool = True, dtype: str = EXACT_PRICE_TYPE) -> Column:
    """Trimmed text read as a plain decimal; any other text gives null."""
    t = strip_ws(c)
    pattern = PLAIN_DECIMAL_RE if signed else UNSIGNED_DECIMAL_RE
    return F.when(t.rlike(pattern), t.try_cast(dtype))
