"""Time expressions that do not depend on the session time zone.

Days and weeks are UTC calendar units computed from epoch microseconds, so a
job gives the same answer whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_week_start(ts: Column | str) -> Column:
    """Monday of the UTC week holding a timestamp."""
    d = utc_date(ts)
    # dayofweek: Sunday = 1 ... Saturday = 7; days since Monday = (dow + 5) % 7.
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def parse_utc_timestamp(text: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text written in UTC with ``fmt``; bad text gives null."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit("Z")), F.lit(fmt + "X"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
