"""Completeness filter and normalisation of raw crawled listing text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homescope.functions.text import PRICE_TYPE, UNROUNDED_TYPE, blank_to_null, strip_ws
from homescope.schema import LISTING_FIELDS

# Chinese numerals for bedroom counts 1-7, used to turn '3室2厅' into '三居'.
BEDROOM_NUMERALS = ("一", "二", "三", "四", "五", "六", "七")
# Full-width digits and point, and their ASCII forms.
FULLWIDTH = "０１２３４５６７８９．"
ASCII_DIGITS = "0123456789."
NEGOTIABLE = "面议"
UNAVAILABLE = "暂无"


def drop_incomplete(df: DataFrame, fields: Sequence[str] = LISTING_FIELDS) -> DataFrame:
    """Rows where none of ``fields`` is null or the empty string.

    A value of only spaces counts as present. The two simple predicates per
    column are pushed down to the Parquet scan.
    """
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f).isNotNull() & (F.col(f) != F.lit(""))
    return df.filter(cond)


def _drop_suffix(t: Column, suffix: str) -> Column:
    return F.when(t.endswith(suffix), t.substr(F.lit(1), F.length(t) - len(suffix))).otherwise(t)


def _drop_prefix(t: Column, prefix: str) -> Column:
    return F.when(t.startswith(prefix), t.substr(F.lit(len(prefix) + 1), F.length(t))).otherwise(t)


def norm_city(c: Column) -> Column:
    """Trimmed city with one trailing '市' removed; empty gives null."""
    t = _drop_suffix(blank_to_null(c), "市")
    return F.when(t != "", t)


def norm_layout(c: Column) -> Column:
    """Trimmed layout; 'N室...' with N in 1-7 becomes the numeral N plus '居' ('3室2厅' gives '三居')."""
    t = blank_to_null(c)
    first = t.substr(1, 1)
    rooms = (t.substr(2, 1) == "室") & first.isin(*"1234567")
    numeral = F.element_at(F.array(*[F.lit(n) for n in BEDROOM_NUMERALS]), first.try_cast("int"))
    return F.when(rooms, F.concat(numeral, F.lit("居"))).otherwise(t)


def norm_orientation(c: Column) -> Column:
    """Trimmed orientation without a leading '朝'; '暂无' gives null."""
    t = _drop_prefix(blank_to_null(c), "朝")
    return F.when((t != "") & (t != UNAVAILABLE), t)


def build_year(c: Column) -> Column:
    """The first run of four ASCII digits, as an int; else null."""
    y = F.regexp_extract(c, r"([0-9]{4})", 1)
    return F.when(y != "", y.cast("int"))


def folded_price_text(trimmed: Column) -> Column:
    """Trimmed unit price text with full-width digits made ASCII, '元/㎡' and commas removed."""
    return F.replace(_drop_suffix(F.translate(trimmed, FULLWIDTH, ASCII_DIGITS), "元/㎡"), F.lit(","), F.lit(""))


def positive_decimal(text: Column) -> Column:
    """A plain unsigned decimal above 0, else null."""
    v = F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?$"), text.try_cast(PRICE_TYPE))
    return F.when(v > 0, v)


def norm_unit_price(c: Column) -> Column:
    """Unit price in yuan per m²: a plain decimal above 0 after folding, else null."""
    return positive_decimal(folded_price_text(strip_ws(c)))


def status_of(raw: Column, trimmed: Column, value: Column) -> Column:
    """'missing', 'negotiable', 'unavailable', 'ok' or 'invalid' for a unit price."""
    return (
        F.when(raw.isNull() | (trimmed == ""), F.lit("missing"))
        .when(trimmed == NEGOTIABLE, F.lit("negotiable"))
        .when(trimmed == UNAVAILABLE, F.lit("unavailable"))
        .when(value.isNotNull(), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )


def price_status(c: Column) -> Column:
    """Status of a raw unit price text (see ``status_of``)."""
    return status_of(c, strip_ws(c), norm_unit_price(c))


def norm_total_price(c: Column) -> Column:
    """Total price in yuan: leading '约' dropped, 'X万' is X × 10000, a plain number is yuan."""
    t = _drop_prefix(strip_ws(c), "约")
    wan = t.endswith("万")
    num = F.when(wan, t.substr(F.lit(1), F.length(t) - 1)).otherwise(t)
    ok = num.rlike(r"^[0-9]+(\.[0-9]+)?$")
    return F.when(ok & wan, (num.try_cast(UNROUNDED_TYPE) * F.lit(10000)).try_cast(PRICE_TYPE)).when(
        ok, num.try_cast(PRICE_TYPE)
    )


NORMALIZED = ("city", "layout", "orientation", "build_year", "unit_price", "price_status", "total_price", "title")


def with_normalized(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus the normalised listing fields, from the raw text columns of ``df``.

    Three projections: trimmed text first, then the folded price and its
    value, then the status. Each intermediate is computed once per row
    (Spark does not inline a costly expression used twice), instead of once
    per CASE branch that needs it.
    """
    keep = list(keep)
    stage1 = df.select(
        *keep,
        norm_city(F.col("city")).alias("city"),
        norm_layout(F.col("layout")).alias("layout"),
        norm_orientation(F.col("orientation")).alias("orientation"),
        build_year(F.col("build_period")).alias("build_year"),
        F.col("unit_price").isNull().alias("_u_null"),
        strip_ws(F.col("unit_price")).alias("_u"),
        norm_total_price(F.col("total_price")).alias("total_price"),
        blank_to_null(F.col("title")).alias("title"),
    )
    stage2 = stage1.withColumn("unit_price", positive_decimal(folded_price_text(F.col("_u"))))
    status = (
        F.when(F.col("_u_null") | (F.col("_u") == ""), F.lit("missing"))
        .when(F.col("_u") == NEGOTIABLE, F.lit("negotiable"))
        .when(F.col("_u") == UNAVAILABLE, F.lit("unavailable"))
        .when(F.col("unit_price").isNotNull(), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )
    return stage2.select(*keep, *[status.alias(c) if c == "price_status" else F.col(c) for c in NORMALIZED])


def normalize_listings(crawls: DataFrame) -> DataFrame:
    """Typed, trimmed listing rows, one per raw crawl row (repeats kept)."""
    return with_normalized(crawls, ["listing_id", "site", "crawled_at", "ingested_at"])


def invalid_prices(crawls: DataFrame) -> DataFrame:
    """Rows whose unit price text is present but unreadable, with the raw text."""
    return crawls.filter(price_status(F.col("unit_price")) == "invalid").select(
        "listing_id", "site", "crawled_at", "ingested_at",
        F.col("unit_price").alias("raw_unit_price"), F.col("total_price").alias("raw_total_price"),
    )


def write_normalized(crawls: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Store the normalised table and the quarantine of unreadable prices, replacing both."""
    normalize_listings(crawls).write.mode("overwrite").parquet(table_path)
    invalid_prices(crawls).write.mode("overwrite").parquet(quarantine_path)
