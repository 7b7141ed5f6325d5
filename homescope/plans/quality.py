"""Data-quality checks on the raw crawl, page and feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.functions.numeric import div_round_half_away
from homescope.functions.text import plain_decimal, strip_ws
from homescope.sources.feed import parsed_line
from homescope.functions.timecols import seconds_between, utc_date
from homescope.operators.cleaning import norm_total_price
from homescope.schema import CRAWL_COLUMNS

PROFILE_FIELDS = ("city", "layout", "orientation", "build_period", "unit_price", "total_price", "title")


def duplicate_crawl_rows(crawls: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (nulls equal), with their number of copies."""
    return (
        crawls.groupBy(*CRAWL_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("listing_id", "crawled_at", "ingested_at", "copies")
    )


def column_quality_profile(crawls: DataFrame, fields=PROFILE_FIELDS) -> DataFrame:
    """Null, empty, blank, padded, distinct and unparsed counts for each raw text field.

    The table is read once: each row becomes one (field, value) record per
    field, and one grouped aggregate counts them.
    """
    recs = crawls.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])).alias("r")
    ).select("r.*")
    v = F.col("value")
    t = strip_ws(v)
    blank = (v != "") & (t == "")
    padded = (t != "") & (t != v)
    unparsed = F.when(F.col("field") == "unit_price", (t != "") & ~t.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"))
    agg = recs.groupBy("field").agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(v == "").alias("empties"),
        F.count_if(blank).alias("blanks"),
        F.count_if(padded).alias("padded"),
        F.count_distinct(v).alias("distinct_values"),
        F.count_if(unparsed).alias("_unparsed"),
    )
    return agg.select(
        "field", "rows_total", "nulls", "empties", "blanks", "padded", "distinct_values",
        F.when(F.col("field") == "unit_price", F.col("_unparsed")).cast("bigint").alias("unparsed"),
    )


def late_arrival_report(crawls: DataFrame, late_seconds: int = 86_400) -> DataFrame:
    """Per UTC crawl day: rows, rows arriving more than a day late, and the largest delay."""
    delay = seconds_between("ingested_at", "crawled_at")
    return (
        crawls.select(utc_date("crawled_at").alias("day"), delay.alias("d"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("d") > late_seconds).alias("late_rows"), F.max("d").alias("max_delay_seconds"))
    )


def implied_area_check(crawls: DataFrame, lo: float = 10, hi: float = 1000) -> DataFrame:
    """Rows whose total / unit price implies a floor area below ``lo`` or above ``hi`` m²."""
    unit = plain_decimal(F.col("unit_price"), signed=False)
    total = norm_total_price(F.col("total_price"))
    rows = crawls.select(
        "listing_id", "crawled_at", "unit_price", "total_price", unit.alias("_u"), total.alias("_t")
    ).filter((F.col("_u") > 0) & F.col("_t").isNotNull())
    area = div_round_half_away(F.col("_t"), F.col("_u"))
    return rows.select("listing_id", "crawled_at", "unit_price", "total_price", area.alias("implied_area")).filter(
        (F.col("implied_area") < lo) | (F.col("implied_area") > hi)
    )


def page_fetch_health(pages: DataFrame) -> DataFrame:
    """Fetch outcomes of detail pages per site (host label) and UTC day."""
    site = F.lower(F.regexp_extract(F.col("url"), r"://([^.]*)\.", 1))
    s = F.col("http_status")
    return (
        pages.select(site.alias("site"), utc_date("fetched_at").alias("day"), s, F.col("html"))
        .groupBy("site", "day")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count_if(s == 200).alias("ok"),
            F.count_if(s == 301).alias("redirected"),
            F.count_if(s == 404).alias("not_found"),
            F.count_if(s == 503).alias("unavailable"),
            F.count_if(~s.isin(200, 301, 404, 503) | s.isNull()).alias("other_status"),
            F.count_if(F.col("html").isNull() | (F.col("html") == "")).alias("no_body"),
        )
    )



def feed_file_audit(feed: DataFrame) -> DataFrame:
    """Per export file: stored, distinct, repeated, missing and bad lines, and the receive span."""
    v = parsed_line(F.col("line"))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    agg = feed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("stored_lines"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.max("line_no").cast("int").alias("max_line_no"),
        F.count_if(~is_object).alias("bad_lines"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return agg.select(
        "file_name", "stored_lines", "distinct_lines",
        (F.col("stored_lines") - F.col("distinct_lines")).alias("repeated_lines"),
        "max_line_no",
        (F.col("max_line_no") - F.col("distinct_lines")).cast("bigint").alias("missing_lines"),
        "bad_lines", "first_received", "last_received",
    )
