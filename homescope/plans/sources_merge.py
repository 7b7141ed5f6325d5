"""Combining the three listing sources: crawl file, JSON feed and detail pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homescope.functions.text import blank_to_null
from homescope.operators.cleaning import norm_city, norm_layout, norm_orientation, with_normalized
from homescope.operators.current import current_listings
from homescope.sources.feed import parse_feed
from homescope.sources.pages import extract_page_fields

MERGED_FIELDS = ("city", "layout", "orientation", "build_year", "unit_price", "total_price", "title")
COMPARED_FIELDS = ("city", "layout", "orientation", "build_year", "unit_price")


CANDIDATE_COLUMNS = ("listing_id", "source", "crawled_at", "_src", "_tb", *MERGED_FIELDS)


def crawl_candidates(crawls: DataFrame) -> DataFrame:
    """Every crawl row, normalised, with ordering keys."""
    rows = crawls.withColumn("source", F.lit("crawl")).withColumn("_src", F.lit(0)).withColumn("_tb", F.unix_micros("ingested_at"))
    return with_normalized(rows, ["listing_id", "source", "crawled_at", "_src", "_tb"]).select(*CANDIDATE_COLUMNS)


def feed_candidates(feed: DataFrame) -> DataFrame:
    """Every parsed feed row with a crawl time, normalised, with ordering keys."""
    rows = parse_feed(feed).filter(F.col("crawled_at").isNotNull()).withColumn("source", F.lit("feed")).withColumn(
        "_src", F.lit(1)).withColumn("_tb", F.col("line_id"))
    return with_normalized(rows, ["listing_id", "source", "crawled_at", "_src", "_tb"]).select(*CANDIDATE_COLUMNS)


def page_candidates(pages: DataFrame) -> DataFrame:
    """Every listing page with a known listing, its fields in the same form as those of the other sources."""
    c = F.col
    fields = {
        "city": norm_city(c("city")), "layout": norm_layout(c("layout")), "orientation": norm_orientation(c("orientation")),
        "build_year": c("build_year"), "unit_price": F.when(c("unit_price") > 0, c("unit_price")), "total_price": c("total_price"),
        "title": blank_to_null(c("title")),
    }
    return extract_page_fields(pages).select(
        "listing_id", F.lit("page").alias("source"), c("fetched_at").alias("crawled_at"), F.lit(2).alias("_src"), c("page_id").alias("_tb"),
        *[v.alias(k) for k, v in fields.items()],
    )


def newest_fields(candidates: DataFrame) -> DataFrame:
    """One row per listing with the newest known value of each field, whichever record it comes from.

    Of equally new values, that of the crawl file counts before the feed's and the
    feed's before the page's, then the smallest. Each field is a grouped minimum, so
    values are combined before the shuffle.
    """
    def newest(field: str) -> Column:
        value = F.struct((-F.unix_micros("crawled_at")).alias("age"), "_src", F.col(field).alias("value"))
        return F.min(F.when(F.col(field).isNotNull(), value))["value"].alias(field)

    known = candidates.filter(F.col("listing_id").isNotNull() & F.col("crawled_at").isNotNull())
    return known.groupBy("listing_id").agg(*[newest(f) for f in MERGED_FIELDS])


def processed_listings(crawls: DataFrame, feed: DataFrame, pages: DataFrame) -> DataFrame:
    """Complete listings put together from all sources, as text columns like those of the crawler's file."""
    candidates = crawl_candidates(crawls).unionByName(feed_candidates(feed)).unionByName(page_candidates(pages))
    return newest_fields(candidates).dropna().select(
        "listing_id", "city", "layout", "orientation", F.col("build_year").cast("string").alias("build_period"),
        F.col("unit_price").cast("string").alias("unit_price"), F.col("total_price").cast("string").alias("total_price"), "title",
    )


def newest_per_listing(candidates: DataFrame) -> DataFrame:
    """The newest candidate per listing: latest crawl time, crawl before feed, latest arrival, smallest fields.

    A grouped minimum over a struct ordered like that (times negated), so
    candidates are combined map-side before the shuffle.
    """
    key = F.struct(
        (-F.unix_micros("crawled_at")).alias("_k1"), F.col("_src"), (-F.col("_tb")).alias("_k3"),
        *[F.col(c) for c in MERGED_FIELDS], F.col("source"), F.col("crawled_at"), F.col("_tb"),
    )
    best = candidates.groupBy("listing_id").agg(F.min(key).alias("r"))
    return best.select("listing_id", "r.source", "r.crawled_at", "r._src", "r._tb", *[f"r.{c}" for c in MERGED_FIELDS])


def merge_into(listings: DataFrame, candidates: DataFrame) -> DataFrame:
    """The listing table ``listings`` with ``candidates`` merged in by listing_id.

    Both are compared in the same order, so an older record never replaces a newer one.
    """
    return newest_per_listing(listings.select(*CANDIDATE_COLUMNS).unionByName(candidates))


def snapshot_columns(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("listing_id", "source", "crawled_at", *MERGED_FIELDS)


def source_coverage(crawls: DataFrame, feed: DataFrame, pages: DataFrame) -> DataFrame:
    """Listings per combination of sources that know them."""
    ids = (
        crawls.select("listing_id", F.lit(1).alias("c"), F.lit(0).alias("f"), F.lit(0).alias("p"))
        .unionByName(parse_feed(feed).select("listing_id", F.lit(0).alias("c"), F.lit(1).alias("f"), F.lit(0).alias("p")))
        .unionByName(
            pages.filter(F.col("http_status") == 200)
            .select("listing_id", F.lit(0).alias("c"), F.lit(0).alias("f"), F.lit(1).alias("p"))
        )
        .filter(F.col("listing_id").isNotNull())
    )
    per = ids.groupBy("listing_id").agg(F.max("c").alias("c"), F.max("f").alias("f"), F.max("p").alias("p"))
    return per.groupBy(
        (F.col("c") == 1).alias("in_crawls"), (F.col("f") == 1).alias("in_feed"), (F.col("p") == 1).alias("in_pages")
    ).agg(F.count(F.lit(1)).alias("listings"))


def _as_text(c: Column, field: str) -> Column:
    s = c.cast("string")
    if field == "unit_price":
        return F.regexp_replace(F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return s


def reconcile_sources(crawls: DataFrame, feed: DataFrame, pages: DataFrame) -> DataFrame:
    """Fields where the feed or the detail page disagrees with the newest crawl of a listing."""
    base = current_listings(crawls).select("listing_id", *[F.col(f).alias(f"c_{f}") for f in COMPARED_FIELDS])
    fed = with_normalized(parse_feed(feed).filter(F.col("listing_id").isNotNull()), ["listing_id", "crawled_at", "line_id"])
    # Newest feed row and newest page per listing: grouped maxima (null times sort lowest),
    # combined map-side like every other newest-record pick.
    fed = fed.groupBy("listing_id").agg(F.max(F.struct("crawled_at", "line_id", *COMPARED_FIELDS)).alias("r")).select(
        "listing_id", F.lit("feed").alias("source"), *[F.col(f"r.{f}").alias(f"o_{f}") for f in COMPARED_FIELDS]
    )
    pg = extract_page_fields(pages).filter(F.col("listing_id").isNotNull())
    pg = pg.groupBy("listing_id").agg(F.max(F.struct("fetched_at", "page_id", *COMPARED_FIELDS)).alias("r")).select(
        "listing_id", F.lit("page").alias("source"), *[F.col(f"r.{f}").alias(f"o_{f}") for f in COMPARED_FIELDS]
    )
    others = fed.unionByName(pg)
    joined = others.join(base, "listing_id", "inner")
    diffs = F.array(*[
        F.struct(
            F.lit(f).alias("field"),
            _as_text(F.col(f"c_{f}"), f).alias("crawl_value"),
            _as_text(F.col(f"o_{f}"), f).alias("other_value"),
            (F.col(f"c_{f}").isNotNull() & F.col(f"o_{f}").isNotNull() & (F.col(f"c_{f}") != F.col(f"o_{f}"))).alias("differs"),
        )
        for f in COMPARED_FIELDS
    ])
    return (
        joined.select("listing_id", "source", F.explode(diffs).alias("d"))
        .filter("d.differs")
        .select("listing_id", "source", "d.field", "d.crawl_value", "d.other_value")
    )
