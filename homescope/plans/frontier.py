"""Addresses that a crawler should visit next: linked from fetched pages, never crawled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homescope.operators.prefilter import possibly_among
from homescope.session import materialize

# The address in a link to a listing page, up to its query or fragment.
LISTING_LINK = r"""(?i:<a\s(?:[^>]*?\s)?href\s*=\s*)["'](/esf/[0-9]+\.html)["'?#]"""


def without_query(url: Column) -> Column:
    """The address up to the first '?' or '#'."""
    return F.regexp_extract(url, r"^[^?#]*", 0)


def listing_links(pages: DataFrame) -> DataFrame:
    """(url, page, fetched_at): listing pages that successfully fetched pages link to, each once for a fetch."""
    fetched = pages.filter((F.col("http_status") == 200) & (F.col("html") != ""))
    site = F.regexp_extract("url", r"^[^:/?#]+://[^/?#]+", 0)
    paths = F.array_distinct(F.regexp_extract_all("html", F.lit(LISTING_LINK), F.lit(1)))
    links = fetched.select(site.alias("site"), without_query(F.col("url")).alias("page"), "fetched_at", F.explode(paths).alias("path"))
    return links.filter(F.col("site") != "").select(F.concat("site", "path").alias("url"), "page", "fetched_at")


def crawl_frontier(pages: DataFrame, crawls: DataFrame) -> DataFrame:
    """Each linked listing page that was neither crawled nor fetched, with how many pages link to it and when last.

    The known addresses are by far the larger side. Those that no link can mean
    are dropped where they are read, so few of them are shuffled.
    """
    targets = materialize(listing_links(pages).groupBy("url").agg(
        F.count_distinct("page").alias("linking_pages"), F.max("fetched_at").alias("last_linked_at")
    ), "links")
    known = pages.select(without_query(F.col("url")).alias("url")).unionByName(crawls.select(without_query(F.col("url")).alias("url")))
    unknown = targets.join(possibly_among(known, "url", targets.select("url")).distinct(), "url", "left_anti")
    number = F.regexp_extract("url", r"/esf/([0-9]+)\.html$", 1).try_cast("bigint")
    return unknown.select("url", number.alias("listing_id"), "linking_pages", "last_linked_at")
