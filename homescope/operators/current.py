"""The current record of each listing: its most recent crawl."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homescope.operators.cleaning import with_normalized
from homescope.schema import CRAWL_COLUMNS, TIE_BREAK_COLUMNS


def recency_key() -> Column:
    """A struct whose minimum is the newest crawl of a listing.

    Latest crawled_at, then latest ingested_at (both negated), then the
    smallest raw fields with null first (struct ordering puts null first).
    The chosen row can be rebuilt from the key.
    """
    return F.struct(
        (-F.unix_micros("crawled_at")).alias("_c"),
        (-F.unix_micros("ingested_at")).alias("_i"),
        *[F.col(c) for c in TIE_BREAK_COLUMNS],
    )


def latest_listings(crawls: DataFrame, with_count: bool = True) -> DataFrame:
    """One row per listing_id: its newest crawl, all raw columns unchanged, and ``crawl_count``.

    A grouped minimum of ``recency_key`` rather than a window: partial
    aggregation keeps one candidate per listing and map task before the
    shuffle, so a listing crawled very often is combined where it is read.
    """
    aggs = [F.min(recency_key()).alias("r")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("crawl_count"))
    per = crawls.groupBy("listing_id").agg(*aggs)
    times = {"crawled_at": F.timestamp_micros(-F.col("r._c")), "ingested_at": F.timestamp_micros(-F.col("r._i"))}
    cols = ["listing_id", *[times.get(c, F.col(f"r.{c}")).alias(c) for c in CRAWL_COLUMNS if c != "listing_id"]]
    return per.select(*cols, *(["crawl_count"] if with_count else []))


def current_listings(crawls: DataFrame) -> DataFrame:
    """The newest crawl of each listing, normalised (see ``normalize_listings``)."""
    latest = latest_listings(crawls, with_count=False)
    return with_normalized(latest, ["listing_id", "site", "crawled_at", "ingested_at"])
