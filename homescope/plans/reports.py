"""The six listing reports.

Each takes the raw crawl table (or any table with the listing columns), keeps
complete rows, and returns a small aggregate:

* ``listings_by_city``          rows per city, largest first
* ``price_by_orientation_city`` mean unit price per (orientation, city)
* ``layout_mix``                five commonest layouts plus a remainder row
* ``title_keywords``            fifty commonest title words
* ``price_by_period_slice``     mean price of the 35th-45th build period in text order
* ``price_by_city``             mean unit price per city

Values are compared exactly as stored; prices are trimmed plain decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.functions.text import plain_decimal
from homescope.operators.aggregates import count_by, mean_by
from homescope.operators.cleaning import drop_incomplete
from homescope.operators.ranking import ordinal_slice, top_k, top_k_with_other
from homescope.operators.tokens import Segmenter, keyword_occurrences
from homescope.schema import OTHER_LAYOUT
from homescope.session import materialize
from homescope.sources.console import preview

REPORT_NAMES = (
    "listings_by_city",
    "price_by_orientation_city",
    "layout_mix",
    "title_keywords",
    "price_by_period_slice",
    "price_by_city",
)


def complete_listings(crawls: DataFrame) -> DataFrame:
    """Rows with every listing field present (not null, not empty), unchanged."""
    return drop_incomplete(crawls)


def _price() -> F.Column:
    return plain_decimal(F.col("unit_price"))


def listings_by_city(crawls: DataFrame, complete: bool = False) -> DataFrame:
    """Complete rows per city, most first, ties by city."""
    rows = crawls if complete else drop_incomplete(crawls)
    return count_by(rows.select("city"), "city").orderBy(F.col("total").desc(), F.col("city").asc())


def price_by_orientation_city(crawls: DataFrame, complete: bool = False) -> DataFrame:
    """Mean unit price for every observed (orientation, city) pair, sorted by both keys."""
    rows = crawls if complete else drop_incomplete(crawls)
    return mean_by(rows, ["orientation", "city"], _price()).orderBy("orientation", "city")


def layout_mix(crawls: DataFrame, k: int = 5, other: str = OTHER_LAYOUT, complete: bool = False) -> DataFrame:
    """The ``k`` commonest layouts and one remainder row."""
    rows = crawls if complete else drop_incomplete(crawls)
    return top_k_with_other(count_by(rows.select("layout"), "layout"), "layout", "total", k, other)


def title_keywords(crawls: DataFrame, seg: Segmenter, n: int = 50, complete: bool = False) -> DataFrame:
    """The ``n`` commonest kept title words over complete rows, every occurrence counted."""
    rows = crawls if complete else drop_incomplete(crawls)
    counts = count_by(keyword_occurrences(rows, seg), "word")
    return top_k(counts, "total", "word", n)


def price_by_period_slice(crawls: DataFrame, first: int = 35, last: int = 45, complete: bool = False) -> DataFrame:
    """Mean price of the build periods at positions ``first``..``last`` in text order."""
    rows = crawls if complete else drop_incomplete(crawls)
    return ordinal_slice(mean_by(rows, "build_period", _price()), "build_period", first, last)


def price_by_city(crawls: DataFrame, complete: bool = False) -> DataFrame:
    """Mean unit price per city, sorted by city."""
    rows = crawls if complete else drop_incomplete(crawls)
    return mean_by(rows, "city", _price()).orderBy("city")


def title_keywords_preview(crawls: DataFrame, seg: Segmenter, n: int = 20, show: bool = True) -> DataFrame:
    """The first ``n`` rows of the keyword report with their position; printed when ``show``."""
    top = top_k(title_keywords(crawls, seg), "total", "word", n, position="position")
    top = top.select(F.col("position").cast("int"), "word", "total")
    if show:
        top = materialize(top, "preview")
        preview(top, n)
    return top


def segment_titles(crawls: DataFrame, seg: Segmenter) -> DataFrame:
    """Each row's kept title tokens, in order with repeats (null title gives [])."""
    return seg.attach(crawls.select("listing_id", "crawled_at", "title"), "title", "tokens").select(
        "listing_id", "crawled_at", "tokens"
    )


def all_reports(crawls: DataFrame, seg: Segmenter, complete: bool = False) -> dict[str, DataFrame]:
    """The six reports over one (optionally already complete) input."""
    rows = crawls if complete else drop_incomplete(crawls)
    return {
        "listings_by_city": listings_by_city(rows, complete=True),
        "price_by_orientation_city": price_by_orientation_city(rows, complete=True),
        "layout_mix": layout_mix(rows, complete=True),
        "title_keywords": title_keywords(rows, seg, complete=True),
        "price_by_period_slice": price_by_period_slice(rows, complete=True),
        "price_by_city": price_by_city(rows, complete=True),
    }


def reports_long(reports: dict[str, DataFrame], keep: tuple[str, ...] = ()) -> DataFrame:
    """The six reports stacked in one table: the ``keep`` columns, report, k1, k2, total, avg_price, position."""
    def shape(name: str, df: DataFrame, k1: str, k2=None, total=None, avg=None, pos=None) -> DataFrame:
        return df.select(
            *keep,
            F.lit(name).alias("report"),
            F.col(k1).cast("string").alias("k1"),
            (F.col(k2) if k2 else F.lit(None)).cast("string").alias("k2"),
            (F.col(total) if total else F.lit(None)).cast("bigint").alias("total"),
            (F.col(avg) if avg else F.lit(None)).cast("double").alias("avg_price"),
            (F.col(pos) if pos else F.lit(None)).cast("int").alias("position"),
        )

    parts = [
        shape("listings_by_city", reports["listings_by_city"], "city", total="total"),
        shape("price_by_orientation_city", reports["price_by_orientation_city"], "orientation", k2="city", avg="avg_price"),
        shape("layout_mix", reports["layout_mix"], "layout", total="total", pos="position"),
        shape("title_keywords", reports["title_keywords"], "word", total="total"),
        shape("price_by_period_slice", reports["price_by_period_slice"], "build_period", avg="avg_price"),
        shape("price_by_city", reports["price_by_city"], "city", avg="avg_price"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
