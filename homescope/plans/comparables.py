"""Prices against a fair measure: the median of comparable homes, or of the same city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homescope.operators.stats import exact_medians, exact_percentiles
from homescope.operators.tokens import Segmenter
from homescope.session import Scratch

GROUP = ("city", "layout", "build_year")
# Price bands for each factor of e; prices in one band differ by about five percent.
BANDS_PER_E = 20


def comparable_price_ratio(current: DataFrame, years: int = 5) -> DataFrame:
    """Each current listing's unit price and its ratio to the median price of its comparables.

    Comparables have the same city and layout and were built at most ``years``
    years earlier or later; the listing itself is one. Listings are never joined
    with each other. They are counted by price band, and only these counts are
    handed to all neighbouring years. They tell which band holds the median of a
    group; the single prices of that band are then looked up in the same years.
    """
    scratch = Scratch(current.sparkSession, "comparables")
    listings = scratch.store(current.select("listing_id", *GROUP, "unit_price").dropna(subset=[*GROUP, "unit_price"]))
    band = F.floor(F.log("unit_price") * BANDS_PER_E).alias("band")
    near = F.explode(F.sequence(F.col("build_year") - years, F.col("build_year") + years))

    counts = listings.groupBy(*GROUP, band).agg(F.count(F.lit(1)).alias("n"), F.min("unit_price").alias("unit_price"))
    wanted = listings.select(*GROUP).distinct()
    spread = counts.select("city", "layout", near.alias("build_year"), "band", "unit_price", "n").join(wanted, list(GROUP), "left_semi")
    group = Window.partitionBy(*GROUP)
    spread = spread.groupBy(*GROUP, "band").agg(F.sum("n").alias("n"), F.min("unit_price").alias("unit_price")).withColumns(
        {"upto": F.sum("n").over(group.orderBy("band")), "all": F.sum("n").over(group)}
    )
    # The middle two of an even number may lie in two bands.
    holds = (2 * F.col("upto") >= F.col("all")) & (2 * (F.col("upto") - F.col("n")) <= F.col("all"))
    spread = scratch.store(spread.select(*GROUP, "band", "unit_price", "n", holds.alias("holds_median")))

    prices = listings.groupBy(*GROUP, band, "unit_price").agg(F.count(F.lit(1)).alias("n")).withColumnRenamed("build_year", "year")
    middle = spread.filter("holds_median").select(*GROUP, "band", near.alias("year")).join(prices, ["city", "layout", "year", "band"])
    # Of any other band only the count matters, so one of its prices stands for all.
    values = middle.select(*GROUP, "unit_price", "n").unionByName(spread.filter("not holds_median").select(*GROUP, "unit_price", "n"))
    medians = exact_medians(values, GROUP, "unit_price", "n", "median_price", "comparables")
    ratio = F.col("unit_price").cast("double") / F.col("median_price")
    return listings.join(medians, list(GROUP)).select("listing_id", "unit_price", "comparables", "median_price", ratio.alias("price_ratio"))


def keyword_price_ratio(current: DataFrame, seg: Segmenter) -> DataFrame:
    """Median price of the listings with a title word, each relative to the median of its city."""
    listings = current.select("city", "unit_price", "title").dropna()
    prices = listings.groupBy("city", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    medians = exact_medians(prices, ["city"], "unit_price", "n", "median_price", "listings").select("city", "median_price")
    relative = F.col("unit_price").cast("double") / F.col("median_price")
    words = seg.attach(listings, "title", "words").join(medians, "city").select(
        F.explode(F.array_distinct("words")).alias("word"), relative.alias("relative")
    )
    return exact_percentiles(words, ["word"], "relative", {"price_ratio": 0.5}, count_name="listings")
