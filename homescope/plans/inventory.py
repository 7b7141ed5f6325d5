"""Listings on the market day by day, from the days on which something changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homescope.functions.numeric import mean_half_away
from homescope.functions.timecols import utc_date
from homescope.operators.cleaning import norm_unit_price


def _changes(crawls: DataFrame) -> DataFrame:
    """(listing_id, day, listings, priced, amount): what each listing adds to the sums from that day on.

    A listing counts from the day of its first crawl through that of its last.
    Its price on a day is that of its latest priced crawl so far.
    """
    price = norm_unit_price(F.col("unit_price")).alias("price")
    rows = crawls.select("listing_id", utc_date("crawled_at").alias("day"), "crawled_at", "ingested_at", price)
    latest = F.max(F.when(F.col("price").isNotNull(), F.struct("crawled_at", "ingested_at", (-F.col("price")).alias("low"))))
    days = rows.groupBy("listing_id", "day").agg((-latest["low"]).cast("decimal(28,2)").alias("price"))
    # One entry for each day with a priced crawl at most.
    prices = F.sort_array(F.collect_list(F.when(F.col("price").isNotNull(), F.struct("day", "price"))))
    spans = days.groupBy("listing_id").agg(F.min("day").alias("first"), F.max("day").alias("last"), prices.alias("prices"))
    none, one = F.lit(0).cast("decimal(28,2)"), F.lit(1)

    def change(day, listings, priced, amount):
        return F.struct(
            day.alias("day"), listings.cast("bigint").alias("listings"), priced.cast("bigint").alias("priced"),
            amount.cast("decimal(28,2)").alias("amount"),
        )

    before = lambda i: F.coalesce(F.try_element_at("prices", F.when(i > 0, i).otherwise(F.size("prices") + 1))["price"], none)
    repriced = F.transform("prices", lambda p, i: change(p["day"], F.lit(0), F.when(i == 0, 1).otherwise(0), p["price"] - before(i)))
    end = change(
        F.date_add("last", 1), -one, -F.least(F.size("prices"), one), -F.coalesce(F.try_element_at("prices", F.lit(-1))["price"], none)
    )
    changes = F.concat(F.array(change(F.col("first"), one, F.lit(0), none), end), F.filter(repriced, lambda c: (c["priced"] != 0) | (c["amount"] != 0)))
    return spans.select("listing_id", F.explode(changes).alias("c")).select("listing_id", "c.*")


def city_inventory_daily(crawls: DataFrame, current: DataFrame) -> DataFrame:
    """Listings on the market per city and UTC day, how many have a price, and their mean price.

    Listings add changes, not a row for each day: a few rows, and one more for
    each new price. Running sums over the changes of a city give every day.
    """
    cities = current.filter(F.col("city").isNotNull()).select("listing_id", "city")
    sums = ("listings", "priced", "amount")
    changes = _changes(crawls).join(cities, "listing_id").groupBy("city", "day").agg(*[F.sum(c).alias(c) for c in sums])
    by_day = Window.partitionBy("city").orderBy("day")
    running = changes.select("city", "day", F.lead("day").over(by_day).alias("next"), *[F.sum(c).over(by_day).alias(c) for c in sums])
    days = F.explode(F.sequence("day", F.date_sub("next", 1)))
    return running.filter(F.col("listings") > 0).select("city", days.alias("day"), *sums).select(
        "city", "day", "listings", "priced", mean_half_away(F.col("amount"), F.col("priced")).alias("avg_price")
    )
