"""For each listing, those most like it in price among the listings of the same city and layout.

No listing is compared with all others of its group. Listings with equal prices form
one point. Where more than ``n`` listings share a total price, the nearest are among them,
next to each other in the order of unit prices. Only for rarer total prices others are
searched: up to ``n`` below and above, and of these only those that fewer than ``n``
listings come before.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homescope.session import Scratch

GROUP = ("city", "layout")
TOTAL = (*GROUP, "total_price")
POINT = (*TOTAL, "unit_price")
CENT = Decimal("0.01")


def _points(listings: DataFrame, n: int) -> DataFrame:
    """(city, layout, total_price, unit_price, ids): the ``n`` + 1 smallest ids of each point."""
    by_id = Window.partitionBy(*POINT).orderBy("listing_id")
    ids = F.collect_list("listing_id").over(by_id.rowsBetween(0, n))
    return listings.repartition(*TOTAL).select(*POINT, ids.alias("ids"), F.row_number().over(by_id).alias("nth")).filter("nth = 1").drop("nth")


def _same_total(listings: DataFrame, n: int) -> DataFrame:
    """(listing_id, place, similar_id): the ``n`` nearest listings, where so many others have the same total price."""
    up = Window.partitionBy(*TOTAL).orderBy("unit_price", "listing_id")
    down = Window.partitionBy(*TOTAL).orderBy(F.desc("unit_price"), "listing_id")
    in_point = Window.partitionBy(*POINT).orderBy("listing_id")
    other = F.struct("unit_price", "listing_id")
    ks = range(1, n + 1)
    # A fixed number, as Spark would merge partitions by their bytes, which are few for this much work.
    partitions = int(listings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    beside = listings.repartition(partitions, *TOTAL).select(
        "listing_id", "unit_price", F.count(F.lit(1)).over(Window.partitionBy(*TOTAL)).alias("listings"),
        *[F.lead(other, k).over(up).alias(f"up{k}") for k in ks],
        *[F.nth_value("listing_id", k).over(in_point).alias(f"first{k}") for k in ks], *[F.lead(other, k).over(down).alias(f"down{k}") for k in ks],
    )
    # Gaps and ids are negative, as only a descending sort puts missing ones last.
    place = lambda gap, i: F.struct((-gap).alias("gap"), (-i).alias("id"))
    unit, none = F.col("unit_price"), F.lit(0).cast("long")
    dearer = [F.when(F.col(f"up{k}").isNotNull(), place(F.col(f"up{k}.unit_price") - unit, F.col(f"up{k}.listing_id"))) for k in ks]
    equal = [F.when(F.col(f"first{k}") < F.col("listing_id"), place(none, F.col(f"first{k}"))) for k in ks]
    cheaper = [F.when(F.col(f"down{k}.unit_price") < unit, place(unit - F.col(f"down{k}.unit_price"), F.col(f"down{k}.listing_id"))) for k in ks]
    nearest = F.slice(F.sort_array(F.array(*dearer, *equal, *cheaper), asc=False), 1, n)
    return beside.filter(F.col("listings") > n).select("listing_id", F.posexplode(nearest).alias("place", "c")).select("listing_id", "place", (-F.col("c.id")).alias("similar_id"))


def _nearest_totals(listings: DataFrame, n: int) -> DataFrame:
    """(city, layout, total_price, other): for total prices of at most ``n`` listings, those that hold the ``n`` nearest listings."""
    totals = listings.groupBy(*TOTAL).agg(F.count(F.lit(1)).alias("n"), F.min("unit_price").alias("lowest"))
    near = F.collect_list(F.struct("total_price", "n", "lowest")).over(Window.partitionBy(*GROUP).orderBy("total_price").rowsBetween(-n, n))
    gap = lambda other: F.abs(other["total_price"] - F.col("total_price"))
    # Nearest first, up to the distance before which more than n listings lie; the listing itself is one of them.
    by_gap = F.sort_array(F.transform("near", lambda t: F.struct(gap(t).alias("gap"), t["n"].alias("n"))))
    start = F.struct(F.lit(0).cast("long").alias("closer"), F.lit(0).cast("long").alias("reach"))
    reach = F.aggregate(by_gap, start, lambda a, t: F.when(a["closer"] <= n, F.struct((a["closer"] + t["n"]).alias("closer"), t["gap"].alias("reach"))).otherwise(a))
    return totals.withColumn("near", near).filter(F.col("n") <= n).withColumn("reach", reach["reach"]).select(
        *TOTAL, F.explode(F.filter("near", lambda t: gap(t) <= F.col("reach"))).alias("other")
    )


def _rare_totals(listings: DataFrame, n: int, scratch: Scratch) -> DataFrame:
    """(listing_id, place, similar_id, diff): the ``n`` nearest listings, where fewer others have the same total price."""
    points = scratch.store(_points(listings, n))
    in_total = Window.partitionBy(*TOTAL).orderBy("unit_price")
    runs = points.select(*POINT, F.collect_list(F.struct("unit_price", "ids")).over(in_total.rowsBetween(-n, n)).alias("around"))
    # A search is put behind the last point that is not dearer, or else the first one.
    searches = points.join(_nearest_totals(listings, n), list(TOTAL)).select(
        *GROUP, F.col("other.total_price").alias("total_price"), F.greatest("unit_price", "other.lowest").alias("unit_price"),
        F.struct("total_price", "unit_price", "ids").alias("own"),
    )
    behind = F.last("around", ignorenulls=True).over(in_total.rangeBetween(Window.unboundedPreceding, 0))
    found = runs.unionByName(searches, allowMissingColumns=True).withColumn("found", behind).filter("own is not null").select(
        *GROUP, "own", "found", (F.col("total_price") - F.col("own.total_price")).alias("diff")
    )

    def place(point, i):
        unit_gap = F.abs(point["unit_price"] - F.col("own.unit_price"))
        return F.struct(F.abs("diff").alias("gap"), unit_gap.alias("unit_gap"), i.alias("id"), F.col("diff").alias("diff"))

    # One more than asked for, as a listing finds itself among them.
    first = lambda places: F.slice(F.sort_array(F.flatten(places)), 1, n + 1)
    places = first(F.transform("found", lambda p: F.transform(p["ids"], lambda i: place(p, i))))
    nearest = found.select(*GROUP, "own", places.alias("places")).groupBy(*GROUP, "own").agg(first(F.collect_list("places")).alias("nearest"))
    others = F.slice(F.filter("nearest", lambda c: c["id"] != F.col("listing_id")), 1, n)
    return nearest.select(F.explode("own.ids").alias("listing_id"), "nearest").select("listing_id", F.posexplode(others).alias("place", "c")).select(
        "listing_id", "place", F.col("c.id").alias("similar_id"), F.col("c.diff").alias("diff")
    )


def similar_listings(current: DataFrame, n: int = 5) -> DataFrame:
    """(listing_id, rank, similar_id, total_price_diff): the ``n`` listings nearest in total price, then unit price, then by id."""
    scratch = Scratch(current.sparkSession, "similar-listings")
    cents = [(F.col(c) * 100).cast("long").alias(c) for c in ("total_price", "unit_price")]
    # Incomplete rows are dropped after storing: a filter before it would work out every field again.
    listings = scratch.store(current.select("listing_id", *GROUP, *cents)).dropna()
    found = _same_total(listings, n).withColumn("diff", F.lit(0).cast("long")).unionByName(_rare_totals(listings, n, scratch))
    return found.select(
        "listing_id", (F.col("place") + 1).alias("rank"), "similar_id",
        (F.col("diff").cast("decimal(18,0)") * F.lit(CENT)).cast("decimal(18,2)").alias("total_price_diff"),
    )
