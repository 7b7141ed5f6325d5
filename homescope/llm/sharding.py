"""Spreading documents over a fixed number of shards of nearly equal size.

Equal texts stay together. Groups of equal texts are placed by best-fit
decreasing: from the largest down, each goes into the fullest shard that still
has room, and the smallest capacity with which all fit is searched for. Groups
that are small next to a shard are first gathered into bundles by the hash of
their text, so the list that is packed has a fixed bound however many documents
there are. Places within a shard are numbered from counts per input part, so no
shard is ever brought together in one task.

Defined results: a null text counts as an empty one; a group larger than an even
share gets a shard to itself and the others share the rest; repeated rows each
get a place; an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from homescope.session import Scratch

SHARDS = 24
# A group of more than an even share / BUNDLES is placed by itself.
BUNDLES = 256
ROW_BYTES = 8


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """Bin of each item; ``sizes`` descend. Bins are kept in order of the room left, and found by bisection."""
    room: list[tuple[int, int]] = []
    bins = []
    for size in sizes:
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(room)
        insort(room, (left - size, chosen))
        bins.append(chosen)
    return bins


def fewest_bytes(sizes: list[int], shards: int) -> list[int]:
    """Bins of the items for the smallest capacity found that needs at most ``shards`` bins."""
    low = max(max(sizes, default=0), -(-sum(sizes) // shards))
    high = low + max(sizes, default=0)
    best = best_fit_decreasing(sizes, high)
    while low < high:
        middle = (low + high) // 2
        bins = best_fit_decreasing(sizes, middle)
        if max(bins, default=0) < shards:
            best, high = bins, middle
        else:
            low = middle + 1
    return best


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for each document."""
    spark = docs.sparkSession
    scratch = Scratch(spark, "shards")
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = scratch.store(docs.select(
        F.spark_partition_id().alias("part"), F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("same"),
    ))
    total = rows.agg(F.sum("size")).first()[0] or 0
    bundle = F.pmod(F.xxhash64("same"), F.lit(shards * BUNDLES)).cast("string")
    groups = rows.groupBy("same").agg(F.sum("size").alias("size"))
    own = F.col("size") * (shards * BUNDLES) > total
    # An item is a large group or a bundle: at most 2 * shards * BUNDLES in all.
    items = scratch.store(groups.groupBy(F.when(own, F.col("same")).otherwise(bundle).alias("item")).agg(F.sum("size").alias("size")))
    listed = sorted(items.collect(), key=lambda r: (-r["size"], r["item"]))
    bins = fewest_bytes([r["size"] for r in listed], shards)
    placed = F.broadcast(spark.createDataFrame([(r["item"], b) for r, b in zip(listed, bins)], "item string, shard int"))
    alone = placed.filter(F.length("item") == 32).select(F.col("item").alias("same"), F.col("shard").alias("own_shard"))
    sharded = rows.join(alone, "same", "left").withColumn("item", bundle).join(
        placed.select("item", F.col("shard").alias("bundle_shard")), "item", "left"
    ).select("part", "doc_id", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard"))

    sharded = scratch.store(sharded)
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sharded.groupBy("part", "shard").agg(F.count("*").alias("n")).select(
        "part", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")
    )
    nth = F.row_number().over(Window.partitionBy("part", "shard").orderBy("doc_id")) - 1
    return sharded.withColumn("nth", nth).join(starts, ["part", "shard"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("nth")).alias("slot")
    )
