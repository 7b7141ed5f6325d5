"""Previous and next row within a key's ordered rows, without one task per key.

A window partitioned by the key alone sends all rows of a key to one task; a key
holding a large share of the table would stall the job. Rows are therefore also
split by a bucket that increases with the order (the day of the first order
column):

1. within each (key, bucket) a window gives the neighbour inside the bucket;
2. a summary per (key, bucket) holds the bucket's last (or first) value, and
   a window over the summary (one row per bucket) carries it to the next (or
   previous) bucket;
3. rows at a bucket edge take the neighbour from the summary, joined on
   (key, bucket), so a large key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def day_bucket(ts: Column | str) -> Column:
    """Whole days since the epoch (independent of the session time zone)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("bigint")


def with_previous(df: DataFrame, key: str, order: Sequence[str], value: str, out: str, bucket: Column) -> DataFrame:
    """``df`` plus ``out``: ``value`` of the previous row of the same key in ``order`` (null for the first).

    ``bucket`` must not decrease along ``order`` within a key.
    """
    order = list(order)
    rows = df.withColumn("_seq_b", bucket)
    inner = Window.partitionBy(key, "_seq_b").orderBy(*order)
    rows = rows.withColumn("_seq_prev", F.lag(value).over(inner)).withColumn("_seq_edge", F.row_number().over(inner) == 1)
    last = rows.groupBy(key, "_seq_b").agg(F.max(F.struct(*order, F.col(value).alias("_seq_v")))["_seq_v"].alias("_seq_last"))
    carried = last.withColumn("_seq_from", F.lag("_seq_last").over(Window.partitionBy(key).orderBy("_seq_b"))).select(key, "_seq_b", "_seq_from")
    joined = rows.join(carried, [key, "_seq_b"], "left")
    return joined.withColumn(out, F.when(F.col("_seq_edge"), F.col("_seq_from")).otherwise(F.col("_seq_prev"))).drop(
        "_seq_b", "_seq_prev", "_seq_edge", "_seq_from"
    )


def with_next(df: DataFrame, key: str, order: Sequence[str], value: str, out: str, bucket: Column) -> DataFrame:
    """``df`` plus ``out``: ``value`` of the next row of the same key in ``order`` (null for the last)."""
    order = list(order)
    rows = df.withColumn("_seq_b", bucket)
    inner = Window.partitionBy(key, "_seq_b").orderBy(*order)
    rows = rows.withColumn("_seq_next", F.lead(value).over(inner)).withColumn(
        "_seq_edge", F.row_number().over(Window.partitionBy(key, "_seq_b").orderBy(*[F.col(c).desc() for c in order])) == 1
    )
    first = rows.groupBy(key, "_seq_b").agg(F.min(F.struct(*order, F.col(value).alias("_seq_v")))["_seq_v"].alias("_seq_first"))
    carried = first.withColumn("_seq_from", F.lead("_seq_first").over(Window.partitionBy(key).orderBy("_seq_b"))).select(key, "_seq_b", "_seq_from")
    joined = rows.join(carried, [key, "_seq_b"], "left")
    return joined.withColumn(out, F.when(F.col("_seq_edge"), F.col("_seq_from")).otherwise(F.col("_seq_next"))).drop(
        "_seq_b", "_seq_next", "_seq_edge", "_seq_from"
    )
