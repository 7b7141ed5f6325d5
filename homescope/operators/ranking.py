"""Top-k, top-k with a remainder row, per-group top-k and ordinal slices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, key: str | Sequence[str]) -> list:
    keys = [key] if isinstance(key, str) else list(key)
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in keys]


def top_k(df: DataFrame, measure: str, key: str | Sequence[str], k: int, position: str | None = None) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ``key`` ascending.

    Planned as a single ``TakeOrderedAndProject`` (per-partition top-k, then a
    merge of k rows per partition), never a global sort. With ``position`` the
    rows are numbered 1..k; that window runs on the k rows only.
    """
    top = df.orderBy(*_order(measure, key)).limit(k)
    if position:
        top = top.withColumn(position, F.row_number().over(Window.orderBy(*_order(measure, key))))
    return top


def top_k_with_other(
    counts: DataFrame, key: str, measure: str = "total", k: int = 5, other: str = "其他户型"
) -> DataFrame:
    """Top ``k`` groups by ``measure`` plus one remainder row summing all the others.

    Output columns: key, measure, position (1..), is_other. The remainder row is
    always present (0 when nothing remains, also for empty input) and comes at
    position min(k, n) + 1. The remainder is the grand total minus the shown
    total, both global aggregates, so no window runs over the groups.
    """
    top = top_k(counts, measure, key, k, position="position").withColumn("is_other", F.lit(False))
    shown = top.agg(F.coalesce(F.sum(measure), F.lit(0)).alias("s")).scalar()
    stats = counts.agg(F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum(measure), F.lit(0)).alias("_all"))
    rest = stats.select(
        F.lit(other).alias(key),
        (F.col("_all") - shown).cast("bigint").alias(measure),
        (F.least(F.col("_n"), F.lit(k)) + 1).cast("int").alias("position"),
        F.lit(True).alias("is_other"),
    )
    return top.select(key, F.col(measure).cast("bigint").alias(measure), F.col("position").cast("int"), "is_other").unionByName(rest)


def top_k_per_group(
    df: DataFrame, group: str | Sequence[str], measure: str, key: str | Sequence[str], k: int, rank: str = "rank"
) -> DataFrame:
    """The ``k`` largest rows of each group, ties by ``key``, numbered 1..k.

    ``row_number() <= k`` lets Spark push a partial group limit below the
    shuffle, so each task forwards at most k rows per group.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*_order(measure, key))
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def top_k_with_other_per_group(
    counts: DataFrame, group: str, key: str, measure: str = "total", k: int = 3, other: str = "其他户型"
) -> DataFrame:
    """Per group: the top ``k`` keys and a remainder row (0 when nothing remains)."""
    w = Window.partitionBy(group).orderBy(*_order(measure, key))
    ranked = counts.withColumn("position", F.row_number().over(w))
    shown = ranked.filter(F.col("position") <= k).select(
        group, "position", key, F.col(measure).cast("bigint").alias(measure), F.lit(False).alias("is_other")
    )
    rest = ranked.groupBy(group).agg(
        (F.least(F.count(F.lit(1)), F.lit(k)) + 1).cast("int").alias("position"),
        F.coalesce(F.sum(F.when(F.col("position") > k, F.col(measure))), F.lit(0)).cast("bigint").alias(measure),
    ).select(group, "position", F.lit(other).alias(key), measure, F.lit(True).alias("is_other"))
    return shown.unionByName(rest)


def ordinal_slice(df: DataFrame, order_by: str, first: int, last: int) -> DataFrame:
    """Rows at positions ``first``..``last`` (1-based, inclusive) in ascending ``order_by``.

    Planned as one top-k with an offset, not a sort of all rows.
    """
    return df.orderBy(F.col(order_by).asc_nulls_first()).offset(first - 1).limit(last - first + 1)


def ordinal_slice_per_group(df: DataFrame, group: str, order_by: str, first: int, last: int) -> DataFrame:
    """Of each group, the rows at positions ``first``..``last`` (1-based, inclusive) in ascending ``order_by``."""
    place = F.row_number().over(Window.partitionBy(group).orderBy(F.col(order_by).asc_nulls_first()))
    return df.withColumn("_place", place).filter(F.col("_place").between(first, last)).drop("_place")
