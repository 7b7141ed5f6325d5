"""Grouped counts and exactly rounded means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homescope.functions.numeric import mean_half_away


def count_by(df: DataFrame, keys: Sequence[str] | str, name: str = "total") -> DataFrame:
    """Rows per key (partial counts are combined map-side before the shuffle)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_by(
    df: DataFrame, keys: Sequence[str] | str, value: Column | str, name: str = "avg_price", scale: int = 2
) -> DataFrame:
    """Mean of ``value`` per key, rounded half away from zero; null when no value.

    The aggregate keeps an exact decimal sum and a count per group, so partial
    aggregation is exact and the result is independent of partitioning.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    v = F.col(value) if isinstance(value, str) else value
    agg = df.groupBy(*keys).agg(F.sum(v).alias("_sum"), F.count(v).alias("_n"))
    return agg.select(*keys, mean_half_away(F.col("_sum"), F.col("_n"), scale).alias(name))


def count_and_mean_by(
    df: DataFrame, keys: Sequence[str] | str, value: Column | str, count_name: str = "listings",
    mean_name: str = "avg_price", scale: int = 2,
) -> DataFrame:
    """Rows per key and the rounded mean of ``value`` in one aggregate."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    v = F.col(value) if isinstance(value, str) else value
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), F.sum(v).alias("_sum"), F.count(v).alias("_n"))
    return agg.select(*keys, count_name, mean_half_away(F.col("_sum"), F.col("_n"), scale).alias(mean_name))


def grand_total(df: DataFrame, value: str, name: str = "grand_total") -> DataFrame:
    """One row: the sum of ``value`` over all rows, 0 for no rows."""
    return df.agg(F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name))


def with_share(df: DataFrame, value: str, name: str = "pct", total: str = "grand_total", scale: int = 2) -> DataFrame:
    """Each row's percentage of the column total (rounded half away from zero), with the total.

    The total is a scalar subquery over ``df``; a zero total gives a null share.
    """
    from homescope.functions.numeric import div_round_half_away

    t = df.agg(F.coalesce(F.sum(value), F.lit(0)).cast("bigint")).scalar()
    return df.withColumn(total, t).withColumn(name, div_round_half_away(F.col(value) * F.lit(100), F.col(total), scale))


def to_series(df: DataFrame, order_by: Column | str, *cols: str) -> DataFrame:
    """One row holding the rows of ``df`` as an array of structs in ``order_by`` order.

    For report-sized input only (a chart series); the array is built by one
    global aggregate.
    """
    key = F.col(order_by) if isinstance(order_by, str) else order_by
    items = F.sort_array(F.collect_list(F.struct(key.alias("_k"), F.struct(*cols).alias("v"))))
    return df.agg(F.transform(items, lambda x: x["v"]).alias("series"))
