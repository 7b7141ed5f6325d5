"""Approximate aggregates and stratified sampling, each one pass with bounded state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.operators.cleaning import norm_city
from homescope.operators.tokens import Segmenter


def city_price_quantiles_approx(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact listing count and approximate p50 and p90 of unit price per city.

    ``percentile_approx`` keeps a mergeable quantile summary per group; its
    rank error is at most n / accuracy and every estimate is a data value.
    """
    rows = current.filter(F.col("city").isNotNull() & F.col("unit_price").isNotNull())
    agg = rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx(F.col("unit_price").cast("double"), [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("city", "listings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_listings_by_city(crawls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact crawl count and a HyperLogLog++ estimate of distinct listings per normalised city."""
    rows = crawls.select(norm_city(F.col("city")).alias("city"), "listing_id")
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("crawls"),
        F.approx_count_distinct("listing_id", rsd).cast("bigint").alias("listings_estimate"),
    )


def approx_top_keywords(crawls: DataFrame, seg: Segmenter, k: int = 50, tracked: int = 10_000) -> DataFrame:
    """Approximate ``k`` commonest kept title words over all rows, with a frequent-items sketch.

    ``approx_top_k`` keeps at most ``tracked`` counters per partial
    aggregate and merges them, so memory is bounded whatever the input size.
    """
    words = seg.attach(crawls.select("title"), "title", "_kw").select(F.explode("_kw").alias("word"))
    top = words.agg(F.call_function("approx_top_k", F.col("word"), F.lit(k), F.lit(tracked)).alias("t"))
    return top.select(F.explode("t").alias("e")).select(
        F.col("e.item").alias("word"), F.col("e.count").cast("bigint").alias("total_estimate")
    )


def stratified_sample_by_city(crawls: DataFrame, per_stratum: int = 1000, seed: int = 17) -> DataFrame:
    """About ``per_stratum`` random rows per normalised city (all rows of smaller cities), with weights.

    Stratum sizes are a small aggregate joined back on the stratum (broadcast
    by the planner when small); every row is kept independently with
    probability min(1, per_stratum / n), so no stratum is gathered in one task.
    """
    rows = crawls.withColumn("stratum", norm_city(F.col("city")))
    sizes = rows.groupBy("stratum").agg(F.count(F.lit(1)).alias("_n")).withColumnRenamed("stratum", "_s")
    joined = rows.join(sizes, rows["stratum"].eqNullSafe(sizes["_s"]), "inner")
    frac = F.least(F.lit(1.0), F.lit(float(per_stratum)) / F.col("_n"))
    kept = joined.withColumn("_f", frac).filter(F.rand(seed) < F.col("_f"))
    return kept.withColumn("weight", F.lit(1.0) / F.col("_f")).drop("_s", "_n", "_f")
