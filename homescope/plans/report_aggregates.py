"""All six reports from one scan and one shuffle.

Every complete row is expanded into keyed partial records: one per report
key it contributes to (city, orientation and city, layout, build period) and
one per kept title word. A single grouped aggregate then holds, per key, the
row count and the exact price sum and count. Its size is bounded by the
number of distinct keys, not by the rows, so the six reports are derived from
a small table. The same aggregate works as a streaming aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.functions.numeric import mean_half_away
from homescope.functions.text import EXACT_PRICE_TYPE, plain_decimal
from homescope.operators.ranking import (
    ordinal_slice, ordinal_slice_per_group, top_k, top_k_per_group, top_k_with_other, top_k_with_other_per_group,
)
from homescope.operators.tokens import Segmenter
from homescope.schema import OTHER_LAYOUT

AGG_SCHEMA = "kind string, k1 string, k2 string, rows bigint, price_sum decimal(38,6), price_n bigint"


def _rec(kind: str, k1, k2, price) -> F.Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        k1.cast("string").alias("k1"),
        k2.cast("string").alias("k2"),
        price.cast(EXACT_PRICE_TYPE).alias("price"),
    )


ALL_KINDS = ("city", "orientation_city", "layout", "build_period", "word")


def keyed_records(complete_rows: DataFrame, seg: Segmenter | None, kinds=ALL_KINDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One record per (row, report key) and per kept title word occurrence, with the ``keep`` columns of the row."""
    price = plain_decimal(F.col("unit_price"))
    base = complete_rows.select(*keep, "city", "orientation", "layout", "build_period", price.alias("p"), "title")
    if seg is not None and "word" in kinds:
        base = seg.attach(base, "title", "words")
    else:
        base = base.withColumn("words", F.array().cast("array<string>"))
    null = F.lit(None).cast("string")
    nullp = F.lit(None).cast(EXACT_PRICE_TYPE)
    recs = {
        "city": _rec("city", F.col("city"), null, F.col("p")),
        "orientation_city": _rec("orientation_city", F.col("orientation"), F.col("city"), F.col("p")),
        "layout": _rec("layout", F.col("layout"), null, nullp),
        "build_period": _rec("build_period", F.col("build_period"), null, F.col("p")),
    }
    fixed = F.array(*[recs[k] for k in kinds if k in recs])
    if "word" in kinds:
        fixed = F.concat(fixed, F.transform(F.col("words"), lambda w: _rec("word", w, null, nullp)))
    return base.select(*keep, F.explode(fixed).alias("r")).select(*keep, "r.*")


def aggregate_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per key: rows, exact price sum and count of prices."""
    return records.groupBy(*keep, "kind", "k1", "k2").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("price").cast("decimal(38,6)").alias("price_sum"),
        F.count("price").alias("price_n"),
    )


def report_aggregates(complete_rows: DataFrame, seg: Segmenter | None, kinds=ALL_KINDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """The keyed aggregate of complete rows for the given report kinds, for each value of the ``keep`` columns."""
    return aggregate_records(keyed_records(complete_rows, seg, kinds, keep), keep)


def reports_from_aggregates(agg: DataFrame, k: int = 5, words: int = 50, first: int = 35, last: int = 45) -> dict[str, DataFrame]:
    """The six reports, with their usual columns, from the keyed aggregate."""
    def kind(name: str) -> DataFrame:
        return agg.filter(F.col("kind") == name)

    mean = mean_half_away(F.col("price_sum"), F.col("price_n")).alias("avg_price")
    city = kind("city")
    layouts = kind("layout").select(F.col("k1").alias("layout"), F.col("rows").alias("total"))
    word_counts = kind("word").select(F.col("k1").alias("word"), F.col("rows").alias("total"))
    periods = kind("build_period").select(F.col("k1").alias("build_period"), mean)
    return {
        "listings_by_city": city.select(F.col("k1").alias("city"), F.col("rows").alias("total"))
        .orderBy(F.col("total").desc(), F.col("city").asc()),
        "price_by_orientation_city": kind("orientation_city")
        .select(F.col("k1").alias("orientation"), F.col("k2").alias("city"), mean)
        .orderBy("orientation", "city"),
        "layout_mix": top_k_with_other(layouts, "layout", "total", k, OTHER_LAYOUT),
        "title_keywords": top_k(word_counts, "total", "word", words),
        "price_by_period_slice": ordinal_slice(periods, "build_period", first, last),
        "price_by_city": city.select(F.col("k1").alias("city"), mean).orderBy("city"),
    }


def reports_within(agg: DataFrame, group: str, k: int = 5, words: int = 50, first: int = 35, last: int = 45) -> dict[str, DataFrame]:
    """The six reports for each value of the ``group`` column of a keyed aggregate; ranks and remainders are taken inside it."""
    def kind(name: str, *cols: str) -> DataFrame:
        keys = [F.col(f"k{i}").alias(c) for i, c in enumerate(cols, 1)]
        mean = mean_half_away(F.col("price_sum"), F.col("price_n")).alias("avg_price")
        return agg.filter(F.col("kind") == name).select(group, *keys, F.col("rows").alias("total"), mean)

    return {
        "listings_by_city": kind("city", "city").drop("avg_price"),
        "price_by_orientation_city": kind("orientation_city", "orientation", "city").drop("total"),
        "layout_mix": top_k_with_other_per_group(kind("layout", "layout"), group, "layout", "total", k, OTHER_LAYOUT),
        "title_keywords": top_k_per_group(kind("word", "word"), group, "total", "word", words).select(group, "word", "total"),
        "price_by_period_slice": ordinal_slice_per_group(
            kind("build_period", "build_period").drop("total"), group, "build_period", first, last
        ),
        "price_by_city": kind("city", "city").drop("total"),
    }
