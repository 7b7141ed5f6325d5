"""Exact half-away-from-zero rounding of means and ratios."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from homescope.functions.numeric import div_round_half_away, mean_half_away

cents = st.integers(min_value=-10**12, max_value=10**12)


def want(num: Decimal, den: int) -> float:
    return float((num / Decimal(den)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(cents, st.integers(min_value=1, max_value=10**6)), min_size=1, max_size=20))
def test_ratio_matches_decimal_arithmetic(spark, pairs):
    rows = [(str(Decimal(c) / 100), d) for c, d in pairs]
    df = spark.createDataFrame(rows, "n string, d long").select(F.col("n").cast("decimal(18,2)").alias("n"), "d")
    got = [r.q for r in df.select(div_round_half_away(F.col("n"), F.col("d")).alias("q")).collect()]
    assert got == [want(Decimal(c) / 100, d) for c, d in pairs]


def test_halves_round_away_from_zero_and_zero_divisor_is_null(spark):
    df = spark.createDataFrame([("7000.01", 2), ("-7000.01", 2), ("0.05", 10), ("1", 0)], "n string, d long")
    df = df.select(F.col("n").cast("decimal(18,2)").alias("n"), "d")
    got = [r.q for r in df.select(mean_half_away(F.col("n") * F.col("d"), F.col("d") * F.col("d")).alias("q")).collect()]
    assert got == [3500.01, -3500.01, 0.01, None]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(cents, st.integers(min_value=1, max_value=10**8)), min_size=1, max_size=20))
def test_fractional_divisors(spark, pairs):
    rows = [(str(Decimal(n) / 100), str(Decimal(d) / 1000)) for n, d in pairs]
    df = spark.createDataFrame(rows, "n string, d string").selectExpr("cast(n as decimal(18,2)) n", "cast(d as decimal(18,3)) d")
    got = [r.q for r in df.select(div_round_half_away(F.col("n"), F.col("d")).alias("q")).collect()]
    assert got == [float((Decimal(n) / 100 / (Decimal(d) / 1000)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for n, d in pairs]


def test_means_round_once_and_keep_very_large_prices(spark):
    from homescope.operators.aggregates import mean_by
    from homescope.functions.text import plain_decimal

    rows = [("a", "1.004"), ("a", "1.004"), ("a", "1.014"), ("b", "12345678901234567"), ("c", "0.4"), ("c", "x")]
    df = spark.createDataFrame(rows, "k string, t string").withColumn("p", plain_decimal("t"))
    got = {r["k"]: r[1] for r in mean_by(df, ["k"], "p").collect()}
    assert got == {"a": 1.01, "b": 12345678901234567.0, "c": 0.4}
