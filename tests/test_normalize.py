"""Normalisation of raw listing text, on rows built here with every dirty form (made up for the test)."""

from __future__ import annotations

from decimal import Decimal

from homescope.operators.cleaning import normalize_listings
from tests.fixtures import small_crawls

# city, layout, orientation, build_period, unit_price, title, total_price
ODD = [
    (" 南宁市 ", "3室2厅", "朝南", "2005年建成", " 8500 ", "　学区房　", "约120万"),
    ("南宁", " 三居", "暂无", "暂无", "８５００．５", "x", "1200000"),
    ("市", "7室", "南北", " 2005", "8,500", "", "120.5万"),
    ("", "8室", "", "1998年", "8500元/㎡", None, "面议"),
    (None, None, None, None, "面议", "t", None),
    ("柳州", "别墅", "东", "年代2010-2012", "暂无", "t", "约"),
    ("柳州", "二居", "东", "2010", "NaN", "t", "12万元"),
    ("柳州", "二居", "东", "2010", "0", "t", "0"),
    ("柳州", "二居", "东", "2010", "   ", "t", " 99 "),
    ("柳州", "二居", "东", "2010", "-5", "t", "1e3"),
    ("柳州", "二居", "东", "2010", "5000", "t", "1.23456万"),
]

WANT = [
    ("南宁", "三居", "南", 2005, Decimal("8500.00"), "ok", Decimal("1200000.00"), "学区房"),
    ("南宁", "三居", None, None, Decimal("8500.50"), "ok", Decimal("1200000.00"), "x"),
    (None, "七居", "南北", 2005, Decimal("8500.00"), "ok", Decimal("1205000.00"), None),
    (None, "8室", None, 1998, Decimal("8500.00"), "ok", None, None),
    (None, None, None, None, None, "negotiable", None, "t"),
    ("柳州", "别墅", "东", 2010, None, "unavailable", None, "t"),
    ("柳州", "二居", "东", 2010, None, "invalid", None, "t"),
    ("柳州", "二居", "东", 2010, None, "invalid", Decimal("0.00"), "t"),
    ("柳州", "二居", "东", 2010, None, "missing", Decimal("99.00"), "t"),
    ("柳州", "二居", "东", 2010, None, "invalid", None, "t"),
    ("柳州", "二居", "东", 2010, Decimal("5000.00"), "ok", Decimal("12345.60"), "t"),
]


def test_normalised_fields(spark):
    got = normalize_listings(small_crawls(spark, ODD)).orderBy("listing_id").collect()
    cols = ["city", "layout", "orientation", "build_year", "unit_price", "price_status", "total_price", "title"]
    assert [tuple(r[c] for c in cols) for r in got] == WANT
