"""Strict feed lines and entity decoding, on lines and text made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from homescope.sources.feed import FEED_SCHEMA, bad_lines, parse_feed
from homescope.sources.pages import decode_entities, extract_page_fields


def test_only_whole_objects_are_good_lines(spark):
    lines = ['{"id":1,"avg_price":1e10}', '{"id":2}{"id":3}', '{"id":4} junk', '{"id":5},{"id":6}', ' {"id":7,"avg_price":8500.50} ', '[{"id":8}]', '']
    feed = spark.createDataFrame([(k, "f", k, None, line) for k, line in enumerate(lines)], FEED_SCHEMA)
    good = {r["line_id"]: r["unit_price"] for r in parse_feed(feed).collect()}
    assert good == {0: "10000000000", 4: "8500.5"}
    assert sorted(r["line_id"] for r in bad_lines(feed).collect()) == [1, 2, 3, 5, 6]


def test_entities(spark):
    texts = {"a &amp; b&lt;": "a & b<", "85m&sup2;": "85m²", "&#20013;&#x6587;": "中文", "&nope; & x": "&nope; & x", "&amp;lt;": "&lt;", "plain": "plain"}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in df.select("t", decode_entities(F.col("t"))).collect()} == texts


def test_page_prices_are_rounded_once(spark):
    html = '<p class="unit-price">单价 8500.12499 元/㎡</p><p class="total-price">总价 1.23456 万</p>'
    page = spark.createDataFrame(
        [(1, 2, "u", None, 200, html)], "page_id long, listing_id long, url string, fetched_at timestamp, http_status int, html string"
    )
    row = extract_page_fields(page).first()
    assert (row["unit_price"], row["total_price"]) == (Decimal("8500.12"), Decimal("12345.60"))
