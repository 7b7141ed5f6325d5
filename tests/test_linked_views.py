"""Dashboards of every filter, the crawl frontier, daily inventory and merged listings, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from homescope.operators.current import current_listings
from homescope.operators.prefilter import possibly_among
from homescope.operators.tokens import Segmenter
from homescope.plans import comparables, filters, frontier, inventory, panels, publish, reports, sources_merge
from homescope.schema import CRAWL_SCHEMA
from homescope.sources.listing_csv import read_listing_csv
from homescope.sources.report_store import ReportStore
from tests.fixtures import SMALL_WORDS

START = dt.datetime(2026, 3, 28, 20, 0, 0)
CITIES = ("南宁", "柳州", "桂林", "nowhere")


def crawl(i: int, at: dt.datetime, city=None, layout=None, orientation=None, period=None, price=None, title=None, total=None, url=None):
    return (i, "s", url or f"https://s.example/esf/{i}.html", at, at + dt.timedelta(minutes=i % 7), city, layout, orientation, period, price, total, title)


def random_crawls(n: int = 400) -> list[tuple]:
    dice = random.Random(21)
    pick = dice.choice
    return [
        crawl(dice.randint(1, 60), START + dt.timedelta(hours=dice.randint(0, 400)), pick([*CITIES, None, "南宁市"]),
              pick(["一居", "二居", "三居", "四居", "五居", "六居", "别墅", ""]), pick(["南", "北", "东西"]), str(dice.randint(1960, 2015)),
              pick(["8000", "8001.5", "9000", "面议", "12000", None]), pick(["学区 地铁", "江景精装修", "花园", "x"]), "100万")
        for _ in range(n)
    ]


@pytest.fixture(scope="module")
def crawls(spark):
    return spark.createDataFrame(random_crawls(), CRAWL_SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def places(spark):
    return spark.createDataFrame([("南宁市", 108.3, 22.8), ("柳州市", 109.4, 24.3)], "place string, lon double, lat double")


def test_each_filter_has_the_dashboard_of_its_rows(spark, crawls, places):
    seg = Segmenter(SMALL_WORDS)
    got = defaultdict(dict)
    for r in filters.filtered_dashboards(crawls, seg, places).collect():
        got[(r["city"], r["month"])][r["panel"]] = json.loads(r["payload"])
    months = [dt.date(2026, 3, 1), dt.date(2026, 4, 1)]
    complete = reports.complete_listings(crawls).withColumn("month", F.trunc(F.to_date("crawled_at"), "month"))
    pairs = {(r["city"], r["month"]) for r in complete.select("city", "month").distinct().collect()}
    assert set(got) == {(None, None)} | pairs | {(c, None) for c, _ in pairs} | {(None, m) for _, m in pairs}
    for city, month in [(None, None), ("南宁", None), (None, months[0]), ("柳州", months[1]), ("nowhere", months[1])]:
        rows = complete.filter((F.lit(city is None) | (F.col("city") == city)) & (F.lit(month is None) | (F.col("month") == month)))
        bundle = panels.dashboard_bundle(panels.build_panels(reports.all_reports(rows, seg), places))
        assert got[(city, month)] == {r["panel"]: json.loads(r["payload"]) for r in bundle.collect()}
    assert filters.filtered_dashboards(crawls.limit(0), seg, places).count() == 0


def test_stored_dashboards_are_replaced(spark, crawls, places, scratch_dir):
    rows, store = filters.filtered_dashboards(crawls, Segmenter(SMALL_WORDS), places), ReportStore(path=scratch_dir)
    count = publish.publish_filtered_dashboards(rows, store).count()
    assert publish.publish_filtered_dashboards(rows, store).count() == count == rows.count()


def test_prefilter_loses_no_match(spark):
    rows = spark.range(0, 200_000).select(F.col("id").cast("string").alias("k"))
    values = spark.range(0, 200_000, 1_000).select(F.col("id").cast("string").alias("v"))
    left = {r["k"] for r in possibly_among(rows, "k", values).collect()}
    assert {str(i) for i in range(0, 200_000, 1_000)} <= left and len(left) < 250
    assert possibly_among(rows, "k", values.limit(0)).count() == 0


def test_frontier(spark):
    at = START
    html = ('<a class="x" href="/esf/1.html">a</a><A HREF=\'/esf/2.html?from=x\'>b</A><a data-href="/esf/9.html">c</a>'
            '<a href="/esf/3.html#top">d</a><a href="/esf/3.html">e</a><a href="/esf/x4.html">f</a><a href="/esf/5.htmlx">g</a>')
    pages = [
        (1, 1, "https://a.example/esf/10.html?q=1", at, 200, html), (2, 1, "https://a.example/esf/10.html", at + dt.timedelta(1), 200, html),
        (3, None, "https://b.example/esf/11.html", at, 200, html), (4, 1, "https://a.example/esf/12.html", at, 404, html),
        (5, 1, "no address", at, 200, html), (6, 1, "https://a.example/esf/13.html", at, 200, None),
    ]
    table = spark.createDataFrame(pages, "page_id long, listing_id long, url string, fetched_at timestamp, http_status int, html string")
    known = spark.createDataFrame([crawl(1, at, url="https://a.example/esf/1.html?utm=x")], CRAWL_SCHEMA)
    got = sorted(map(tuple, frontier.crawl_frontier(table, known).collect()))
    later = at + dt.timedelta(1)
    assert got == [
        ("https://a.example/esf/2.html", 2, 1, later), ("https://a.example/esf/3.html", 3, 1, later),
        ("https://b.example/esf/1.html", 1, 1, at), ("https://b.example/esf/2.html", 2, 1, at), ("https://b.example/esf/3.html", 3, 1, at),
    ]


def test_inventory_by_hand(spark):
    def day(n, hour=12):
        return dt.datetime(2026, 3, n, hour)

    rows = [
        crawl(1, day(1), "南宁市", price="面议"), crawl(1, day(3, 8), "南宁", price="9999"), crawl(1, day(3), "南宁", price="100"),
        crawl(1, day(3), "南宁", price="100"), crawl(1, day(6), "南宁", price=None), crawl(2, day(5), "南宁", price="200.01"),
        crawl(3, day(9), "南宁", price="7"), crawl(4, day(1), None, price="7"),
    ]
    table = spark.createDataFrame(rows, CRAWL_SCHEMA)


    got = sorted(tuple(r) for r in inventory.city_inventory_daily(table, current_listings(table)).collect())
    assert got == [
        ("南宁", dt.date(2026, 3, 1), 1, 0, None), ("南宁", dt.date(2026, 3, 2), 1, 0, None), ("南宁", dt.date(2026, 3, 3), 1, 1, 100.0),
        ("南宁", dt.date(2026, 3, 4), 1, 1, 100.0), ("南宁", dt.date(2026, 3, 5), 2, 2, 150.01), ("南宁", dt.date(2026, 3, 6), 1, 1, 100.0),
        ("南宁", dt.date(2026, 3, 9), 1, 1, 7.0),
    ]


def test_comparables_scale_with_prices(spark):
    dice = random.Random(2)
    rows = [(i, dice.choice("ab"), dice.choice("xy"), dice.randint(1990, 2010), dice.randint(1, 40)) for i in range(300)] + [(999, "c", "x", 2000, 5)]
    schema = "listing_id long, city string, layout string, build_year int, unit_price decimal(18,2)"
    table = spark.createDataFrame([(*r[:4], Decimal(r[4])) for r in rows], schema)
    got = {r["listing_id"]: r for r in comparables.comparable_price_ratio(table).collect()}
    for i, city, layout, year, price in rows:
        near = sorted(p for _, c, k, y, p in rows if (c, k) == (city, layout) and abs(y - year) <= 5)
        median = (near[(len(near) - 1) // 2] + near[len(near) // 2]) / 2
        assert (got[i]["comparables"], got[i]["median_price"], got[i]["price_ratio"]) == (len(near), median, price / median)


def test_fields_come_from_their_newest_source(spark, scratch_dir):
    def row(source, src, day, **fields):
        return (1, source, dt.datetime(2026, 3, day), src, 0, *[fields.get(f) for f in sources_merge.MERGED_FIELDS])

    schema = ("listing_id long, source string, crawled_at timestamp, _src int, _tb long, city string, layout string, orientation string, "
              "build_year int, unit_price int, total_price int, title string")
    rows = [
        row("crawl", 0, 2, city="b", layout="x", orientation="n", build_year=2000, unit_price=5), row("feed", 1, 3, city="c", total_price=9),
        row("page", 2, 3, city="a", title="t"), row("crawl", 0, 2, city="z", layout="w", unit_price=7), row("page", 2, 1, title="old"),
    ]
    table = spark.createDataFrame(rows, schema)
    assert [tuple(r) for r in sources_merge.newest_fields(table).collect()] == [(1, "c", "w", "n", 2000, 5, 9, "t")]


def test_processed_listings_are_published_once(spark, scratch_dir):
    listings = spark.createDataFrame(
        [(i, "南宁" if i < 3 else "柳州", "三居", "南", "2005", "8500.00", "1200000.00", '学区 "a", b') for i in range(5)],
        "listing_id long, city string, layout string, orientation string, build_period string, unit_price string, total_price string, title string",
    )
    words = spark.createDataFrame([("学区",)], "word string")
    store = ReportStore(path=f"{scratch_dir}/reports")
    for _ in range(2):
        rows = publish.publish_processed(listings, f"{scratch_dir}/csv", words, store).collect()
    assert {(r["k1"], r["total"]) for r in rows if r["report"] == "listings_by_city"} == {("南宁", 3), ("柳州", 2)}
    assert {(r["k1"], r["total"]) for r in rows if r["report"] == "title_keywords"} == {("学区", 5)}
    back = read_listing_csv(spark, f"{scratch_dir}/csv", all_text=True)
    assert back.count() == 5 and {r["title"] for r in back.collect()} == {'学区 "a", b'}
