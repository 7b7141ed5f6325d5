"""Jobs hold and move no more data than their results need. All listings here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from statistics import median

import pytest

from homescope.operators.current import current_listings, recency_key
from homescope.operators.tokens import Segmenter
from homescope.plans import comparables, dictionary, similar
from homescope.streaming.refresh import start_report_refresh
from homescope.streaming.sources import crawl_stream
from tests.fixtures import SMALL_WORDS, small_crawls


@pytest.fixture(scope="module")
def seg():
    return Segmenter(SMALL_WORDS)


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_refresh_sorts_a_report_in_one_partition(spark, seg, scratch_dir):
    parts = {}

    class Store:
        def write_all(self, tables):
            parts.update({name: df.rdd.getNumPartitions() for name, df in tables.items()})

    small_crawls(spark).write.parquet(f"{scratch_dir}/src/0")
    query = start_report_refresh(crawl_stream(spark, f"{scratch_dir}/src/*"), seg, Store(), f"{scratch_dir}/checkpoint")
    query.awaitTermination()
    assert query.exception() is None
    assert parts["city_counts"] == parts["direction_city_avg_price"] == 1


def test_comparables_hand_on_fewer_prices_than_there_are_listings(spark, monkeypatch):
    rows = [(year * 1000 + i, "南宁", "三居", year, 1000 + 61 * i + year % 7) for year in range(2000, 2010) for i in range(300)]
    given = []

    def counted(values, *args):
        given.append(values.count())
        return exact(values, *args)

    exact = comparables.exact_medians
    monkeypatch.setattr(comparables, "exact_medians", counted)
    listings = spark.createDataFrame(rows, "listing_id long, city string, layout string, build_year int, unit_price int")
    found = comparables.comparable_price_ratio(listings.withColumn("unit_price", listings.unit_price.cast("decimal(18,2)"))).collect()
    near = {year: [r[4] for r in rows if abs(r[3] - year) <= 5] for year in range(2000, 2010)}
    assert {(r.listing_id, r.comparables, r.median_price) for r in found} == {(r[0], len(near[r[3]]), median(near[r[3]])) for r in rows}
    assert given[0] < len(rows)


def test_key_of_the_newest_crawl_holds_each_column_once(spark):
    crawls = small_crawls(spark)
    assert len(crawls.select(recency_key().alias("k")).schema["k"].dataType) == len(crawls.columns) - 1


def test_similar_listings_sum_up_no_rest_of_a_price_for_each_listing(spark):
    dice = random.Random(6)
    prices = [Decimal(p) for p in ("400000", "400000.5", "410000", "390000", "1200000", "1", "9999999999999999.99")]
    rows = [
        (i, dice.choice("甲乙"), dice.choice(["三居", "二居", None]), dice.choices(prices, [60, 2, 20, 3, 4, 1, 1])[0], Decimal(dice.choice([7000, 7000, 7001, 7003, dice.randint(1, 9999)])))
        for i in range(-150, 250)
    ]
    rows += [(1000, "丙", "三居", prices[0], prices[1]), (1001, "丁", "三居", prices[0], None), (1002, "丁", "三居", None, prices[0])]
    listings = spark.createDataFrame(rows, "listing_id long, city string, layout string, total_price decimal(18,2), unit_price decimal(18,2)")
    found = similar.similar_listings(listings)
    want = set()
    whole = [r for r in rows if None not in r]
    for own in whole:
        others = [r for r in whole if r[1:3] == own[1:3] and r[0] != own[0]]
        others.sort(key=lambda r: (abs(r[3] - own[3]), abs(r[4] - own[4]), r[0]))
        want |= {(own[0], k, r[0], r[3] - own[3]) for k, r in enumerate(others[:5], 1)}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(want) and set(got) == want
    assert "currentrow$(), unboundedfollowing$()" not in optimized(found)


def test_title_sequences_are_cut_from_counted_surroundings(spark):
    titles = spark.createDataFrame([("地铁房a地铁房",), ("地铁房",), ("a",), (" 大 ",)], "title string")
    found = dictionary._sequences(titles, 2)
    assert {tuple(r) for r in found.collect()} == {
        ("地", "", "铁", 3), ("铁", "地", "房", 3), ("房", "铁", "", 3), ("大", "", "", 1), ("地铁", "", "房", 3), ("铁房", "地", "", 3)
    }
    between = optimized(found).split("Generate explode(")[1]
    assert "Aggregate" in between
