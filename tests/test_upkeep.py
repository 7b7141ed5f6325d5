"""Word list and place upkeep, price ratios by word, and homes against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal
from math import log
from statistics import median

import pytest

from homescope.operators.tokens import Segmenter
from homescope.plans import comparables, dictionary, publish
from homescope.schema import CRAWL_SCHEMA
from homescope.sources.report_store import ReportStore
from tests.fixtures import BASE_TIME, SMALL_WORDS

CURRENT = ("listing_id long, site string, crawled_at timestamp, ingested_at timestamp, city string, layout string, orientation string, "
           "build_year int, unit_price decimal(18,2), title string")
WORDS = ["学区房", "学区", "地铁", "江景"]


def titles() -> list[str | None]:
    """Titles that put 'new' words between varied neighbours, so that they stand out."""
    dice = random.Random(4)
    parts = ["学区房", "地铁", "江景", "满五唯一", "拎包入住", "a", " ", "采光", "好", "大", "新", "旧"]
    return ["".join(dice.choices(parts, k=dice.randint(1, 9))) for _ in range(500)] + ["学区"] * 3 + [None]


@pytest.fixture(scope="module")
def current(spark):
    dice = random.Random(5)
    rows = [
        (i, f"s{i % 2}", BASE_TIME, BASE_TIME, dice.choice(["南宁", "柳州", None]), "三居", "南", 2005,
         Decimal(dice.choice([None, 5000, 6000, 7001, 9000]) or 0) or None, t)
        for i, t in enumerate(titles())
    ]
    return spark.createDataFrame(rows, CURRENT).repartition(3).cache()


def test_coverage(current):
    want = defaultdict(lambda: [0, 0, 0])
    for r in current.filter("title is not null").collect():
        covered = sum(map(len, re.findall("学区房|学区|地铁|江景", r["title"])))
        for k, v in enumerate((1, len(r["title"]), covered)):
            want[(r["city"], r["site"])][k] += v
    got = {(r["city"], r["site"]): r for r in dictionary.dictionary_coverage_by_city(current, Segmenter(WORDS)).collect()}
    assert {k: [r["titles"], r["chars"], r["covered_chars"]] for k, r in got.items()} == dict(want)
    assert all(r["coverage_pct"] == pytest.approx(100 * r["covered_chars"] / r["chars"], abs=0.006) for r in got.values())
    assert {r["covered_chars"] for r in dictionary.dictionary_coverage_by_city(current, Segmenter([])).collect()} == {0}


def expected_new_words(texts: list[str]) -> dict[str, tuple]:
    count, left, right = Counter(), defaultdict(Counter), defaultdict(Counter)
    for t in texts:
        for k in range(len(t)):
            for size in range(1, 5):
                word = t[k:k + size]
                if re.fullmatch("[一-鿿]+", word) and len(word) == size:
                    near = [c if re.match("[一-鿿]", c) else "" for c in (t[k - 1:k] if k else "", t[k + size:k + size + 1])]
                    count[word] += 1
                    left[word][near[0]] += 1
                    right[word][near[1]] += 1
    total = sum(n for w, n in count.items() if len(w) == 1)
    entropy = lambda c: -sum(n / c.total() * log(n / c.total()) for n in c.values())
    out = {}
    for w, n in count.items():
        if len(w) > 1 and n >= 20 and w not in WORDS:
            firm = min(n * total / (count[w[:k]] * count[w[k:]]) for k in range(1, len(w)))
            if firm >= 10 and entropy(left[w]) >= 1 and entropy(right[w]) >= 1:
                out[w] = (n, firm, entropy(left[w]), entropy(right[w]))
    return out


def test_new_words_are_found(spark, current):
    want = expected_new_words([t for t in titles() if t])
    assert {"满五唯一", "拎包入住"} <= set(want)
    words = spark.createDataFrame([(w,) for w in WORDS], "word string")
    got = {r["word"]: tuple(r)[1:] for r in dictionary.new_title_words(current, words).collect()}
    assert got.keys() == want.keys() and all(got[w] == pytest.approx(want[w]) for w in want)
    assert dictionary.new_title_words(current.limit(0), words).count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_place_suggestions_equal_all_pairs(spark):
    dice = random.Random(8)
    names = sorted({"".join(dice.choices("南宁柳州", k=dice.randint(1, 4))) for _ in range(60)})
    cities = [*names[::2], " 南宁 ", "市", "", "南宁市"]
    places = [n + "市" for n in names[1::2]] + ["南宁市", None]
    unmapped = spark.createDataFrame([(c, k) for k, c in enumerate(cities)], "city string, total long")
    table = spark.createDataFrame([(p,) for p in places], "place string")
    want = set()
    for k, city in enumerate(cities):
        name = city.strip().removesuffix("市")
        if name:
            near = {p: edits(name + "市", p) for p in places if p}
            want |= {(city, k, p, d) for p, d in near.items() if d == min(near.values()) <= 1}
    assert {tuple(r) for r in dictionary.place_suggestions(unmapped, table).collect()} == want


def test_price_ratio_of_words(current):
    rows = [r for r in current.collect() if r["city"] and r["unit_price"] and r["title"]]
    level = {c: median(r["unit_price"] for r in rows if r["city"] == c) for c in {r["city"] for r in rows}}
    of_word = defaultdict(list)
    for r in rows:
        for w in set(re.findall("学区房|学区|地铁|江景", r["title"])):
            of_word[w].append(float(r["unit_price"]) / float(level[r["city"]]))
    got = {r["word"]: (r["listings"], r["price_ratio"]) for r in comparables.keyword_price_ratio(current, Segmenter(WORDS)).collect()}
    assert got == {w: (len(x), pytest.approx(median(x))) for w, x in of_word.items()}


def test_homes(spark, scratch_dir):
    def advert(i, hours, site, price, title, orientation="南"):
        at = BASE_TIME + dt.timedelta(hours=hours)
        return (i, site, "u", at, at, "南宁", "三居", orientation, "2005", price, "120万", title)

    rows = [
        advert(1, 0, "a", "8500", "学区 地铁"), advert(1, 9, "a", "8500", "学区 地铁", None), advert(2, 5, "b", "8510", "地铁 学区", "北"),
        advert(3, 1, "a", "8500", "江景"), advert(4, 2, "a", "面议", "江景"),
    ]
    words = spark.createDataFrame([(w,) for w in SMALL_WORDS], "word string")
    store = ReportStore(path=scratch_dir)
    for _ in range(2):
        homes = {r["home_id"]: r for r in publish.publish_homes(spark.createDataFrame(rows, CRAWL_SCHEMA), words, store).collect()}
    assert {i: (r["listings"], r["sites"], r["low_price"], r["high_price"], r["orientation"], r["title"]) for i, r in homes.items()} == {
        1: (2, 2, Decimal("8500.00"), Decimal("8510.00"), "北", "学区 地铁"), 3: (1, 1, Decimal("8500.00"), Decimal("8500.00"), "南", "江景"),
        4: (1, 1, None, None, "南", "江景"),
    }
    assert homes[1]["first_seen"] == BASE_TIME and homes[1]["last_seen"] == BASE_TIME + dt.timedelta(hours=9)
    stored = store.read(spark, publish.HOME_OF_LISTING_TABLE).collect()
    assert {tuple(r) for r in stored} == {(1, 1), (2, 1), (3, 3), (4, 4)}
