"""The most probable split against weighing every possible split, on texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

from homescope.operators.probable_split import ProbableSplitter, probable_word_counts

FREQUENCIES = {"ab": 6, "abc": 2, "bc": 9, "cd": 3, "bcde": 1, "d": 4, "ba": 12, "的": 5, "学区": 8, "区房": 3, "学区房": 1, "gone": 0}


def every_split(text: str):
    if not text:
        yield []
    for k in range(1, len(text) + 1):
        if k == 1 or FREQUENCIES.get(text[:k]):
            yield from ([text[:k], *rest] for rest in every_split(text[k:]))


def best_split(text: str) -> list[str]:
    total = sum(FREQUENCIES.values())

    def weight(parts):
        product = Fraction(1)
        for p in parts:
            product *= Fraction(FREQUENCIES.get(p) or 1, total)
        return product, [len(p) for p in parts]

    return max(every_split(text), key=weight)


def random_texts(n: int) -> list[str]:
    dice = random.Random(9)
    return ["".join(dice.choices("abcde 学区房的", k=dice.randint(0, 11))) for _ in range(n)]


def test_split_equals_weighing_every_split():
    splitter = ProbableSplitter(FREQUENCIES)
    for text in random_texts(400):
        assert splitter.split(text) == best_split(text), text


def test_equal_products_prefer_the_longer_first_part():
    # Both splits of "abc" weigh 2 * 1: "ab" and "c", or "a" and "bc".
    assert ProbableSplitter({"ab": 2, "bc": 2}).split("abc") == ["ab", "c"]


def test_long_text_without_a_break():
    text = "ab" * 50_000
    assert "".join(ProbableSplitter({"ab": 3, "ba": 2}).split(text[:2_001])) == text[:2_001]
    assert ProbableSplitter({"ab": 3}).split(text) == ["ab"] * 50_000
    assert ProbableSplitter({}).split("ab") == ["a", "b"]


def test_counts_over_a_table(spark):
    texts = [*random_texts(60), "学区房", "学区房", None, ""]
    table = spark.createDataFrame([(t, 1) for t in texts], "title string, word int").repartition(4)
    want = Counter(p for t in texts for p in best_split(t or "") if len(p) > 1)
    assert {r["word"]: r["total"] for r in probable_word_counts(table, ProbableSplitter(FREQUENCIES)).collect()} == want
    assert probable_word_counts(table.limit(0), ProbableSplitter(FREQUENCIES)).count() == 0
