"""Longest-match segmentation of unspaced titles."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from homescope.functions.segment import dictionary_pattern
from homescope.operators.tokens import Segmenter
from tests.fixtures import SMALL_WORDS

WORDS = ["学区房", "精装修", "南北", "通透", "学区", "地铁", "装修"]


def longest_match(text, words):
    words = set(words)
    longest = max(map(len, words))
    out, i = [], 0
    while i < len(text):
        for n in range(min(longest, len(text) - i), 0, -1):
            if n == 1 or text[i:i + n] in words:
                out.append(text[i:i + n])
                i += n
                break
    return out


def test_title_split_by_longest_match(spark):
    seg = Segmenter(WORDS)
    df = spark.createDataFrame([("南北通透学区房近地铁的精装修",), (None,), ("",)], "t string")
    got = [r.k for r in df.select(seg.keywords("t").alias("k")).collect()]
    assert got == [["南北", "通透", "学区房", "地铁", "精装修"], [], []]


def test_longer_stop_word_is_dropped(spark):
    seg = Segmenter(WORDS, stopwords=["地铁"])
    df = spark.createDataFrame([("南北地铁",)], "t string")
    assert df.select(seg.keywords("t").alias("k")).first().k == ["南北"]


def test_pattern_escapes_symbols(spark):
    seg = Segmenter(["a.b", "(x)", "学区"])
    df = spark.createDataFrame([("a.b(x)axb学区",)], "t string")
    assert df.select(seg.tokens("t").alias("k")).first().k == ["a.b", "(x)", "a", "x", "b", "学区"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from(list("学区房南北通透地铁精装修的 a1")), min_size=0, max_size=30))
def test_tokens_rebuild_the_title_and_match_a_reference_walk(spark, chars):
    text = "".join(chars)
    df = spark.createDataFrame([(text,)], "t string")
    seg = Segmenter(WORDS)
    toks = df.select(seg.tokens("t").alias("k")).first().k
    assert "".join(toks) == text
    assert toks == longest_match(text, WORDS)


def test_pattern_is_a_trie():
    assert dictionary_pattern(["学区", "学区房", "学位"]) == "(?s)(?:学(?:位|区(?:房)?)|.)"


def test_segment_titles_law_on_data(spark):
    import os

    from homescope.tables import load
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    crawls = load(spark, folder, "listing_crawls")
    seg = Segmenter.from_table(load(spark, folder, "segment_words"))
    bad = crawls.filter(F.col("title").isNotNull()).filter(F.array_join(seg.tokens("title"), "") != F.col("title")).count()
    assert bad == 0
