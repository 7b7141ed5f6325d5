"""Splitting unspaced text in its most probable way, by the frequencies of dictionary words.

Where words overlap, the longest match at each position can be the wrong one.
Here every way to split a text is weighed: the product of the shares of its parts
decides. A text falls apart into stretches that no dictionary word reaches out of;
in each, the best split of every ending is found from right to left. Products are
kept as whole numbers, so equal ones are recognised.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.functions.segment import MIN_TOKEN_CHARS, STOPWORDS


class ProbableSplitter:
    """Splits text by word frequencies; a character that is no word weighs as much as a word of frequency 1."""

    def __init__(self, frequencies: Mapping[str, int]):
        self.frequencies = {w: int(n) for w, n in frequencies.items() if w and n and n >= 1}
        longest = max(map(len, self.frequencies), default=1)
        total = max(1, sum(self.frequencies.values()))
        self._lengths = range(2, longest + 1)
        # A part of k characters stands for one share instead of k.
        self._scale = [total**k for k in range(longest)]

    @classmethod
    def from_table(cls, words: DataFrame) -> "ProbableSplitter":
        """A splitter for a lookup table of (word, freq); repeated rows count once."""
        return cls({r["word"]: r["freq"] for r in words.select("word", "freq").distinct().groupBy("word").agg(F.sum("freq").alias("freq")).collect()})

    def split(self, text: str) -> list[str]:
        """The most probable parts; of equally probable splits the one whose first different part is longer."""
        parts, start = [], 0
        while start < len(text):
            words, end = [], start + 1
            while start + len(words) < end:
                at = start + len(words)
                found = [k for k in self._lengths if text[at:at + k] in self.frequencies and at + k <= len(text)]
                words.append(found)
                end = max([end, *(at + k for k in found)])
            parts += self._best(text[start:end], words)
            start = end
        return parts

    def _best(self, text: str, words: list[list[int]]) -> list[str]:
        value, length = [1] * (len(text) + 1), [1] * len(text)
        for at in range(len(text) - 1, -1, -1):
            value[at] = self.frequencies.get(text[at], 1) * value[at + 1]
            for k in words[at]:
                product = self.frequencies[text[at:at + k]] * self._scale[k - 1] * value[at + k]
                if product >= value[at]:
                    value[at], length[at] = product, k
        parts, at = [], 0
        while at < len(text):
            parts.append(text[at:at + length[at]])
            at += length[at]
        return parts


def probable_word_counts(
    rows: DataFrame, splitter: ProbableSplitter, text: str = "title", min_chars: int = MIN_TOKEN_CHARS, stopwords: Iterable[str] = STOPWORDS
) -> DataFrame:
    """(word, total): occurrences of kept parts in all texts. Each distinct text is split once."""
    stops = set(stopwords)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            totals: Counter[str] = Counter()
            for content, n in zip(batch["text"], batch["n"]):
                for part in splitter.split(content):
                    if len(part) >= min_chars and part not in stops:
                        totals[part] += n
            yield pd.DataFrame({"word": pd.Series(list(totals), dtype=object), "n": list(totals.values())})

    texts = rows.filter(F.col(text).isNotNull()).groupBy(F.col(text).alias("text")).agg(F.count(F.lit(1)).alias("n"))
    return texts.mapInPandas(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("total"))
