"""Title segmentation against a word list held in a table.

The word list is a lookup table of fixed size. It is read once and compiled into
one regular expression (longest dictionary word at each position, else one
character) that runs on the JVM per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homescope.functions.segment import MIN_TOKEN_CHARS, STOPWORDS, dictionary_pattern, keep_tokens, segment


class Segmenter:
    """Longest-match segmenter for a word list.

    ``attach(df, text, out)`` adds the kept tokens (at least two characters,
    not a stop word; in order, with repeats) or all tokens; ``tokens`` and
    ``keywords`` give plain column expressions.
    """

    def __init__(self, words: Iterable[str], min_chars: int = MIN_TOKEN_CHARS, stopwords: Iterable[str] = STOPWORDS):
        self.min_chars = min_chars
        self.stopwords = tuple(stopwords)
        self.words = tuple(sorted({w for w in words if w}))
        self.pattern = dictionary_pattern(self.words)

    @classmethod
    def from_table(cls, words: DataFrame, column: str = "word", **kw) -> "Segmenter":
        """A segmenter for the words of a lookup table."""
        return cls([r[0] for r in words.select(column).distinct().collect()], **kw)

    def tokens(self, text: Column | str) -> Column:
        return segment(F.col(text) if isinstance(text, str) else text, self.pattern)

    def keywords(self, text: Column | str) -> Column:
        return keep_tokens(self.tokens(text), self.min_chars, self.stopwords)

    def attach(self, df: DataFrame, text: str, out: str = "tokens", kept: bool = True) -> DataFrame:
        """``df`` with column ``out``: the (kept) tokens of column ``text``; null or empty text gives []."""
        return df.withColumn(out, self.keywords(text) if kept else self.tokens(text))


def keyword_occurrences(df: DataFrame, seg: Segmenter, text: str = "title", keep: Iterable[str] = ()) -> DataFrame:
    """One row per kept token occurrence, column ``word``, plus the ``keep`` columns."""
    return seg.attach(df.select(*keep, text), text, "_kw").select(*keep, F.explode("_kw").alias("word"))
