"""Upkeep of the word list and of the places: what they miss, and what could be added."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.functions.numeric import div_round_half_away
from homescope.functions.segment import dictionary_pattern
from homescope.operators.cleaning import norm_city
from homescope.operators.ranking import top_k
from homescope.operators.tokens import Segmenter
from homescope.session import Scratch

# A character that never occurs in titles, put where a dictionary word was matched.
_MARK = "\u0001"


def dictionary_gaps(crawls: DataFrame, seg: Segmenter, n: int = 100, min_chars: int = 2) -> DataFrame:
    """The ``n`` commonest runs of Chinese characters in titles that no dictionary word covers.

    Titles are scanned like the segmenter (left to right, longest word first);
    matched words are blanked, and what remains between blanks and non-Chinese
    characters are runs the word list does not cover. Runs of ``min_chars`` or
    more characters are counted by occurrence and by listing. Typical runs are
    words missing from the list.
    """
    words_only = dictionary_pattern(seg.words, fallback=False)
    blanked = F.regexp_replace(F.col("title"), F.lit(words_only), F.lit(_MARK))
    runs = F.filter(F.split(blanked, r"[^\p{IsHan}]+"), lambda r: F.length(r) >= min_chars)
    found = crawls.select("listing_id", F.explode(runs).alias("run"))
    counts = found.groupBy("run").agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("listing_id").alias("listings"))
    return top_k(counts, "occurrences", "run", n)



def dictionary_coverage_by_city(current: DataFrame, seg: Segmenter) -> DataFrame:
    """Share of title characters inside dictionary words, per city and site."""
    outside = F.regexp_replace(F.col("title"), F.lit(dictionary_pattern(seg.words, fallback=False)), F.lit(""))
    chars = F.length("title")
    counts = current.filter(F.col("title").isNotNull()).groupBy("city", "site").agg(
        F.count(F.lit(1)).alias("titles"), F.sum(chars).alias("chars"), F.sum(chars - F.length(outside)).alias("covered_chars")
    )
    return counts.withColumn("coverage_pct", div_round_half_away(F.col("covered_chars") * 100, F.col("chars")))


def _sequences(titles: DataFrame, longest: int) -> DataFrame:
    """(word, left, right, n): sequences of up to ``longest`` Chinese characters with their neighbours, and how often they occur.

    A neighbour that is no Chinese character is empty. Equal titles are cut once. At each
    place the longest sequence is taken with both its neighbours; equal ones are counted
    before shorter sequences are cut from them.
    """
    runs = F.explode(F.regexp_extract_all("title", F.lit(r"[\x{4E00}-\x{9FFF}]+"), F.lit(0))).alias("run")
    texts = titles.groupBy("title").agg(F.count(F.lit(1)).alias("n")).select("n", runs)
    # The space is the neighbour of the first character.
    places = texts.select("n", F.concat(F.lit(" "), "run").alias("run")).select("n", "run", F.explode(F.sequence(F.lit(1), F.length("run") - 1)).alias("at"))
    around = places.groupBy(F.col("run").substr(F.col("at"), F.lit(longest + 2)).alias("around")).agg(F.sum("n").alias("n"))
    sizes = F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.length("around") - 1))).alias("size")
    parts = around.select("n", "around", sizes).select(
        "n", F.col("around").substr(F.lit(2), F.col("size")).alias("word"), F.trim(F.col("around").substr(1, 1)).alias("left"),
        F.col("around").substr(F.col("size") + 2, F.lit(1)).alias("right"),
    )
    return parts.groupBy("word", "left", "right").agg(F.sum("n").alias("n"))


def new_title_words(
    current: DataFrame, words: DataFrame, longest: int = 4, occurrences: int = 20, cohesion: float = 10.0, entropy: float = 1.0
) -> DataFrame:
    """Likely words of titles that the word list lacks.

    The characters of a word stick together: it occurs ``cohesion`` times as often
    as its parts would meet by chance, wherever it is cut. And a word stands next to
    many characters: the entropy of those before it and of those after it is high.
    """
    scratch = Scratch(current.sparkSession, "new-words")
    found = scratch.store(_sequences(current.filter(F.col("title").isNotNull()), longest))
    counts = scratch.store(found.groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.filter(F.length("word") == 1).agg(F.sum("n")).scalar()
    known = words.select("word").distinct()
    chosen = counts.filter((F.length("word") > 1) & (F.col("n") >= occurrences)).join(known, "word", "left_anti")

    cut = F.explode(F.sequence(F.lit(1), F.length("word") - 1))
    cuts = chosen.select("word", "n", cut.alias("at")).select(
        "word", "n", F.col("word").substr(F.lit(1), F.col("at")).alias("a"), F.col("word").substr(F.col("at") + 1, F.length("word")).alias("b")
    )
    parts = [counts.select(F.col("word").alias(side), F.col("n").alias(f"n_{side}")) for side in "ab"]
    firm = scratch.store(cuts.join(parts[0], "a").join(parts[1], "b").groupBy("word").agg(
        F.max("n").alias("occurrences"), F.min(F.col("n") * total / (F.col("n_a") * F.col("n_b"))).alias("cohesion")
    ).filter(F.col("cohesion") >= cohesion))
    beside = found.join(firm.select("word"), "word")

    def neighbours(side: str) -> DataFrame:
        sums = beside.groupBy("word", side).agg(F.sum("n").alias("n")).groupBy("word").agg(
            F.sum("n").alias("all"), F.sum(F.col("n") * F.log("n")).alias("logs")
        )
        return sums.select("word", (F.log("all") - F.col("logs") / F.col("all")).alias(f"{side}_entropy"))

    return firm.join(neighbours("left"), "word").join(neighbours("right"), "word").filter(
        (F.col("left_entropy") >= entropy) & (F.col("right_entropy") >= entropy)
    )


def place_suggestions(unmapped: DataFrame, places: DataFrame, suffix: str = "市") -> DataFrame:
    """Places whose name is the same as that of an unmapped city, or one character away; only the nearest.

    Two names at most one edit apart are equal after taking at most one character
    from each. So the names are joined on what is left of them, not with all places.
    """
    def shortened(name: str):
        at = F.sequence(F.lit(1), F.length(name))
        without = F.transform(at, lambda k: F.concat(F.col(name).substr(F.lit(1), k - 1), F.col(name).substr(k + 1, F.length(name))))
        return F.explode(F.array_distinct(F.concat(F.array(name), without))).alias("rest")

    names = unmapped.select("city", "total", F.concat(norm_city(F.col("city")), F.lit(suffix)).alias("name")).filter(F.col("name").isNotNull())
    known = places.select("place").filter(F.col("place") != "").distinct()
    near = names.select("*", shortened("name")).join(known.select("place", shortened("place")), "rest").select(
        "city", "total", "place", F.levenshtein("name", "place").alias("distance")
    ).filter(F.col("distance") <= 1).distinct()
    nearest = near.groupBy("city").agg(F.min("distance").alias("distance"))
    return near.join(nearest, ["city", "distance"]).select("city", "total", "place", "distance")
