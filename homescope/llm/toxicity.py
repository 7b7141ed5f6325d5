"""Toxicity of texts by a weighted lexicon.

The lexicon holds beginnings of words with a weight: how much likelier a toxic
document contains a word that begins so. Exception phrases are two words of which
the first is in the lexicon, though clean documents contain both together no less
often than toxic ones. Both are learned from labelled documents. All entries are
found in one pass over a text (Aho-Corasick), after letters that only look different
and digits standing for letters have been folded. The longest entry at a word
counts, so an exception phrase, with weight zero, switches its first word off.
The sum of the weights and the sum for each hundred words give the score.

Defined results: null and empty texts get the score of a text without any match;
repeated rows get equal scores; without usable labels the lexicon is empty, and all
texts get the score of the default calibration.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from homescope.llm.labelled import SAMPLE_ROWS, held_out, training_rows
from homescope.llm.logistic import fit_logistic, sigmoid
from homescope.llm.wordarrays import text_chunks

THRESHOLD = 0.3
MOST_TERMS = 5_000
# A learned term is at least twenty times likelier in a toxic document.
LEAST_WEIGHT = math.log(20)
BEGINNINGS = range(3, 9)

# Clean documents that must contain an exception phrase.
LEAST_EXCEPTIONS = 3

# Letters of other scripts that look like Latin ones, then digits and signs used for letters.
_LOOKALIKES = dict(zip("авеікмнорсутхѕјԁɡαβεικνορτυχ", "abeikmhopcytxsjdgabeikvoptux"))
_STAND_INS = dict(zip("0134578@$", "oieastbas"))
_FOLD = str.maketrans(_LOOKALIKES | _STAND_INS | {c: " " for c in "\t\n\r\x0b\x0c!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~«»“”„’‘…–—"}
                      | {c: None for c in "­​‌‍⁠﻿"})
DEFAULT_CALIBRATION = (1.0, 0.1, -4.0)


def fold(text: str | None) -> str:
    """Lower-case text with lookalikes folded; each word has one space before it."""
    return " ".join(["", *(text or "").lower().translate(_FOLD).split()])


def _beginnings(word: str) -> set[str]:
    return {word[:k] for k in BEGINNINGS if len(word) >= k}


def _counted(terms_of: Callable[[list[str]], Iterable[str]]):
    """Numbers of toxic and clean documents that contain each term of a batch."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, y in zip(batch["text"], batch["y"]):
                (toxic if y > 0 else clean).update(set(terms_of(fold(text).split())))
        terms = list(toxic.keys() | clean.keys())
        yield pd.DataFrame({"term": pd.Series(terms, dtype=object), "toxic": [toxic[t] for t in terms], "clean": [clean[t] for t in terms]})

    return run


def _term_counts(rows: DataFrame, terms_of: Callable[[list[str]], Iterable[str]]) -> DataFrame:
    counts = rows.mapInPandas(_counted(terms_of), "term string, toxic long, clean long")
    return counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_lexicon(rows: DataFrame, most: int = MOST_TERMS) -> dict[str, float]:
    """Weights of word beginnings from labelled texts (text, y), and exception phrases with weight zero; at most ``most`` of each."""
    totals = rows.agg(F.sum("y").alias("toxic"), F.count("*").alias("all")).first()
    toxic_docs = float(totals["toxic"] or 0)
    clean_docs = totals["all"] - toxic_docs
    if not toxic_docs or not clean_docs:
        return {}
    toxic, clean, share = F.col("toxic"), F.col("clean"), toxic_docs / totals["all"]
    seen = toxic + clean
    # Likelihood ratio statistic of the term against the share of toxic documents.
    surprise = 2 * (toxic * F.log(toxic / (seen * share)) + F.when(clean > 0, clean * F.log(clean / (seen * (1 - share)))).otherwise(0))
    counts = _term_counts(rows, lambda words: set().union(*map(_beginnings, set(words)))).filter(seen >= 3)
    counts = counts.select(
        "term", "toxic", "clean", (F.log((toxic + 0.5) / (toxic_docs + 1)) - F.log((clean + 0.5) / (clean_docs + 1))).alias("weight"),
        F.when(toxic > 0, surprise).otherwise(0).alias("surprise"),
    ).persist()
    # So many terms are tested that some stand out by chance; ask for more than the best of those.
    least = 2 * math.log(max(counts.count(), 2))
    best = counts.filter((F.col("weight") > LEAST_WEIGHT) & (F.col("surprise") > least)).orderBy(F.desc("surprise"), "term").limit(most)
    learned = _without_vague({r["term"]: r for r in best.collect()})
    counts.unpersist()
    exceptions = _term_counts(rows, lambda words: _phrases(words, learned)).filter(
        (clean >= LEAST_EXCEPTIONS) & ((toxic + 0.5) / (toxic_docs + 1) <= (clean + 0.5) / (clean_docs + 1))
    )
    return learned | {r["term"]: 0.0 for r in exceptions.orderBy(F.desc("clean"), "term").limit(most).collect()}


def _phrases(words: list[str], lexicon: dict[str, float]) -> Iterator[str]:
    """Each word that the lexicon knows, with the word after it."""
    return (f"{first} {second}" for first, second in zip(words, words[1:]) if not lexicon.keys().isdisjoint(_beginnings(first)))


def _without_vague(terms: dict[str, Row]) -> dict[str, float]:
    """Weights of the terms, less those that a longer term explains: nearly all toxic documents and fewer clean ones."""
    vague = {
        term[:k] for term, r in terms.items() for k in range(min(BEGINNINGS), len(term))
        if term[:k] in terms and r["toxic"] >= 0.9 * terms[term[:k]]["toxic"] and r["clean"] < terms[term[:k]]["clean"]
    }
    return {term: r["weight"] for term, r in terms.items() if term not in vague}


def automaton(lexicon: dict[str, float]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    # An automaton needs an entry; no folded text holds this one.
    found.add_word("\n", 0.0)
    for term, weight in lexicon.items():
        found.add_word(fold(term), weight)
    found.make_automaton()
    return found


def _evidence(texts: Sequence[str | None], lexicon: ahocorasick.Automaton) -> np.ndarray:
    """Sum of weights, and sum for each hundred words, both on a log scale."""
    out = np.zeros((len(texts), 2))
    for i, text in enumerate(texts):
        folded = fold(text)
        total = sum(w for _, w in lexicon.iter_long(folded))
        out[i] = total, 100 * total / (folded.count(" ") + 20)
    return np.log1p(out)


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each document; held-out ids are never learned from."""
    rows = training_rows(docs, labels, "toxic", ["text"], sample)
    lexicon = learn_lexicon(rows)

    def evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = automaton(lexicon)
        for batch in batches:
            x = _evidence(batch["text"], terms)
            yield pd.DataFrame({"total": x[:, 0], "density": x[:, 1], "y": batch["y"]})

    known = rows.mapInPandas(evidence, "total double, density double, y double").toPandas()  # at most ``sample`` rows
    weights = np.array(DEFAULT_CALIBRATION)
    if known["y"].nunique() > 1:
        weights = fit_logistic(known[["total", "density"]].to_numpy(), (known["y"] > 0).to_numpy(dtype=float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = automaton(lexicon)
        for batch in batches:
            for begin, end, texts in text_chunks(batch.column("text")):
                p = sigmoid(_evidence(texts, terms) @ weights[:-1] + weights[-1])
                rows = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["held_out"], pa.array(p), pa.array((p >= THRESHOLD).astype(np.int32))],
                    names=["doc_id", "held_out", "score", "predicted"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out().alias("held_out")).mapInArrow(
        score, "doc_id long, held_out boolean, score double, predicted int"
    )
