"""Text quality from a document's own signs and from the record of its site.

A classifier on simple signs of junk (symbols, shouting, repeated words) gives
each document a probability of being good. A site, and a section of a site, get
a posterior share of good documents: their own mean, shrunk towards the level
above by a strength estimated from how much groups differ. Sparse sections so
follow their site, and sparse sites the whole collection. A document's odds are
its own evidence times the odds of its section relative to the whole. The record
of its site and section is that of the other documents there, so that its own
evidence counts once.

Defined results: a null or empty text has neutral signs of its own and is judged by its
size and site; null sites and sections form groups of their own; repeated rows
get equal scores; without usable labels nothing is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homescope.llm.labelled import SAMPLE_ROWS, training_rows
from homescope.llm.logistic import fit_logistic, sigmoid
from homescope.llm.wordarrays import chunks, split_words
from homescope.session import Scratch

KEEP_FROM = 0.5
SIGNS = ["symbols", "capitals", "digits", "repeats", "variety", "word_length", "words"]

_SYMBOL, _CAPITAL, _DIGIT = (np.isin(np.arange(256), list(s)).astype(np.int64) for s in (
    b"!#$%&*+/<=>@\\^_`{|}~", bytes(range(65, 91)), b"0123456789"
))


def signs(texts: list[str | None]) -> np.ndarray:
    """One row of ``SIGNS`` for each text."""
    w = split_words(texts, lower=False)
    n = len(texts)
    count = w.counts()
    size = np.bincount(w.text, weights=w.end - w.start, minlength=n)
    # Every byte of a text's words belongs to it; separators add to no class.
    first = np.searchsorted(w.text, np.arange(n + 1))
    ends = np.append(w.start, len(w.buf))[first]
    per = lambda table: np.diff(np.cumsum(np.append(0, table[w.buf]))[ends])
    same = np.zeros(len(w.hash), dtype=np.int64)
    same[1:] = (w.hash[1:] == w.hash[:-1]) & (w.text[1:] == w.text[:-1])
    order = np.lexsort((w.hash, w.text))
    new = np.ones(len(order), dtype=np.int64)
    new[1:] = (w.hash[order][1:] != w.hash[order][:-1]) | (w.text[order][1:] != w.text[order][:-1])
    distinct = np.bincount(w.text[order], weights=new, minlength=n)
    some, letters = np.maximum(count, 1), np.maximum(size, 1)
    return np.column_stack([
        np.sqrt(per(_SYMBOL) / letters), per(_CAPITAL) / letters, per(_DIGIT) / letters,
        np.bincount(w.text, weights=same, minlength=n) / some,
        # Share of distinct words, less what length alone takes away.
        np.where(count > 0, np.log(np.maximum(distinct, 1)) / np.log(some + 1), 1), size / some, np.log1p(count),
    ])


def _with_signs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for begin, end in chunks(texts):
            rest = batch.iloc[begin:end].drop(columns="text").reset_index(drop=True)
            yield pd.concat([rest, pd.DataFrame(signs(texts[begin:end]), columns=SIGNS)], axis=1)


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame) -> float:
    """How many documents the level above counts for in groups with ``n`` documents, ``good`` of them, below a share ``above``.

    It is the variance within groups over the variance between them (method of
    moments); equal groups are pulled all the way.
    """
    gap = F.col("good") / F.col("n") - F.col("above")
    within = F.col("above") * (1 - F.col("above"))
    m = groups.agg(F.sum(F.col("n") * gap * gap).alias("spread"), F.sum(within).alias("chance"),
                   F.sum(F.col("n") * within).alias("within"), F.sum("n").alias("n")).first()
    between = max(((m["spread"] or 0) - (m["chance"] or 0)) / (m["n"] or 1), 1e-6)
    return max((m["within"] or 0) / (m["n"] or 1) / between, 1.0)


def _shrunk(good: Column, n: Column, above: Column, strength: float) -> Column:
    return (good + strength * above) / (n + strength)


def score_quality(
    docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang", sample: int = SAMPLE_ROWS
) -> DataFrame:
    """(doc_id, evidence, site_share, section_share, score, keep) for each document."""
    scratch = Scratch(docs.sparkSession, "quality")
    known = training_rows(docs, labels, "quality", ["text"], sample).mapInPandas(
        _with_signs, "y double, " + ", ".join(f"{s} double" for s in SIGNS)
    ).toPandas()  # at most ``sample`` rows
    weights = np.append(np.zeros(len(SIGNS)), 4.0)
    if known["y"].nunique() > 1:
        weights = fit_logistic(known[SIGNS].to_numpy(), (known["y"] > 0).to_numpy(dtype=float))

    def evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _with_signs(batches):
            p = sigmoid(rows[SIGNS].to_numpy() @ weights[:-1] + weights[-1])
            yield rows[["doc_id", "site", "section"]].assign(evidence=np.clip(p, 1e-6, 1 - 1e-6))

    judged = scratch.store(docs.select(
        "doc_id", F.col(site).cast("string").alias("site"), F.col(section).cast("string").alias("section"), "text"
    ).mapInPandas(evidence, "doc_id long, site string, section string, evidence double"))

    sections = scratch.store(judged.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("evidence").alias("good")))
    whole = sections.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    sites = scratch.store(sections.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_good")))
    of_sites = _strength(sites.select(F.col("site_n").alias("n"), F.col("site_good").alias("good"), F.lit(whole).alias("above")))
    parts = scratch.store(sections.alias("p").join(sites.alias("s"), F.col("p.site").eqNullSafe(F.col("s.site"))).select(
        "p.site", "section", "n", "good", "site_n", "site_good"
    ))
    of_sections = _strength(parts.withColumn("above", _shrunk(F.col("site_good"), F.col("site_n"), F.lit(whole), of_sites)))

    own = F.col("evidence")
    others = judged.alias("d").join(
        parts.alias("p"), F.col("d.site").eqNullSafe(F.col("p.site")) & F.col("d.section").eqNullSafe(F.col("p.section"))
    ).withColumn("site_share", _shrunk(F.col("site_good") - own, F.col("site_n") - 1, F.lit(whole), of_sites)).withColumn(
        "section_share", _shrunk(F.col("good") - own, F.col("n") - 1, F.col("site_share"), of_sections)
    )
    odds = _logit(own) + _logit(F.col("section_share")) - _logit(F.lit(whole))
    return others.select("doc_id", "evidence", "site_share", "section_share", (1 / (1 + F.exp(-odds))).alias("score")).withColumn(
        "keep", F.col("score") >= KEEP_FROM
    )
