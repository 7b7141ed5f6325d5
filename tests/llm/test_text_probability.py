"""Text probabilities: counts against a plain Python version, and the model on texts it did not learn from."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from homescope.llm import text_probability
from homescope.llm.jobs import text_scores
from homescope.llm.text_probability import CLASSES, CONTEXTS, contexts, score_texts
from tests.conftest import data_dir


def every_fifth():
    return F.col("doc_id") % 5 == 0


def made_up_texts() -> list[str | None]:
    """Sentences in which each word depends on the one before, and odd rows: null, empty, spaces only, new words, very long."""
    dice = random.Random(3)
    after = {"the": ["cat", "dog", "house"], "cat": ["sleeps", "runs"], "dog": ["runs", "barks"], "house": ["stands"]}
    texts: list[str | None] = []
    for _ in range(400):
        words = ["the"]
        for _ in range(dice.randint(1, 40)):
            words.append(dice.choice(after.get(words[-1], ["the"])))
        texts.append(" ".join(words))
    return [*texts, None, "", " \t\n", "THE Cat", "unheard of wörds 日本", texts[0], "the cat runs " * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra", 1.5) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, score double").repartition(3)


@pytest.mark.parametrize("common", [text_probability.COMMON_WORDS, 3])
def test_counts_equal_plain_version(docs, monkeypatch, common):
    monkeypatch.setattr(text_probability, "COMMON_WORDS", common)
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in made_up_texts()]
    seen = Counter(w for i, words in enumerate(tokens) if i % 5 for w in words)
    n, v = sum(seen.values()), len(seen)
    rows = {r["doc_id"]: r for r in score_texts(docs, every_fifth()).collect()}
    assert len(rows) == len(tokens)
    for i, words in enumerate(tokens):
        r = rows[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (i % 5 == 0, len(words), sum(w in seen for w in words), n)
        assert r["base_score"] == pytest.approx(sum(log10((seen[w] + 1) / (n + v + 1)) for w in words))
        assert r["score"] < 0


def test_order_of_words_counts(spark, docs):
    dice = random.Random(4)
    texts = [t for t in made_up_texts()[:400:5]]
    shuffled = [" ".join(dice.sample(t.split(), len(t.split()))) for t in texts]
    tests = spark.createDataFrame([(5 * i, t, "", 0.0) for i, t in enumerate(texts + shuffled, 1000)], docs.schema)
    rows = {r["doc_id"] // 5 - 1000: r for r in score_texts(docs.union(tests), every_fifth()).collect() if r["doc_id"] >= 5000}
    real, mixed = (sum(rows[i + k]["score"] for i in range(len(texts))) for k in (0, len(texts)))
    assert real > 0.7 * mixed and real > 0.6 * sum(rows[i]["base_score"] for i in range(len(texts)))


def test_without_training_texts(spark, docs):
    rows = score_texts(docs.filter("doc_id < 3"), F.lit(True)).collect()
    assert len(rows) == 3 and all(r["train_tokens"] == r["n_known"] == r["base_score"] == 0 and r["score"] < 0 for r in rows)
    assert score_texts(docs.limit(0), every_fifth()).count() == 0


def test_contexts_stay_within_a_text():
    # Three texts of 1, 3 and 2 tokens; 0 is the class of an end.
    assert contexts(np.array([0, 5, 6, 0, 7, 0]), np.array([1, 3, 2])).tolist() == [0, 0, 5 * CLASSES, 6 * CLASSES + 5, 0, 7 * CLASSES]


def test_class_probabilities_add_up_to_one():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(text_probability.BUCKETS, CLASSES)).astype(np.float32)
    model = text_probability.ClassModel(rng.normal(size=CLASSES).astype(np.float32), weights)
    assert np.exp(model.log_probabilities(rng.integers(0, CONTEXTS, 50))).sum(1) == pytest.approx(1, abs=1e-5)


def test_new_documents_are_likelier_than_by_counts(spark):
    rows = text_scores(spark, data_dir("sf0.1")).filter("held_out").toPandas()
    assert rows["doc_id"].map(lambda i: zlib.crc32(str(i).encode()) % 7 == 2).all()
    # Ten to the power of 0.3 is a factor of two for each token.
    assert (rows["score"].sum() - rows["base_score"].sum()) / rows["n_tokens"].sum() > 0.3
