"""Document operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import product
from math import log

import numpy as np
import pytest

import corpus_pipeline
from homescope.llm.histogram_packing import nonnegative_least_squares, plan
from homescope.llm.packing import WINDOW, pack_documents
from homescope.llm.piece_tokens import PieceModel, PieceTokens, encode_documents
from homescope.llm.sharding import assign_shards, best_fit_decreasing, fewest_bytes
from homescope.llm.similar_documents import similar_groups
from homescope.llm.site_quality import score_quality
from homescope.llm.toxicity import THRESHOLD, automaton, fold, learn_lexicon, score_toxicity
from homescope.llm.word_tokens import WordTokens
from homescope.session import materialize
from tests.conftest import data_dir

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def made_up_texts() -> list[str | None]:
    """Random prose with exact and near copies, and odd rows: null, empty, spaces only, one word, very long."""
    dice = random.Random(7)
    words = ["".join(dice.choices("abcdefgh", k=dice.randint(1, 6))) for _ in range(400)]
    texts: list[str | None] = [" ".join(dice.choices(words, k=dice.randint(3, 150))) for _ in range(60)]
    for t in texts[:25]:
        parts = t.split()
        for _ in range(3):
            copy = list(parts)
            for _ in range(dice.randint(0, 2)):
                copy[dice.randrange(len(copy))] = dice.choice(words)
            texts.append("\t".join(copy).upper() if dice.random() < 0.3 else "  ".join(copy))
    return [*texts, None, "", " \n", "one", "one", "ONE two", "é ü 日本 x\x00y", " ".join(dice.choices(words, k=60_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}", "extra") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, component_id string").repartition(3)


def expected_groups(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_similar_groups_equal_all_pairs(docs):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(docs).collect()}
    assert got == expected_groups(made_up_texts())


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [similar_groups(none), assign_shards(none), score_toxicity(none, labels), score_quality(none, labels)]
    if TOKENIZERS:
        results += [pack_documents(none, f"{TOKENIZERS}/word_bpe_49k.json"), encode_documents(none, f"{TOKENIZERS}/piece_bpe_32k.model")]
    assert [r.count() for r in results] == [0] * len(results)


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_packing_keeps_every_id_once(docs):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    encode = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, path).collect():
        pieces[r["doc_id"]].append((r["start"], bytes(r["ids"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(made_up_texts()):
        want = [*encode.encode(text or "", add_special_tokens=False).ids, 2]
        assert b"".join(p for _, p in sorted(pieces[i])) == np.array(want, dtype="<u4").tobytes()
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= WINDOW
    assert sum(sum(n for _, n in p) < WINDOW for p in sequences.values()) <= 1


def test_plan_uses_each_length_as_often_as_it_occurs():
    histogram = np.random.default_rng(3).integers(0, 500, 64)
    histogram[0] = 0
    used = np.zeros(64, dtype=int)
    for p in plan(histogram, 64):
        assert sum(p.lengths) <= 64
        np.add.at(used, list(p.lengths), p.repeats)
    assert (used == histogram).all()


def test_least_squares_is_nonnegative_and_optimal():
    rng = np.random.default_rng(5)
    a, b = rng.random((12, 20)), rng.random(12)
    x = nonnegative_least_squares(a, b)
    slope = a.T @ (a @ x - b)
    assert (x >= 0).all() and (slope > -1e-6).all() and np.abs(slope[x > 0]).max() < 1e-6


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_piece_ids_equal_the_library(docs):
    import sentencepiece

    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = made_up_texts()
    for r in encode_documents(docs, path).collect():
        assert r["ids"] == library.encode(texts[r["doc_id"]] or "") and r["exact"]


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_long_words_have_the_library_ids():
    import sentencepiece

    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    library, model, dice = sentencepiece.SentencePieceProcessor(model_file=path), PieceModel(path), random.Random(3)
    parts = ["a", "b", "th", "er", "日", "本", "é", "0", "--", "ing", "  "]
    texts = [" " * 100_000, "a" * 100_000, "".join(dice.choices(parts[:-1], k=50_000))]
    texts += ["".join(dice.choices(parts, weights=[9] * 10 + [0.1], k=dice.randint(60, 500))) for _ in range(200)]
    ids, count = PieceTokens(model).encode(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(count)[:-1])] == library.encode(texts)


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_forgotten_words_are_encoded_again():
    tokens, model = WordTokens(f"{TOKENIZERS}/word_bpe_49k.json"), WordTokens(f"{TOKENIZERS}/word_bpe_49k.json")
    tokens._most = 40
    texts = [f"the house {i} of number{i % 7} and {'x' * (i % 30)}" for i in range(300)]
    for at in range(0, 300, 10):
        some = texts[at:at + 10] + texts[:3]
        assert [x.tolist() for x in tokens.encode(some)] == [x.tolist() for x in model.encode(some)]
        assert len(tokens._hash) < 80


def naive_best_fit(sizes: list[int], capacity: int) -> list[int]:
    room, bins = [], []
    for size in sizes:
        fits = [(left, k) for k, left in enumerate(room) if left >= size]
        k = min(fits)[1] if fits else len(room)
        room = room if fits else [*room, capacity]
        room[k] -= size
        bins.append(k)
    return bins


def test_best_fit_equals_a_full_scan_and_is_near_the_optimum():
    dice = random.Random(6)
    for _ in range(60):
        sizes = sorted((dice.randint(1, 60) for _ in range(40)), reverse=True)
        assert best_fit_decreasing(sizes, 97) == naive_best_fit(sizes, 97)
        few = sizes[::5]
        fullest = lambda bins: max(sum(s for s, b in zip(few, bins) if b == k) for k in range(3))
        # 1.22 is the proven bound of searching for the smallest capacity this way.
        assert fullest(fewest_bytes(few, 3)) <= 1.22 * min(map(fullest, product(range(3), repeat=len(few))))


def test_shards_are_even_and_numbered(docs):
    texts = made_up_texts()[:-1]
    rows = assign_shards(docs.filter(f"doc_id < {len(texts)}"), shards=4).collect()
    bytes_of, slots, shard_of = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert r["size"] == len(data) + 8 and r["text_crc32"] == zlib.crc32(data)
        bytes_of[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        shard_of[data].add(r["shard"])
    assert len(rows) == len(texts) and max(bytes_of.values()) < 1.05 * min(bytes_of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in shard_of.values())


def test_lexicon_folds_lookalikes_and_skips_exceptions():
    terms = automaton({"idiot": 3.0, "trash": 3.0, "trash can": 0.0})
    weigh = lambda text: sum(w for _, w in terms.iter_long(fold(text)))
    # Insults written with digits and Cyrillic letters, made up for the test.
    assert weigh("You 1D10T!") == 3 and weigh("іdіоt, trash") == 6
    assert weigh("put it in the trash can") == 0 and weigh("idyll") == 0


def test_lexicon_matches_equal_a_search_at_every_place():
    dice = random.Random(9)
    words = ["".join(dice.choices("abc", k=dice.randint(1, 5))) for _ in range(60)]
    lexicon = {w: len(w) + 0.5 for w in words[:15]} | {f"{a} {b}": 0.0 for a, b in zip(words, words[5:20])}
    terms = automaton(lexicon)
    for _ in range(300):
        text, at, total = fold(" ".join(dice.choices(words, k=30))), 0, 0.0
        while at < len(text):
            here = [t for t in lexicon if text.startswith(f" {t}", at)]
            longest = max(here, key=len, default="")
            total += lexicon.get(longest, 0)
            at += len(longest) + 1
        assert sum(w for _, w in terms.iter_long(text)) == total


def expected_shares(rows: list) -> dict[int, tuple[float, float]]:
    """Site and section share of each document, from the evidence of the others there."""
    n, good = Counter(), defaultdict(float)
    for r in rows:
        for group in ((), (r["source"],), (r["source"], r["lang"])):
            n[group] += 1
            good[group] += r["evidence"]
    whole = good[()] / n[()]

    def strength(size: int, above) -> float:
        groups = [(n[g], good[g] / n[g], above(g)) for g in n if len(g) == size]
        within = sum(k * a * (1 - a) for k, _, a in groups) / len(rows)
        between = (sum(k * (m - a) ** 2 for k, m, a in groups) - sum(a * (1 - a) for _, _, a in groups)) / len(rows)
        return max(within / max(between, 1e-6), 1.0)

    pulled = lambda total, k, above, by: (total + by * above) / (k + by)
    sites = strength(1, lambda g: whole)
    sections = strength(2, lambda g: pulled(good[g[:1]], n[g[:1]], whole, sites))
    out = {}
    for r in rows:
        site, section, own = (r["source"],), (r["source"], r["lang"]), r["evidence"]
        above = pulled(good[site] - own, n[site] - 1, whole, sites)
        out[r["doc_id"]] = above, pulled(good[section] - own, n[section] - 1, above, sections)
    return out


def test_site_record_leaves_out_the_document_itself(spark):
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").selectExpr("*", "1 as evidence", "2 as n", "3 as site")
    scored = score_quality(docs, labels).join(docs.select("doc_id", "source", "lang"), "doc_id").collect()
    want = expected_shares(scored)
    assert len(scored) == docs.count()
    assert all((r["site_share"], r["section_share"]) == pytest.approx(want[r["doc_id"]]) for r in scored)


def test_lexicon_and_exceptions_come_from_labels(spark):
    # Insults and their harmless uses, made up for the test.
    toxic = [f"you are a blorp number {i}" for i in range(60)] + ["blorp off now"] * 20
    clean = [f"a green blorp fish swims in lake {i}" for i in range(8)] + [f"nothing to see here {i}" for i in range(600)]
    rows = spark.createDataFrame([(t, 1.0) for t in toxic] + [(t, 0.0) for t in clean], "text string, y double")
    lexicon = learn_lexicon(rows)
    assert lexicon["blorp fish"] == 0 and any("blorp".startswith(t) and w > 2 for t, w in lexicon.items())
    has = lambda texts, term: sum(any(w.startswith(term) for w in fold(t).split()) for t in texts)
    share = lambda texts, term: (has(texts, term) + 0.5) / (len(texts) + 1)
    assert all(w == pytest.approx(log(share(toxic, t) / share(clean, t))) for t, w in lexicon.items() if w)
    weigh = lambda text: sum(w for _, w in automaton(lexicon).iter_long(fold(text)))
    assert weigh("what a BL0RP!") > 2 and weigh("a blorp fish") == 0
    assert learn_lexicon(rows.filter("y = 0")) == {} and list(automaton({}).iter_long(fold("blorp"))) == []


def test_scores_of_odd_texts(spark):
    folder = data_dir("sf0.01")
    labelled, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    rows = [(-1, None), (-2, ""), (-3, " \n"), (-4, "word " * 200_000), (-5, "word " * 200_000), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "null as lang", "null as source", "1 as score")
    both = labelled.select("doc_id", "text", "lang", "source").selectExpr("*", "1 as score").unionByName(docs)
    for scored in (score_toxicity(both, labels), score_quality(both, labels)):
        got = {r["doc_id"]: r["score"] for r in scored.filter("doc_id is null or doc_id < 0").collect()}
        assert set(got) == {i for i, _ in rows} and all(0 <= s <= 1 for s in got.values())
        assert got[-1] == got[-2] == got[-3] and got[-4] == got[-5]


def test_scores_on_held_out_rows(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    toxic = score_toxicity(docs, labels).join(labels, "doc_id").filter("held_out and toxic is not null").toPandas()
    assert ((toxic["score"] >= THRESHOLD) == (toxic["predicted"] == 1)).all()
    assert toxic[toxic["toxic"] == 1]["predicted"].mean() > 0.85 and toxic[toxic["toxic"] == 0]["predicted"].mean() < 0.02
    good = score_quality(docs, labels).join(labels, "doc_id").toPandas()
    assert good[good["quality"] == 1]["keep"].mean() > 0.99 and good[good["quality"] == 0]["keep"].mean() < 0.05


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_stages(spark, folder):
    path = data_dir(folder)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = materialize(stage(spark, docs, path))
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
    pieces = corpus_pipeline.run(spark, path)
    assert pieces.select("doc_id").distinct().count() == docs.count()
