"""Log probabilities of texts under a maximum-entropy language model.

The probability of a word is that of its class after the two words before it,
times that of the word within its class. Short words and the endings of longer
ones, called shapes here, decide the class: the commonest shapes have classes of
their own, the others share the rest. A word never seen thus has a class too.

Classes are predicted by a softmax over hashed features: the class before (bigram),
the one before that (skip) and both together (trigram). Training texts are reduced
to counts of classes after each pair of classes, whose number is bounded. Each round
sums the expected feature counts over these in parallel and moves the weights towards
the observed ones. Within a class the word itself is the only feature, for which the
best softmax is known: its share of the class, with one added to each count.

All training texts are used. Counts of the commonest words go to every task; those
of all others, whose number grows with the texts, are joined to the words that need them.

Defined results: null and empty texts consist of the end of the text alone; repeated
rows are scored once each; without training texts all classes are equally likely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import log, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homescope.llm.wordarrays import Words, mix, split_words, text_chunks
from homescope.session import Scratch

# Words of at most SHORT bytes have a shape of their own, others that of their last ENDING bytes.
SHORT, ENDING = 3, 2
SHAPES = 1 << 16
# By length, up to SHORT + 1: the bits of the last three bytes that count, and one that tells long words from short ones.
_KEPT_BITS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, (1 << 8 * ENDING) - 1], dtype=np.uint32)
_LONG_BIT = np.array([0, 0, 0, 0, 1 << 24], dtype=np.uint32)
# The end of a text as a word and as a shape; its class is 0, which also stands before a text.
END_WORD, END_SHAPE = np.uint64(0), SHAPES - 1

CLASSES = 256
OWN_CLASSES = 192
CONTEXTS = CLASSES * CLASSES
BUCKETS = 4_096
ROUNDS = 6
# Tasks that sum feature counts; the session adds up one table of at most BUCKETS x CLASSES numbers from each.
LEARNERS = 4
# Words whose counts every task knows.
COMMON_WORDS = 65_536


def shapes(words: Words) -> np.ndarray:
    """The shape of each word, below ``END_SHAPE``."""
    size = np.minimum(words.end - words.start, SHORT + 1)
    last = [words.buf[np.maximum(words.end - k, 0)].astype(np.uint32) << np.uint32(8 * (k - 1)) for k in range(1, SHORT + 1)]
    number = (last[0] | last[1] | last[2]) & _KEPT_BITS[size] | _LONG_BIT[size]
    return np.minimum(number * np.uint32(0x9E3779B1) >> np.uint32(16), END_SHAPE - 1).astype(np.int32)


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and shapes of the words of all texts, each text closed by its end, and the tokens of each text."""
    words = split_words(texts)
    count = words.counts()
    ends = np.cumsum(count)
    return np.insert(words.hash, ends, END_WORD), np.insert(shapes(words), ends, END_SHAPE), count + 1


def _over_texts(of_texts: Callable[[list[str | None], pa.RecordBatch], pa.RecordBatch]):
    """A task that cuts its batches into chunks of a bounded size; the text is the first column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, texts in text_chunks(batch.column(0)):
                yield of_texts(texts, batch.slice(begin, end - begin))

    return run


def _count_words(texts: list[str | None], _: pa.RecordBatch) -> pa.RecordBatch:
    word, shape, _ = _tokens(texts)
    distinct, first, n = np.unique(word, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(distinct.view(np.int64)), pa.array(shape[first].astype(np.int32)), pa.array(n)], names=["word", "shape", "n"]
    )


def contexts(classes: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The two classes before each token as one number; ``count`` holds the tokens of each text."""
    before = np.concatenate([[0], classes[:-1]])
    skipped = np.concatenate([[0], before[:-1]])
    skipped[np.cumsum(count) - count] = 0
    return before * CLASSES + skipped


def _count_classes(class_of: np.ndarray):
    def of_texts(texts: list[str | None], _: pa.RecordBatch) -> pa.RecordBatch:
        _, shape, count = _tokens(texts)
        classes = class_of[shape]
        events, n = np.unique((contexts(classes, count) * CLASSES + classes).astype(np.uint32), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array((events // CLASSES).astype(np.int32)), pa.array((events % CLASSES).astype(np.int32)), pa.array(n)],
            names=["context", "class", "n"],
        )

    return of_texts


def features(context: np.ndarray) -> np.ndarray:
    """(3, contexts): buckets of the bigram, skip and trigram feature of each context."""
    before, skipped = context // CLASSES, context % CLASSES
    numbers = np.stack([before, CLASSES + skipped, 2 * CLASSES + context]).astype(np.uint64)
    return (mix(numbers + np.uint64(1)) % np.uint64(BUCKETS)).astype(np.int64)


@dataclass
class ClassModel:
    """Weights of the softmax over classes: one for each class, and one for each bucket and class."""

    bias: np.ndarray
    weights: np.ndarray

    def log_probabilities(self, context: np.ndarray) -> np.ndarray:
        """(contexts, classes): natural logarithms."""
        score = self.bias + self.weights[features(context)].sum(0)
        score -= score.max(1, keepdims=True)
        return score - np.log(np.exp(score).sum(1, keepdims=True))


def _feature_counts(model: ClassModel | None):
    """Counts of each class with each feature: those expected by ``model``, or without one those observed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS, CLASSES), dtype=np.float32)
        for batch in batches:
            context, seen = batch.column("context").to_numpy(), batch.column("seen")
            for at in range(0, len(context), 1_000):
                some, part = context[at:at + 1_000].astype(np.int64), seen.slice(at, 1_000)
                pairs = part.flatten()
                n = np.zeros((len(some), CLASSES), dtype=np.float32)
                n[np.repeat(np.arange(len(some)), part.value_lengths().to_numpy()), pairs.field("class").to_numpy()] = pairs.field("n").to_numpy()
                if model:
                    n = np.exp(model.log_probabilities(some)) * n.sum(1, keepdims=True)
                for bucket in features(some):
                    np.add.at(total, bucket, n)
        used = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_pylist([{"buckets": used.astype(np.int32).tobytes(), "counts": total[used].tobytes()}])

    return run


def learn_classes(events: DataFrame, share: np.ndarray, rounds: int = ROUNDS) -> ClassModel:
    """The class model for ``events``, (context, seen) with the count of each class after a context."""
    def total(model: ClassModel | None) -> np.ndarray:
        counts = np.zeros((BUCKETS, CLASSES), dtype=np.float32)
        for r in events.coalesce(LEARNERS).mapInArrow(_feature_counts(model), "buckets binary, counts binary").collect():
            counts[np.frombuffer(r["buckets"], np.int32)] += np.frombuffer(r["counts"], np.float32).reshape(-1, CLASSES)
        return counts

    model = ClassModel(np.log(share).astype(np.float32), np.zeros((BUCKETS, CLASSES), dtype=np.float32))
    observed = total(None)
    for _ in range(rounds):
        expected = total(model)
        # The gradient, scaled by how many events it rests on; a few events hardly move a weight.
        model = ClassModel(model.bias, model.weights + (observed - expected) / (observed + expected + 4))
    return model


@dataclass
class Scorer:
    """What every task needs to score texts; ``common`` is sorted and ends with a value that is no word."""

    class_of: np.ndarray
    model: ClassModel
    log_within: np.ndarray
    common: np.ndarray
    log_count: np.ndarray

    def __post_init__(self) -> None:
        self._feature = features(np.arange(CONTEXTS))
        self._norm = np.full(CONTEXTS, np.nan)

    def _class_scores(self, context: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Natural logarithm of each class after its context; a context's norm is computed once."""
        new = np.unique(context[np.isnan(self._norm[context])])
        for at in range(0, len(new), 1_000):
            some = new[at:at + 1_000]
            # Any class gives the norm: the difference between its score and its log probability.
            score = self.model.bias[0] + self.model.weights[self._feature[:, some], 0].sum(0)
            self._norm[some] = score - self.model.log_probabilities(some)[:, 0]
        return self.model.bias[classes] + self.model.weights[self._feature[:, context], classes].sum(0) - self._norm[context]

    def __call__(self, texts: list[str | None], batch: pa.RecordBatch) -> pa.RecordBatch:
        word, shape, count = _tokens(texts)
        classes = self.class_of[shape]
        score = self._class_scores(contexts(classes, count), classes) / log(10) - self.log_within[classes]
        at = np.searchsorted(self.common, word)
        known = self.common[at] == word
        first = np.cumsum(count) - count
        rare = np.add.reduceat(~known, first, dtype=np.int64)
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("held_out"), pa.array(count), pa.array(count - rare),
            pa.array(np.add.reduceat(np.where(known, self.log_count[at], 0.0), first)), pa.array(np.add.reduceat(score, first)),
            pa.ListArray.from_arrays(pa.array(np.cumsum([0, *rare]).astype(np.int32)), pa.array(word[~known].view(np.int64))),
        ], names=["doc_id", "held_out", "n_tokens", "n_common", "log_counts", "class_score", "rare"])


def _classes(by_shape: np.ndarray) -> np.ndarray:
    """Class of each shape, given how often it occurs."""
    order = np.argsort(-by_shape, kind="stable")
    order = np.concatenate([[END_SHAPE], order[order != END_SHAPE]])
    class_of = (OWN_CLASSES + mix(np.arange(SHAPES, dtype=np.uint64)) % np.uint64(CLASSES - OWN_CLASSES)).astype(np.int64)
    class_of[order[:OWN_CLASSES]] = np.arange(OWN_CLASSES)
    return class_of


def _commonest(words: DataFrame, most: int) -> DataFrame:
    """(word, n) of at most ``most`` words: as many steps of n, from the highest down, as that allows."""
    step = F.floor(4 * F.log2("n"))
    lowest = 4 * 64
    for r in words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # at most 4 * 63 rows
        most -= r["count"]
        if most < 0:
            break
        lowest = r["step"]
    return words.filter(step >= lowest).select("word", "n")


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for each document.

    The model learns from the documents where ``held_out`` is false. ``n_known``
    counts the tokens that occur in them. Scores are base-10 logarithms of the
    text's probability: ``base_score`` by word counts alone, ``score`` by the model.
    """
    scratch = Scratch(docs.sparkSession, "text-probability")
    rows = docs.select(F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("doc_id"), held_out.alias("held_out"))
    training = rows.filter(~F.col("held_out")).select("text")

    words = scratch.store(training.mapInArrow(_over_texts(_count_words), "word long, shape int, n long").groupBy("word").agg(
        F.min("shape").alias("shape"), F.sum("n").alias("n")
    ))
    tokens_of, words_of = np.zeros(SHAPES), np.zeros(SHAPES)
    by_shape = words.groupBy("shape").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()  # at most SHAPES rows
    tokens_of[by_shape["shape"].to_numpy()], words_of[by_shape["shape"].to_numpy()] = by_shape["n"].to_numpy(), by_shape["words"].to_numpy()
    class_of = _classes(tokens_of)
    in_class = np.bincount(class_of, weights=tokens_of, minlength=CLASSES)
    different = np.bincount(class_of, weights=words_of, minlength=CLASSES)
    train_tokens, vocabulary = int(tokens_of.sum()), int(words_of.sum())

    counted = training.mapInArrow(_over_texts(_count_classes(class_of)), "context int, class int, n long")
    events = scratch.store(counted.groupBy("context", "class").agg(F.sum("n").alias("n")).groupBy("context").agg(
        F.collect_list(F.struct("class", "n")).alias("seen")  # at most CLASSES entries
    ))
    model = learn_classes(events, (in_class + 1) / (train_tokens + CLASSES))

    common = _commonest(words, COMMON_WORDS).toArrow()
    hashes, counts = common["word"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(hashes)
    scorer = Scorer(
        class_of, model, np.log10(in_class + different + 1),
        np.append(hashes[order], np.uint64(2**64 - 1)), np.log10(np.append(counts[order], 0) + 1),
    )
    scored = scratch.store(rows.mapInArrow(
        _over_texts(scorer),
        "doc_id long, held_out boolean, n_tokens long, n_common long, log_counts double, class_score double, rare array<long>",
    ).withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("word")).join(words.select("word", "n"), "word").groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("log_rare")
    )
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log10(train_tokens + vocabulary + 1)).alias("base_score"),
        (log_counts + F.col("class_score")).alias("score"),
    )
