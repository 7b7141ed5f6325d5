"""Documents that are near copies of each other, by an exact Jaccard join on word shingles.

Two documents are linked when the shingle sets of their whole texts have a
Jaccard similarity of at least ``percent`` / 100. The join finds every link
without comparing all pairs:

* Documents with equal sets form a class; one document stands for each class.
* A document takes part only if enough of its shingles occur elsewhere. This is
  decided on a prefix of each set in hash order: two linked sets share a known
  number of shingles inside their prefixes, so a document whose prefix holds
  fewer shared shingles has no partner. Most documents end here.
* The rest are joined on rare-first prefixes: shingles are ordered by the number
  of sets holding them, and linked sets share one of their rarest shingles.
* Length, positional and suffix filters drop pairs before they are compared. The
  suffix filter is a parity signature: the number of bits in which two
  signatures differ never exceeds the number of shingles in only one set.
* Each remaining pair is compared once on the full sets.

A large family of near copies would still give pairs with the square of its
size. So documents are first compared with one pivot for each prefix shingle,
and afterwards only pairs whose documents are not yet connected are looked at;
the groups that result are the same.

Defined results: a text without words has an empty set, is linked with nothing
and forms its own group; a text with fewer words than a shingle has its whole
word sequence as the only shingle; repeated rows are copies of each other. Rows
are told apart by their id, and a null id gives a null group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from homescope.llm.wordarrays import mix, shingles, split_words, text_chunks
from homescope.operators.graph import connected_components
from homescope.session import Scratch

SHINGLE_WORDS = 5
PERCENT = 80
SIGNATURE_WORDS = 16

_SIGNATURE = [f"s{k}" for k in range(SIGNATURE_WORDS)]


def _least_overlap(n, percent: int):
    """Shingles that a set of ``n`` has in common with any set it is linked with."""
    return -(-n * percent // 100)


def _spare(n):
    """Extra shared shingles asked for in a prefix; grows with the set, so that common passages are not enough."""
    return n // 10 + 1


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, sorted distinct shingle hashes of each text) for pieces of a batch."""
    for begin, end, part in text_chunks(texts):
        words = split_words(part)
        text, value = shingles(words, size)
        order = np.argsort(text, kind="stable")
        bounds = np.searchsorted(text[order], np.arange(1, end - begin))
        yield begin, [np.unique(part) for part in np.split(value[order], bounds)]


def _list_column(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _summaries(size: int, percent: int):
    """Per document: set size, 128-bit set identity, and the set's prefix in hash order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for begin, sets in _sets(texts, size):
                n = np.array([len(s) for s in sets], dtype=np.int64)
                keep = n - _least_overlap(n, percent) + _spare(n)
                yield pa.RecordBatch.from_arrays([
                    ids.slice(begin, len(sets)),
                    pa.array(n),
                    pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets]).view(np.int64)),
                    pa.array(np.array([mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) for s in sets]).view(np.int64)),
                    _list_column([s[:k] for s, k in zip(sets, keep)]),
                ], names=["doc", "n", "set_a", "set_b", "prefix"])

    return run


def _signature(s: np.ndarray) -> np.ndarray:
    bits = np.bincount((mix(s) % np.uint64(64 * SIGNATURE_WORDS)).astype(np.int64), minlength=64 * SIGNATURE_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for begin, sets in _sets(texts, size):
                marks = np.stack([_signature(s) for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(begin, len(sets)), pa.array([len(s) for s in sets], pa.int64()), _list_column(sets),
                     *(pa.array(np.ascontiguousarray(marks[:, k])) for k in range(SIGNATURE_WORDS))],
                    names=["doc", "n", "shingles", *_SIGNATURE],
                )

    return run


def _may_link(a: str, b: str, percent: int) -> Column:
    """Length, positional and suffix filters on two prefix entries of the same shingle."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    long_enough = F.least(n, m) * 100 >= F.greatest(n, m) * percent
    # Overlap o with 100 o >= percent (n + m - o).
    overlap = F.ceil((n + m) * percent / (100 + percent))
    rest = F.least(n - F.col(f"{a}.place"), m - F.col(f"{b}.place")) + 1
    apart = reduce(lambda x, y: x + y, [F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in _SIGNATURE])
    return long_enough & (rest >= overlap) & (apart <= n + m - 2 * overlap)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) whose full sets are similar enough."""
    one = sets.select(F.col("doc").alias("src"), F.col("shingles").alias("x"))
    two = sets.select(F.col("doc").alias("dst"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return pairs.join(one, "src").join(two, "dst").filter(
        common * 100 >= (F.size("x") + F.size("y") - common) * percent
    ).select("src", "dst")


def _candidates(summary: DataFrame, classes: DataFrame) -> DataFrame:
    """Class representatives with enough shared shingles in their prefixes to have a partner."""
    owners = summary.select(F.col("set_a").alias("owner"), F.explode("prefix").alias("shingle"))
    alone = owners.groupBy("shingle").agg(F.min("owner").alias("owner"), F.max("owner").alias("last")).filter(
        F.col("owner") == F.col("last")
    ).groupBy("owner").agg(F.count("*").alias("alone"))
    least, prefix = F.col("least"), F.col("prefix_size")
    return classes.join(alone, classes.set_a == alone.owner, "left").filter(
        prefix - F.coalesce("alone", F.lit(0)) >= F.floor(least / 10) + 1
    ).select("doc")


def _rare_first_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, doc, n, place) for the rarest shingles of each set that some other set holds too."""
    entries = sets.select("doc", "n", F.explode("shingles").alias("shingle"))
    shared = entries.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    mine = Window.partitionBy("doc")
    least = F.ceil(F.col("n") * percent / 100)
    # Shingles held by no other set come first in the order; they only take up places.
    return entries.join(shared, "shingle").select(
        "*", F.count("*").over(mine).alias("shared"), F.sum("holders").over(mine).alias("held"),
        F.row_number().over(mine.orderBy("holders", "shingle")).alias("nth"),
    ).withColumn("place", F.col("n") - F.col("shared") + F.col("nth")).filter(
        (F.col("shared") >= least) & (F.col("place") <= F.col("n") - least + 1)
    ).select("shingle", "doc", "n", "place", ((F.col("held") + F.col("n") - F.col("shared")) / F.col("n")).alias("common"))


def _links(entries: DataFrame, sets: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """Verified links that connect every group of similar documents."""
    spark = scratch.spark
    found = spark.createDataFrame([], "src long, dst long")
    group = None

    def grouped() -> DataFrame:
        if group is None:
            return entries.withColumn("group", F.col("doc"))
        return entries.join(group, "doc", "left").withColumn("group", F.coalesce("component", "doc")).drop("component")

    # The text that others were copied from shares more of its shingles than any copy; later pivots are random.
    for pivot in (F.struct(-F.col("common"), F.col("doc")), F.struct(F.xxhash64("doc").cast("double"), F.col("doc"))):
        now = grouped()
        pivots = now.groupBy("shingle").agg(
            F.min_by(F.struct("doc", "n", "place", "group", *_SIGNATURE), pivot).alias("p")
        ).select("shingle", "p.*")
        near = now.alias("a").join(pivots.alias("b"), "shingle").filter(
            (F.col("a.group") != F.col("b.group")) & _may_link("a", "b", percent)
        ).groupBy(F.col("a.doc").alias("src"), F.col("b.doc").alias("dst")).agg(F.count("*").alias("times"))
        best = near.groupBy("src").agg(F.max_by("dst", F.struct("times", "dst")).alias("dst"))
        found = scratch.store(found.unionByName(_verified(best, sets, percent)))
        group = scratch.store(connected_components(found).withColumnRenamed("vertex", "doc"))

    now = scratch.store(grouped())
    mixed = now.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("shingle")
    open_entries = now.join(mixed, "shingle")
    # Of linked sets, the smaller one shares a shingle of a shorter prefix: it has more in common with a larger set than with a smaller one.
    n = F.col("n")
    short = open_entries.filter(F.col("place") <= n - F.ceil(2 * percent * n / (100 + percent)) + 1)
    pairs = short.alias("a").join(open_entries.alias("b"), "shingle").filter(
        (F.struct("a.n", "a.doc") < F.struct("b.n", "b.doc")) & (F.col("a.group") != F.col("b.group")) & _may_link("a", "b", percent)
    ).select(F.col("a.doc").alias("src"), F.col("b.doc").alias("dst")).distinct()
    return found.unionByName(_verified(pairs, sets, percent))


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT, size: int = SHINGLE_WORDS
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs``.

    ``component_id`` is the smallest id reachable by links of at least
    ``percent`` / 100 Jaccard similarity, the document's own included.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "similar")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    summary = scratch.store(texts.mapInArrow(
        _summaries(size, percent), "doc long, n long, set_a long, set_b long, prefix array<long>"
    ))
    same = ["set_a", "set_b", "n"]
    classes = scratch.store(summary.filter("n > 0").groupBy(*same).agg(
        F.min("doc").alias("doc"), F.first(F.size("prefix")).alias("prefix_size")
    ).withColumn("least", F.ceil(F.col("n") * percent / 100)))
    chosen = scratch.store(_candidates(summary, classes))
    sets = scratch.store(texts.join(chosen.hint("shuffle_hash"), "doc", "left_semi").mapInArrow(
        _full_sets(size), "doc long, n long, shingles array<long>, " + ", ".join(f"{s} long" for s in _SIGNATURE)
    ))
    entries = scratch.store(_rare_first_prefixes(sets, percent).join(sets.select("doc", *_SIGNATURE), "doc"))
    groups = connected_components(_links(entries, sets, scratch, percent)).withColumnRenamed("vertex", "doc")
    labels = scratch.store(classes.join(groups, "doc", "left").select(*same, F.coalesce("component", "doc").alias("component_id")))
    return summary.select("doc", *same).join(labels, same, "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id")
    )
