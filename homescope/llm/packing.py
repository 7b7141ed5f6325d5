"""Packing tokenized documents into training sequences of one size.

A document's ids are cut into full windows, one piece of a whole number of
units (a unit is the square root of the window) and a tail shorter than a unit.
The pieces are combined by the histogram of their lengths (see
``histogram_packing``): pieces of whole units fill windows, tails fill units.
What fits into no filled window stands end to end after them and is cut where a
window ends, so every sequence but the last is full.

The plan is a short list of patterns. With it and a document's place among those
of equal length, each task computes the positions of its own pieces, so ids are
never shuffled; only counts per input part are.

Defined results: a null or empty text is packed as the end id alone; repeated rows
are packed once each; an empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from homescope.llm.histogram_packing import Layout, plan
from homescope.llm.word_tokens import WordTokens, ragged
from homescope.llm.wordarrays import text_chunks
from homescope.session import Scratch

UNIT = 64
WINDOW = UNIT * UNIT

_workers: dict[str, WordTokens] = {}


def _encoder(path: str) -> WordTokens:
    """The tokenizer of this worker process."""
    if path not in _workers:
        _workers[path] = WordTokens(path)
    return _workers[path]


def _kinds(total: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Full windows, whole units after them, and tail of documents with so many ids."""
    return total // WINDOW, total % WINDOW // UNIT, total % UNIT


def _running(kind: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Number of earlier items of the same kind; ``seen`` holds the counts so far and is brought up to date."""
    order = np.argsort(kind, kind="stable")
    counts = np.bincount(kind, minlength=len(seen))
    number = np.empty(len(kind), dtype=np.int64)
    number[order] = np.arange(len(kind)) - np.repeat(np.cumsum(counts) - counts, counts)
    number += seen[kind]
    seen += counts
    return number


def _binary(ids: np.ndarray, count: np.ndarray) -> pa.Array:
    """Consecutive runs of ids as little-endian unsigned 32-bit integers, which Spark moves as a whole."""
    ends = pa.py_buffer(np.cumsum([0, *(4 * count)]).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(count), [None, ends, pa.py_buffer(ids.astype("<u4"))])


def _tokenized(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        windows, units, tails = 0, np.zeros(UNIT, np.int64), np.zeros(UNIT, np.int64)
        for batch in batches:
            for begin, end, texts in text_chunks(batch.column(1)):
                ids, total = _encoder(path).encode(texts)
                ids, total = np.insert(ids, np.cumsum(total), end_id), total + 1
                full, unit, tail = _kinds(total)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(end - begin, part, dtype=np.int32)),
                    batch.column(0).slice(begin, end - begin),
                    _binary(ids, total),
                    pa.array(total),
                    pa.array(windows + np.cumsum(full) - full),
                    pa.array(_running(unit, units)),
                    pa.array(_running(tail, tails)),
                ], names=["part", "doc_id", "ids", "total", "window_no", "unit_no", "tail_no"])
                windows += int(full.sum())

    return run


def _part_counts(tokens: DataFrame) -> DataFrame:
    """(part, kind, size, count): pieces of each size in each part; kind 0 full windows, 1 whole units, 2 tails."""
    total = F.col("total")
    full = F.expr(f"total div {WINDOW}")
    kinds = F.explode(F.array(
        F.struct(F.lit(0).alias("kind"), F.lit(0).cast("long").alias("size"), full.alias("pieces")),
        F.struct(F.lit(1).alias("kind"), F.expr(f"total % {WINDOW} div {UNIT}").alias("size"), F.lit(1).cast("long").alias("pieces")),
        F.struct(F.lit(2).alias("kind"), (total % UNIT).alias("size"), F.lit(1).cast("long").alias("pieces")),
    ))
    return tokens.select("part", kinds.alias("k")).groupBy("part", "k.kind", "k.size").agg(F.sum("k.pieces").alias("pieces"))


def _placed(units: Layout, tails: Layout, windows: int):
    """Cuts each document into its pieces and gives their positions on one line of all sequences."""
    after_units = windows * WINDOW + units.total * UNIT

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            col = {n: batch.column(n) for n in batch.schema.names}
            total = col["total"].to_numpy()
            full, unit, tail = _kinds(total)
            before = np.stack(col["before"].to_numpy(zero_copy_only=False))
            row = np.arange(len(total))
            of_full = np.repeat(row, full)
            nth = ragged(np.zeros(len(row), np.int64), full)
            has_unit, has_tail = np.flatnonzero(unit), np.flatnonzero(tail)
            doc = np.concatenate([of_full, has_unit, has_tail])
            start = np.concatenate([nth * WINDOW, full[has_unit] * WINDOW, (total - tail)[has_tail]])
            length = np.concatenate([np.full(len(of_full), WINDOW), unit[has_unit] * UNIT, tail[has_tail]])
            unit_no = col["unit_no"].to_numpy() + before[row, 1 + unit]
            tail_no = col["tail_no"].to_numpy() + before[row, 1 + UNIT + tail]
            at = np.concatenate([
                (before[of_full, 0] + col["window_no"].to_numpy()[of_full] + nth) * WINDOW,
                windows * WINDOW + units.positions(unit[has_unit], unit_no[has_unit]) * UNIT,
                after_units + tails.positions(tail[has_tail], tail_no[has_tail]),
            ])
            # A piece over the end of a sequence goes on in the next one.
            fits = np.minimum(length, WINDOW - at % WINDOW)
            more = np.flatnonzero(fits < length)
            doc, start, length, at = (np.concatenate(x) for x in (
                (doc, doc[more]), (start, (start + fits)[more]), (fits, (length - fits)[more]), (at, (at + fits)[more])
            ))
            ids = np.frombuffer(b"".join(col["ids"].to_pylist()), dtype="<u4")
            first = np.cumsum(total) - total
            yield pa.RecordBatch.from_arrays([
                col["doc_id"].take(pa.array(doc)), pa.array(start), pa.array(length),
                _binary(ids[ragged(first[doc] + start, length)], length),
                pa.array(total[doc]), pa.array(at // WINDOW), pa.array(at % WINDOW),
            ], names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return run


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document, with its ids as little-endian unsigned 32-bit integers.

    ``start`` counts the document's ids before the piece, ``offset`` those before
    it in its sequence of at most ``WINDOW`` ids.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    tokens = scratch.store(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _tokenized(tokenizer, end_id),
        "part int, doc_id long, ids binary, total long, window_no long, unit_no long, tail_no long",
    ))
    counts = scratch.store(_part_counts(tokens))
    sizes = np.zeros((3, UNIT), dtype=np.int64)
    for r in counts.groupBy("kind", "size").agg(F.sum("pieces").alias("pieces")).collect():  # at most 1 + 2 * UNIT rows
        sizes[r["kind"], r["size"]] = r["pieces"]
    windows = int(sizes[0, 0])
    sizes[:, 0] = 0
    units, tails = (Layout(plan(sizes[k], UNIT), UNIT) for k in (1, 2))
    earlier = F.sum("pieces").over(
        Window.partitionBy("kind", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    )
    place = F.when(F.col("kind") == 0, 0).otherwise(1 + (F.col("kind") - 1) * UNIT + F.col("size"))
    by_place = F.map_from_entries(F.collect_list(F.struct(place.cast("int"), F.coalesce("earlier", F.lit(0)))))
    before = scratch.store(counts.withColumn("earlier", earlier).groupBy("part").agg(by_place.alias("m")).select(
        "part", F.transform(F.sequence(F.lit(0), F.lit(2 * UNIT)), lambda k: F.coalesce(F.element_at("m", k), F.lit(0))).alias("before")
    ))
    return tokens.join(before, "part").mapInArrow(
        _placed(units, tails, windows),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
