"""Short codes for vectors: each part of a vector is replaced by the number of the nearest entry of a codebook.

The nearest entry is found on integers. Parts and entries are padded with zeros
to a power of two and go through the Walsh-Hadamard transform, which multiplies
every squared distance by the padded length. Squared differences are then added
up in sequency order, slow waves first, where most of the difference usually
lies. An entry is given up as soon as its sum exceeds the distance of an entry
already known. Nothing is rounded, so the result is that of a full search.

Defined results: vectors that are null, empty or hold null or non-finite components
get no code, nor do vectors of another length than most (ties: the longer); equal
distances go to the entry with the smaller number; repeated rows are coded once
each; with fewer vectors than entries the codebook is smaller.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.llm.integer_vectors import Assignment, components, floored, settle
from homescope.session import Scratch

PARTS, ENTRIES, ROUNDS, FACTOR = 4, 256, 4, 1024
# Waves that are compared at a time, and parts that are compared with all entries at a time.
WAVES, STRIP = 4, 1_024


def walsh(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, padded with zeros; waves with fewer changes of sign come first."""
    size = 1 << max(0, x.shape[1] - 1).bit_length()
    out = np.zeros((len(x), size), dtype=np.int64)
    out[:, :x.shape[1]] = x
    half = 1
    while half < size:
        pairs = out.reshape(len(x), -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), size)
        half *= 2
    # Wave k of the transform changes its sign as often as the Gray code of its reversed number says.
    number = np.arange(size)
    changes = np.zeros(size, dtype=np.int64)
    for bit in range(size.bit_length() - 1):
        changes = 2 * changes + ((number >> bit) & 1)
    shift = 1
    while shift < size:
        changes ^= changes >> shift
        shift *= 2
    return out[:, np.argsort(changes)]


def nearest_entries(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest of ``entries`` for each row of ``x``."""
    waves, entry_waves = walsh(x), walsh(entries)
    size = waves.shape[1]
    number, distance = np.empty(len(x), dtype=np.int64), np.empty(len(x), dtype=np.int64)
    for at in range(0, len(x), STRIP):
        part = waves[at:at + STRIP]
        total = sum((part[:, k, None] - entry_waves[:, k]) ** 2 for k in range(min(WAVES, size)))
        likely = total.argmin(1)
        limit = ((part - entry_waves[likely]) ** 2).sum(1)
        row, entry = np.nonzero(total <= limit[:, None])
        total = total[row, entry]
        for k in range(WAVES, size, WAVES):
            total = total + ((part[row, k:k + WAVES] - entry_waves[entry, k:k + WAVES]) ** 2).sum(1)
            left = total <= limit[row]
            row, entry, total = row[left], entry[left], total[left]
        # Every row keeps its likely entry at least; pairs are ordered by row, then entry.
        least = np.minimum.reduceat(total, np.searchsorted(row, np.arange(len(part))))
        best = np.flatnonzero(total == least[row])
        best = best[np.unique(row[best], return_index=True)[1]]
        number[at:at + STRIP], distance[at:at + STRIP] = entry[best], total[best] // size
    return number, distance


def _parts(v: np.ndarray, parts: int) -> np.ndarray:
    """(parts, rows, length): each row cut into equally long parts; the last is filled up with zeros."""
    length = -(-v.shape[1] // parts)
    return np.pad(v, ((0, 0), (0, parts * length - v.shape[1]))).reshape(len(v), parts, length).swapaxes(0, 1)


def _assigned(v: np.ndarray, centres: np.ndarray, parts: int) -> Assignment:
    """Centre of each part of each row; the centres of all codebooks stand one after another."""
    entries = len(centres) // parts
    cut = _parts(v, parts)
    group = [p * entries + nearest_entries(cut[p], centres[p * entries:(p + 1) * entries])[0] for p in range(parts)]
    return np.concatenate(group), np.concatenate(cut)


def _coded(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cut = _parts(components(batch.column("v")), len(codebooks))
                number, distance = zip(*(nearest_entries(x, entries) for x, entries in zip(cut, codebooks)))
                codes = np.stack(number, axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(distance))],
                    names=["vec_id", "label", "code", "error"],
                )

    return run


def compress_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, factor: int = FACTOR,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as integers by part, entry and position.

    The table has (vec_id, label, code, error): one byte for each part, and the
    squared distance between the vector and what its code stands for. ``entries``
    is at most 256; each codebook starts from the vectors with the smallest ids.
    """
    scratch = Scratch(vectors.sparkSession, "vector-codes")
    rows = scratch.store(floored(vectors, factor, id_col, vector_col, F.col(label_col).alias("label")))
    lengths = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else parts
    rows = rows.filter(F.size("v") == length)
    first = [r["v"] for r in rows.orderBy(F.asc_nulls_last("id"), "v").select("v").limit(entries).collect()]
    start = _parts(np.array(first, dtype=np.int64).reshape(len(first), length), parts)
    centres = settle(rows, start.reshape(-1, start.shape[2]), lambda v, centres: _assigned(v, centres, parts), rounds)
    codebooks = centres.reshape(start.shape)
    typed = f"vec_id long, label {rows.schema['label'].dataType.simpleString()}, code binary, error long"
    return scratch.store(rows.select("id", "label", "v").mapInArrow(_coded(codebooks), typed)), codebooks


def with_label_error(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the error summed over the rows of the same label; null is a label too."""
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of"))).drop("of")
