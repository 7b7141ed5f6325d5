"""Vectors as integers, and centres that move to the means of their members.

Everything here is exact: components are floored once, and means are floored
quotients of integer sums, so results do not depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sums of products of smaller components stay exact in 64 bits.
MOST = 1 << 20

# Groups and members of one batch: members[i] belongs to the centre group[i].
Assignment = tuple[np.ndarray, np.ndarray]


def floored(vectors: DataFrame, factor: int, id_col: str, vector_col: str, *others: Column) -> DataFrame:
    """(id, v, others): each component x as floor(factor * x), held within ``MOST`` of zero.

    Vectors that are null, empty or have null or non-finite components are left out.
    """
    v = F.col(vector_col)
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = lambda x: F.floor(F.greatest(F.lit(-float(MOST)), F.least(F.lit(float(MOST)), x.cast("double") * factor))).cast("int")
    return vectors.filter((F.size(v) > 0) & ~odd).select(F.col(id_col).cast("long").alias("id"), F.transform(v, whole).alias("v"), *others)


def components(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


def _member_sums(assign: Callable[[np.ndarray], Assignment], centres: int, width: int):
    """Number and sum of the members of each centre, over all rows of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(centres, dtype=np.int64), np.zeros((centres, width), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                group, members = assign(components(batch.column("v")))
                count += np.bincount(group, minlength=centres)
                np.add.at(total, group, members)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(count[used]), lists(total[used])], names=["centre", "n", "total"])

    return run


def settle(rows: DataFrame, centres: np.ndarray, assign: Callable[..., Assignment], rounds: int) -> np.ndarray:
    """Centres after ``rounds`` rounds; each moves to the floored mean of the members that ``assign`` gives it.

    Centres without members stay. A round is one pass over ``rows``; a task sends
    one row for each centre, and the session reads one for each centre.
    """
    count, width = centres.shape
    for _ in range(rounds):
        sums = rows.select("v").mapInArrow(_member_sums(partial(assign, centres=centres), count, width), "centre int, n long, total array<long>")
        moved = centres.copy()
        for r in sums.groupBy("centre").agg(F.sum("n"), *[F.sum(F.col("total")[k]) for k in range(width)]).collect():  # at most ``count`` rows
            moved[r[0]] = [total // r[1] for total in r[2:]]
        centres = moved
    return centres
