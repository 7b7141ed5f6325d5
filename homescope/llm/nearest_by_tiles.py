"""Nearest vectors by Euclidean distance, as a join of matrix blocks.

Vectors are rounded to 8-bit integers. Queries and candidates are cut into blocks,
and each pair of blocks is one tile, which receives the rounded vectors only. There
one product gives all distances, and as the rounding error of each vector is known,
every pair gets a lower and an upper bound. A pair survives if its lower bound
reaches the k-th smallest upper bound of its query, first within the tile, then over
all tiles. Only surviving pairs are joined with the original vectors, measured and
ranked. The bounds hold for every pair, so nothing nearer is missed.

Many equal vectors would survive together. Of those, only the k + 1 smallest ids can
be in a result, so the others are left out as candidates beforehand.

Defined results: vectors that are null, zero or hold null or non-finite components take no
part; vectors of different lengths are not compared; equal distances are ordered
by id; a query never finds rows of its own id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from homescope.llm.vectors import BLOCK_ROWS, block, matrix, ranked, usable
from homescope.session import Scratch

QUERY_ROWS = 2_048
# Queries whose products are held at once.
STRIP = 128
# Products of 8-bit numbers add up exactly in single precision over so many components.
EXACT_COMPONENTS = 1_024

CODED = "row long, id long, length int, codes binary, scale double, error double"


def rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integer codes, the scale of each row, and the distance between each row and its scaled code."""
    scale = np.maximum(np.abs(x).max(axis=1), 1e-300) / 127
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(x - codes * scale[:, None], axis=1)


def _coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, rows in batch.groupby("length"):
            codes, scale, error = rounded(matrix(rows["v"]))
            yield rows[["row", "id", "length"]].assign(codes=[c.tobytes() for c in codes], scale=scale, error=error)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer codes, exact."""
    parts = range(0, a.shape[1], EXACT_COMPONENTS)
    return sum((a[:, p:p + EXACT_COMPONENTS].astype(np.float32) @ b[:, p:p + EXACT_COMPONENTS].astype(np.float32).T).astype(np.float64) for p in parts)


def _columns(coded: pd.DataFrame) -> tuple[np.ndarray, ...]:
    codes = np.frombuffer(b"".join(coded["codes"]), dtype=np.int8).reshape(len(coded), -1)
    scale = coded["scale"].to_numpy()
    return codes, scale, (codes.astype(np.float64) ** 2).sum(1) * scale**2, coded["error"].to_numpy()


def tile(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """(query, row, low, high): pairs that may be among the ``k`` nearest within one pair of blocks, with both bounds."""
    codes, scale, size, error = _columns(candidates)
    ids, rows = candidates["id"].to_numpy(), candidates["row"].to_numpy()
    found = []
    for at in range(0, len(queries), STRIP):
        part = queries.iloc[at:at + STRIP]
        q_codes, q_scale, q_size, q_error = _columns(part)
        square = q_size[:, None] + size - 2 * q_scale[:, None] * scale * _products(q_codes, codes)
        # A little more than double precision loses in these sums.
        doubt = q_error[:, None] + error + 1e-7 * np.sqrt(q_size[:, None] + size)
        near = np.sqrt(np.maximum(square, 0))
        own = part["id"].to_numpy()[:, None] == ids
        high = np.where(own, np.inf, near + doubt)
        limit = np.partition(high, k - 1, axis=1)[:, k - 1] if high.shape[1] > k else np.full(len(part), np.inf)
        q, c = np.nonzero((near - doubt <= limit[:, None]) & ~own)
        found.append(pd.DataFrame({"query": part["row"].to_numpy()[q], "row": rows[c], "low": (near - doubt)[q, c], "high": high[q, c]}))
    return pd.concat(found)


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, rows in batch.groupby("length"):
            distance = np.sqrt(((matrix(rows["v"]) - matrix(rows["q"])) ** 2).sum(1))
            yield rows[["query_id", "vec_id"]].assign(score=distance)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``k`` nearest other rows; ``is_query`` is on the column ``id``."""
    scratch = Scratch(vectors.sparkSession, "tiles")
    rows = scratch.store(usable(vectors, id_col, vector_col).filter(F.exists("v", lambda x: x != 0)).select(
        F.monotonically_increasing_id().alias("row"), "id", F.size("v").alias("length"), "v"
    ))
    equal = F.dense_rank().over(Window.partitionBy("v").orderBy("id"))
    data = scratch.store(rows.withColumn("nth", equal).filter(F.col("nth") <= k + 1).drop("nth").mapInPandas(_coded, CODED))
    queries = scratch.store(rows.filter(is_query).mapInPandas(_coded, CODED))
    n, m = data.count(), queries.count()
    every = lambda rows, size: F.explode(F.sequence(F.lit(0), F.lit(max(1, -(-rows // size)) - 1)))
    data = data.select("*", block(n, F.col("row")).alias("b"), every(m, QUERY_ROWS).alias("a"))
    queries = queries.select("*", block(m, F.col("row"), QUERY_ROWS).alias("a"), every(n, BLOCK_ROWS).alias("b"))

    def solve(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query": [], "row": [], "low": [], "high": []}).astype({"query": "int64", "row": "int64"})
        return tile(left, right, k)

    pairs = queries.groupBy("length", "a", "b").cogroup(data.groupBy("length", "a", "b")).applyInPandas(
        solve, "query long, row long, low double, high double"
    )
    place = F.row_number().over(Window.partitionBy("query").orderBy("high"))
    limit = F.max(F.when(F.col("place") <= k, F.col("high"))).over(Window.partitionBy("query"))
    left = pairs.withColumn("place", place).withColumn("limit", limit).filter(F.col("low") <= F.col("limit")).select("query", "row")
    originals = rows.select("row", F.col("id").alias("vec_id"), "length", "v")
    asked = rows.select(F.col("row").alias("query"), F.col("id").alias("query_id"), F.col("v").alias("q"))
    partial = left.join(originals, "row").join(asked, "query").mapInPandas(_measured, "query_id long, vec_id long, score double")
    return ranked(partial, F.col("score"), k)
