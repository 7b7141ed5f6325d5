"""Exact search for the largest inner products, as a Voronoi join.

Vectors become whole numbers (each component times 1024, rounded down), so
scores are exact. One more component makes all vectors equally long; then the
largest inner product is the smallest distance, and distances allow bounds. Each
vector belongs to the cell of its nearest pivot. A cell is summed up by the
distances of its nearest members and of its farthest one to the pivot. From
these summaries alone each query gets a distance within which its k best must
lie, and it is sent only to cells that reach into that distance. Each cell is
solved locally, blocks of its queries with blocks of its members, and the results
are merged.

Defined results: vectors that are null or hold null or non-finite components take no part;
vectors of different lengths are not compared; equal scores are ordered by id; a
query never finds rows of its own id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from homescope.llm.vectors import BLOCK_ROWS, best, matrix, ranked, usable
from homescope.session import Scratch

PIVOTS = 64
# Queries that one task compares with a block of a cell.
QUERY_ROWS = 4_096
SCALE = 1024


def _distances(x: np.ndarray, rest: np.ndarray, pivots: np.ndarray, pivot_rest: np.ndarray) -> np.ndarray:
    """Distance of each row of ``x`` to each pivot, with the added components ``rest``."""
    square = (x**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * x @ pivots.T + (rest[:, None] - pivot_rest) ** 2
    return np.sqrt(np.maximum(square, 0))


def _rest(x: np.ndarray, longest: float) -> np.ndarray:
    return np.sqrt(np.maximum(longest - (x**2).sum(1), 0))


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    bound = np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1]
    if bound < 2**53:
        return queries @ vectors.T
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _search(rows: DataFrame, is_query: Column, k: int, scratch: Scratch) -> DataFrame:
    """Partial results for vectors of one length."""
    norm = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    longest = rows.agg(F.max(norm)).first()[0]
    chosen = matrix(rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("v").toPandas()["v"])
    pivots = np.unique(chosen, axis=0)
    pivot_rest = _rest(pivots, longest)

    def to_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = matrix(batch["v"])
                d = _distances(x, _rest(x, longest), pivots, pivot_rest)
                yield batch.assign(cell=d.argmin(1).astype(np.int32), away=d.min(1))

    data = scratch.store(rows.mapInPandas(to_cells, "id long, v array<double>, cell int, away double"))
    # One more than asked for, since a query may itself be among the nearest members.
    nearest = data.select("cell", "away", F.row_number().over(Window.partitionBy("cell").orderBy("away")).alias("n")).filter(F.col("n") <= k + 1)
    members = nearest.toPandas()  # at most PIVOTS * (k + 1) rows
    summary = data.groupBy("cell").agg(F.count("*").alias("rows"), F.min("away").alias("low"), F.max("away").alias("high")).toPandas().sort_values("cell")
    cells, low, high = (summary[c].to_numpy() for c in ("cell", "low", "high"))
    parts = -(-summary["rows"].to_numpy() // BLOCK_ROWS)
    slack = 1e-6 * (1 + np.sqrt(longest))

    def to_reached(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = matrix(batch["v"])
            d = _distances(x, np.zeros(len(x)), pivots, pivot_rest)
            most = d[:, members["cell"]] + members["away"].to_numpy()
            within = np.partition(most, k, axis=1)[:, k] if most.shape[1] > k else np.full(len(x), np.inf)
            gap = np.maximum(d[:, cells] - high, low - d[:, cells])
            row, cell = np.nonzero(gap <= within[:, None] + slack)
            times = parts[cell]
            row, cell = np.repeat(row, times), np.repeat(cell, times)
            part = np.concatenate([np.arange(t) for t in times]) if len(times) else times
            yield pd.DataFrame({"id": batch["id"].to_numpy()[row], "v": batch["v"].to_numpy()[row],
                                "cell": cells[cell], "part": part.astype(np.int32)})

    def solve(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")]
        right = right.sort_values("id", kind="stable")
        ids = right["id"].to_numpy()
        vectors = matrix(right["v"]) if len(right) else None
        for at in range(0, len(left) if len(right) else 0, 128):
            strip = left.iloc[at:at + 128]
            for q, scores in zip(strip["id"], _scores(matrix(strip["v"]), vectors)):
                others = np.flatnonzero(ids != q)
                top = others[best(-scores[others], k)]
                out.append(pd.DataFrame({"query_id": q, "vec_id": ids[top], "score": scores[top].astype(np.int64)}))
        return pd.concat(out)

    queries = scratch.store(rows.filter(is_query).mapInPandas(to_reached, "id long, v array<double>, cell int, part int"))
    reached = {r["cell"]: r["count"] for r in queries.filter("part = 0").groupBy("cell").count().collect()}  # at most PIVOTS rows
    sizes = [(int(c), int(n), -(-reached[c] // QUERY_ROWS)) for c, n in zip(cells, parts) if c in reached]
    blocks = rows.sparkSession.createDataFrame(sizes, "cell int, parts int, query_blocks int")
    data = data.join(F.broadcast(blocks), "cell").select(
        "id", "v", "cell", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)).alias("block"),
    )
    queries = queries.join(F.broadcast(blocks), "cell").select(
        "id", "v", "cell", "part", F.pmod(F.xxhash64("id"), F.col("query_blocks")).cast("int").alias("block")
    )
    return queries.groupBy("cell", "part", "block").cogroup(data.groupBy("cell", "part", "block")).applyInPandas(
        solve, "query_id long, vec_id long, score long"
    )


def largest_products(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` other rows with the largest inner product; ``is_query`` is on ``id``."""
    scratch = Scratch(vectors.sparkSession, "cells")
    whole = F.transform("v", lambda x: F.floor(x * SCALE).cast("double"))
    rows = scratch.store(usable(vectors, id_col, vector_col).select("id", whole.alias("v")))
    partial = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    for length in sorted(r[0] for r in rows.select(F.size("v")).distinct().collect()):
        partial = partial.unionByName(_search(rows.filter(F.size("v") == length), is_query, k, scratch))
    return ranked(partial, F.desc("score"), k)
