"""Vectors of a table as matrices, and the best entries of score tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Rows that one task holds as a matrix at a time.
BLOCK_ROWS = 16_384


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, v) with double components; vectors that are null, empty or have null or non-finite components are left out."""
    v = F.col(vector_col)
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.filter(F.col(id_col).isNotNull() & (F.size(v) > 0) & ~odd).select(
        F.col(id_col).cast("long").alias("id"), v.cast("array<double>").alias("v")
    )


def block(rows: int, of: Column, size: int = BLOCK_ROWS) -> Column:
    """Number of the block a row falls in, so that ``rows`` rows make blocks of about ``size``."""
    return F.pmod(F.xxhash64(of), F.lit(max(1, -(-rows // size)))).cast("int")


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` smallest scores; among equal scores the first positions."""
    if len(scores) <= k:
        return np.argsort(scores, kind="stable")
    limit = np.partition(scores, k - 1)[k - 1]
    below = np.flatnonzero(scores < limit)
    found = np.concatenate([below, np.flatnonzero(scores == limit)[: k - len(below)]])
    return found[np.lexsort((found, scores[found]))]


def ranked(partial: DataFrame, order: Column, k: int) -> DataFrame:
    """The first ``k`` of each query's partial results, ties by the smaller id, with their rank from 1."""
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return partial.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
