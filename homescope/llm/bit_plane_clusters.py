"""Clusters of 64-component vectors around moving centroids, with distances from counted bits.

Components are integers. Bit b of all 64 components of a vector makes one 64-bit
word, its plane b. A dot product is then the sum, over pairs of planes, of the
number of common bits times the weights of both planes; the highest plane has a
negative weight, so negative components need nothing special. Distances follow
from dot products, all of them exact.

Defined results: vectors that are null, hold null or non-finite components or have
another number of components than 64 take no part; equal distances go to the
centroid with the smaller number; repeated rows are assigned once each; with fewer
vectors than clusters there are as many clusters as vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.llm.integer_vectors import Assignment, components, floored, settle
from homescope.session import Scratch

COMPONENTS = 64
CLUSTERS, ROUNDS, FACTOR = 40, 5, 256
# Vectors that are compared with all centroids at a time.
STRIP = 2_048


def planes_needed(*matrices: np.ndarray) -> int:
    """Number of planes that hold every component, the sign's included."""
    return 1 + max(max(int(m.max()), -int(m.min()) - 1).bit_length() for m in matrices)


def bit_planes(v: np.ndarray, planes: int) -> np.ndarray:
    """(planes, rows): one 64-bit word for each bit position of each row."""
    bits = [np.packbits(((v >> b) & 1).astype(np.uint8), axis=1) for b in range(planes)]
    return np.stack([b.view(np.uint64).ravel() for b in bits])


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of vectors given by their planes; the dimensions after the first are broadcast."""
    weight = [1 << k for k in range(len(a))]
    weight[-1] = -weight[-1]
    return sum(np.bitwise_count(x & y) * np.int64(i * j) for i, x in zip(weight, a) for j, y in zip(weight, b))


def nearest_centroids(v: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid for each row of ``v``."""
    planes = planes_needed(v, centroids)
    rows, centres = bit_planes(v, planes), bit_planes(centroids, planes)
    centre_size = dot_products(centres, centres)
    number, distance = [], []
    for at in range(0, len(v), STRIP):
        part = rows[:, at:at + STRIP]
        square = dot_products(part, part)[:, None] + centre_size - 2 * dot_products(part[:, :, None], centres[:, None, :])
        number.append(square.argmin(1))
        distance.append(square.min(1))
    return np.concatenate(number), np.concatenate(distance)


def _assigned(v: np.ndarray, centres: np.ndarray) -> Assignment:
    return nearest_centroids(v, centres)[0], v


def _clustered(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                number, distance = nearest_centroids(components(batch.column("v")), centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(number.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"]
                )

    return run


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, factor: int = FACTOR, seed: int = 2,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of all vectors, and the centroids as integers.

    ``distance`` is squared. The first centroids are the vectors whose ids, with
    the seed before them, have the smallest SHA-256 checksums.
    """
    scratch = Scratch(vectors.sparkSession, "clusters")
    rows = scratch.store(floored(vectors.filter(F.size(vector_col) == COMPONENTS), factor, id_col, vector_col))
    checksum = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = [r["v"] for r in rows.orderBy(F.asc_nulls_last(checksum), "v").select("v").limit(clusters).collect()]
    centroids = settle(rows, np.array(first, dtype=np.int64).reshape(-1, COMPONENTS), _assigned, rounds)
    return scratch.store(rows.mapInArrow(_clustered(centroids), "vec_id long, cluster int, distance long")), centroids


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``assigned`` with the distances summed over the cluster and over all, and a checksum of the cluster's centroid."""
    sums = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    inertia = sum(sums.values())
    digest = lambda centre: hashlib.sha256(",".join(map(str, centre.tolist())).encode()).hexdigest()
    of_cluster = assigned.sparkSession.createDataFrame(
        [(k, total, inertia, digest(centroids[k])) for k, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(of_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
