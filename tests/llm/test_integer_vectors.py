"""Vector codes and clusters against plain Python versions of the same rounds, on rows made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from math import floor

import numpy as np

from homescope.llm.bit_plane_clusters import bit_planes, cluster_vectors, dot_products, planes_needed, with_inertia
from homescope.llm.vector_codes import compress_vectors, nearest_entries, walsh, with_label_error

VECTORS = "vec_id long, embedding array<float>, label int, error string, cluster string"


def vector_rows(n: int = 300) -> list[tuple]:
    """Random vectors, many equal ones, very large components, and odd rows: null, empty, short, null or infinite components."""
    rng = np.random.default_rng(5)
    rows = [[float(np.float32(x)) for x in rng.normal(scale=0.1, size=64)] for _ in range(n)] + [[0.25] * 64] * 50 + [[-900.0] * 64]
    odd = [None, [], [0.5] * 8, [None] + [1.0] * 63, [float("inf")] + [1.0] * 63, [float("nan")] * 64, [0.0] * 64]
    return [(7 * i % 1009, v, None if i % 5 == 0 else i % 3, "extra", "extra") for i, v in enumerate(rows + odd)]


def whole_vectors(factor: int) -> dict[int, list[int]]:
    usable = {i: v for i, v, *_ in vector_rows() if v and len(v) == 64 and None not in v and np.isfinite(v).all()}
    return {i: [floor(factor * x) for x in v] for i, v in usable.items()}


def rounds_of_means(vectors: list[list[int]], centres: list[list[int]], rounds: int) -> tuple[list[list[int]], list[int], list[int]]:
    """Centres after the rounds, then each vector's nearest centre and squared distance."""
    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        members = defaultdict(list)
        for v in vectors:
            members[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(members[k]) for x in zip(*members[k])] if members[k] else c for k, c in enumerate(centres)]
    found = [nearest(v) for v in vectors]
    return centres, [k for _, k in found], [d for d, _ in found]


def test_codes_equal_full_search(spark):
    table = spark.createDataFrame(vector_rows(), VECTORS).repartition(3)
    codes, codebooks = compress_vectors(table, entries=20, rounds=2)
    vectors = dict(sorted(whole_vectors(1024).items()))
    want = {i: [b"", 0] for i in vectors}
    for p in range(4):
        cut = [v[16 * p:16 * p + 16] for v in vectors.values()]
        entries, number, distance = rounds_of_means(cut, cut[:20], 2)
        assert codebooks[p].tolist() == entries
        for i, k, d in zip(vectors, number, distance):
            want[i] = [want[i][0] + bytes([k]), want[i][1] + d]
    label = {i: y for i, _, y, *_ in vector_rows()}
    total = Counter()
    for i, (_, error) in want.items():
        total[label[i]] += error
    got = {r["vec_id"]: (bytes(r["code"]), r["error"], r["label_error"]) for r in with_label_error(codes).collect()}
    assert got == {i: (code, error, total[label[i]]) for i, (code, error) in want.items()}


def test_clusters_equal_full_search(spark):
    table = spark.createDataFrame(vector_rows(), VECTORS).repartition(3)
    vectors = whole_vectors(256)
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids, number, distance = rounds_of_means(list(vectors.values()), [vectors[i] for i in order[:12]], 3)
    assigned, found = cluster_vectors(table, clusters=12, rounds=3)
    assert found.tolist() == centroids
    rows = with_inertia(assigned, found).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in rows} == dict(zip(vectors, zip(number, distance)))
    for r in rows:
        assert r["inertia"] == sum(distance) and r["cluster_inertia"] == sum(d for k, d in zip(number, distance) if k == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_fewer_vectors_than_centres_and_none(spark):
    table = spark.createDataFrame(vector_rows(3)[:3] * 2, VECTORS)
    codes, codebooks = compress_vectors(table)
    assert codes.count() == 6 and codebooks.shape == (4, 6, 16) and codes.filter("error > 0").count() == 0
    assigned, centroids = cluster_vectors(table)
    assert assigned.count() == 6 and len(centroids) == 6
    assert compress_vectors(table.limit(0))[0].count() == 0 and with_inertia(*cluster_vectors(table.limit(0))).count() == 0


def test_walsh_keeps_distances_and_orders_waves():
    rng = np.random.default_rng(1)
    x = rng.integers(-50, 50, (40, 11))
    waves = walsh(x)
    assert waves.shape == (40, 16) and ((waves**2).sum(1) == 16 * (x**2).sum(1)).all() and (waves[:, 0] == x.sum(1)).all()
    signs = walsh(np.eye(16, dtype=np.int64)).T
    assert [(s[1:] != s[:-1]).sum() for s in signs] == list(range(16))
    number, distance = nearest_entries(x, x[::-1])
    assert (number == 39 - np.arange(40)).all() and not distance.any()


def test_dot_products_of_planes():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-300, 300, (9, 64)), rng.integers(-4000, 10, (5, 64))
    n = planes_needed(a, b)
    assert (dot_products(bit_planes(a, n)[:, :, None], bit_planes(b, n)[:, None, :]) == a @ b.T).all()
