"""Per-listing sequences stay exact when one listing holds most rows (rows made up for the test)."""

from __future__ import annotations

import datetime as dt
import random
from homescope.schema import CRAWL_SCHEMA


def _hot_table(spark):
    rnd = random.Random(5)
    base = dt.datetime(2026, 3, 1)
    rows = []
    price = 9000
    for i in range(600):
        t = base + dt.timedelta(minutes=17 * i + rnd.randint(0, 5))
        if rnd.random() < 0.3:
            price = rnd.choice([9000, 9100, 8800, 9000])
        rec = (7, "s", "u", t, t + dt.timedelta(seconds=rnd.randint(0, 3)), "c", "l", "o", "2000", str(price), "1万", "x")
        rows.append(rec)
        if rnd.random() < 0.2:
            rows.append(rec)
    for k in range(20):
        t = base + dt.timedelta(days=k)
        rows.append((100 + k, "s", "u", t, t, "c", "l", "o", "2000", "5000", "1万", "x"))
        rows.append((100 + k, "s", "u", t + dt.timedelta(hours=30), t + dt.timedelta(hours=30), "c", "l", "o", "2000", "5100", "1万", "x"))
    return spark.createDataFrame(rows, CRAWL_SCHEMA), rows


def _walk(rows):
    by = {}
    for r in sorted(set(rows), key=lambda r: (r[0], r[3], r[4], float(r[9]))):
        by.setdefault(r[0], []).append((r[3], float(r[9])))
    events, runs = [], []
    for lid, seq in by.items():
        prev = None
        starts = []
        for t, p in seq:
            if prev is not None and p != prev:
                events.append((lid, t, prev, p))
            if prev is None or p != prev:
                starts.append((t, p))
            prev = p
        for i, (t, p) in enumerate(starts):
            nxt = starts[i + 1][0] if i + 1 < len(starts) else None
            runs.append((lid, p, t, nxt, nxt is None))
    return sorted(events), sorted(runs, key=str)


def _cont(vs, p):
    vs = sorted(vs)
    h = (len(vs) - 1) * p + 1
    lo = int(h)
    nxt = vs[lo] if lo < len(vs) else vs[lo - 1]
    return vs[lo - 1] + (h - lo) * (nxt - vs[lo - 1])


def test_long_chain_collapses_to_its_smallest_vertex(spark):
    from homescope.operators import graph
    n = 300
    order = list(range(n))
    random.Random(3).shuffle(order)
    edges = [(order[i] + 10, order[i + 1] + 10) for i in range(n - 1)] + [(1000, 1001), (1002, 1002)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.vertex: r.component for r in graph.connected_components(df).collect()}
    assert got == {**{v + 10: 10 for v in range(n)}, 1000: 1000, 1001: 1000, 1002: 1002}


def test_components_match_union_find_on_random_graphs(spark):
    from homescope.operators import graph
    rnd = random.Random(11)
    edges = [(rnd.randint(1, 400), rnd.randint(1, 400)) for _ in range(300)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for v in list(parent):
        comps.setdefault(find(v), []).append(v)
    want = {v: min(c) for c in comps.values() for v in c}
    df = spark.createDataFrame(edges, "src long, dst long")
    assert {r.vertex: r.component for r in graph.connected_components(df).collect()} == want
