"""Vector searches, URL verdicts and archive audits against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from homescope.llm.nearest_by_cells import largest_products
from homescope.llm.nearest_by_tiles import nearest_neighbours
from homescope.llm.url_filter import judge_urls
from homescope.llm.warc_fixity import audit_copies

VECTORS = "vec_id long, embedding array<float>, score string"


def vector_rows() -> list[tuple]:
    """Random vectors, many equal ones, and odd rows: null, empty, zero, null or infinite components."""
    rng = np.random.default_rng(11)
    rows = [[float(np.float32(x)) for x in rng.normal(size=8)] for _ in range(300)] + [[0.5] * 8] * 100
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("inf")] + [1.0] * 7, [float("nan")] * 8]
    return [(i, v, "extra") for i, v in enumerate(rows + odd)]


def expected(measure, zero_counts: bool) -> dict[int, list[tuple]]:
    usable = {i: np.array(v) for i, v, _ in vector_rows() if v and None not in v and np.isfinite(v).all() and (zero_counts or any(v))}
    return {q: [(i, s) for s, i in sorted((measure(usable[q], v), i) for i, v in usable.items() if i != q)[:10]] for q in usable if q % 50 == 0}


def results(df) -> dict[int, list[tuple]]:
    out: dict[int, list[tuple]] = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def test_nearest_neighbours(spark):
    vectors = spark.createDataFrame(vector_rows(), VECTORS)
    want = expected(lambda a, b: float(np.sqrt(((a - b) ** 2).sum())), zero_counts=False)
    assert results(nearest_neighbours(vectors, F.col("id") % 50 == 0)) == want
    assert nearest_neighbours(vectors.limit(0), F.col("id") % 50 == 0).count() == 0


def test_largest_products(spark):
    vectors = spark.createDataFrame(vector_rows(), VECTORS)
    want = expected(lambda a, b: -int(np.floor(1024 * a) @ np.floor(1024 * b)), zero_counts=True)
    got = results(largest_products(vectors, F.col("id") % 50 == 0))
    assert got == {q: [(i, -s) for i, s in found] for q, found in want.items()}
    assert largest_products(vectors.limit(0), F.col("id") % 50 == 0).count() == 0


def test_url_verdicts(spark):
    canonical = '<LINK href="https://bad.test/x/1" rel="canonical">'
    pages = [
        (1, "https://WWW.Bad.test/x/1?utm_source=a#top", None),  # fits the rule of the host above
        (2, "http://other.test/copy", canonical),                # names a blocked page as its own
        (3, "http://free.test/copy", canonical),                 # so does this one, but it is allowed itself
        (4, "http://other.test/plain", ""),
        (5, None, canonical), (6, "no address", None), (7, "x://a.test", None), (1, "https://deep.ok.bad.test/x/", None),
    ]
    rules = spark.createDataFrame(
        [("bad.test", "/x/", "block"), ("ok.bad.test", "/", "allow"), ("a.test", "/", "block")], "host string, path string, decision string"
    )
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {(r["host"], r["path"]): (r["rule"], r["verdict"]) for r in judge_urls(table, rules).collect()}
    assert got[("www.bad.test", "/x/1")] == ("bad.test/x/", "block") and got[("other.test", "/copy")] == (None, "block")
    assert got[("other.test", "/plain")] == (None, "allow") and got[("", "")] == (None, "allow") and got[("a.test", "")] == (None, "allow")
    assert got[("deep.ok.bad.test", "/x/")] == ("ok.bad.test/", "allow")
    allowed = rules.union(spark.createDataFrame([("free.test", "/", "allow")], rules.schema))
    got = {r["page_id"]: r["verdict"] for r in judge_urls(table, allowed).collect()}
    # An explicit allow in the group outweighs the block for pages without a rule of their own.
    assert (got[2], got[3]) == ("allow", "allow")


def split_address(url: str | None) -> tuple[str, str, str]:
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)(\?[^#]*)?", url or "")
    return (found[1].lower(), found[2], found[3] or "") if found else ("", "", "")


def expected_verdicts(pages: list[tuple], rules: list[tuple]) -> dict[int, tuple]:
    def best(url):
        host, path, _ = split_address(url)
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        return max(fits)[2:] if fits else (None, None)

    group = {}

    def top(a):
        while group.setdefault(a, a) != a:
            a = group[a]
        return a

    for _, url, html in pages:
        host, path, query = split_address(url)
        if host:
            named = re.search('href="([^"]+)"', html or "")
            kept = [q for q in query[1:].split("&") if q and not q.startswith("utm_")]
            usual = host.removeprefix("www.") + path.rstrip("/") + ("?" + "&".join(kept) if kept else "")
            for other in [usual, *("".join(split_address(n)) for n in ([named[1]] if named else []))]:
                group[top("".join((host, path, query)))] = top(other)
    decided = {}
    for _, url, _ in pages:
        if best(url)[1] and split_address(url)[0]:
            decided.setdefault(top("".join(split_address(url))), set()).add(best(url)[1])
    shared = {g: "allow" if "allow" in v else "block" for g, v in decided.items()}
    return {i: (*split_address(u)[:2], best(u)[0], best(u)[1] or shared.get(top("".join(split_address(u))), "allow")) for i, u, _ in pages}


def test_url_verdicts_equal_a_plain_version(spark):
    dice = random.Random(12)
    hosts, paths = ["a.test", "www.a.test", "B.a.test", "c.test", "www.c.test", "d.test"], ["", "/", "/en", "/en/x", "/en/x/", "/fr/y"]
    address = lambda: f"http://{dice.choice(hosts)}{dice.choice(paths)}{dice.choice(['', '', '?q=1', '?utm_source=k', '?q=1&utm_source=k'])}"
    pages = [(i, address(), dice.choice([None, "", f'<link rel="canonical" href="{address()}">'])) for i in range(60)] + [(60, None, None), (61, "x", "")]
    for _ in range(3):
        rules = [(h, p, dice.choice(["allow", "block"])) for h in ("test", "a.test", "b.a.test", "c.test") for p in dice.sample(["/", "/en", "/fr/"], 1)]
        table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'x' as host", "0 as address", "'y' as verdict")
        listed = spark.createDataFrame(rules, "host string, path string, decision string")
        got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(table, listed).collect()}
        assert got == expected_verdicts(pages, rules)
    assert judge_urls(table.limit(0), listed).count() == 0


def test_audit_finds_exactly_the_damage(spark):
    # Records and their damage are made up for the test.
    rows = [(f"f{k % 3}", 1000 * k, f"record {k}".encode()) for k in range(400)] + [("f9", 0, None), ("f9", 5, b"")]
    damaged = [(f, o, b"changed" if o == 5000 else p) for f, o, p in rows if o != 77_000] + [("new", 3, b"x")]
    schema = "file string, offset long, payload binary"
    a, b = spark.createDataFrame(rows, schema), spark.createDataFrame(damaged, schema)
    assert sorted(map(tuple, audit_copies(a, b).collect())) == [("f2", 5000, "altered"), ("f2", 77_000, "missing"), ("new", 3, "added")]
    more = a.selectExpr("*", "1 as hash", "'x' as range", "2 as level")
    assert audit_copies(more, b).count() == 3
    assert audit_copies(a, a).count() == 0 and audit_copies(a.limit(0), b.limit(0)).count() == 0
