"""Jobs without reference SQL, checked against brute force, stated bounds and laws."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from homescope import jobs
from homescope.operators.cleaning import norm_city
from homescope.operators.current import current_listings
from homescope.operators.graph import connected_components
from homescope.operators.tokens import Segmenter
from homescope.plans import filters, publish, reports
from homescope.sources.report_store import MissingReport, ReportStore
from homescope.tables import load
from tests.compare import rows_of_spark
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def _jaccard_ok(a, b):
    return 5 * len(a & b) >= 4 * len(a | b)


def test_near_duplicate_clusters_match_brute_force(spark, folder):
    crawls = load(spark, folder, "listing_crawls")
    seg = Segmenter.from_table(load(spark, folder, "segment_words"))
    cur = current_listings(crawls).select("listing_id", "city", "layout", "build_year", "unit_price",
                                          F.array_distinct(seg.keywords("title")).alias("toks")).collect()
    blocks = defaultdict(list)
    for r in cur:
        if None in (r.city, r.layout, r.build_year, r.unit_price) or not r.toks:
            continue
        blocks[(r.city, r.layout, r.build_year)].append((r.listing_id, float(r.unit_price), set(r.toks)))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for members in blocks.values():
        for i in range(len(members)):
            for j in range(i + 1, len(members)):
                (ia, pa, ta), (ib, pb, tb) = members[i], members[j]
                if abs(pa - pb) <= 0.02 * max(pa, pb) and _jaccard_ok(ta, tb):
                    ra, rb = find(ia), find(ib)
                    parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for v in list(parent):
        comps[find(v)].append(v)
    want = sorted((v, min(c), len(c)) for c in comps.values() if len(c) >= 2 for v in c)
    got = sorted(tuple(r) for r in jobs.near_duplicate_clusters(spark, folder).collect())
    assert got == want and len(want) > 0


def test_connected_components_follow_chains(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (10, 11), (7, 7)], "src long, dst long")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 10: 10, 11: 10, 7: 7}


def test_approx_quantiles_within_rank_error(spark, folder):
    cur = current_listings(load(spark, folder, "listing_crawls")).filter("city IS NOT NULL AND unit_price IS NOT NULL")
    values = defaultdict(list)
    for r in cur.select("city", "unit_price").collect():
        values[r.city].append(float(r.unit_price))
    for r in jobs.city_price_quantiles_approx(spark, folder).collect():
        v = sorted(values[r.city])
        n = len(v)
        assert r.listings == n
        for p, est in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            h = (n - 1) * p + 1
            lo = math.floor(h)
            exact = v[lo - 1] + (h - lo) * ((v[lo] if lo < n else v[lo - 1]) - v[lo - 1])
            assert any(abs(k - p * n) <= 0.01 * n + 1 for k in ranks) or abs(est - exact) <= 0.02 * abs(exact)


def test_approx_distinct_within_error(spark, folder):
    crawls = load(spark, folder, "listing_crawls")
    truth = defaultdict(lambda: [0, set()])
    for r in crawls.select(norm_city(F.col("city")).alias("city"), "listing_id").collect():
        truth[r.city][0] += 1
        truth[r.city][1].add(r.listing_id)
    got = jobs.approx_distinct_listings_by_city(spark, folder).collect()
    assert len(got) == len(truth)
    errs = []
    for r in got:
        n, ids = truth[r.city]
        assert r.crawls == n
        errs.append(abs(r.listings_estimate - len(ids)) / len(ids))
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approx_top_keywords_within_error(spark, folder):
    crawls = load(spark, folder, "listing_crawls")
    seg = Segmenter.from_table(load(spark, folder, "segment_words"))
    exact = Counter()
    for r in crawls.select(F.explode(seg.keywords("title")).alias("w")).groupBy("w").count().collect():
        exact[r.w] = r["count"]
    n_tokens = sum(exact.values())
    e = 0.001 * n_tokens
    t50 = sorted(exact.values(), reverse=True)[49]
    got = {r.word: r.total_estimate for r in jobs.approx_top_keywords(spark, folder).collect()}
    assert len(got) <= 50
    for w, est in got.items():
        assert abs(est - exact[w]) <= e
        assert exact[w] >= t50 - 2 * e
    for w, c in exact.items():
        if c > t50 + 2 * e:
            assert w in got


def test_stratified_sample_sizes(spark, folder):
    sample = jobs.stratified_sample_by_city(spark, folder)
    crawls = load(spark, folder, "listing_crawls")
    sizes = Counter(r.stratum for r in crawls.select(norm_city(F.col("city")).alias("stratum")).collect())
    got = Counter(r.stratum for r in sample.select("stratum").collect())
    for s, n in sizes.items():
        if n <= 1000:
            assert got[s] == n
        else:
            f = 1000 / n
            assert abs(got[s] - 1000) <= 4 * math.sqrt(1000 * (1 - f)) + 1
    # every sampled row is an input row, never more often than in the input
    cols = [c for c in crawls.columns]
    left = Counter(tuple(r) for r in sample.select(*cols).collect())
    right = Counter(tuple(r) for r in crawls.collect())
    assert all(right[k] >= v for k, v in left.items())


def test_kmeans_segments_every_priced_city_once(spark, folder):
    seg = jobs.kmeans_city_segments(spark, folder).collect()
    cities = [r.city for r in seg]
    assert len(cities) == len(set(cities)) and len(cities) > 4
    assert {r.segment for r in seg} <= {1, 2, 3, 4}
    means = defaultdict(list)
    for r in seg:
        means[r.segment].append(r.avg_price)
    levels = [sum(v) / len(v) for _, v in sorted(means.items())]
    assert levels == sorted(levels)


def test_price_model_meets_quality_bar_and_is_stored(spark, folder):
    pdf = jobs.price_model(spark, folder).toPandas()
    assert (pdf.listing_id % 5 == 0).all() and (pdf.predicted_price > 0).all()
    actual = pdf.unit_price.astype(float).map(math.log)
    pred = pdf.predicted_price.map(math.log)
    r2 = 1 - ((actual - pred) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()
    ape = ((pdf.predicted_price - pdf.unit_price.astype(float)).abs() / pdf.unit_price.astype(float)).median()
    assert r2 >= 0.6 and ape <= 0.25


def test_filtered_reports_equal_reports_of_prefiltered_rows(spark, folder):
    crawls = load(spark, folder, "listing_crawls")
    seg = Segmenter.from_table(load(spark, folder, "segment_words"))
    start, end = dt.datetime(2026, 4, 1), dt.datetime(2026, 6, 1)
    cities = ["临城", "松林", "梅湾"]
    got = rows_of_spark(filters.filtered_reports(crawls, seg, cities, start, end))
    pre = crawls.filter(F.col("city").isin(cities) & (F.col("crawled_at") >= start) & (F.col("crawled_at") < end))
    want = rows_of_spark(reports.reports_long(reports.all_reports(pre, seg)))
    assert sorted(got, key=str) == sorted(want, key=str) and len(got) > 0


def test_bundle_reads_stored_reports_and_flags_fallbacks(spark, folder, scratch_dir):
    crawls = load(spark, folder, "listing_crawls")
    seg = Segmenter.from_table(load(spark, folder, "segment_words"))
    places = load(spark, folder, "places")
    store = ReportStore(path=os.path.join(scratch_dir, "reports"))
    with pytest.raises(MissingReport):
        publish.bundle_from_store(spark, store, places)
    reps = reports.all_reports(crawls, seg)
    for rep, df in reps.items():
        if rep != "title_keywords":
            store.write(df, publish.REPORT_TABLES[rep])
    with pytest.raises(MissingReport):
        publish.bundle_from_store(spark, store, places)
    empty = spark.createDataFrame([], "word string, total bigint")
    bundle = {r.panel: r for r in publish.bundle_from_store(spark, store, places, {"title_keywords": empty}).collect()}
    assert bundle["wordcloud_chart_data"].is_fallback and bundle["wordcloud_chart_data"].payload == "[]"
    assert not bundle["bar_chart_data"].is_fallback
    store.write(reps["title_keywords"], publish.REPORT_TABLES["title_keywords"])
    store.write(reps["title_keywords"], publish.REPORT_TABLES["title_keywords"])
    assert store.read(spark, publish.REPORT_TABLES["title_keywords"]).count() == 50


def test_cross_site_reposts_count_clusters_spanning_two_sites(spark, folder):
    crawls = load(spark, folder, "listing_crawls")
    cur = current_listings(crawls)
    site = {r.listing_id: r.site for r in cur.select("listing_id", "site").collect()}
    members = defaultdict(list)
    for r in jobs.near_duplicate_clusters(spark, folder).collect():
        members[r.cluster_id].append(r.listing_id)
    want = Counter()
    size = Counter()
    for ids in members.values():
        per = Counter(site[i] for i in ids)
        names = sorted(per)
        for i in range(len(names)):
            for j in range(i + 1, len(names)):
                want[(names[i], names[j])] += 1
                size[(names[i], names[j])] += per[names[i]] + per[names[j]]
    got = {(r.site_a, r.site_b): (r.clusters, r.listings) for r in jobs.cross_site_reposts(spark, folder).collect()}
    assert got == {k: (v, size[k]) for k, v in want.items()} and len(got) > 0
