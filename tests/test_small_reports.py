"""The six reports and the panels on a small hand-checked table."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from homescope.operators.cleaning import drop_incomplete
from homescope.operators.tokens import Segmenter
from homescope.plans import panels, reports
from homescope.plans.report_aggregates import report_aggregates, reports_from_aggregates
from tests.fixtures import SMALL_WORDS, small_crawls


@pytest.fixture
def crawls(spark):
    return small_crawls(spark)


@pytest.fixture
def seg():
    return Segmenter(SMALL_WORDS)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_incomplete_rows_are_dropped(crawls):
    assert drop_incomplete(crawls).count() == 10


def test_listings_by_city_counts_bad_prices_and_breaks_ties_by_city(crawls):
    assert rows(reports.listings_by_city(crawls)) == [("南宁", 4), ("柳州", 2), ("桂林", 2), ("北海", 1), ("广州", 1)]


def test_price_by_orientation_city_keeps_pairs_without_price(crawls):
    got = rows(reports.price_by_orientation_city(crawls))
    assert got == [
        ("东", "北海", None), ("东", "南宁", 8001.0), ("北", "柳州", 7000.01), ("南", "南宁", 8750.0),
        ("南", "广州", 30000.0), ("南", "柳州", 7000.0), ("西", "桂林", 6000.5),
    ]


def test_layout_mix_tie_across_the_cut_and_remainder(crawls):
    got = rows(reports.layout_mix(crawls).orderBy("position"))
    assert got == [
        ("三居", 3, 1, False), ("二居", 2, 2, False), ("一居", 1, 3, False), ("五居", 1, 4, False),
        ("别墅", 1, 5, False), ("其他户型", 2, 6, True),
    ]


def test_layout_mix_remainder_is_zero_when_all_shown(crawls):
    got = rows(reports.layout_mix(crawls, k=9).orderBy("position"))
    assert len(got) == 8 and got[-1] == ("其他户型", 0, 8, True)


def test_layout_mix_on_empty_input_is_one_remainder_row(crawls):
    assert rows(reports.layout_mix(crawls.limit(0))) == [("其他户型", 0, 1, True)]


def test_title_keywords_count_repeats_and_skip_single_characters(crawls, seg):
    got = rows(reports.title_keywords(crawls, seg))
    assert got == [("学区", 4), ("地铁", 3), ("精装修", 3), ("江景", 2), ("南北", 1), ("海景", 1), ("花园", 1), ("通透", 1)]


def test_period_slice_is_empty_under_35_periods(crawls):
    assert reports.price_by_period_slice(crawls).count() == 0


def test_period_slice_positions_in_text_order(crawls):
    got = rows(reports.price_by_period_slice(crawls, first=2, last=5))
    assert got == [("2005", 8166.67), ("2010", 19000.5), ("2015", None), ("999", 6000.0)]


def test_price_by_city_rounds_half_away_from_zero(crawls):
    got = rows(reports.price_by_city(crawls))
    assert got == [("北海", None), ("南宁", 8500.33), ("广州", 30000.0), ("柳州", 7000.01), ("桂林", 6000.5)]


def test_one_pass_aggregate_gives_the_same_reports(crawls, seg):
    direct = reports.all_reports(crawls, seg)
    once = reports_from_aggregates(report_aggregates(drop_incomplete(crawls), seg))
    for name, df in direct.items():
        assert sorted(rows(df), key=str) == sorted(rows(once[name]), key=str), name


def test_map_heights_and_dropped_city(spark, crawls):
    places = spark.createDataFrame(
        [("南宁市", 108.3, 22.8), ("柳州市", 109.4, 24.3), ("桂林市", 110.3, 25.3), ("北海市", 109.1, 21.5)],
        "place string, lon double, lat double",
    )
    by_city = reports.listings_by_city(crawls)
    got = {r.place: r.height for r in panels.panel_city_map(by_city, places).collect()}
    assert got == {"南宁市": 0.8, "柳州市": 0.4, "桂林市": 0.4, "北海市": 0.2}
    assert rows(panels.unmapped_cities(by_city, places)) == [("广州", 1)]


def test_price_matrix_axes_and_range(crawls):
    m = panels.panel_price_matrix(reports.price_by_orientation_city(crawls)).collect()
    xs = sorted({(r.x_idx, r.orientation) for r in m})
    ys = sorted({(r.y_idx, r.city) for r in m})
    assert [o for _, o in xs] == ["东", "北", "南", "西"]
    assert [c for _, c in ys] == ["北海", "南宁", "广州", "柳州", "桂林"]
    assert {(r.min_price, r.max_price) for r in m} == {(6000.5, 30000.0)}
    assert any(r.avg_price is None for r in m)


def test_radar_bound_and_pie_shares(crawls):
    mix = reports.layout_mix(crawls)
    assert {r.axis_max for r in panels.panel_layout_radar(mix).collect()} == {203}
    share = panels.panel_layout_share(mix).orderBy("position").collect()
    assert [r.pct for r in share] == [30.0, 20.0, 10.0, 10.0, 10.0, 20.0]
    assert {r.caption for r in share} == {"总计 10 套房源"}


def test_city_price_bar_puts_null_last(crawls):
    got = rows(panels.panel_city_price(reports.price_by_city(crawls)))
    assert got[-1] == (5, "北海", None) and got[0] == (1, "广州", 30000.0)


def test_empty_input_gives_empty_panels(spark, crawls, seg):
    empty = crawls.limit(0)
    reps = reports.all_reports(empty, seg)
    places = spark.createDataFrame([], "place string, lon double, lat double")
    built = panels.build_panels(reps, places)
    for name, df in built.items():
        n = df.count()
        assert n == (1 if name == "panel_layout_radar" or name == "panel_layout_share" else 0), name
    radar = built["panel_layout_radar"].collect()[0]
    assert (radar.total, radar.axis_max) == (0, 200)


def test_bundle_payloads_parse_back_to_panel_rows(spark, crawls, seg):
    places = spark.createDataFrame([("南宁市", 108.3, 22.8)], "place string, lon double, lat double")
    built = panels.build_panels(reports.all_reports(crawls, seg), places)
    bundle = {r.panel: r for r in panels.dashboard_bundle(built).collect()}
    assert len(bundle) == 8 and not any(r.is_fallback for r in bundle.values())
    trend = json.loads(bundle["year_line_chart_data"].payload)
    assert trend == []
    bars = json.loads(bundle["city_bar_chart_data"].payload)
    assert [b["position"] for b in bars] == [1, 2, 3, 4, 5]
    assert bars[-1] == {"position": 5, "city": "北海", "avg_price": None}


def test_keyword_weights_span_12_to_60(crawls, seg):
    w = {r.word: r.size for r in panels.keyword_cloud_weights(reports.title_keywords(crawls, seg)).collect()}
    assert w["学区"] == 60.0 and w["通透"] == 12.0 and w["地铁"] == 44.0


def test_keyword_weights_midpoint_when_all_equal(spark):
    kw = spark.createDataFrame([("a", 5), ("b", 5)], "word string, total bigint")
    assert {r.size for r in panels.keyword_cloud_weights(kw).collect()} == {36.0}


def test_repartitioning_changes_no_report(crawls, seg):
    a = reports.all_reports(crawls, seg)
    b = reports.all_reports(crawls.repartition(7, F.rand(3)), seg)
    for name in a:
        assert sorted(rows(a[name]), key=str) == sorted(rows(b[name]), key=str), name


def test_share_total_and_series_helpers(spark):
    from homescope.operators.aggregates import grand_total, to_series, with_share
    df = spark.createDataFrame([("a", 1, 2), ("b", 3, 1)], "k string, v bigint, pos int")
    assert grand_total(df, "v").first()[0] == 4
    assert grand_total(df.limit(0), "v").first()[0] == 0
    assert sorted((r.k, r.pct) for r in with_share(df, "v").collect()) == [("a", 25.0), ("b", 75.0)]
    assert [(x.k, x.v) for x in to_series(df, "pos", "k", "v").first().series] == [("b", 3), ("a", 1)]


def test_report_store_reads_sorted_columns(spark, crawls, scratch_dir):
    from homescope.sources.report_store import ReportStore
    store = ReportStore(path=scratch_dir)
    store.write(reports.listings_by_city(crawls), "city_counts")
    got = store.read(spark, "city_counts", columns=["city"], order_by="city").collect()
    assert [r.city for r in got] == ["北海", "南宁", "广州", "柳州", "桂林"]
