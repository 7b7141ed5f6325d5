"""Physical plans: no Python evaluation, filters and column pruning at the scan."""

from __future__ import annotations

import pytest

from homescope import jobs
from tests.conftest import data_dir

# Jobs whose plan can be inspected without running them (the others write or checkpoint while building).
PLANNED = [
    "complete_listings", "listings_by_city", "price_by_orientation_city", "layout_mix", "title_keywords",
    "price_by_period_slice", "price_by_city", "segment_titles", "panel_city_volume", "panel_city_map",
    "panel_price_matrix", "panel_city_price", "panel_layout_radar", "panel_layout_share", "panel_keyword_cloud",
    "panel_price_trend", "unmapped_cities", "keyword_cloud_weights", "filtered_reports", "latest_listings",
    "price_by_build_year", "total_price_by_city", "city_supply_share", "price_rollup_city_layout",
    "layout_mix_by_city", "title_keywords_by_city", "distinctive_keywords_by_city", "keyword_pairs",
    "city_price_median", "price_outliers", "price_histogram_by_city", "listing_price_rank_in_city",
    "days_on_market_by_city", "price_change_events", "price_history_scd", "listing_lifecycle", "stale_listings",
    "price_drop_listings", "weekly_city_price_index", "rolling_7day_new_listings", "keyword_trend_weekly",
    "duplicate_crawl_rows", "column_quality_profile", "late_arrival_report", "implied_area_check",
    "page_fetch_health", "feed_file_audit", "extract_page_fields", "source_coverage", "reconcile_sources",
    "city_price_quantiles_approx", "approx_distinct_listings_by_city", "approx_top_keywords",
    "stratified_sample_by_city", "listing_turnover_by_city", "dictionary_gaps",
]


def plan_of(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_evaluation(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_completeness_filter_and_pruning_reach_the_scan(spark):
    plan = plan_of(jobs.listings_by_city(spark, data_dir("sf0.01")))
    # The scan filters, then projects, below any exchange.
    assert plan.index("Filter") < plan.index("FileScan") and plan.rindex("Exchange") < plan.index("Filter")
    for f in ("city", "layout", "orientation", "build_period", "unit_price", "title", "total_price"):
        assert f"IsNotNull({f})" in plan and f"Not(EqualTo({f},))" in plan
    schema = plan[plan.index("ReadSchema: struct<"):].split(">", 1)[0]
    assert "url" not in schema and "listing_id" not in schema and "crawled_at" not in schema


def test_city_filter_reaches_the_scan(spark):
    import datetime as dt

    from homescope.plans import filters
    from homescope.tables import load
    crawls = load(spark, data_dir("sf0.01"), "listing_crawls")
    plan = plan_of(filters.apply_filter(crawls, ["临城"], dt.datetime(2026, 4, 1), dt.datetime(2026, 5, 1)))
    assert "In(city, [临城])" in plan or "EqualTo(city,临城)" in plan
    assert "GreaterThanOrEqual(crawled_at" in plan and "LessThan(crawled_at" in plan


def test_newest_record_is_an_aggregate_not_a_window(spark):
    plan = plan_of(jobs.latest_listings(spark, data_dir("sf0.01")))
    assert "SortAggregate" in plan and "Window" not in plan
