"""Jobs over a data folder: each reads the tables it needs and returns its result.

Every function takes ``(spark, folder)`` where ``folder`` holds the source
tables as Parquet (see ``homescope.tables``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homescope.operators import current
from homescope.operators.cleaning import drop_incomplete, write_normalized
from homescope.operators.probable_split import ProbableSplitter, probable_word_counts
from homescope.operators.ranking import top_k
from homescope.operators.tokens import Segmenter
from homescope.plans import (
    approx, comparables, dedup, dictionary, filters, frontier, history, inventory, market, models, panels, publish, quality, reports, similar,
    sources_merge,
)
from homescope.sources import feed as feed_source
from homescope.sources import pages as pages_source
from homescope.session import Scratch, run_dir, work_dir
from homescope.sources.report_store import ReportStore
from homescope.tables import load


def _crawls(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "listing_crawls")


def _segmenter(spark: SparkSession, folder: str) -> Segmenter:
    return Segmenter.from_table(load(spark, folder, "segment_words"))


def complete_listings(spark: SparkSession, folder: str) -> DataFrame:
    return reports.complete_listings(_crawls(spark, folder))


def listings_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.listings_by_city(_crawls(spark, folder))


def price_by_orientation_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_by_orientation_city(_crawls(spark, folder))


def layout_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.layout_mix(_crawls(spark, folder))


def title_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return reports.title_keywords(_crawls(spark, folder), _segmenter(spark, folder))


def price_by_period_slice(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_by_period_slice(_crawls(spark, folder))


def price_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_by_city(_crawls(spark, folder))


def title_keywords_preview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.title_keywords_preview(_crawls(spark, folder), _segmenter(spark, folder))


def segment_titles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_titles(_crawls(spark, folder), _segmenter(spark, folder))


def _reports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return reports.all_reports(_crawls(spark, folder), _segmenter(spark, folder))


def panel_city_volume(spark: SparkSession, folder: str) -> DataFrame:
    return panels.panel_city_volume(reports.listings_by_city(_crawls(spark, folder)))


def panel_city_map(spark: SparkSession, folder: str) -> DataFrame:
    return panels.panel_city_map(reports.listings_by_city(_crawls(spark, folder)), load(spark, folder, "places"))


def unmapped_cities(spark: SparkSession, folder: str) -> DataFrame:
    return panels.unmapped_cities(reports.listings_by_city(_crawls(spark, folder)), load(spark, folder, "places"))


def panel_price_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return panels.panel_price_matrix(reports.price_by_orientation_city(_crawls(spark, folder)))


def panel_city_price(spark: SparkSession, folder: str) -> DataFrame:
    return panels.panel_city_price(reports.price_by_city(_crawls(spark, folder)))


def panel_layout_radar(spark: SparkSession, folder: str) -> DataFrame:
    return panels.panel_layout_radar(reports.layout_mix(_crawls(spark, folder)))


def panel_layout_share(spark: SparkSession, folder: str) -> DataFrame:
    return panels.panel_layout_share(reports.layout_mix(_crawls(spark, folder)))


def panel_keyword_cloud(spark: SparkSession, folder: str) -> DataFrame:
    return panels.panel_keyword_cloud(reports.title_keywords(_crawls(spark, folder), _segmenter(spark, folder)))


def keyword_cloud_weights(spark: SparkSession, folder: str) -> DataFrame:
    return panels.keyword_cloud_weights(reports.title_keywords(_crawls(spark, folder), _segmenter(spark, folder)))


def panel_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    return panels.panel_price_trend(reports.price_by_period_slice(_crawls(spark, folder)))


def dashboard_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Store the six reports under a fresh run folder, then build the bundle from the stored tables."""
    store = ReportStore(path=run_dir(spark, "reports"))
    publish.store_reports(_crawls(spark, folder), _segmenter(spark, folder), store)
    return publish.bundle_from_store(spark, store, load(spark, folder, "places"))


def filtered_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The six reports behind a city and time filter; here every city and the whole span."""
    return filters.filtered_reports(_crawls(spark, folder), _segmenter(spark, folder))


def normalize_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the normalised table and its price quarantine under a run folder; return the table."""
    out = run_dir(spark, "normalized")
    write_normalized(_crawls(spark, folder), f"{out}/listings", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/listings")


def latest_listings(spark: SparkSession, folder: str) -> DataFrame:
    return current.latest_listings(_crawls(spark, folder))


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return current.current_listings(_crawls(spark, folder))


def price_by_build_year(spark: SparkSession, folder: str) -> DataFrame:
    return market.price_by_build_year(_current(spark, folder))


def total_price_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return market.total_price_by_city(_current(spark, folder))


def city_supply_share(spark: SparkSession, folder: str) -> DataFrame:
    return market.city_supply_share(_current(spark, folder))


def price_rollup_city_layout(spark: SparkSession, folder: str) -> DataFrame:
    return market.price_rollup_city_layout(_current(spark, folder))


def layout_mix_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return market.layout_mix_by_city(_current(spark, folder))


def title_keywords_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return market.title_keywords_by_city(_current(spark, folder), _segmenter(spark, folder))


def distinctive_keywords_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return market.distinctive_keywords_by_city(_current(spark, folder), _segmenter(spark, folder))


def keyword_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return market.keyword_pairs(_current(spark, folder), _segmenter(spark, folder))


def city_price_median(spark: SparkSession, folder: str) -> DataFrame:
    return market.city_price_median(_current(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return market.price_outliers(_current(spark, folder))


def price_histogram_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return market.price_histogram_by_city(_current(spark, folder))


def listing_price_rank_in_city(spark: SparkSession, folder: str) -> DataFrame:
    return market.listing_price_rank_in_city(_current(spark, folder))


def days_on_market_by_city(spark: SparkSession, folder: str) -> DataFrame:
    crawls = _crawls(spark, folder)
    return history.days_on_market_by_city(crawls, current.current_listings(crawls))


def price_change_events(spark: SparkSession, folder: str) -> DataFrame:
    return history.price_change_events(_crawls(spark, folder))


def price_history_scd(spark: SparkSession, folder: str) -> DataFrame:
    return history.price_history_scd(_crawls(spark, folder))


def listing_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return history.listing_lifecycle(_crawls(spark, folder))


def stale_listings(spark: SparkSession, folder: str) -> DataFrame:
    return history.stale_listings(_crawls(spark, folder))


def price_drop_listings(spark: SparkSession, folder: str) -> DataFrame:
    return history.price_drop_listings(_crawls(spark, folder))


def weekly_city_price_index(spark: SparkSession, folder: str) -> DataFrame:
    return history.weekly_city_price_index(_crawls(spark, folder))


def rolling_7day_new_listings(spark: SparkSession, folder: str) -> DataFrame:
    return history.rolling_7day_new_listings(_crawls(spark, folder))


def keyword_trend_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return history.keyword_trend_weekly(_crawls(spark, folder), _segmenter(spark, folder))


def duplicate_crawl_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_crawl_rows(_crawls(spark, folder))


def column_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_quality_profile(_crawls(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrival_report(_crawls(spark, folder))


def implied_area_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.implied_area_check(_crawls(spark, folder))


def page_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    return quality.page_fetch_health(load(spark, folder, "listing_pages"))


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "listing_feed")


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "listing_pages")


def ingest_json_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write parsed feed rows and the bad-line quarantine under a run folder; return the parsed table."""
    out = run_dir(spark, "feed")
    feed_source.ingest_json_feed(_feed(spark, folder), f"{out}/listings", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/listings")


def extract_page_fields(spark: SparkSession, folder: str) -> DataFrame:
    return pages_source.extract_page_fields(_pages(spark, folder))


def merge_sources_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Store the newest crawls as the listing table, merge the feed into it, and return the stored result."""
    scratch = Scratch(spark, "listings")
    listings = scratch.store(sources_merge.newest_per_listing(sources_merge.crawl_candidates(_crawls(spark, folder))))
    merged = scratch.store(sources_merge.merge_into(listings, sources_merge.feed_candidates(_feed(spark, folder))))
    return sources_merge.snapshot_columns(merged)


def source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return sources_merge.source_coverage(_crawls(spark, folder), _feed(spark, folder), _pages(spark, folder))


def reconcile_sources(spark: SparkSession, folder: str) -> DataFrame:
    return sources_merge.reconcile_sources(_crawls(spark, folder), _feed(spark, folder), _pages(spark, folder))


def city_price_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return approx.city_price_quantiles_approx(_current(spark, folder))


def approx_distinct_listings_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_listings_by_city(_crawls(spark, folder))


def approx_top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_keywords(_crawls(spark, folder), _segmenter(spark, folder))


def stratified_sample_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return approx.stratified_sample_by_city(_crawls(spark, folder))


def near_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    work_dir(spark)
    return dedup.near_duplicate_clusters(_current(spark, folder), _segmenter(spark, folder))


def kmeans_city_segments(spark: SparkSession, folder: str) -> DataFrame:
    return models.kmeans_city_segments(_current(spark, folder))


def price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the price model, store it under a run folder, and score the held-out listings."""
    return models.price_model(_current(spark, folder), run_dir(spark, "price-model"))


def feed_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.feed_file_audit(_feed(spark, folder))


def listing_turnover_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return market.listing_turnover_by_city(_crawls(spark, folder))


def dictionary_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return dictionary.dictionary_gaps(_crawls(spark, folder), _segmenter(spark, folder))


def cross_site_reposts(spark: SparkSession, folder: str) -> DataFrame:
    work_dir(spark)
    return dedup.cross_site_reposts(_current(spark, folder), _segmenter(spark, folder))


def probable_title_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty commonest title words when every title is split in its most probable way."""
    splitter = ProbableSplitter.from_table(load(spark, folder, "segment_words"))
    return top_k(probable_word_counts(drop_incomplete(_crawls(spark, folder)), splitter), "total", "word", 50)


def filtered_dashboards(spark: SparkSession, folder: str) -> DataFrame:
    """Store the dashboard panels for every city and month, and return them."""
    rows = filters.filtered_dashboards(_crawls(spark, folder), _segmenter(spark, folder), load(spark, folder, "places"))
    return publish.publish_filtered_dashboards(rows, ReportStore(path=run_dir(spark, "filtered-dashboards")))


def comparable_price_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return comparables.comparable_price_ratio(_current(spark, folder))


def crawl_frontier(spark: SparkSession, folder: str) -> DataFrame:
    return frontier.crawl_frontier(_pages(spark, folder), _crawls(spark, folder))


def city_inventory_daily(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.city_inventory_daily(_crawls(spark, folder), _current(spark, folder))


def raw_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all sources into one listing file and publish the six reports on it."""
    listings = sources_merge.processed_listings(_crawls(spark, folder), _feed(spark, folder), _pages(spark, folder))
    root = run_dir(spark, "processed")
    return publish.publish_processed(
        listings, f"{root}/listings", load(spark, folder, "segment_words"), ReportStore(path=f"{root}/reports")
    )


def dictionary_coverage_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return dictionary.dictionary_coverage_by_city(_current(spark, folder), _segmenter(spark, folder))


def keyword_price_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return comparables.keyword_price_ratio(_current(spark, folder), _segmenter(spark, folder))


def new_title_words(spark: SparkSession, folder: str) -> DataFrame:
    return dictionary.new_title_words(_current(spark, folder), load(spark, folder, "segment_words"))


def place_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return dictionary.place_suggestions(unmapped_cities(spark, folder), load(spark, folder, "places"))


def homes_from_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Combine all adverts of the same home and store the homes."""
    store = ReportStore(path=run_dir(spark, "homes"))
    return publish.publish_homes(_crawls(spark, folder), load(spark, folder, "segment_words"), store)


def similar_listings(spark: SparkSession, folder: str) -> DataFrame:
    return similar.similar_listings(_current(spark, folder))
