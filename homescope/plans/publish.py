"""Whole publishing jobs: listing CSV in, stored report tables out.

Each job reads the crawler's CSV (header row, every column as text), drops
rows with any missing field, computes its reports and replaces the stored
tables, so a rerun leaves the same contents. The returned DataFrame is read
back from the store.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.operators.current import current_listings
from homescope.operators.tokens import Segmenter
from homescope.plans import panels as P
from homescope.plans import reports as R
from homescope.plans.dedup import home_of_listings, homes_from_listings
from homescope.plans.report_aggregates import report_aggregates, reports_from_aggregates
from homescope.session import materialize
from homescope.sources.console import preview as show
from homescope.sources.listing_csv import read_listing_csv, write_listing_csv
from homescope.sources.report_store import ReportStore

# Stored table name of each report.
REPORT_TABLES = {
    "listings_by_city": "city_counts",
    "price_by_orientation_city": "direction_city_avg_price",
    "layout_mix": "huxin_counts_modified",
    "title_keywords": "title_top_keywords",
    "price_by_period_slice": "set_time_avg_price_subset",
    "price_by_city": "city_avg_price",
}
BUNDLE_TABLE = "dashboard_bundle"
FILTERED_TABLE = "filtered_dashboards"
HOMES_TABLE, HOME_OF_LISTING_TABLE = "homes", "home_of_listing"


def read_complete_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """The listing CSV as text with every row holding a missing field dropped."""
    return read_listing_csv(spark, csv_path, all_text=True).na.drop("any")


def publish_city_counts(spark: SparkSession, csv_path: str, store: ReportStore) -> DataFrame:
    rows = read_complete_csv(spark, csv_path)
    store.write(R.listings_by_city(rows, complete=True), REPORT_TABLES["listings_by_city"])
    return store.read(spark, REPORT_TABLES["listings_by_city"])


def publish_orientation_city_price(spark: SparkSession, csv_path: str, store: ReportStore) -> DataFrame:
    rows = read_complete_csv(spark, csv_path)
    name = REPORT_TABLES["price_by_orientation_city"]
    store.write(R.price_by_orientation_city(rows, complete=True), name, writers=1)
    return store.read(spark, name)


def publish_layout_mix(spark: SparkSession, csv_path: str, store: ReportStore) -> DataFrame:
    rows = read_complete_csv(spark, csv_path)
    name = REPORT_TABLES["layout_mix"]
    store.write(R.layout_mix(rows, complete=True), name)
    return store.read(spark, name)


def publish_title_keywords(
    spark: SparkSession, csv_path: str, words: DataFrame, store: ReportStore, preview: int = 20
) -> DataFrame:
    """Top 50 title words stored; the first ``preview`` printed to the console."""
    rows = read_complete_csv(spark, csv_path)
    name = REPORT_TABLES["title_keywords"]
    store.write(R.title_keywords(rows, Segmenter.from_table(words), complete=True), name)
    stored = store.read(spark, name)
    show(store.read(spark, name, order_by=[F.col("total").desc(), F.col("word").asc()]), preview)
    return stored


def publish_period_city_prices(spark: SparkSession, csv_path: str, store: ReportStore) -> DataFrame:
    """Period slice and city means from one read: one keyed aggregate feeds both tables."""
    rows = read_complete_csv(spark, csv_path)
    agg = report_aggregates(rows, None, kinds=("city", "build_period")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reps = reports_from_aggregates(agg)
        period, city = REPORT_TABLES["price_by_period_slice"], REPORT_TABLES["price_by_city"]
        store.write_all({period: reps["price_by_period_slice"], city: reps["price_by_city"]})
    finally:
        agg.unpersist()
    return (
        store.read(spark, period).select(F.lit(period).alias("report"), F.col("build_period").alias("label"), "avg_price")
        .unionByName(store.read(spark, city).select(F.lit(city).alias("report"), F.col("city").alias("label"), "avg_price"))
    )


def stored_reports(spark: SparkSession, store: ReportStore, fallback: dict[str, DataFrame] | None = None):
    """The six stored reports by report name, and which of them are fallbacks."""
    reps, flags = {}, {}
    for rep, table in REPORT_TABLES.items():
        default = (fallback or {}).get(rep)
        reps[rep], flags[rep] = store.read_or_default(spark, table, default)
    return reps, flags


def bundle_from_store(
    spark: SparkSession, store: ReportStore, places: DataFrame, fallback: dict[str, DataFrame] | None = None
) -> DataFrame:
    """The eight-panel bundle built from the stored reports.

    A missing report raises ``MissingReport`` unless ``fallback`` supplies rows
    for it; panels built from fallback rows are flagged.
    """
    reps, flags = stored_reports(spark, store, fallback)
    panels = P.build_panels(reps, places)
    uses = {
        "panel_city_volume": "listings_by_city", "panel_city_map": "listings_by_city",
        "panel_price_matrix": "price_by_orientation_city", "panel_city_price": "price_by_city",
        "panel_layout_radar": "layout_mix", "panel_layout_share": "layout_mix",
        "panel_keyword_cloud": "title_keywords", "panel_price_trend": "price_by_period_slice",
    }
    return P.dashboard_bundle(panels, {p: flags[r] for p, r in uses.items()})


def store_reports(rows: DataFrame, seg: Segmenter, store: ReportStore, complete: bool = False) -> None:
    """Compute the six reports from one scan (the keyed aggregate, persisted) and store them."""
    from homescope.operators.cleaning import drop_incomplete

    agg = report_aggregates(rows if complete else drop_incomplete(rows), seg).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.write_all({REPORT_TABLES[rep]: df for rep, df in reports_from_aggregates(agg).items()})
    finally:
        agg.unpersist()


def publish_all_reports(
    spark: SparkSession, csv_path: str, words: DataFrame, places: DataFrame, store: ReportStore
) -> DataFrame:
    """Read the CSV once, store the six reports and the bundle; return (table_name, row_count).

    The CSV is scanned once into the keyed aggregate, which is persisted; it is
    bounded by the number of distinct report keys, not by the input size.
    """
    store_reports(read_complete_csv(spark, csv_path), Segmenter.from_table(words), store, complete=True)
    store.write(bundle_from_store(spark, store, places), BUNDLE_TABLE)
    manifest = None
    for table in list(REPORT_TABLES.values()) + [BUNDLE_TABLE]:
        part = store.read(spark, table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count"
        )
        manifest = part if manifest is None else manifest.unionByName(part)
    return manifest


def publish_processed(listings: DataFrame, csv_path: str, words: DataFrame, store: ReportStore) -> DataFrame:
    """Write processed listings as a CSV, store the six reports on them, and return these in long form.

    The reports are computed from the file, so whoever reads it gets the same
    figures. A rerun replaces the file and the tables.
    """
    spark = listings.sparkSession
    write_listing_csv(listings, csv_path)
    store_reports(read_complete_csv(spark, csv_path), Segmenter.from_table(words), store, complete=True)
    return R.reports_long(stored_reports(spark, store)[0])


def publish_filtered_dashboards(dashboards: DataFrame, store: ReportStore) -> DataFrame:
    """Store the panels of all filters as one table, replacing the last ones, and return the stored rows."""
    store.write(dashboards, FILTERED_TABLE, writers=None)
    return store.read(dashboards.sparkSession, FILTERED_TABLE)


def publish_homes(crawls: DataFrame, words: DataFrame, store: ReportStore) -> DataFrame:
    """Store which listing belongs to which home, and the homes; return the homes. A rerun replaces both tables."""
    spark = crawls.sparkSession
    current = materialize(current_listings(crawls).drop("ingested_at", "price_status", "total_price"), "current")
    store.write(home_of_listings(current, Segmenter.from_table(words)), HOME_OF_LISTING_TABLE, writers=None)
    store.write(homes_from_listings(store.read(spark, HOME_OF_LISTING_TABLE), current, crawls), HOMES_TABLE, writers=None)
    return store.read(spark, HOMES_TABLE)
