"""Current-state listing table fed by a crawl stream.

Each micro-batch is merged into the stored table by listing. The newest record of
a listing stays: latest crawl, then latest arrival, then smallest fields with null
first. So a late, older record changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from homescope.operators.current import latest_listings
from homescope.schema import CRAWL_SCHEMA
from homescope.streaming.stored_table import StoredTable, start_storing


def _newest(crawls: DataFrame) -> DataFrame:
    return latest_listings(crawls, with_count=False)


def listing_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, CRAWL_SCHEMA, _newest)


def start_snapshot_upsert(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the listing table under ``path`` from a crawl stream."""
    return start_storing(stream, {listing_table(stream.sparkSession, path): _newest}, checkpoint, available_now)


def stored_listings(spark: SparkSession, path: str) -> DataFrame:
    """One row per listing, with the raw crawl columns."""
    return listing_table(spark, path).read()
