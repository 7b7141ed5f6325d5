"""Loading the source tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Reads
are lazy; column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("listing_crawls", "listing_pages", "listing_feed", "places", "segment_words")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The named table of a data folder."""
    return spark.read.parquet(table_path(folder, name))
