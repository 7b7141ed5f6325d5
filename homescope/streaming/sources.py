"""Streaming reads of arriving crawl records and feed lines (declared schemas)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homescope.schema import CRAWL_SCHEMA
from homescope.sources.feed import FEED_SCHEMA


def crawl_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Crawl records as they land as Parquet files under ``path``."""
    reader = spark.readStream.schema(CRAWL_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stored feed lines as they land as Parquet files under ``path``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
