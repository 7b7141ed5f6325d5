"""Streaming crawl and distinct-listing counts per UTC crawl day and city.

A stored table keeps the number of records for every (day, city, listing), which
tells a listing crawled again from a new one. After each micro-batch the counts of
the days that it touched are computed anew and replaced in the output table, so late
records simply change an older day, and a batch that runs again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homescope.functions.timecols import utc_date
from homescope.operators.cleaning import norm_city
from homescope.streaming.stored_table import StoredTable, start_storing

RECORDS_SCHEMA = "day date, city string, listing_id bigint, n bigint"
COUNTS_SCHEMA = "city string, crawls bigint, listings bigint, day date"


def _added_up(records: DataFrame) -> DataFrame:
    # Sorted by day, so that reading a few days skips most of the table.
    return records.groupBy("day", "city", "listing_id").agg(F.sum("n").alias("n")).sort("day")


def _records(crawls: DataFrame) -> DataFrame:
    return crawls.select(
        utc_date("crawled_at").alias("day"), norm_city(F.col("city")).alias("city"), "listing_id", F.lit(1).cast("bigint").alias("n")
    )


def start_daily_city_counts(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the counts under ``path`` from a crawl stream."""
    table = StoredTable(stream.sparkSession, f"{path}/records", RECORDS_SCHEMA, _added_up)

    def replace_days(batch: DataFrame) -> None:
        days = [r["day"] for r in batch.select("day").distinct().collect()]  # days, not records
        counts = table.read().filter(F.col("day").isin(days)).groupBy("day", "city").agg(
            F.sum("n").alias("crawls"), F.count(F.lit(1)).alias("listings")
        )
        writer = counts.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("day").parquet(f"{path}/days")

    return start_storing(stream, {table: _added_up}, checkpoint, available_now, prepare=_records, after=replace_days)


def daily_city_counts(spark: SparkSession, path: str) -> DataFrame:
    """(day, city, crawls, listings) over all records that have arrived."""
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{path}/days").select("day", "city", "crawls", "listings")
