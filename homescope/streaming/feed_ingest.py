"""Continuous parsing of arriving feed lines, each line once.

Each micro-batch adds its good lines to the listing table and its bad ones to the
quarantine. Of a line that was delivered several times the delivery with the smallest
``line_id`` counts, also if it arrives later than another one. Both tables are asked
for that, since one delivery can be good and the other cut short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homescope.sources.feed import BAD_COLUMNS, PARSED_COLUMNS, first_delivery, judged_lines
from homescope.streaming.stored_table import StoredTable, start_storing

GOOD_SCHEMA = (
    "line_id bigint, file_name string, line_no int, listing_id bigint, city string, layout string, orientation string, "
    "build_period string, unit_price string, total_price string, title string, crawled_at timestamp, received_at timestamp"
)
BAD_SCHEMA = "line_id bigint, file_name string, line_no int, received_at timestamp, line string"


def _tables(spark: SparkSession, path: str) -> tuple[StoredTable, StoredTable]:
    """The tables of good and of bad lines."""
    return (
        StoredTable(spark, f"{path}/listings", GOOD_SCHEMA, first_delivery),
        StoredTable(spark, f"{path}/quarantine", BAD_SCHEMA, first_delivery),
    )


def start_feed_ingest(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the listing table and the quarantine under ``path`` from a feed stream."""
    good, bad = _tables(stream.sparkSession, path)
    return start_storing(stream, {
        good: lambda lines: lines.filter("good").select("line_id", "file_name", "line_no", *PARSED_COLUMNS[1:]),
        bad: lambda lines: lines.filter("not good").select(*BAD_COLUMNS),
    }, checkpoint, available_now, prepare=judged_lines)


def _not_delivered_before(lines: DataFrame, others: DataFrame) -> DataFrame:
    earlier = others.select("file_name", "line_no", F.col("line_id").alias("other_id"))
    same = lines["file_name"].eqNullSafe(earlier["file_name"]) & lines["line_no"].eqNullSafe(earlier["line_no"])
    return lines.join(earlier, same & (earlier["other_id"] < lines["line_id"]), "left_anti")


def ingested_listings(spark: SparkSession, path: str) -> DataFrame:
    """Listing rows of the good lines."""
    good, bad = (t.read() for t in _tables(spark, path))
    return _not_delivered_before(good, bad).select(*PARSED_COLUMNS)


def quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines that are not a JSON object with an integer id."""
    good, bad = (t.read() for t in _tables(spark, path))
    return _not_delivered_before(bad, good).select(*BAD_COLUMNS)
