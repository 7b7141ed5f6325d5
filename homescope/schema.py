"""Column names and schemas of the listing tables."""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

# The seven listing fields every report needs; a row missing any of them is incomplete.
LISTING_FIELDS = ("city", "layout", "orientation", "build_period", "unit_price", "title", "total_price")

# Raw crawl columns in table order.
CRAWL_COLUMNS = (
    "listing_id", "site", "url", "crawled_at", "ingested_at", "city", "layout", "orientation",
    "build_period", "unit_price", "total_price", "title",
)

# Columns compared, in order, to break a tie between two crawls of one listing at the same times.
TIE_BREAK_COLUMNS = (
    "url", "site", "city", "layout", "orientation", "build_period", "unit_price", "total_price", "title",
)

CRAWL_SCHEMA = StructType(
    [StructField("listing_id", LongType()), StructField("site", StringType()), StructField("url", StringType()),
     StructField("crawled_at", TimestampType()), StructField("ingested_at", TimestampType())]
    + [StructField(c, StringType()) for c in CRAWL_COLUMNS[5:]]
)

# Field names used by the crawler's CSV header, mapped to ours.
SOURCE_HEADER = {
    "城市": "city",
    "户型": "layout",
    "方位": "orientation",
    "时间": "build_period",
    "均价": "unit_price",
    "标题": "title",
    "总价": "total_price",
}

# Label of the remainder row of a top-k layout report ("other layouts").
OTHER_LAYOUT = "其他户型"
