"""The crawler's JSON-lines export: one stored row per received line.

Each line is parsed once into a VARIANT with ``try_parse_json`` and every
field is taken with its JSON type checked, so a number where text is
expected (or the reverse) gives null instead of a silent conversion. A line
is good when it is one JSON object whose ``id`` is an integer. A file
delivered twice repeats (file_name, line_no); only the delivery with the
smallest line_id is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from homescope.functions.timecols import parse_utc_timestamp

FEED_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("received_at", TimestampType()),
    StructField("line", StringType()),
])

# JSON key of each listing column in the export.
FEED_KEYS = {
    "city": "city",
    "layout": "huxin",
    "orientation": "direction",
    "build_period": "set_time",
    "unit_price": "avg_price",
    "total_price": "price",
    "title": "title",
}
CRAWL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

BAD_COLUMNS = ("line_id", "file_name", "line_no", "received_at", "line")
PARSED_COLUMNS = (
    "line_id", "listing_id", "city", "layout", "orientation", "build_period", "unit_price", "total_price",
    "title", "crawled_at", "received_at",
)


def _field(v: Column, key: str) -> tuple[Column, Column]:
    f = F.try_variant_get(v, f"$.{key}", "variant")
    return f, F.schema_of_variant(f)


def _text(v: Column, key: str) -> Column:
    """A JSON string value; any other type gives null."""
    f, t = _field(v, key)
    return F.when(t == "STRING", F.try_variant_get(f, "$", "string"))


def _plain_digits(number: Column) -> Column:
    """A number without exponent and closing zeros."""
    digits = F.format_string("%s", number.try_cast("decimal(38,12)").cast("string"))
    return F.when(number.try_cast("decimal(38,12)") == 0, "0").when(
        digits.contains("."), F.regexp_replace(digits, r"\.?0+$", "")
    )


def _text_or_number(v: Column, key: str) -> Column:
    """A JSON string as is, or a JSON number in its shortest decimal form."""
    f, t = _field(v, key)
    s = F.try_variant_get(f, "$", "string")
    return (
        F.when(t == "STRING", s)
        .when((t == "BIGINT") | t.startswith("DECIMAL"), s)
        .when(t.isin("DOUBLE", "FLOAT"), F.coalesce(_plain_digits(s), s))
    )


def parsed_line(line: Column) -> Column:
    """The line as one JSON value, or null if it does not parse or something follows the value.

    The parser stops after the first value, so the line is read as the first of
    two array elements: the second must still be the added number.
    """
    both = F.try_parse_json(F.concat(F.lit("["), line, F.lit(",7]")))
    return F.when(F.try_variant_get(both, "$[1]", "int") == 7, F.try_variant_get(both, "$[0]", "variant"))


def first_delivery(feed: DataFrame) -> DataFrame:
    """The delivery with the smallest line_id of each (file_name, line_no).

    A grouped minimum combines repeated deliveries map-side, so a file
    delivered many times does not gather its copies in one task.
    """
    rest = [c for c in feed.columns if c not in ("file_name", "line_no", "line_id")]
    first = feed.groupBy("file_name", "line_no").agg(F.min(F.struct("line_id", *rest)).alias("r"))
    return first.select("r.line_id", "file_name", "line_no", *[F.col(f"r.{c}").alias(c) for c in rest])


def judged_lines(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Feed rows with the parsed listing columns and ``good`` (an object with an integer id)."""
    rows = first_delivery(feed) if dedupe else feed
    v = parsed_line(F.col("line"))
    parsed = rows.withColumn("_v", v)
    vid, tid = _field(F.col("_v"), "id")
    good = F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT") & (tid == "BIGINT"), F.lit(False))
    cols = {
        "listing_id": F.when(tid == "BIGINT", F.try_variant_get(vid, "$", "bigint")),
        "city": _text(F.col("_v"), FEED_KEYS["city"]),
        "layout": _text(F.col("_v"), FEED_KEYS["layout"]),
        "orientation": _text(F.col("_v"), FEED_KEYS["orientation"]),
        "build_period": _text_or_number(F.col("_v"), FEED_KEYS["build_period"]),
        "unit_price": _text_or_number(F.col("_v"), FEED_KEYS["unit_price"]),
        "total_price": _text(F.col("_v"), FEED_KEYS["total_price"]),
        "title": _text(F.col("_v"), FEED_KEYS["title"]),
        "crawled_at": parse_utc_timestamp(_text(F.col("_v"), "crawl_time"), CRAWL_TIME_FORMAT),
    }
    return parsed.select("line_id", "file_name", "line_no", "received_at", "line", good.alias("good"),
                         *[c.alias(n) for n, c in cols.items()])


def parse_feed(feed: DataFrame) -> DataFrame:
    """Listing rows of the good, first-delivered lines."""
    return judged_lines(feed).filter("good").select(*PARSED_COLUMNS)


def bad_lines(feed: DataFrame) -> DataFrame:
    """First-delivered lines that are not a JSON object with an integer id."""
    return judged_lines(feed).filter(~F.col("good")).select(*BAD_COLUMNS)


def ingest_json_feed(feed: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Store parsed listing rows and the quarantine of bad lines, replacing both."""
    parse_feed(feed).write.mode("overwrite").parquet(table_path)
    bad_lines(feed).write.mode("overwrite").parquet(quarantine_path)


def read_feed_files(spark, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored export lines with the declared feed schema (never inferred)."""
    return spark.read.format(fmt).schema(FEED_SCHEMA).load(path)
