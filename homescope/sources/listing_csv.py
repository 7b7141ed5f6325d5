"""The crawler's listing CSV: header row with the source's Chinese field names.

The file is read with a declared schema (never inferred). Columns are found
by header name, so any column order works, and the listing fields are
renamed to English. Plain (non multi-line) parsing keeps files splittable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from homescope.schema import CRAWL_COLUMNS, SOURCE_HEADER

# Timestamps are written with microseconds and an offset, so any session time zone reads them back.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_TYPES = {"listing_id": LongType(), "crawled_at": TimestampType(), "ingested_at": TimestampType()}

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "PERMISSIVE",
}


def _header(spark: SparkSession, path: str) -> list[str]:
    # Reading with header=true and no schema only looks at the first line of the first file.
    return spark.read.options(**CSV_OPTIONS).csv(path).columns


def read_listing_csv(spark: SparkSession, path: str, all_text: bool = False) -> DataFrame:
    """Listing rows from a CSV with a Chinese header; empty fields read as null.

    With ``all_text`` every column is read as text (as the report jobs do);
    otherwise listing_id is a bigint and the two times are timestamps.
    """
    header = _header(spark, path)
    english = [SOURCE_HEADER.get(h, h) for h in header]
    schema = StructType(
        [StructField(h, StringType() if all_text else _TYPES.get(e, StringType())) for h, e in zip(header, english)]
    )
    raw = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
    cols = []
    for h, e in zip(header, english):
        c = F.col(f"`{h}`")
        if isinstance(schema[h].dataType, StringType):
            c = F.when(c != "", c)
        cols.append(c.alias(e))
    out = raw.select(*cols)
    ordered = [c for c in CRAWL_COLUMNS if c in out.columns] + [c for c in out.columns if c not in CRAWL_COLUMNS]
    return out.select(*ordered)


def write_listing_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write listing rows as a space-preserving CSV with the source's Chinese header."""
    back = {v: k for k, v in SOURCE_HEADER.items()}
    out = df.select(*[F.col(c).alias(back.get(c, c)) for c in df.columns])
    out.write.mode(mode).options(**CSV_OPTIONS).option("quoteAll", "false").csv(path)
