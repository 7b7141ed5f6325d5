"""Dropping rows that cannot match before they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits in all, and in one row of the bitmap; the whole bitmap takes 16 MB however many values it stands for.
BITS = 1 << 27
ROW_BITS = 1 << 15


def _bit(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(BITS)) + 1


def possibly_among(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Rows of ``rows`` whose ``column`` may occur in the one-column table ``values``; no row that does is lost.

    ``values`` become bits of one bitmap of fixed size, which every task gets. Others
    pass by chance: fewer than one in a hundred up to a million values, more beyond.
    """
    marked = values.select(_bit(F.col(values.columns[0])).alias("b"))
    bitmap = marked.groupBy(F.bitmap_bucket_number("b").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("b")).alias("_bits")
    )
    place = F.bitmap_bit_position("_bit")
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(_byte, cast(_place % 8 as int)) & 1") == 1
    keyed = rows.withColumn("_bit", _bit(F.col(column))).withColumn("_bucket", F.bitmap_bucket_number("_bit"))
    return keyed.join(F.broadcast(bitmap), "_bucket").withColumns({"_byte": byte, "_place": place}).filter(is_set).select(*rows.columns)
