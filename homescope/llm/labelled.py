"""Labelled rows to fit a model on, and rows held out from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 12_000


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of ids that no model may learn from, by the checksum of the id's text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, columns: list[str], rows: int = SAMPLE_ROWS) -> DataFrame:
    """``columns`` of documents with a known ``label`` (as ``y``), outside the held-out ids.

    At most ``rows`` labelled ids are taken, chosen by a hash of the id, so the
    side that is sent to all tasks has a fixed bound.
    """
    chosen = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).select(
        F.col("doc_id").alias("labelled_id"), F.col(label).cast("double").alias("y")
    ).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows)
    return docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select(*columns, "y")
