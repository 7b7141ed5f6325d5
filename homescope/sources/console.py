"""Console output of a result, for jobs that print what they store."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows without truncating text."""
    df.show(n, truncate=False)
