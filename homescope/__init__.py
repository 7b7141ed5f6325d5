"""Spark-native analytics for second-hand housing listings.

The package cleans crawled listing tables, computes market reports and the
data behind a dashboard, and publishes the results, all as lazy Spark
DataFrame plans. Sub-packages:

* ``functions``  column expressions: trimming, price parsing, rounding, dates,
  dictionary segmentation of unspaced Chinese titles.
* ``operators``  reusable DataFrame -> DataFrame steps: completeness filter,
  normalisation, current listing per id, ranking, percentiles, graphs.
* ``sources``    readers and writers: listing CSV, JSON-lines feed, detail
  pages, report tables (files or JDBC).
* ``plans``      the report and analysis jobs built from the operators.
* ``streaming``  Structured Streaming refresh and ingest jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
