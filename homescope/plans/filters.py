"""Reports and dashboards on a user-filtered slice of the listings, for linked dashboard views."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.functions.timecols import utc_date
from homescope.operators.cleaning import drop_incomplete
from homescope.operators.tokens import Segmenter
from homescope.plans.panels import build_panels, dashboard_bundles
from homescope.plans.report_aggregates import report_aggregates, reports_from_aggregates, reports_within
from homescope.plans.reports import reports_long
from homescope.session import Scratch, materialize


def apply_filter(
    crawls: DataFrame,
    cities: Iterable[str] | DataFrame | None = None,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Rows whose city (as stored) is among ``cities`` and with start <= crawled_at < end.

    ``cities`` may be a list (an IN filter pushed to the scan) or a one-column
    DataFrame of cities (a semi-join, broadcast by the planner when small).
    ``None`` leaves that side of the filter open.
    """
    out = crawls
    if start is not None:
        out = out.filter(F.col("crawled_at") >= F.lit(start))
    if end is not None:
        out = out.filter(F.col("crawled_at") < F.lit(end))
    if isinstance(cities, DataFrame):
        keys = cities.select(F.col(cities.columns[0]).alias("city")).filter(F.col("city").isNotNull()).distinct()
        out = out.join(keys, "city", "left_semi")
    elif cities is not None:
        out = out.filter(F.col("city").isin(list(cities)))
    return out


def filtered_reports(
    crawls: DataFrame,
    seg: Segmenter,
    cities: Iterable[str] | DataFrame | None = None,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """The six reports over the passing rows, stacked in long form (see ``reports_long``)."""
    rows = drop_incomplete(apply_filter(crawls, cities, start, end))
    # Stored once, since every report reads it.
    return reports_long(reports_from_aggregates(materialize(report_aggregates(rows, seg), "filtered")))


def filter_aggregates(complete_rows: DataFrame, seg: Segmenter) -> DataFrame:
    """The keyed report aggregate for every filter that a user can pick.

    ``filter`` is a struct of city and month (the first day of the UTC month of
    the crawl); null means all. The rows are read and grouped once, by city,
    month and report key. The wider filters are grouping sets over that result,
    whose size depends on the number of distinct keys alone.
    """
    rows = complete_rows.withColumns({"_city": F.col("city"), "_month": F.trunc(utc_date("crawled_at"), "month")})
    narrow = report_aggregates(rows, seg, keep=("_city", "_month"))
    keys = [F.col(c) for c in ("kind", "k1", "k2")]
    city, month = F.col("_city"), F.col("_month")
    wide = narrow.groupingSets([[*keys, city, month], [*keys, city], [*keys, month], keys], *keys, city, month)
    sums = wide.agg(
        F.sum("rows").alias("rows"), F.sum("price_sum").cast("decimal(38,6)").alias("price_sum"), F.sum("price_n").alias("price_n"),
        F.grouping("_month").alias("all_months"),
    )
    return sums.filter((F.col("all_months") == 1) | month.isNotNull()).select(
        F.struct(city.alias("city"), month.alias("month")).alias("filter"), "kind", "k1", "k2", "rows", "price_sum", "price_n"
    )


def filtered_dashboards(crawls: DataFrame, seg: Segmenter, places: DataFrame) -> DataFrame:
    """The eight dashboard panels for every filter: (city, month, panel, payload); null city or month means all.

    Top lists, remainders, axis bounds and the slice of build periods are taken
    inside the filter. Rows without a crawl time only count where all months do.
    """
    scratch = Scratch(crawls.sparkSession, "dashboards")
    agg = scratch.store(filter_aggregates(drop_incomplete(crawls), seg))
    reports = {name: scratch.store(report) for name, report in reports_within(agg, "filter").items()}
    bundles = dashboard_bundles(build_panels(reports, places, within=("filter",)), ("filter",))
    return bundles.select("filter.city", "filter.month", "panel", "payload")
