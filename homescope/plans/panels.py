"""Datasets behind the eight dashboard panels, built from the six reports.

Each panel takes report rows (small aggregates) and returns flat, typed rows;
empty input gives an empty panel. ``dashboard_bundle`` serialises all eight.

``within`` names columns that tell several dashboards apart: every position,
index, total and bound is then taken among the rows with equal values there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homescope.functions.numeric import div_round_half_away

PANELS = (
    ("bar_chart_data", "panel_city_volume"),
    ("map3d_chart_data", "panel_city_map"),
    ("bar3d_chart_data", "panel_price_matrix"),
    ("city_bar_chart_data", "panel_city_price"),
    ("huxin_radar_chart_data", "panel_layout_radar"),
    ("huxin_pie_chart_data", "panel_layout_share"),
    ("wordcloud_chart_data", "panel_keyword_cloud"),
    ("year_line_chart_data", "panel_price_trend"),
)


Within = tuple[str, ...]


def _numbered(within: Within, *order: Column) -> Column:
    """1, 2, ... in the given order over the (report-sized) rows of each dashboard."""
    return F.row_number().over(Window.partitionBy(*within).orderBy(*order)).cast("int")


def panel_city_volume(by_city: DataFrame, within: Within = ()) -> DataFrame:
    """Bar series: position, city, total; largest first, ties by city."""
    return by_city.select(
        *within, _numbered(within, F.col("total").desc(), F.col("city").asc()).alias("position"), "city", "total"
    )


def panel_city_map(
    by_city: DataFrame, places: DataFrame, suffix: str = "市", divisor: float = 5.0, within: Within = ()
) -> DataFrame:
    """Map points: city + suffix matched exactly to a place, height = total / divisor.

    ``places`` is a fixed-size lookup, so the planner broadcasts it from its
    file statistics; unmatched cities are dropped.
    """
    pts = by_city.select(*within, F.concat(F.col("city"), F.lit(suffix)).alias("place"), "total")
    return pts.join(places.select("place", "lon", "lat"), "place", "inner").select(
        *within, "place", "lon", "lat", (F.col("total") / F.lit(float(divisor))).alias("height")
    )


def unmapped_cities(by_city: DataFrame, places: DataFrame, suffix: str = "市") -> DataFrame:
    """Cities of the volume report with no place matching city + suffix."""
    keyed = by_city.withColumn("place", F.concat(F.col("city"), F.lit(suffix)))
    return keyed.join(places.select("place"), "place", "left_anti").select("city", "total")


def panel_price_matrix(by_pair: DataFrame, within: Within = ()) -> DataFrame:
    """Price cells with 0-based axis indices (code-point order) and the shared colour range."""
    def index(axis: str) -> Column:
        return (F.dense_rank().over(Window.partitionBy(*within).orderBy(axis)) - 1).cast("int")

    whole = Window.partitionBy(*within)
    return by_pair.select(
        *within, index("orientation").alias("x_idx"), index("city").alias("y_idx"), "orientation", "city", "avg_price",
        F.min("avg_price").over(whole).alias("min_price"),
        F.max("avg_price").over(whole).alias("max_price"),
    )


def panel_city_price(by_city_price: DataFrame, within: Within = ()) -> DataFrame:
    """Bar series of mean price per city, dearest first, null last, ties by city."""
    return by_city_price.select(
        *within, _numbered(within, F.col("avg_price").desc_nulls_last(), F.col("city").asc()).alias("position"),
        "city", "avg_price",
    )


def panel_layout_radar(mix: DataFrame, pad: int = 200, within: Within = ()) -> DataFrame:
    """Layout counts with one shared axis bound: the largest total plus ``pad``."""
    return mix.select(
        *within, "position", "layout", "total",
        (F.max("total").over(Window.partitionBy(*within)) + F.lit(pad)).cast("bigint").alias("axis_max"),
    )


def panel_layout_share(mix: DataFrame, within: Within = ()) -> DataFrame:
    """Pie data: share of each layout_mix row in the grand total, and a caption."""
    g = F.sum("total").over(Window.partitionBy(*within)).cast("bigint")
    return mix.select(*within, "position", "layout", "total", g.alias("grand_total")).select(
        *within, "position", "layout", "total",
        div_round_half_away(F.col("total") * F.lit(100), F.col("grand_total"), 2).alias("pct"),
        "grand_total",
        F.concat(F.lit("总计 "), F.col("grand_total").cast("string"), F.lit(" 套房源")).alias("caption"),
    )


def panel_keyword_cloud(keywords: DataFrame, within: Within = ()) -> DataFrame:
    """Word cloud data: word and total pairs."""
    return keywords.select(*within, "word", F.col("total").cast("bigint"))


def keyword_cloud_weights(keywords: DataFrame, lo: int = 12, hi: int = 60) -> DataFrame:
    """Totals scaled linearly to a display size in [lo, hi]; the midpoint when all are equal."""
    whole = Window.partitionBy()
    k = keywords.select("word", "total", F.min("total").over(whole).alias("_mn"), F.max("total").over(whole).alias("_mx"))
    span = F.col("_mx") - F.col("_mn")
    num = F.lit(lo) * span + F.lit(hi - lo) * (F.col("total") - F.col("_mn"))
    size = F.when(span == 0, F.lit((lo + hi) / 2.0)).otherwise(div_round_half_away(num, span, 2))
    return k.select("word", "total", size.alias("size"))


def panel_price_trend(period_slice: DataFrame, within: Within = ()) -> DataFrame:
    """Line series of the period slice in ascending period order."""
    return period_slice.select(
        *within, _numbered(within, F.col("build_period").asc()).alias("position"), "build_period", "avg_price"
    )


def build_panels(reports: dict[str, DataFrame], places: DataFrame, within: Within = ()) -> dict[str, DataFrame]:
    """All eight panel datasets from the six reports, keyed by panel function name."""
    return {
        "panel_city_volume": panel_city_volume(reports["listings_by_city"], within=within),
        "panel_city_map": panel_city_map(reports["listings_by_city"], places, within=within),
        "panel_price_matrix": panel_price_matrix(reports["price_by_orientation_city"], within=within),
        "panel_city_price": panel_city_price(reports["price_by_city"], within=within),
        "panel_layout_radar": panel_layout_radar(reports["layout_mix"], within=within),
        "panel_layout_share": panel_layout_share(reports["layout_mix"], within=within),
        "panel_keyword_cloud": panel_keyword_cloud(reports["title_keywords"], within=within),
        "panel_price_trend": panel_price_trend(reports["price_by_period_slice"], within=within),
    }


# Order of the objects inside each payload array.
_PAYLOAD_ORDER = {
    "panel_city_map": lambda: [F.col("place").asc()],
    "panel_price_matrix": lambda: [F.col("x_idx").asc(), F.col("y_idx").asc()],
    "panel_keyword_cloud": lambda: [F.col("total").desc(), F.col("word").asc()],
}


def _payload(name: str, df: DataFrame, within: Within = ()) -> DataFrame:
    """One JSON array with the rows of a panel, for each dashboard that has any."""
    order = _PAYLOAD_ORDER.get(name, lambda: [F.col("position").asc()])()
    row = F.struct(*[c for c in df.columns if c not in within])
    ranked = df.select(*within, _numbered(within, *order).alias("_ord"), row.alias("row"))
    packed = ranked.groupBy(*within).agg(F.sort_array(F.collect_list(F.struct("_ord", "row"))).alias("items"))
    items = F.transform(F.col("items"), lambda x: x["row"])
    return packed.select(*within, F.coalesce(F.to_json(items, {"ignoreNullFields": "false"}), F.lit("[]")).alias("payload"))


def dashboard_bundle(panels: dict[str, DataFrame], fallbacks: dict[str, bool] | None = None) -> DataFrame:
    """One row per panel: its JSON array payload (rows in display order) and a fallback flag."""
    fallbacks = fallbacks or {}
    out = None
    for panel, fn in PANELS:
        part = _payload(fn, panels[fn]).select(
            F.lit(panel).alias("panel"), "payload", F.lit(bool(fallbacks.get(fn, False))).alias("is_fallback")
        )
        out = part if out is None else out.unionByName(part)
    return out


def dashboard_bundles(panels: dict[str, DataFrame], within: Within) -> DataFrame:
    """One row per dashboard and panel with its JSON array payload; a panel without rows gives an empty array.

    ``within`` must not be null in any row. Every dashboard has a layout share.
    """
    names = F.explode(F.array(*[F.lit(panel) for panel, _ in PANELS])).alias("panel")
    payloads = None
    for panel, fn in PANELS:
        part = _payload(fn, panels[fn], within).withColumn("panel", F.lit(panel))
        payloads = part if payloads is None else payloads.unionByName(part)
    every = panels["panel_layout_share"].select(*within).distinct().select(*within, names)
    return every.join(payloads, [*within, "panel"], "left").select(*within, "panel", F.coalesce("payload", F.lit("[]")).alias("payload"))
