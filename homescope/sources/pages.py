"""Listing fields from stored detail pages, for either page template.

All extraction is regular expressions on the JVM. A labelled field is the
first non-blank text between tags after its label; if that text is another
label, the field is empty on the page and null here.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homescope.functions.text import PRICE_TYPE, UNROUNDED_TYPE, blank_to_null

# Labels of each field in the two page templates: 所在城市/城市： (city), 房屋户型/户型： (layout),
# 房屋朝向/朝向： (orientation), 建成年代/年代： (year built).
LABELS = {
    "city": ("所在城市", "城市："),
    "layout": ("房屋户型", "户型："),
    "orientation": ("房屋朝向", "朝向："),
    "build_year": ("建成年代", "年代："),
}
ALL_LABELS = tuple(label for pair in LABELS.values() for label in pair)
UNIT_CLASSES = ("unit", "unit-price")
TOTAL_CLASSES = ("total", "total-price")
_WS = r"[\s\x{3000}]"

# Named entities of HTML, without the closing semicolon.
ENTITIES = {name[:-1]: text for name, text in html5.items() if name.endswith(";")}


def _character(point: Column) -> Column:
    return F.decode(F.unhex(F.lpad(F.hex(point), 8, "0")), "UTF-32")


def decode_entities(c: Column) -> Column:
    """Text with named and numeric entities replaced by their characters; unknown ones stay as they are."""
    # One constant, which Spark parses once while it plans the query.
    names = F.from_json(F.lit(json.dumps(ENTITIES)), "map<string,string>")

    def decoded(part: Column) -> Column:
        name = F.regexp_extract(part, r"^&([A-Za-z][A-Za-z0-9]*);$", 1)
        decimal = F.regexp_extract(part, r"^&#([0-9]{1,7});$", 1)
        hexadecimal = F.regexp_extract(part, r"^&#[xX]([0-9A-Fa-f]{1,6});$", 1)
        point = F.when(decimal != "", decimal.try_cast("int")).when(hexadecimal != "", F.conv(hexadecimal, 16, 10).try_cast("int"))
        valid = point.between(1, 0xD7FF) | point.between(0xE000, 0x10FFFF)
        return F.when(name != "", F.coalesce(F.try_element_at(names, name), part)).when(valid, _character(point)).otherwise(part)

    parts = F.regexp_extract_all(c, F.lit(r"&#?[A-Za-z0-9]+;|&|[^&]+"), F.lit(0))
    return F.when(c.contains("&"), F.array_join(F.transform(parts, decoded), "")).otherwise(c)


def _labelled(html: Column, labels: tuple[str, ...]) -> Column:
    pattern = "(?:" + "|".join(labels) + ")" + f"(?:{_WS}*<[^>]*>)*{_WS}*([^<\\s\\x{{3000}}][^<]*)"
    text = blank_to_null(decode_entities(F.regexp_extract(html, pattern, 1)))
    return F.when(~text.isin(*ALL_LABELS), text)


def _class_text(html: Column, classes: tuple[str, ...]) -> Column:
    pattern = r'class="(?:' + "|".join(classes) + r')"[^>]*>([^<]*)'
    return F.regexp_extract(html, pattern, 1)


def _first_number(text: Column) -> Column:
    n = F.regexp_extract(text, r"([0-9]+(?:\.[0-9]+)?)", 1)
    return F.when(n != "", n.try_cast(UNROUNDED_TYPE))


def extract_page_fields(pages: DataFrame) -> DataFrame:
    """One row per page with status 200 and a body: title, city, layout, orientation, year, prices."""
    ok = pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull() & (F.col("html") != ""))
    html = F.col("html")
    h1 = F.regexp_extract(html, r"(?s)<h1(?:\s[^>]*)?>(.*?)</h1>", 1)
    title = blank_to_null(decode_entities(F.regexp_replace(h1, "<[^>]*>", "")))
    year = F.regexp_extract(_labelled(html, LABELS["build_year"]), "([0-9]{4})", 1)
    unit = _first_number(_class_text(html, UNIT_CLASSES))
    total = _first_number(_class_text(html, TOTAL_CLASSES))
    return ok.select(
        "page_id", "listing_id", "fetched_at",
        title.alias("title"),
        _labelled(html, LABELS["city"]).alias("city"),
        _labelled(html, LABELS["layout"]).alias("layout"),
        _labelled(html, LABELS["orientation"]).alias("orientation"),
        F.when(year != "", year.cast("int")).alias("build_year"),
        unit.cast(PRICE_TYPE).alias("unit_price"),
        (total * F.lit(10000)).cast(PRICE_TYPE).alias("total_price"),
    )
