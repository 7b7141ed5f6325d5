"""Small listing tables built by the tests.

The listings below are made up for the tests; '面议' means negotiable and '暂无'
not available. Titles are spaced so that only dictionary words survive.
"""

from __future__ import annotations

import datetime as dt

from homescope.schema import CRAWL_SCHEMA

BASE_TIME = dt.datetime(2026, 3, 2, 8, 0, 0)

# city, layout, orientation, build_period, unit_price, title, total_price
SMALL_ROWS = [
    ("南宁", "三居", "南", "2005", "8500", "南北 通透 学区 房", "120万"),
    ("南宁", "三居", "南", "2005", "9000", "地铁 精装修 学区", "135.5万"),
    ("南宁", "二居", "东", "2010", "8001", "地铁 的 房", "80万"),
    ("南宁", "四居", "南", "2010", "面议", "学区 学区", "200万"),
    ("柳州", "三居", "南", "1998", "7000", "精装修", "90万"),
    ("柳州", "二居", "北", "2005", "7000.01", "地铁", "70万"),
    ("桂林", "一居", "西", "999", "6000", "江景 精装修", "30万"),
    ("桂林", "五居", "西", "暂无", "6001", "江景", "150万"),
    ("广州", "别墅", "南", "2010", "30000", "花园", "900万"),
    ("北海", "复式", "东", "2015", "暂无", "海景", "60万"),
    ("南宁", "三居", "南", "2005", "1", "学区", None),
    (None, "三居", "南", "2005", "1", "学区", "10万"),
]

SMALL_WORDS = ["学区房", "精装修", "南北", "通透", "学区", "地铁", "装修", "江景", "海景", "花园"]


def crawl_rows(rows=SMALL_ROWS):
    out = []
    for i, (city, layout, orient, period, price, title, total) in enumerate(rows):
        t = BASE_TIME + dt.timedelta(hours=i)
        out.append((1000 + i, "site", f"https://site.example/{1000 + i}.html", t, t + dt.timedelta(minutes=5),
                    city, layout, orient, period, price, total, title))
    return out


def small_crawls(spark, rows=SMALL_ROWS):
    return spark.createDataFrame(crawl_rows(rows), CRAWL_SCHEMA)
