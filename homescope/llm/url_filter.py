"""Allow and block decisions for web addresses, carried over to aliases.

A rule names a host and the beginning of a path; it fits the host and all its
subdomains, and the longest fitting rule decides. An address without a rule of
its own takes over the decision of its aliases: addresses joined by canonical
links, redirects or a form that servers treat alike (``www.``, closing slash,
tracking parameters) are one group, found as connected components. An explicit
allow anywhere in the group outweighs a block; a group without rules is allowed.

Only built-in Spark expressions are used.

Defined results: a null address, or one without ``://``, has an empty host and path,
fits no rule and has no aliases, so it is allowed; repeated rows get equal verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homescope.operators.graph import connected_components
from homescope.session import Scratch

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"
_TRACKING = r"(?<=[?&])(utm_[a-z]+|ref|fbclid|gclid)=[^&]*(&|$)"

# Tags that name another address of the same page, and where the address stands in them.
_ALIAS_TAGS = (
    (r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"),
    (r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)"),
    (r"(?is)<meta\b[^>]*\bproperty\s*=\s*[\"']?og:url\b[^>]*>", r"(?is)\bcontent\s*=\s*[\"']?([^\"'\s>]+)"),
)


def _part(url: Column, k: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, k), F.lit(""))


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to a slash, question mark or hash, with A to Z lowered."""
    return F.translate(_part(url, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return _part(url, 2)


def address(url: Column) -> Column:
    """Host, path and query: what tells pages apart."""
    return F.concat(url_host(url), _part(url, 2), _part(url, 3))


def usual_address(url: Column) -> Column:
    """The address that servers commonly redirect variants to."""
    query = F.regexp_replace(F.regexp_replace(_part(url, 3), _TRACKING, ""), r"[?&]$", "")
    return F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), r"/+$", ""), query)


def alias_edges(pages: DataFrame) -> DataFrame:
    """(src, dst): addresses of one page, from its address and from the tags of its text."""
    named = [F.regexp_extract(F.regexp_extract("html", tag, 0), where, 1) for tag, where in _ALIAS_TAGS]
    # An address within the site begins with a slash.
    full = [F.when(n.startswith("/") & ~n.startswith("//"), F.concat(F.lit("://"), url_host(F.col("url")), n)).otherwise(n) for n in named]
    targets = F.array(usual_address(F.col("url")), *(address(f) for f in full))
    return pages.filter(url_host(F.col("url")) != "").select(
        address(F.col("url")).alias("src"), F.explode(targets).alias("dst")
    ).filter((F.col("dst") != "") & (F.col("dst") != F.col("src"))).distinct()


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(address, rule, decision) for each distinct address that a rule fits; the longest rule wins.

    ``urls`` has (address, host, path), ``rules`` (host, path, decision).
    """
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    listed = rules.select(F.col("host").alias("above"), F.col("path").alias("begins"), "decision",
                          F.concat("host", "path").alias("rule"))
    return urls.filter("host != ''").distinct().select("address", "path", F.explode(above).alias("above")).join(listed, "above").filter(
        F.col("path").startswith(F.col("begins"))
    ).groupBy("address").agg(
        F.max_by(F.struct("rule", "decision"), F.struct(F.length("rule"), F.length("above"))).alias("best")
    ).select("address", "best.*")


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for each page."""
    scratch = Scratch(pages.sparkSession, "urls")
    url = F.col("url")
    urls = scratch.store(pages.select("page_id", address(url).alias("address"), url_host(url).alias("host"), url_path(url).alias("path")))
    ruled = scratch.store(fitting_rules(urls.drop("page_id"), rules))
    groups = scratch.store(connected_components(scratch.store(alias_edges(pages))))
    decided = groups.join(ruled, groups.vertex == ruled.address).groupBy("component").agg(
        F.when(F.bool_or(F.col("decision") == "allow"), "allow").otherwise("block").alias("shared")
    )
    shared = scratch.store(groups.join(decided, "component").select(F.col("vertex").alias("address"), "shared"))
    return urls.join(ruled, "address", "left").join(shared, "address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("decision", "shared", F.lit("allow")).alias("verdict")
    )
