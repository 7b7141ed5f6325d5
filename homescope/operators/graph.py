"""Connected components of an edge list with DataFrame joins.

Large-star / small-star contraction: the edge set is rewritten in rounds
until every component is a star around its smallest vertex.

* large-star: each vertex u finds m(u), the smallest of u and its
  neighbours, and every neighbour larger than u is linked to m(u) instead;
* small-star: each vertex u finds the smallest of its smaller neighbours and
  links u and those neighbours to it.

Both steps keep the components and shrink them towards stars; alternating
them converges in O(log² n) rounds, so long chains cost few rounds. Each step
is a grouped minimum and a join; edge sets are written to the session's
work folder every step so lineage stays short. The loop runs until the
edges form stars centred on their smallest vertex (often already true for
near-duplicate links); there is no round limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.session import materialize


def _canonical(pairs: DataFrame) -> DataFrame:
    """Undirected edges as distinct (hi, lo) with hi > lo; self-loops dropped."""
    return pairs.filter(F.col("x") != F.col("y")).select(
        F.greatest("x", "y").alias("hi"), F.least("x", "y").alias("lo")
    ).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    nbr = _both_ways(edges)
    m = nbr.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return _canonical(nbr.join(m, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("x"), F.col("m").alias("y")))


def _small_star(edges: DataFrame) -> DataFrame:
    lower = _both_ways(edges).filter(F.col("v") < F.col("u"))
    m = lower.groupBy("u").agg(F.min("v").alias("m"))
    linked = lower.join(m, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
    return _canonical(linked.unionByName(m.select(F.col("u").alias("x"), F.col("m").alias("y"))))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every larger endpoint has exactly one edge and no smaller endpoint is a larger one elsewhere.

    Then each component is a star whose centre is its smallest vertex.
    """
    multi = edges.groupBy("hi").count().filter(F.col("count") > 1).limit(1).count()
    if multi:
        return False
    centres = edges.select(F.col("lo").alias("v")).distinct()
    leaves = edges.select(F.col("hi").alias("v"))
    return centres.join(leaves, "v", "left_semi").limit(1).count() == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component) for every vertex of ``edges``; component = smallest vertex id in it."""
    vertices = edges.select(F.col(src).alias("vertex")).unionByName(edges.select(F.col(dst).alias("vertex"))).distinct()
    current = materialize(_canonical(edges.select(F.col(src).alias("x"), F.col(dst).alias("y"))), "components")
    while not _is_star_forest(current):
        current = materialize(_small_star(materialize(_large_star(current), "components")), "components")
    # Now every component is a star: each (hi, lo) edge links a vertex to the component's smallest vertex.
    star = current.select(F.col("hi").alias("vertex"), F.col("lo").alias("component"))
    return vertices.join(star, "vertex", "left").select(
        "vertex", F.coalesce(F.col("component"), F.col("vertex")).alias("component")
    )
