"""Finding damaged records between two copies of web archive files.

Each copy gets a tree of hashes: a record's hash covers its bytes, and a node
covers an aligned range of offsets of one file, hashing its children in offset
order. Files with equal roots are equal. Where roots differ, only the children
of differing nodes are compared, level by level, down to the records. Ranges are
aligned to offsets, so a lost record changes its own branch and no other.

Defined results: a null payload hashes as an empty one; records repeated at one offset are
hashed together; a file that only one copy has is reported record by record;
equal copies, and two empty tables, give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.session import Scratch

RANGE_BYTES = 1 << 16
FANOUT = 16


def _node(children: DataFrame, span: int) -> DataFrame:
    """Nodes over ``children`` (file, at, hash): one for each aligned range of ``span``."""
    inside = F.sort_array(F.collect_list(F.struct("at", "hash")))
    text = F.array_join(F.transform(inside, lambda c: F.concat(c["at"].cast("string"), F.lit(":"), c["hash"])), "\n")
    return children.groupBy("file", F.expr(f"at div {span}").alias("at_")).agg(F.sha2(text, 256).alias("hash")).withColumnRenamed("at_", "at")


def hash_tree(records: DataFrame, levels: int, scratch: Scratch) -> list[DataFrame]:
    """Levels of the tree, records first; each has (file, at, hash)."""
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit("").cast("binary"))
    tree = [scratch.store(_node(records.select("file", F.col("offset").alias("at"), F.sha2(payload, 256).alias("hash")), 1))]
    for level in range(levels):
        tree.append(scratch.store(_node(tree[-1], FANOUT if level else RANGE_BYTES)))
    return tree


def _differing(a: DataFrame, b: DataFrame) -> DataFrame:
    """(file, at, hash_a, hash_b) where the hashes differ or one is missing."""
    return a.withColumnRenamed("hash", "hash_a").join(b.withColumnRenamed("hash", "hash_b"), ["file", "at"], "full").filter(
        ~F.col("hash_a").eqNullSafe(F.col("hash_b"))
    )


def audit_copies(original: DataFrame, replica: DataFrame) -> DataFrame:
    """(file, offset, problem) for each record that differs between the copies.

    Both have (file, offset, payload). The problem is ``altered``, ``missing``
    (from the replica) or ``added`` (only in the replica).
    """
    scratch = Scratch(original.sparkSession, "fixity")
    last = original.select("offset").unionByName(replica.select("offset")).agg(F.max("offset")).first()[0] or 0
    levels = 1
    while last // (RANGE_BYTES * FANOUT ** (levels - 1)):
        levels += 1
    a, b = hash_tree(original, levels, scratch), hash_tree(replica, levels, scratch)
    found = scratch.store(_differing(a[-1], b[-1]))
    for level in range(levels - 1, -1, -1):
        span = FANOUT if level else RANGE_BYTES
        parents = found.select("file", F.col("at").alias("parent"))
        below = (t[level].withColumn("parent", F.expr(f"at div {span}")).join(parents, ["file", "parent"], "left_semi").drop("parent") for t in (a, b))
        found = scratch.store(_differing(*below))
    problem = F.when(F.col("hash_b").isNull(), "missing").when(F.col("hash_a").isNull(), "added").otherwise("altered")
    return found.select("file", F.col("at").alias("offset"), problem.alias("problem"))
