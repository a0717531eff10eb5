"""Connected components of a graph given as an edge table.

Alternates two star steps (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014): the large-star step links every node's larger neighbours to
its smallest neighbour, the small-star step does the same with its smaller
neighbours.  Long chains shorten to stars in few rounds, the number of edges
never grows, and the smallest neighbour comes from a partially aggregated
minimum, so a node that a third of all rows link to is no burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.session import shared_dir


def _stars(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over (hi, lo) links with hi > lo."""
    both = links.select(F.col("hi").alias("node"), F.col("lo").alias("near")).unionByName(
        links.select(F.col("lo").alias("node"), F.col("hi").alias("near"))
    )
    least = both.groupBy("node").agg(F.min("near").alias("m")).select("node", F.least("node", "m").alias("m"))
    large = (
        both.where(F.col("near") > F.col("node"))
        .join(least, "node")
        .select(F.col("near").alias("hi"), F.col("m").alias("lo"))
        .distinct()
    )
    lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = large.join(lowest, "hi").where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(lowest.select("hi", F.col("m").alias("lo"))).distinct()


def _mark(links: DataFrame) -> tuple:
    """Count and order-free checksum of a link table; both stay equal once nothing changes."""
    digest = F.xxhash64("hi", "lo")
    row = links.agg(F.count(F.lit(1)), F.bit_xor(digest), F.sum(F.shiftrightunsigned(digest, 24))).first()
    return tuple(row)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; order,
    repeats, nulls and self-links don't matter.  Returns ``node`` and
    ``component`` for each node that a link moves to a smaller one; nodes that
    are the smallest of their component, or have no link, have no row.  Each
    round is checkpointed in the cluster's shared folder.
    """
    shared_dir(spark)
    links = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
        .checkpoint()
    )
    mark = _mark(links)
    while mark[0]:
        links = _stars(links).checkpoint()
        before, mark = mark, _mark(links)
        if mark == before:
            break
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
