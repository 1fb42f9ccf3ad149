"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each node of a link can reach: ``node`` and ``component``.

    Links have no direction. In each round every node links to the smallest
    node around it, first among its larger neighbours, then among the smaller
    ones. Chains shorten by half or more, so the number of rounds grows with
    the logarithm of the longest. Each round's links are written to the shared
    checkpoint folder. The smallest node of a large group meets its links in
    partial sums, never as one list.
    """
    edges = materialize(_larger_first(links.select(F.col(a).alias("u"), F.col(b).alias("v"))), "links")
    print_of = lambda links: links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    now, last = print_of(edges), None
    while now != last:
        large = _larger_first(_to_smallest(edges.union(edges.select("v", "u")), lambda u, v: v > u))
        edges = materialize(_larger_first(_to_smallest(large, lambda u, v: v < u)), "links")
        now, last = print_of(edges), now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())


def _larger_first(links: DataFrame) -> DataFrame:
    return links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _to_smallest(links: DataFrame, kept) -> DataFrame:
    """Link the chosen neighbours of each node, and the node itself, to the smallest of them all."""
    least = links.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    joined = links.join(least, "u")
    return joined.where(kept(F.col("u"), F.col("v"))).select(F.col("v").alias("u"), F.col("least").alias("v")).union(
        least.select("u", "least")
    )
