"""Connected components of a graph whose edges are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mfgflow.llm.storage import save


def _ways(edges: DataFrame) -> DataFrame:
    """Each edge from both of its ends, which are never the same."""
    return edges.where("a <> b").union(edges.where("a <> b").select("b", "a"))


def _with_roots(edges: DataFrame, total: int) -> DataFrame:
    """Edges with ``root``, the smallest node that ``a`` touches, itself included.

    A node with more than 1/256 of ``total`` edges gets its root by broadcast, so that its
    edges stay where they are instead of meeting in one task. With at most twice ``total``
    edges there are fewer than 512 such nodes, whatever the graph's size.
    """
    roots = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("root"), F.count("*").alias("links"))
    hubs = roots.where(F.col("links") > total / 256).select("a", F.col("root").alias("hub_root"))
    marked = edges.join(F.broadcast(hubs), "a", "left")
    others = marked.where("hub_root IS NULL").join(roots, "a").select("a", "b", "root")
    return marked.where("hub_root IS NOT NULL").select("a", "b", F.col("hub_root").alias("root")).union(others)


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of the edges (``a``, ``b``), two long ids.

    The component is its smallest node. Rounds of two steps hang nodes on smaller ones
    until only stars are left: first every node ties its larger neighbours to its smallest
    one, then every node ties its smaller neighbours and itself to the smallest. Edges
    never grow in number, and the rounds with the logarithm of the longest path. Nulls and
    edges from a node to itself are left out.
    """
    def checksum(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = save(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = checksum(edges)
    while before[0]:
        higher = _with_roots(_ways(edges), before[0]).where("b > a")
        edges = save(higher.select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        lower = _with_roots(edges, before[0]).where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = save(lower.union(edges.groupBy("a").agg(F.min("b"))).distinct())
        after = checksum(edges)
        if after == before:
            break
        before = after
    roots = edges.select("b", "b").distinct().toDF("node", "component")
    return edges.toDF("node", "component").union(roots)
