"""Connected groups of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.session import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, group_id) for every node of the links (a, b); group_id is the smallest node that it reaches.

    Alternating star contraction: each node hands its smallest neighbour to its
    other neighbours, first to the larger ones, then to the smaller ones. The
    number of passes grows with the logarithm of the longest chain.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = _with_smallest(both)
        outward = around.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        around = _with_smallest(outward)
        inward = around.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(around.select("a", F.col("root").alias("b")))
        edges = stored(inward.where("a <> b").distinct(), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("group_id")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("group_id")).unionByName(roots)


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Each link with the smallest node around its ``a``, which may be ``a`` itself.

    The smallest nodes are stored, so that the join shuffles both sides anew and
    adaptive execution can split a node with very many links.
    """
    edges = stored(edges, "links")
    smallest = stored(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")), "smallest")
    return edges.join(smallest, "a")


def _all_stars(edges: DataFrame) -> bool:
    """Whether every ``a`` has one ``b`` and no ``b`` is an ``a`` itself: the groups are then complete."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("above")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("above")))
    nodes = ends.groupBy("node").agg(F.sum("above").alias("above"), F.count(F.lit(1)).alias("links"))
    return nodes.where("above > 1 OR (above = 1 AND links > 1)").isEmpty()
