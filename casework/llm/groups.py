"""Connected groups of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.store import split_join, stored


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, group_id) for every node of the links (a, b); group_id is the smallest node that it reaches.

    Alternating star contraction: each node hands its smallest neighbour to its
    other neighbours, first to the larger ones, then to the smaller ones. Chains
    shrink by half or more each time, so the number of passes grows with the
    logarithm of the longest chain. Nodes with very many links are summed before
    the shuffle, and their rows are split by adaptive execution in the join.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "edges")
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both, larger_only=True)
        edges = stored(_star(large, larger_only=False), "edges")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("group_id")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("group_id")).unionByName(roots)


def _all_stars(edges: DataFrame) -> bool:
    """Whether every ``a`` has one ``b`` and no ``b`` is an ``a`` itself: the groups are then complete."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("above")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("above")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.above").alias("above"), F.count(F.lit(1)).alias("links"))
    return nodes.agg(F.count_if(F.expr("above > 1 OR (above = 1 AND links > 1)"))).first()[0] == 0


def regrouped(groups: DataFrame, merged: DataFrame) -> DataFrame:
    """``groups`` after some of them were joined; ``merged`` holds the new group_id of former groups and single nodes."""
    into = merged.select(F.col("node").alias("group_id"), F.col("group_id").alias("into"))
    moved = groups.join(into, "group_id", "left").select("node", F.coalesce("into", "group_id").alias("group_id"))
    return moved.unionByName(merged.join(groups.select("node"), "node", "left_anti"))


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours ``b`` of every ``a`` (all, or those larger than ``a``) to the smallest node around ``a``."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    around = split_join(edges, smallest, "a")
    if larger_only:
        out = around.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        out = around.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            smallest.withColumnRenamed("root", "b"))
    return out.where("a <> b").distinct()
