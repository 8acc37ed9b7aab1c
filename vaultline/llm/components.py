"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.sources.checkpoints import materialised


def _stars_only(edges: DataFrame) -> bool:
    """Whether every node is either the smaller end of all its links or has exactly one link."""
    ends = edges.selectExpr("a as node", "0 as above").unionByName(edges.selectExpr("b as node", "1 as above"))
    mixed = ends.groupBy("node").agg(F.sum("above").alias("above"), F.count("*").alias("links")).where("above > 0 and links > 1")
    return mixed.isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (columns ``a`` and ``b``): ``node`` and ``component``, its smallest node.

    Alternates two steps until only stars are left: every node ties its larger neighbours, then its
    smaller ones, to the smallest node that it knows. Neighbours are never gathered in one place:
    the smallest is an aggregate, and it returns to the links by a join.
    """
    links = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    edges = materialised(links)
    while not _stars_only(edges):
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(smallest, "a").select(F.col("low").alias("a"), "b").distinct()
        least = large.groupBy("b").agg(F.min("a").alias("low"))
        kept = large.join(least, "b")
        small = kept.select(F.col("low").alias("x"), F.col("a").alias("y")).unionByName(kept.select(F.col("low").alias("x"), F.col("b").alias("y")))
        edges = materialised(small.where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
    members = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return members.unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
