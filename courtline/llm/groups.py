"""Connected groups of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.tables import save


def _lead_to_smallest(edges: DataFrame) -> DataFrame:
    """Each node of ``edges (a, b)`` passes its smallest neighbour to the larger ones."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (
        both.where(F.col("b") > F.col("a")).join(least, "a")
        .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def _lead_smaller(edges: DataFrame) -> DataFrame:
    """Each node passes the smallest of its smaller neighbours to the other smaller ones and keeps it."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return (
        edges.join(least, "a")
        .select(F.explode(F.array(
            F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))
        )).alias("e")).select("e.*").where(F.col("a") != F.col("b")).distinct())


def connected(edges: DataFrame) -> DataFrame:
    """Every node of ``edges (a long, b long)`` with the smallest node that it is connected with: ``node, group_id``.

    Alternates two local steps until the graph is made of stars, which takes few rounds whatever
    the groups' shapes.  Each round needs one node's smallest neighbour, never its neighbourhood.
    """
    edges = save(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state or not row[0]:
            break
        state = tuple(row)
        edges = save(_lead_smaller(_lead_to_smallest(edges)))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("group_id")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("group_id"))).distinct()
