"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.config import new_run_folder


def _store(edges: DataFrame, folder: str, step: int) -> DataFrame:
    """Cut the lineage with a table in the shared folder."""
    path = f"{folder}/step-{step}"
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node reaches, for nodes
    that an edge (a, b) joins to another one.

    Each round links every node's larger neighbours, then its smaller ones, to
    its smallest neighbour. That keeps connectivity and ends in stars around
    the components' smallest nodes, in a number of rounds that grows with the
    logarithm of the longest path. Minima are combined before the shuffle, so a
    node with very many neighbours costs no more than its edges.
    """
    folder = new_run_folder(edges.sparkSession, "components")
    large, small = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = _store(edges.where("a <> b").select(large, small).distinct(), folder, 0)
    step, before = 0, None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        # large star: larger neighbours of a node move to its minimum
        moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        # small star: a node and its smaller neighbours move to the smallest of them
        least = moved.groupBy("a").agg(F.min("b").alias("m"))
        moved = moved.join(least, "a").select("a", F.explode(F.array("a", "b")).alias("x"), "m")
        step += 1
        edges = _store(moved.select(F.col("x").alias("a"), F.col("m").alias("b")).where("a <> b").distinct(), folder, step)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
