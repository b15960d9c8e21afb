"""Connected components of an edge table, as joins and grouped minima.

Each pass turns the edges into stars around ever smaller nodes (first towards
larger neighbours, then towards smaller ones), so the number of passes grows
with the logarithm of the longest chain, and the loop ends only when a pass
changes nothing.  Every pass is written to the session's shared work folder,
which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir


def _towards_larger(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")))


def _towards_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return (edges.join(least, "a").where("b > least").select(F.col("b").alias("a"),
                                                             F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))).distinct())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of ``edges``; component is its least reachable node.

    Edges are undirected and may repeat; an edge with a NULL end is ignored and
    a self-edge only makes its node known.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "components")
    named = edges.select(F.col(left).alias("x"), F.col(right).alias("y")).where(
        "x IS NOT NULL AND y IS NOT NULL")
    named.write.parquet(f"{folder}/edges")
    named = spark.read.parquet(f"{folder}/edges")
    stars = named.where("x <> y").select(F.greatest("x", "y").alias("a"),
                                         F.least("x", "y").alias("b")).distinct()
    seen, step = None, 0
    while True:
        path = f"{folder}/pass-{step}"
        stars.write.parquet(path)
        stars = spark.read.parquet(path)
        state = tuple(stars.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen or not state[0]:
            break
        seen, step = state, step + 1
        stars = _towards_smaller(_towards_larger(stars))
    roots = (stars.select(F.col("b").alias("node"))
             .unionByName(named.where("x = y").select(F.col("x").alias("node"))).distinct()
             .join(stars.select(F.col("a").alias("node")), "node", "left_anti"))
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
