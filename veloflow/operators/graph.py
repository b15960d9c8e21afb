"""Graph jobs over the station network.

Nodes are station ids; a trip from station a to station b is an edge a -> b.
Trips are first aggregated into weighted edges, so each iteration below works
on a table bounded by the number of station pairs, never by trip count.
Iterations are DataFrame joins and aggregates; results are saved in the
session's checkpoint folder, which cuts the lineage (a
lost executor recomputes a few steps, not the whole loop).  The loop itself
only reads back small scalars (changes, residual).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved, work_dir
from . import components

# Edges per shuffle partition inside the iteration loops.
EDGES_PER_PARTITION = 200_000


def _in_loop_session(work: Callable, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``work(nodes, edges)``, computed and saved in a session of its own.

    Iterations work on tables bounded by the station graph; re-planning each of
    hundreds of small stages adaptively costs more than it saves, so the loops
    run without adaptive execution and with shuffle partitions sized to the
    edge count.  The caller's session keeps its settings.
    """
    spark = nodes.sparkSession
    folder = work_dir(spark, "graph")
    nodes.write.parquet(f"{folder}/nodes")
    edges.write.parquet(f"{folder}/edges")
    loop = spark.newSession()
    nodes, edges = (loop.read.schema(df.schema).parquet(f"{folder}/{name}")
                    for df, name in ((nodes, "nodes"), (edges, "edges")))
    default = int(spark.conf.get("spark.sql.shuffle.partitions"))
    loop.conf.set("spark.sql.adaptive.enabled", "false")
    loop.conf.set("spark.sql.shuffle.partitions", max(1, min(default, -(-edges.count() // EDGES_PER_PARTITION))))
    result = work(nodes, edges)
    result.write.parquet(f"{folder}/result")
    return spark.read.schema(result.schema).parquet(f"{folder}/result")


def station_edges(trips: DataFrame) -> DataFrame:
    """Directed weighted edges (src, dst, w): trips from src to dst, both ids non-NULL."""
    return (
        trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def station_nodes(trips: DataFrame) -> DataFrame:
    """Every non-NULL station id used as a start or an end."""
    return (trips.select(F.col("start_station_id").alias("node"))
            .unionByName(trips.select(F.col("end_station_id").alias("node")))
            .where(F.col("node").isNotNull()).distinct())


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge between two different stations, weights summed."""
    both = (edges.select("src", "dst", "w")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w")))
    return both.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.sum("w").alias("w"))


def _pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_iter: int = 500, steps_per_check: int = 10) -> DataFrame:
    """(station_id, rank): the PageRank fixed point of the trip-weighted directed graph.

    r(b) = (1 - d)/N + d * (sum_a r(a) w(a,b)/out(a) + sum_{out(a)=0} r(a)/N).

    The rank of stations without outgoing trips is routed through one extra
    "sink" node: dangling stations pass their whole rank to the sink, and the
    sink passes d/N of its rank to every station.  The sink's value is the
    dangling mass one step late, which leaves the fixed point unchanged and
    needs no per-step scalar, so ``steps_per_check`` steps run as one job;
    then the ranks are checkpointed and the L1 change of the last step is
    compared with ``tol``.  Every step reads the previous ranks once (a node's
    own rank travels with it through the same join), so the plan grows by one
    join per step.
    """
    real = F.lit(False)
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    flagged = (nodes.join(out.withColumnRenamed("src", "node"), "node", "left")
               .select("node", F.col("out").isNull().alias("dangling")).checkpoint())
    n = flagged.count()
    if n == 0:
        return flagged.select(F.col("node").alias("station_id"), F.lit(0.0).alias("rank"))

    def row(src, src_sink, dst, dst_sink, p, keep):
        return [src.alias("src"), src_sink.alias("src_sink"), dst.alias("dst"),
                dst_sink.alias("dst_sink"), p.cast("double").alias("p"),
                keep.cast("double").alias("keep")]

    sink_id, sink = F.lit(""), F.lit(True)
    shares = edges.join(out, "src").select(*row(
        F.col("src"), real, F.col("dst"), real, F.lit(damping) * F.col("w") / F.col("out"), F.lit(0)))
    own = flagged.select(*row(F.col("node"), real, F.col("node"), real, F.lit(0), F.lit(1)))
    into_sink = flagged.where("dangling").select(*row(F.col("node"), real, sink_id, sink,
                                                      F.lit(1), F.lit(0)))
    from_sink = flagged.select(*row(sink_id, sink, F.col("node"), real, F.lit(damping / n),
                                    F.lit(0)))
    sink_own = flagged.limit(1).select(*row(sink_id, sink, sink_id, sink, F.lit(0), F.lit(1)))
    moves = (shares.unionByName(own).unionByName(into_sink).unionByName(from_sink)
             .unionByName(sink_own).checkpoint())

    dangling_share = flagged.where("dangling").count() / n
    ranks = flagged.select(F.col("node"), real.alias("sink"), F.lit(1.0 / n).alias("rank")) \
        .unionByName(flagged.limit(1).select(sink_id.alias("node"), sink.alias("sink"),
                                             F.lit(dangling_share).alias("rank"))).checkpoint()
    teleport = (1.0 - damping) / n
    for step in range(1, max_iter + 1):
        flows = (moves.join(ranks.select(F.col("node").alias("src"), F.col("sink").alias("src_sink"),
                                         "rank"), ["src", "src_sink"])
                 .groupBy(F.col("dst").alias("node"), F.col("dst_sink").alias("sink"))
                 .agg(F.sum(F.col("p") * F.col("rank")).alias("inflow"),
                      F.sum(F.col("keep") * F.col("rank")).alias("old")))
        new = flows.select("node", "sink", "old", (F.when(F.col("sink"), F.lit(0.0))
                                                  .otherwise(F.lit(teleport)) + F.col("inflow"))
                           .alias("rank"))
        if step % steps_per_check and step != max_iter:
            ranks = new.select("node", "sink", "rank")
            continue
        new = new.checkpoint()
        delta = new.where(~F.col("sink")).agg(
            F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = new.select("node", "sink", "rank")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"PageRank still changed by {delta} after {max_iter} steps")
    return ranks.where(~F.col("sink")).select(F.col("node").alias("station_id"), "rank")


def _communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(station_id, community, size) by merging communities while modularity rises.

    Every station starts alone.  In each round every community names the
    partner with which merging gains most modularity (relative to their trips,
    so that busy stations do not absorb all others), and pairs that name each
    other merge.  Such pairs are disjoint, so their gains add up.  The best
    pair of all always merges; the loop ends when no merge gains anything.
    """
    alone = nodes.select(F.col("node").alias("a"), F.col("node").alias("b"), F.lit(0).cast("long").alias("w"))
    links = saved(undirected(edges).select(F.col("src").alias("a"), F.col("dst").alias("b"), "w")
                  .unionByName(alone), "links")
    total = links.agg(F.sum("w")).first()[0] or 0
    labels = nodes.select("node", F.col("node").alias("community"))
    while total:
        trips = links.groupBy("a").agg(F.sum("w").cast("double").alias("k"))
        product = F.col("k") * F.col("k_b")
        score = (F.col("w") - product / total) / F.sqrt(product)
        best = saved(links.where("a <> b").join(trips, "a")
                     .join(trips.select(F.col("a").alias("b"), F.col("k").alias("k_b")), "b")
                     .withColumn("score", score).where("score > 0").groupBy("a")
                     .agg(F.max_by("b", F.struct("score", F.least("a", "b"), F.greatest("a", "b"))).alias("b")),
                     "partners")
        merged = saved(best.join(best.select(F.col("a").alias("b"), F.col("b").alias("a")), ["a", "b"])
                       .where("a < b").select(F.col("b").alias("old"), F.col("a").alias("new")), "merged")
        if merged.isEmpty():
            break

        def renamed(df: DataFrame, column: str) -> DataFrame:
            return (df.join(merged, df[column] == merged["old"], "left")
                    .withColumn(column, F.coalesce("new", column)).drop("old", "new"))

        links = saved(renamed(renamed(links, "a"), "b").groupBy("a", "b").agg(F.sum("w").alias("w")), "links")
        labels = saved(renamed(labels, "community"), "labels")
    size = labels.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(size, "community").select(F.col("node").alias("station_id"), "community", "size")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(station_id, component, size): component = least station id (code point order) reachable."""
    alone = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"))
    labels = components.connected_components(edges.select("src", "dst").unionByName(alone), "src", "dst")
    size = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(size, "component").select(F.col("node").alias("station_id"), "component", "size")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_iter: int = 500, steps_per_check: int = 10) -> DataFrame:
    """(station_id, rank): the PageRank fixed point of the trip-weighted directed graph
    (see ``_pagerank``)."""
    return _in_loop_session(
        lambda nodes, edges: _pagerank(nodes, edges, damping, tol, max_iter, steps_per_check), nodes, edges)


def communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(station_id, community, size): groups of stations with more trips among them than
    their numbers of trips suggest (see ``_communities``)."""
    return _in_loop_session(_communities, nodes, edges)
