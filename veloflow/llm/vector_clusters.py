"""Exact k-means over embeddings that rescans only vectors whose bounds have expired.

A vector's gap is how much nearer its own centroid is than the second nearest.
It stays where it is until the centroids have moved by that much in total.  So
every cluster keeps its vectors as a heap, ordered by gap plus the drift that
the cluster had accumulated when the gap was measured: popping all vectors
whose key is below the drift of today gives exactly those to compare again.

The heaps are sorted runs in the session's shared folder, one per round: a pop
reads the front of each run (the file statistics skip the rest), and a
rescanned vector goes into the next run.  No run is rewritten, no vector is
moved between tasks, and a lost executor repeats a single round at most.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package, work_dir
from .shared import saved

# Grid components below this keep squared distances within 64 bits for up to 64 components.
COMPONENT_LIMIT = 1 << 27
# Added to the drift in each round; far above the rounding errors of distances up to 2**31.
ROUNDING = 1e-4
ROWS_AT_ONCE = 4096


class Clusters(NamedTuple):
    """``members``: id, cluster and squared distance; ``centroids``: cluster and its components."""

    members: DataFrame
    centroids: DataFrame


def grid_vectors(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """(id, v): vectors of ``size`` finite components, each x turned into floor(scale * x)."""
    fits = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < COMPONENT_LIMIT))
    usable = vectors.where((F.size(vector_col) == size) & fits)
    return usable.select(F.col(id_col).alias("id"),
                         F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose hashed ids are smallest, in that order."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return np.array([row["v"] for row in vectors.orderBy(rank, "v").limit(clusters).collect()], dtype=np.int64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, vectors by centroids."""
    largest = max(int(np.abs(vectors).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    if 4 * vectors.shape[1] * largest ** 2 < 1 << 53:  # whole numbers that floats hold exactly
        vectors, centroids = vectors.astype(np.float64), centroids.astype(np.float64)
    squares = (vectors ** 2).sum(axis=1)[:, None] + (centroids ** 2).sum(axis=1)
    return (squares - 2 * (vectors @ centroids.T)).astype(np.int64)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            yield part, part.column("v").flatten().to_numpy().reshape(len(part), -1)


def _nearest(centroids: np.ndarray, drift: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, vectors in _matrices(batches):
            distances = squared_distances(vectors, centroids)
            cluster = distances.argmin(axis=1)
            row = np.arange(len(part))
            near = np.sqrt(distances[row, cluster])
            others = distances.astype(np.float64)
            others[row, cluster] = np.inf
            # The gap comes first: a key below the drift of today would never be popped again.
            key = drift[cluster] + (np.sqrt(others.min(axis=1)) - near)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("v"), part.column("previous"), pa.array(cluster, pa.int32()),
                 pa.array(key)], names=["id", "v", "previous", "cluster", "key"])
    return run


def _own_distance(centroids: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, vectors in _matrices(batches):
            off = vectors - centroids[part.column("cluster").to_numpy()]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("cluster"),
                                              pa.array((off ** 2).sum(axis=1))], names=["id", "cluster", "distance"])
    return run


def _sums_of_moves(size: int) -> Callable:
    """Per task and cluster, what vectors that came or left add to its count and component sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for part, vectors in _matrices(batches):
            with_count = np.hstack([np.ones((len(part), 1), dtype=np.int64), vectors])
            for side, sign in (("cluster", 1), ("previous", -1)):
                numbers = part.column(side).fill_null(-1).to_numpy()
                for c in set(numbers[numbers >= 0].tolist()):
                    total = totals.setdefault(c, np.zeros(size + 1, dtype=np.int64))
                    total += sign * with_count[numbers == c].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()),
                                          pa.array([t.tolist() for t in totals.values()], pa.list_(pa.int64()))],
                                         names=["cluster", "sums"])
    return run


def _changes(run: DataFrame, size: int) -> dict[int, list[int]]:
    """By cluster, the change of its count and of its component sums."""
    moved = run.where("previous IS NULL OR previous <> cluster").select("v", "previous", "cluster")
    parts = moved.mapInArrow(_sums_of_moves(size), "cluster INT, sums ARRAY<LONG>")
    changes: dict[int, list[int]] = {}
    for row in (parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos")
                .agg(F.sum("col").alias("change")).collect()):
        changes.setdefault(row["cluster"], [0] * (size + 1))[row["pos"]] = row["change"]
    return changes


def _keys_between(low: np.ndarray, high: np.ndarray | None = None) -> Column:
    """Rows whose key is at least the ``low`` and below the ``high`` drift of their cluster."""
    def drift(values: np.ndarray) -> str:
        return f"array({', '.join(f'{v!r}D' for v in values.tolist())})[cluster]"

    # The plain bounds let the scan skip whole stretches of a run.
    found = F.expr(f"key >= {low.min()}D AND key >= {drift(low)}")
    return found if high is None else found & F.expr(f"key < {high.max()}D AND key < {drift(high)}")


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, size: int = 64,
                    scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> Clusters:
    """Lloyd's rounds in exact whole numbers; every vector ends at its nearest centroid.

    A component x counts as floor(scale * x).  Ties go to the smaller cluster
    number, centroids are the floor of their members' mean, and a cluster
    without members keeps its centroid.  Left out are NULL vectors and those with
    another number of components, or with one that is NULL, not finite or beyond
    ``COMPONENT_LIMIT``.  Rows with equal ids count one by one.  With fewer
    vectors than ``clusters`` there are as many clusters as vectors; without
    vectors both results are empty.  Only sums per cluster reach the driver.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    points = grid_vectors(vectors, id_col, vector_col, size, scale)
    kind = points.schema["id"].dataType.simpleString()
    centroids = first_centroids(points, clusters, seed)
    if not len(centroids):
        return Clusters(spark.createDataFrame([], f"`{id_col}` {kind}, cluster INT, distance LONG"),
                        spark.createDataFrame([], "cluster INT, centroid ARRAY<LONG>"))
    folder = work_dir(spark, "vector-heaps")
    schema = f"id {kind}, v ARRAY<LONG>, previous INT, cluster INT, key DOUBLE"
    totals = [[0] * (size + 1) for _ in centroids]  # count, then component sums
    drift = np.zeros(len(centroids))
    popped, runs = points.withColumn("previous", F.lit(None).cast("int")), []
    for step in range(rounds + 1):
        runs.append(f"{folder}/run-{step}")
        popped.mapInArrow(_nearest(centroids, drift), schema).sortWithinPartitions("key").write.parquet(runs[-1])
        if step == rounds:
            break
        for c, change in _changes(spark.read.schema(schema).parquet(runs[-1]), size).items():
            totals[c] = [a + b for a, b in zip(totals[c], change)]
        updated = np.array([[s // n for s in sums] if n else old.tolist()
                            for (n, *sums), old in zip(totals, centroids)], dtype=np.int64)
        moves = [math.sqrt(sum(d * d for d in (new - old).tolist())) for new, old in zip(updated, centroids)]
        farthest = [max(moves[:c] + moves[c + 1:], default=0.0) for c in range(len(moves))]
        before, drift = drift, drift + np.array(moves) + np.array(farthest) + ROUNDING
        centroids = updated
        popped = (spark.read.schema(schema).parquet(*runs).where(_keys_between(before, drift))
                  .select("id", "v", F.col("cluster").alias("previous")))
    resting = spark.read.schema(schema).parquet(*runs).where(_keys_between(drift)).select("id", "v", "cluster")
    members = resting.mapInArrow(_own_distance(centroids), f"id {kind}, cluster INT, distance LONG")
    return Clusters(saved(members.withColumnRenamed("id", id_col), "vector-clusters"),
                    spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)],
                                          "cluster INT, centroid ARRAY<LONG>"))
