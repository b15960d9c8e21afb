"""Clusters of made-up vectors against a plain Lloyd loop in whole numbers."""

import hashlib
import math
import random

from veloflow.llm.vector_clusters import cluster_vectors

SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>, cluster STRING, id STRING, v INT, key STRING"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", "clash", 1, "clash") for i, v in vectors], SCHEMA)


def plain_lloyd(vectors, k, rounds, size):
    points = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors
              if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(points, key=lambda p: hashlib.sha256(f"2:{p[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        of = [nearest(v)[1] for _, v in points]
        for n in range(len(centroids)):
            members = [v for (_, v), c in zip(points, of) if c == n]
            if members:
                centroids[n] = [sum(x) // len(members) for x in zip(*members)]
    return {i: nearest(v)[::-1] for i, v in points}, centroids


def test_equal_to_plain_lloyd(spark):
    rng = random.Random(4)
    places = [[rng.choice([-2.0, -0.5, 0.0, 0.25, 3.0]) for _ in range(4)] for _ in range(12)]
    # Half the vectors lie on shared places, so that distances tie and rows repeat.
    vectors = [(i, [x + (i % 2) * rng.choice([0, 0.125, 0.5]) for x in rng.choice(places)]) for i in range(400)]
    odd = [None, [], [1.0] * 3, [1.0, None, 1.0, 1.0], [float("nan")] * 4, [float("inf")] * 4]
    vectors += [(1000 + i, v) for i, v in enumerate(odd)]
    for k, rounds in ((7, 5), (30, 3), (1, 2)):
        found = cluster_vectors(table(spark, vectors).repartition(3), k, rounds, size=4)
        members, centroids = plain_lloyd(vectors, k, rounds, 4)
        assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.members.collect()} == members
        assert [r["centroid"] for r in found.centroids.orderBy("cluster").collect()] == centroids


def test_vectors_between_two_centroids_are_kept(spark):
    rng = random.Random(1)
    vectors = [(i, [rng.randrange(6) / 256 for _ in range(4)]) for i in range(1500)]
    found = cluster_vectors(table(spark, vectors), 20, size=4)
    members, _ = plain_lloyd(vectors, 20, 5, 4)
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in found.members.collect()) == [
        (i, *members[i]) for i, _ in vectors]


def test_few_and_no_vectors(spark):
    few = cluster_vectors(table(spark, [(1, [1.0, 2.0]), (2, [5.0, 5.0]), (2, [5.0, 5.0])]), 40, size=2)
    assert sorted(r["distance"] for r in few.members.collect()) == [0, 0, 0]
    none = cluster_vectors(table(spark, [(1, None)]), size=2)
    assert none.members.count() == none.centroids.count() == 0
