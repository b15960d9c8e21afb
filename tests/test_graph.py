"""Graph jobs against brute force on a small station network built here."""

import numpy as np

from veloflow.operators import graph

# Made-up station ids: two components, a dangling station, a self-loop and a hub.
EDGES = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "a", 1), ("c", "d", 1),
         ("x", "y", 2), ("y", "x", 1), ("y", "z", 4), ("b", "a", 1)]


def _frames(spark):
    edges = spark.createDataFrame(EDGES, "src string, dst string, w long")
    nodes = edges.select("src").union(edges.select("dst")).distinct().toDF("node")
    return nodes, edges


def test_components(spark):
    nodes, edges = _frames(spark)
    got = {r.station_id: (r.component, r.size) for r in graph.connected_components(nodes, edges).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4),
                   "x": ("x", 3), "y": ("x", 3), "z": ("x", 3)}


def test_pagerank_fixed_point(spark):
    nodes, edges = _frames(spark)
    got = {r.station_id: r.rank for r in graph.pagerank(nodes, edges).collect()}
    names = sorted(got)
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for a, b, c in EDGES:
        w[idx[a], idx[b]] += c
    out = w.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(5000):
        p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        r = 0.15 / n + 0.85 * (r @ p + r[out == 0].sum() / n)
    assert max(abs(got[k] - r[idx[k]]) for k in names) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def test_communities_cover_every_station(spark):
    nodes, edges = _frames(spark)
    rows = graph.communities(nodes, edges).collect()
    assert sorted(r.station_id for r in rows) == ["a", "b", "c", "d", "x", "y", "z"]
    comp = {r.station_id: r.community for r in rows}
    # Communities never join stations of different components.
    assert not ({comp[s] for s in "abcd"} & {comp[s] for s in "xyz"})
    sizes = {}
    for r in rows:
        sizes[r.community] = sizes.get(r.community, 0) + 1
    assert all(r.size == sizes[r.community] for r in rows)


def test_long_chain_is_one_component(spark):
    links = [(f"{i:05d}", f"{i + 1:05d}") for i in range(2000)]
    edges = spark.createDataFrame([(a, b, 1) for a, b in links], "src string, dst string, w long")
    nodes = spark.createDataFrame([(f"{i:05d}",) for i in range(2001)] + [("alone",)], "node string")
    sizes = {r.component: r["size"] for r in graph.connected_components(nodes, edges).collect()}
    assert sizes == {"00000": 2001, "alone": 1}


def test_communities_are_the_planted_groups(spark):
    # Made-up network: four groups of nine stations, many trips inside a group, few between groups.
    rng = np.random.default_rng(5)
    names = [f"{i:02d}" for i in range(36)]
    weights = {(a, b): int(rng.integers(5, 15) if i % 4 == j % 4 else rng.integers(0, 3))
               for i, a in enumerate(names) for j, b in enumerate(names)}
    edges = spark.createDataFrame([(*pair, w) for pair, w in weights.items() if w], "src string, dst string, w long")
    nodes = spark.createDataFrame([(n,) for n in names] + [("alone",)], "node string")
    settings = spark.conf.get("spark.sql.adaptive.enabled"), spark.conf.get("spark.sql.shuffle.partitions")
    got = {r.station_id: (r.community, r["size"]) for r in graph.communities(nodes, edges).collect()}
    assert got == {n: (f"{i % 4:02d}", 9) for i, n in enumerate(names)} | {"alone": ("alone", 1)}
    assert settings == (spark.conf.get("spark.sql.adaptive.enabled"), spark.conf.get("spark.sql.shuffle.partitions"))
