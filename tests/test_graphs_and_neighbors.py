import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import graph, neighbors
from tessera.plans import costars


def test_topological_layers_golden(spark):
    e = spark.createDataFrame([(5, 2), (5, 0), (4, 0), (4, 1), (2, 3), (3, 1)], "src long, dst long")
    got = {r["node"]: r["layer"] for r in graph.topological_layers(e).collect()}
    assert got == {4: 1, 5: 1, 0: 2, 2: 2, 3: 3, 1: 4}


def test_topological_layers_reports_cycles(spark):
    e = spark.createDataFrame([(1, 2), (2, 3), (3, 2), (3, 4), (5, 1)], "src long, dst long")
    got = {r["node"]: (r["layer"], r["in_cycle"]) for r in graph.topological_layers(e).collect()}
    assert got == {5: (1, False), 1: (2, False), 2: (None, True), 3: (None, True), 4: (None, True)}


def test_tree_orders_golden(spark):
    nodes = spark.createDataFrame([(1, None, None), (2, 1, "L"), (3, 1, "R"), (4, 2, "L"), (10, 99, "L")], "node long, parent long, side string")
    got = {r["node"]: (r["root"], r["pre"], r["in_order"], r["post"]) for r in graph.tree_orders(nodes).collect()}
    assert got[1] == (1, 1, 3, 4) and got[2] == (1, 2, 2, 2) and got[4] == (1, 3, 1, 1) and got[3] == (1, 4, 4, 3)
    assert got[10] == (10, 1, 1, 1)


def test_costar_laws(spark, sf):
    summary = costars.costar_summary(spark, sf)
    e = costars.costar_edges(costars.appearances(spark, sf))
    assert summary.agg(F.sum("costars")).first()[0] == 2 * e.count()
    levels = {r["name"]: r["level"] for r in costars.costar_levels(spark, sf).collect()}
    for r in e.collect():
        if r["src"] in levels and r["dst"] in levels:
            assert abs(levels[r["src"]] - levels[r["dst"]]) <= 1
    assert min(levels.values()) == 1


def _points(rng, n, d, ties=True):
    x = rng.integers(0, 4, size=(n, d)).astype(float) if ties else rng.normal(size=(n, d))
    return x


@pytest.mark.parametrize("ties", [True, False])
def test_knn_join_matches_brute_force(spark, ties, monkeypatch):
    monkeypatch.setattr(neighbors, "QUERY_BLOCK", 37)
    monkeypatch.setattr(neighbors, "POINT_BLOCK", 53)
    rng = np.random.default_rng(3)
    P, Q = _points(rng, 200, 3, ties), _points(rng, 60, 3, ties)
    labels = rng.integers(0, 2, size=200)
    pts = spark.createDataFrame([(i, *map(float, p), int(labels[i])) for i, p in enumerate(P)], "id long, a double, b double, c double, y int")
    qs = spark.createDataFrame([(1000 + i, *map(float, q)) for i, q in enumerate(Q)], "id long, a double, b double, c double")
    got = {}
    for r in neighbors.knn_join(qs, pts, "id", "id", ["a", "b", "c"], "y", 5).collect():
        got.setdefault(r["id"], []).append((r["rank"], r["neighbor_id"]))
    for i, q in enumerate(Q):
        d = np.sqrt(((P - q) ** 2).sum(1))
        want = [int(j) for j in np.lexsort((np.arange(len(P)), d))[:5]]
        assert [nid for _, nid in sorted(got[1000 + i])] == want


def test_radius_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "POINT_BLOCK", 41)
    rng = np.random.default_rng(5)
    P, Q = rng.normal(size=(150, 2)) * 0.5, rng.normal(size=(40, 2)) * 0.5
    labels = rng.integers(0, 2, size=150)
    pts = spark.createDataFrame([(i, *map(float, p), int(labels[i])) for i, p in enumerate(P)], "id long, a double, b double, y int")
    qs = spark.createDataFrame([(1000 + i, *map(float, q)) for i, q in enumerate(Q)], "id long, a double, b double")
    got = {(r["id"], r["plabel"]): r["n"] for r in neighbors.radius_counts(qs, pts, "id", "id", ["a", "b"], "y", 0.5).collect()}
    for i, q in enumerate(Q):
        inside = np.sqrt(((P - q) ** 2).sum(1)) <= 0.5
        for c in (0, 1):
            n = int((inside & (labels == c)).sum())
            assert got.get((1000 + i, c), 0) == n


@pytest.mark.parametrize("block", [20_000, 40])
def test_neighbours_across_cells(spark, monkeypatch, block):
    """A dense knot, repeated points and far ones, in one cell and in many."""
    monkeypatch.setattr(neighbors, "POINT_BLOCK", block)
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(size=(300, 3)), np.repeat(rng.normal(size=(1, 3)), 90, axis=0), 50 + rng.normal(size=(30, 3))])
    rows = [(k, *map(float, v), k % 2) for k, v in enumerate(x)]
    points = spark.createDataFrame(rows, "id long, a double, b double, c double, y int")
    asked = points.where("id % 7 = 0")
    got = {(r.id, r["rank"]): r.neighbor_id for r in neighbors.knn_join(asked, points, "id", "id", ["a", "b", "c"], "y", 5).collect()}
    near = {(r.id, r.plabel): r.n for r in neighbors.radius_counts(asked, points, "id", "id", ["a", "b", "c"], "y", 0.7).collect()}
    for k in range(0, len(x), 7):
        d = np.sqrt(((x - x[k]) ** 2).sum(axis=1))
        assert [got[k, r] for r in range(1, 6)] == np.lexsort((np.arange(len(x)), d))[:5].tolist()
        assert [near.get((k, y), 0) for y in (0, 1)] == [int((d[y::2] <= 0.7).sum()) for y in (0, 1)]
