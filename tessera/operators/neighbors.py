"""Exact nearest-neighbour and radius joins between a query table and a point table.

Points are dealt to cells by position: median splits along the widest feature, learned from a bounded sample.
A query visits only the cells whose bounding box lies within its reach. For a radius that is the radius; for the
k nearest it is the distance of the k-th point in the query's own cell. Cells with many rows are cut into blocks,
so no task holds more than one block of each side. Inside a task NumPy computes distances in slices. Results are
exact: ties in distance go to the smaller point id.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordered import top_k
from tessera.session import persist_table, ship_package

QUERY_BLOCK = 4_000
POINT_BLOCK = 20_000
SLICE = 512
#: Distances to points that are held at once.
CELLS = 400_000
#: Points that the splits are learned from, for each cell.
SAMPLE_PER_CELL = 32


class _Cells:
    """A balanced tree of splits in heap order; its leaves are the cells."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.features, self.values = np.zeros(2**depth - 1, np.int64), np.zeros(2**depth - 1)
        parts = {0: sample}
        for node in range(2**depth - 1):
            rows = parts.pop(node)
            if len(rows):
                self.features[node] = np.argmax(rows.max(axis=0) - rows.min(axis=0))
                self.values[node] = np.median(rows[:, self.features[node]])
            above = rows[:, self.features[node]] > self.values[node]
            parts[2 * node + 1], parts[2 * node + 2] = rows[~above], rows[above]

    def of(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[np.arange(len(x)), self.features[node]] > self.values[node])
        return node - (2**self.depth - 1)


def _placed(points: DataFrame, pid: str, features: list[str], label: str) -> tuple[DataFrame, _Cells]:
    """Points with their cell, written."""
    ship_package(points.sparkSession)
    vec = F.array(*[F.col(f).cast("double") for f in features])
    rows = points.select(F.col(pid).alias("pid"), vec.alias("pv"), F.col(label).cast("int").alias("plabel"))
    depth = max(0, math.ceil(math.log2(max(1, rows.count()) / POINT_BLOCK)))
    sample = rows.orderBy(F.xxhash64("pid")).limit(SAMPLE_PER_CELL * 2**depth).select("pv").toPandas()["pv"] if depth else []
    cells = _Cells(np.stack(sample) if len(sample) else np.zeros((0, len(features))), depth)
    return persist_table(_with_cell(rows, "pv", cells), "placed-points"), cells


def _with_cell(rows: DataFrame, vector: str, cells: _Cells) -> DataFrame:
    def place(batches):
        for pdf in batches:
            yield pdf.assign(cell=cells.of(np.stack(pdf[vector])) if len(pdf) else np.zeros(0, np.int64))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInPandas(place, f"{fields}, cell long")


def _visits(queries: DataFrame, placed: DataFrame, n: int) -> DataFrame:
    """A row for each query (qid, qv, reach, own cell) and other cell within its reach, with that cell."""
    corner = lambda f: F.array(*[f(F.col("pv")[i]) for i in range(n)])
    boxes = placed.groupBy("cell").agg(corner(F.min).alias("low"), corner(F.max).alias("high")).toPandas()
    shared = queries.sparkSession.sparkContext.broadcast((boxes["cell"].to_numpy(), np.array(boxes["low"].tolist()), np.array(boxes["high"].tolist())))

    def visit(batches):
        cell, low, high = shared.value
        for pdf in batches:
            for i in range(0, len(pdf) if len(cell) else 0, SLICE):
                part = pdf.iloc[i : i + SLICE]
                x = np.stack(part["qv"])[:, None, :]
                away = np.sqrt((np.maximum(np.maximum(low - x, x - high), 0) ** 2).sum(axis=2))
                q, c = np.nonzero((away <= part["reach"].to_numpy()[:, None] * (1 + 1e-9)) & (cell != part["cell"].to_numpy()[:, None]))
                yield part.iloc[q][["qid", "qv", "reach"]].assign(cell=cell[c])

    return queries.mapInPandas(visit, "qid long, qv array<double>, reach double, cell long")


def _met(visits: DataFrame, placed: DataFrame):
    """Queries and points of each cell, block by block."""
    def cut(rows: DataFrame, size: int, key: str, own: str, blocks: str) -> tuple[DataFrame, DataFrame]:
        sizes = rows.groupBy("cell").agg(F.ceil(F.count("*") / size).alias(blocks))
        return rows.join(sizes, "cell").withColumn(own, F.pmod(F.xxhash64(key), F.col(blocks))).drop(blocks), sizes

    q, q_sizes = cut(visits, QUERY_BLOCK, "qid", "qb", "qn")
    p, p_sizes = cut(placed, POINT_BLOCK, "pid", "pb", "pn")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    q = q.join(p_sizes, "cell").withColumn("pb", each("pn")).drop("pn")
    p = p.join(q_sizes, "cell").withColumn("qb", each("qn")).drop("qn")
    return q.groupBy("cell", "qb", "pb").cogroup(p.groupBy("cell", "qb", "pb"))


def _matrix(series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.stack(series.to_numpy()).astype(np.float64)


def _within(Q: np.ndarray, P: np.ndarray, pids: np.ndarray, reach2: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (query, point) and distances of each query's k nearest points within its squared reach."""
    k = min(k, len(P))
    places, distances = [], []
    # one product gives the squared distance without the query's own square; a slice fits a processor's cache
    points = np.vstack([P.T, (P * P).sum(1)])
    size = max(1, CELLS // len(P))
    away = np.empty((size, len(P)))
    for s in range(0, len(Q), size):
        qs = Q[s : s + size]
        d2 = np.matmul(np.column_stack([-2 * qs, np.ones(len(qs))]), points, out=away[: len(qs)])
        own = (qs * qs).sum(1)
        limit = reach2[s : s + size] - own
        free = np.flatnonzero(np.isinf(limit))
        if len(free):
            limit[free] = np.partition(d2[free], k - 1, axis=1)[:, k - 1]
        # products round, so points a little further are looked at as well; exact distances decide
        i, j = np.divmod(np.flatnonzero(d2 <= (limit + 1e-9 * (1 + own + np.abs(limit)))[:, None]), len(P))
        exact = np.sqrt(((P[j] - qs[i]) ** 2).sum(1))
        order = np.lexsort((pids[j], exact, i))
        i, j, exact = i[order], j[order], exact[order]
        best = np.arange(len(i)) - np.searchsorted(i, i) < k
        places.append(np.stack([i[best] + s, j[best]]))
        distances.append(exact[best])
    return np.concatenate(places, axis=1), np.concatenate(distances)


def knn_join(queries: DataFrame, points: DataFrame, qid: str, pid: str, features: list[str], label: str, k: int) -> DataFrame:
    """The k nearest points of every query: (qid, pid, distance, plabel, rank)."""

    def block(qpdf: pd.DataFrame, ppdf: pd.DataFrame) -> pd.DataFrame:
        if qpdf.empty or ppdf.empty:
            return pd.DataFrame(columns=["qid", "pid", "distance", "plabel"])
        Q, P = _matrix(qpdf["qv"]), _matrix(ppdf["pv"])
        at, exact = _within(Q, P, ppdf["pid"].to_numpy(), qpdf["reach"].to_numpy() ** 2, k)
        return pd.DataFrame({"qid": qpdf["qid"].to_numpy()[at[0]], "pid": ppdf["pid"].to_numpy()[at[1]], "distance": exact, "plabel": ppdf["plabel"].to_numpy()[at[1]]})

    kind = "qid long, pid long, distance double, plabel int"
    placed, cells = _placed(points, pid, features, label)
    asked = queries.select(F.col(qid).alias("qid"), F.array(*[F.col(f).cast("double") for f in features]).alias("qv"), F.lit(math.inf).alias("reach"))
    asked = persist_table(_with_cell(asked, "qv", cells), "placed-queries")
    near = persist_table(_met(asked, placed).applyInPandas(block, kind), "near-points")
    if cells.depth:
        best = top_k(near, ["qid"], [F.col("distance").asc(), F.col("pid").asc()], k).groupBy("qid")
        reach = best.agg(F.when(F.count("*") == k, F.max("distance")).alias("reach"))
        reach = asked.drop("reach").join(reach, "qid", "left").withColumn("reach", F.coalesce("reach", F.lit(float("inf"))))
        near = near.union(_met(_visits(reach, placed, len(features)), placed).applyInPandas(block, kind))
    ranked = top_k(near, ["qid"], [F.col("distance").asc(), F.col("pid").asc()], k)
    return ranked.select(F.col("qid").alias(qid), F.col("pid").alias("neighbor_id"), "distance", "plabel", "rank")


def radius_counts(queries: DataFrame, points: DataFrame, qid: str, pid: str, features: list[str], label: str,
                  eps: float) -> DataFrame:
    """Per query and point label, how many points lie within distance ``eps`` (qid, plabel, n)."""

    def block(qpdf: pd.DataFrame, ppdf: pd.DataFrame) -> pd.DataFrame:
        cols = ["qid", "plabel", "n"]
        if qpdf.empty or ppdf.empty:
            return pd.DataFrame(columns=cols)
        Q, P = _matrix(qpdf["qv"]), _matrix(ppdf["pv"])
        labels = ppdf["plabel"].to_numpy()
        classes = np.unique(labels)
        out = []
        pp, eps2 = (P * P).sum(1), eps * eps
        for s in range(0, len(Q), SLICE):
            qs = Q[s:s + SLICE]
            d2 = np.maximum((qs * qs).sum(1)[:, None] - 2 * qs @ P.T + pp[None, :], 0.0)
            inside = d2 <= eps2
            # decide pairs close to the boundary with exactly computed distances
            near_i, near_j = np.nonzero(np.abs(d2 - eps2) <= 1e-9 * max(eps2, 1.0))
            if len(near_i):
                exact = np.sqrt(((qs[near_i] - P[near_j]) ** 2).sum(1))
                inside[near_i, near_j] = exact <= eps
            for c in classes:
                n = (inside & (labels == c)[None, :]).sum(1)
                for i in np.nonzero(n)[0]:
                    out.append((qpdf["qid"].iat[s + i], int(c), int(n[i])))
        return pd.DataFrame(out, columns=cols)

    placed, _ = _placed(points, pid, features, label)
    asked = queries.select(F.col(qid).alias("qid"), F.array(*[F.col(f).cast("double") for f in features]).alias("qv"), F.lit(float(eps)).alias("reach"), F.lit(-1).cast("long").alias("cell"))
    counts = _met(_visits(asked, placed, len(features)), placed).applyInPandas(block, "qid long, plabel int, n long")
    return counts.groupBy(F.col("qid").alias(qid), "plabel").agg(F.sum("n").alias("n"))
