"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Every row keeps its angles to a few reference directions. The angle between two vectors is at least the difference
and at most the sum of their angles to any direction. That gives an interval for their cosine and, times their norms,
bounds for their score. Rows are sorted so that neighbours have similar angles, and are searched in windows. An
anchor is scored in integers only against windows whose bounds overlap the scores it still looks for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.sampling import about
from tessera.operators.ordered import top_k
from tessera.session import new_path, persist_table, ship_package

#: Reference directions, rows of a window, and anchors that are searched for at once (this bounds the broadcast).
DIRECTIONS, WINDOW, ANCHORS = 16, 256, 8_192
#: Rounding of angles (32-bit) and of norms stays below this.
SLACK = 1e-5
_EXACT = float(1 << 53)  # sums of products below this are exact in double precision


def _padded(column: pa.Array, width: int) -> np.ndarray:
    """Rows of numbers as a matrix; shorter ones end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return out


def _unit(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Directions and norms; a zero vector has no direction and the norm 0."""
    largest = np.maximum(np.abs(rows).max(axis=1, initial=0), 1e-300)[:, None]
    norms = np.linalg.norm(rows / largest, axis=1)[:, None] * largest
    return rows / np.maximum(norms, 1e-300), norms[:, 0]


def _scores(a: np.ndarray, b: np.ndarray, exact: bool) -> np.ndarray:
    """Inner products of all pairs, in Python's integers where double precision could round."""
    if exact:
        return a @ b.T
    whole = lambda m: np.array([[int(x) for x in row] for row in m], object).reshape(m.shape)
    return whole(a) @ whole(b).T


class _Search:
    """The best rows for each anchor within each of its score ranges, over all windows of one task."""

    def __init__(self, anchors: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray, keep: int, same: bool, exact: bool):
        kind = float if exact else object
        self.anchors, self.keep, self.same, self.exact = anchors, keep, same, exact
        self.floor, self.top = low.astype(kind), high.astype(kind)  # the floor rises to the last of the best so far
        self.found: list[tuple[np.ndarray, ...]] = []
        self.size, self.limit = 0, 1 << 18

    def bounds(self, angles: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest score that each anchor can have with the rows of a window."""
        own, first, last = self.anchors["angles"], angles.min(axis=0), angles.max(axis=0)
        nearest = np.maximum(np.maximum(own - last, first - own), 0).max(axis=1) - SLACK
        farthest = np.minimum(own + last, 2 * np.pi - own - first).min(axis=1) + SLACK
        cosines = np.cos(np.clip(farthest, 0, np.pi)), np.cos(np.clip(nearest, 0, np.pi))
        sizes = self.anchors["norm"] * norms.min() * (1 - SLACK), self.anchors["norm"] * norms.max() * (1 + SLACK)
        return np.where(cosines[0] < 0, sizes[1], sizes[0]) * cosines[0] - 1, np.where(cosines[1] < 0, sizes[0], sizes[1]) * cosines[1] + 1

    def add(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, angles: np.ndarray, norms: np.ndarray) -> int:
        """Search one window; returns how many anchors were scored against it."""
        least, most = self.bounds(angles, norms)
        open_ = ((self.floor <= most[:, None]) & (self.top >= least[:, None]) & (self.floor <= self.top)).any(axis=1)
        at = np.flatnonzero(open_)
        if not len(at):
            return 0
        scores = _scores(self.anchors["rows"][at], rows, self.exact)
        fits = (self.anchors["label"][at][:, None] == labels) == self.same
        if self.same:
            fits &= self.anchors["id"][at][:, None] != ids
        for k in range(self.floor.shape[1]):
            i, j = np.nonzero(fits & (scores >= self.floor[at, k][:, None]) & (scores <= self.top[at, k][:, None]))
            self.found.append((at[i], np.full(len(i), k), scores[i, j], ids[j]))
            self.size += len(i)
        if self.size > self.limit:
            self.best()
            self.limit = 2 * self.size + (1 << 18)
        return len(at)

    def best(self) -> tuple[np.ndarray, ...]:
        """What is kept: anchor, range, score and id, best first. Raises the floor of full ranges."""
        if not self.found:
            return tuple(np.zeros(0, np.int64) for _ in range(4))
        anchor, part, score, ids = (np.concatenate(x) for x in zip(*self.found))
        order = np.argsort(ids, kind="stable")
        for key in (-score, part, anchor):
            order = order[np.argsort(key[order], kind="stable")]
        group = (anchor * self.floor.shape[1] + part)[order]
        rank = np.arange(len(order)) - np.searchsorted(group, group)
        last = order[rank == self.keep - 1]
        self.floor[anchor[last], part[last]] = score[last]
        order = order[rank < self.keep]
        self.found = [(anchor[order], part[order], score[order], ids[order])]
        self.size = len(order)
        return self.found[0]


def _index(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, scale: float) -> tuple[DataFrame, tuple[int, int]]:
    """Rows that take part, in whole numbers, with norms and angles; neighbours have similar angles.

    Also returns the numbers of components and of directions.
    """
    v = F.col(vector_col)
    sound = F.col(label_col).isNotNull() & v.isNotNull() & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.coalesce(sound, F.lit(False))).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), v.cast("array<double>").alias("v")).where("id IS NOT NULL")
    sizes = rows.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    width = max(sizes["width"] or 1, 1)
    sample = rows.where(about("id", DIRECTIONS, sizes["n"])).orderBy(F.xxhash64("id"), "id").limit(DIRECTIONS).select("v").toArrow()
    directions = _unit(_padded(sample["v"].combine_chunks(), width))[0] if len(sample) else np.zeros((1, width))
    shared = vectors.sparkSession.sparkContext.broadcast(directions)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.floor(scale * _padded(batch.column("v"), width))
            unit, norms = _unit(whole)
            angles = np.arccos(np.clip(unit @ shared.value.T, -1, 1)).astype(np.float32)
            near = angles.argmin(axis=1).astype(np.int32)
            kind = np.float32 if np.abs(whole).max(initial=0) < 1 << 24 else np.float64
            packed = [pa.array([x.tobytes() for x in m], pa.binary()) for m in (whole.astype(kind), angles)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(norms), *packed, pa.array(near), pa.array(angles[np.arange(len(near)), near])],
                                             ["id", "label", "norm", "rows", "angles", "near", "angle"])

    measured = rows.mapInArrow(measure, "id long, label long, norm double, rows binary, angles binary, near int, angle float")
    return persist_table(measured.repartitionByRange("near", "angle", "id").sortWithinPartitions("near", "angle", "id"), "angles"), (width, len(directions))


def _unpacked(table: pa.Table | pa.RecordBatch, shape: tuple[int, int]) -> dict[str, np.ndarray]:
    """Columns of the index as arrays."""
    packed = table.column("rows").to_pylist()
    rows = np.zeros((len(packed), shape[0]))
    for kind in (np.float32, np.float64):
        at = [k for k, x in enumerate(packed) if len(x) == np.dtype(kind).itemsize * shape[0]]
        rows[at] = np.frombuffer(b"".join(packed[k] for k in at), kind).reshape(len(at), shape[0])
    angles = np.frombuffer(b"".join(table.column("angles").to_pylist()), np.float32).reshape(len(packed), shape[1])
    return {"rows": rows, "angles": angles.astype(float), **{c: table.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label", "norm")}}


def _search(index: DataFrame, shape: tuple[int, int], anchors: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray, keep: int, same: bool, exact: bool) -> DataFrame:
    """The ``keep`` best rows for each anchor and score range: ``anchor_id``, ``part``, ``id``, ``score``, ``rank``."""
    shared = index.sparkSession.sparkContext.broadcast((anchors, low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, first, last = shared.value
        state = _Search(own, first, last, keep, same, exact)
        for batch in batches:
            every = _unpacked(batch, shape)
            for k in range(0, len(batch), WINDOW):
                part = {c: x[k : k + WINDOW] for c, x in every.items()}
                state.add(part["id"], part["label"], part["rows"], part["angles"], part["norm"])
        anchor, part, score, ids = state.best()
        whole = pa.array([int(x) for x in score], pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(own["id"][anchor], pa.int64()), pa.array(part.astype(np.int32)), pa.array(ids, pa.int64()), whole], ["anchor_id", "part", "id", "score"])

    found = index.select("id", "label", "norm", "rows", "angles").mapInArrow(search, "anchor_id long, part int, id long, score long")
    best = persist_table(top_k(found, ["anchor_id", "part"], [F.desc("score"), F.asc("id")], keep), "best-scores")
    shared.destroy()
    return best


def mine_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
                   scale: float = 256, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score somewhat below it.

    ``anchors`` is a condition on ``id``. Components become whole numbers (times ``scale``, rounded down) and
    a score is the inner product with the anchor. Positives are other rows of the anchor's label; negatives are rows
    of another label whose score is ``lowest`` to ``highest`` percent of the positive's. Higher scores come first,
    ties by the smaller id. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Rows without an id, label or vector, or with a null or non-finite component, take no part. Shorter vectors count
    as ending in zeros, so empty and zero vectors score 0. Rows that share an id are candidates of their own, but
    never positives of their own id; an anchor is the first of them by label and vector. Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    index, shape = _index(vectors, id_col, label_col, vector_col, scale)
    longest = index.agg(F.max("norm")).first()[0] or 0
    chosen = index.where(anchors).groupBy("id").agg(F.min(F.struct("label", "rows", "norm", "angles")).alias("a")).select("id", "a.*")
    chosen = persist_table(chosen, "anchors")
    blocks = -(-chosen.count() // ANCHORS)
    out = new_path(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(out)
    for block in range(blocks):
        own = _unpacked(chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow(), shape)
        exact = longest * own["norm"].max(initial=0) < _EXACT
        all_scores = np.full((len(own["id"]), 1), np.inf)
        best = _search(index, shape, own, -all_scores, all_scores, positives, True, exact)
        place = {k: i for i, k in enumerate(own["id"].tolist())}
        low, high = np.full((len(place), positives), 1, object), np.full((len(place), positives), 0, object)
        for k, rank, score in best.select("anchor_id", "rank", "score").toLocalIterator():
            low[place[k], rank - 1], high[place[k], rank - 1] = -(-lowest * score // 100), highest * score // 100
        near = _search(index, shape, own, low, high, negatives, False, exact)
        near = near.select("anchor_id", (F.col("part") + 1).alias("place"), F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
        pairs = best.select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        near.join(pairs, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.mode("append").parquet(out)
    return spark.read.schema(schema).parquet(out)
