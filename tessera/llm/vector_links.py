"""Near-duplicate vectors by a pivot-permutation index.

Every vector is described by its nearest reference points (pivots), nearest first. An inverted list for each
pivot holds the vectors that name it. Vectors of one list that share enough pivots are candidates, and a
candidate pair links if its cosine, computed in double precision, reaches the threshold.

Near copies see almost the same pivots, so hardly a link is lost: with the default numbers over 99% of the
links at a cosine of 0.9 are found, and more above.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.sampling import about
from tessera.operators.graph import connected_components
from tessera.session import persist_table, ship_package
from tessera.sources.tables import read_table

#: Pivots that describe a vector, and how many of them candidates share.
NEAREST, SHARED = 12, 2
#: The number of pivots grows with the root of the number of vectors, so lists and the search for pivots stay
#: in balance. They are a sample of the vectors, of this size at most.
MAX_PIVOTS = 65_536
#: Lists are dealt to blocks of about so many vectors, compared pair by pair.
BLOCK = 2_048


def _matrix(column: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, and which rows are proper vectors (of ``width`` components)."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    width = width or int(lengths.max(initial=1))
    out = np.zeros((len(column), max(width, 1)))
    rows = np.flatnonzero(lengths == width) if width else np.zeros(0, np.int64)
    if len(rows):
        values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        out[rows] = values.reshape(len(rows), width)
    good = np.isfinite(out).all(axis=1)
    out[~good] = 0
    largest = np.abs(out).max(axis=1)
    good &= largest > 0
    out[good] /= largest[good, None]  # squares of very large or small components stay finite
    out[good] /= np.linalg.norm(out[good], axis=1, keepdims=True)
    return out, good


def _apart(points: np.ndarray, most: float = 0.8) -> np.ndarray:
    """Points that aren't close to one before them; close pivots would split a dense group at random."""
    keep = [
        (np.tril(points[k : k + 1_024] @ points.T, k - 1) < most).all(axis=1)
        for k in range(0, len(points), 1_024)
    ]
    return points[np.concatenate([*keep, np.zeros(0, bool)])]


def _compare(left: tuple, right: tuple, pivot: int, least: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs of two blocks whose smallest common pivot is this list's, so that each is found once."""
    (near_a, unit_a), (near_b, unit_b) = left, right
    names = np.unique(np.concatenate([near_a.ravel(), near_b.ravel()]))
    marks = []
    for near in (near_a, near_b):
        mark = np.zeros((len(near), len(names)), np.float32)
        np.put_along_axis(mark, np.searchsorted(names, near), 1, axis=1)
        marks.append(mark)
    for first in range(0, len(near_a), 256):
        a, b = np.nonzero(marks[0][first : first + 256] @ marks[1].T >= min(SHARED, near_a.shape[1]))
        a += first
        if same:
            a, b = a[b > a], b[b > a]
        for k in range(0, len(a), 1 << 15):
            i, j = a[k : k + (1 << 15)], b[k : k + (1 << 15)]
            close = np.einsum("ij,ij->i", unit_a[i], unit_b[j]) >= least
            i, j = i[close], j[close]
            common = np.where((near_a[i][:, :, None] == near_b[j][:, None, :]).any(axis=2), near_a[i], np.iinfo(np.int32).max)
            own = common.min(axis=1, initial=np.iinfo(np.int32).max) == pivot
            yield i[own], j[own]


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = 0.9) -> DataFrame:
    """Link all vectors with a cosine of ``min_cosine`` or more: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id reachable, and
    ``kept`` marks the one vector of each component that has it. Vectors that are null, empty or zero, hold a
    null or non-finite component, or are of another length than most, link with nothing. Equal vectors are one
    entry of the index, whatever their number. Repeated ids count as rows of their own.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
    width = rows.groupBy(F.size("v").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    proper = F.col("v").isNotNull() & (F.size("v") == (width["n"] if width else 0)) & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("v", lambda x: x != 0)
    keyed = persist_table(rows.select("id", F.when(proper, F.xxhash64("v")).alias("key")), "vector-keys")
    entries = rows.where(proper).groupBy(F.xxhash64("v").alias("key")).agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("v").alias("v"))
    entries = persist_table(entries, "vectors")
    total = entries.count()
    wanted = min(MAX_PIVOTS, max(NEAREST, int(4 * np.ceil(np.sqrt(total)))))
    sample = entries.where(about("key", wanted, total)).select("v", F.xxhash64("key").alias("h")).orderBy("h").limit(wanted).toArrow()
    points = _apart(_matrix(sample["v"].combine_chunks())[0]) if total else np.zeros((1, 1))
    pivots, nearest = spark.sparkContext.broadcast(points), min(NEAREST, len(points))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = pivots.value.astype(np.float32)
        for batch in (b.slice(i, 1_024) for b in batches for i in range(0, len(b), 1_024)):
            unit = _matrix(batch.column("v"), points.shape[1])[0]
            likeness = unit.astype(np.float32) @ points.T
            near = np.argpartition(-likeness, nearest - 1, axis=1)[:, :nearest]
            near = np.take_along_axis(near, np.argsort(-np.take_along_axis(likeness, near, axis=1), axis=1), axis=1).astype(np.int32)
            again = pa.array(np.repeat(np.arange(len(batch)), nearest))
            packed = pa.array([n.tobytes() for n in near], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(near.ravel()), *(c.take(again) for c in (batch.column("key"), batch.column("copies"), packed, batch.column("v")))], ["pivot", "key", "copies", "near", "v"])

    kind = dict(vectors.dtypes)[vector_col]
    posted = entries.select("key", "copies", "v").mapInArrow(post, f"pivot int, key long, copies long, near binary, v {kind}")
    posted = persist_table(posted, "pivot-lists")
    blocks = posted.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod("key", F.col("blocks")).cast("int")
    dealt = posted.join(F.broadcast(blocks), "pivot").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("pivot", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "key", "copies", "near", "v")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        block, keys, copies = (table[c].to_numpy() for c in ("block", "key", "copies"))
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        near = np.frombuffer(b"".join(table["near"].to_pylist()), np.int32).reshape(len(table), -1)
        unit = _matrix(table["v"].combine_chunks())[0]
        a, b = np.flatnonzero(block == i), np.flatnonzero(block == j)
        links, root = np.zeros(len(table), np.int64), np.arange(len(table))
        tied = []
        for x, y in _compare((near[a], unit[a]), (near[b], unit[b]), table["pivot"][0].as_py(), min_cosine, i == j):
            x, y = a[x], b[y]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            while len(x):  # one link is enough to tie two groups
                apart = root[x] != root[y]
                x, y = x[apart], y[apart]
                if len(x):
                    tied.append((x[0], y[0]))
                    root[root == root[y[0]]] = root[x[0]]
        hit = np.flatnonzero(links)
        ties = np.array(tied, np.int64).reshape(-1, 2)
        none = lambda n: pa.nulls(n, pa.int64())
        return pa.table({
            "a": pa.concat_arrays([pa.array(keys[hit]), pa.array(keys[ties[:, 0]])]),
            "b": pa.concat_arrays([none(len(hit)), pa.array(keys[ties[:, 1]])]),
            "links": pa.concat_arrays([pa.array(links[hit]), none(len(ties))]),
        })

    found = persist_table(dealt.groupBy("pivot", "i", "j").applyInArrow(compare, "a long, b long, links long"), "vector-links")
    counts = found.where("links IS NOT NULL").groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "key")
    members = entries.select("key", "first", "copies").join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    least = members.groupBy("component").agg(F.min("first").alias("component_id"))
    summary = members.join(least, "component").join(counts, "key", "left").select("key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = keyed.where("key IS NOT NULL").join(persist_table(summary, "linked-vectors"), "key").select("id", "n_links", "component_id")
    out = out.union(keyed.where("key IS NULL").select("id", F.lit(0).cast("long"), "id"))
    return out.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links among all embeddings."""
    return link_vectors(read_table(spark, root, "embeddings"))
