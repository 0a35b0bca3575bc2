"""Exact, linearly interpolated quantiles of columns of any size, in a few passes.

Approximate percentiles give up to a thousand values of a column that lie at even ranks. One counting pass then
tells how many values equal each of them and how many lie in between. A rank that falls on one of the values is
settled, however often it repeats; for the others the gap they fall into is refined in the same way, which
leaves about a thousandth of the rows. All columns and probabilities share the passes, and the driver gets
one number for each value and gap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package

_GRID = [i / 1000 for i in range(1001)]


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """The quantile at 0-based position ``p * (n - 1)`` of each column's sorted values, for each probability.

    Null and NaN don't count; a column without values gives None.
    """
    ship_package(df.sparkSession)
    values = df.select(*[F.col(f"`{c}`").cast("double").alias(f"c{k}") for k, c in enumerate(cols)])
    known = [np.zeros(0) for _ in cols]  # values that split a column into places: gaps are even, values odd

    def places(batches: Iterator[pa.RecordBatch], known: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for batch in batches:
            for k, split in enumerate(known):
                v = batch.column(k).drop_null().to_numpy(zero_copy_only=False)
                v = v[~np.isnan(v)]
                yield k, v, np.searchsorted(split, v, "left") + np.searchsorted(split, v, "right")

    def count(known: list[np.ndarray]) -> list[np.ndarray]:
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = [np.zeros(2 * len(split) + 1, np.int64) for split in known]
            for k, _, place in places(batches, known):
                totals[k] += np.bincount(place, minlength=len(totals[k]))
            for k, total in enumerate(totals):
                at = np.flatnonzero(total)
                yield pa.RecordBatch.from_pydict({"k": pa.array(np.full(len(at), k, np.int32)), "place": pa.array(at), "n": pa.array(total[at])})

        out = [np.zeros(2 * len(split) + 1, np.int64) for split in known]
        for r in values.mapInArrow(read, "k int, place long, n long").groupBy("k", "place").agg(F.sum("n").alias("n")).collect():
            out[r["k"]][r["place"]] = r["n"]
        return out

    def refine(gaps: set[tuple[int, int]], known: list[np.ndarray]) -> list[np.ndarray]:
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for k, v, place in places(batches, known):
                keep = np.isin(place, [gap for column, gap in gaps if column == k])
                yield pa.RecordBatch.from_pydict({"k": pa.array(np.full(keep.sum(), k, np.int32)), "place": pa.array(place[keep].astype(np.int64)), "v": pa.array(v[keep])})

        found = values.mapInArrow(read, "k int, place long, v double").groupBy("k", "place").agg(F.percentile_approx("v", _GRID, 10_000).alias("g")).collect()
        return [np.unique(np.concatenate([split, *[r["g"] for r in found if r["k"] == k]])) for k, split in enumerate(known)]

    gaps = {(k, 0) for k in range(len(cols))}
    while gaps:
        known = refine(gaps, known)
        counts = count(known)
        gaps, out = set(), {}
        for k, (name, n) in enumerate(zip(cols, counts)):
            total, ends, out[name] = int(n.sum()), np.cumsum(n), [None] * len(probs)
            for j, p in enumerate(probs if total else []):
                position = p * (total - 1)
                low = int(np.floor(position))
                both = np.searchsorted(ends, [low, min(low + 1, total - 1)], side="right")
                if position == low:
                    both[1] = both[0]
                gaps |= {(k, int(place)) for place in both if place % 2 == 0}
                if (both % 2).all():
                    a, b = known[k][both // 2]
                    out[name][j] = float(a + (b - a) * (position - low)) if a != b else float(a)
    return out


def exact_quantile(df: DataFrame, col: str, p: float) -> float | None:
    """One exact interpolated quantile of one column."""
    return exact_quantiles(df, [col], [p])[col][0]
