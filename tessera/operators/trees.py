"""The yes/no majority-count decision tree over a few boolean features.

Everything the tree needs is the count of each (feature values, label) combination, which is one
grouped aggregate of at most 2^f * classes rows; the tree is then grown from those counts.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _majority(counts: dict) -> int | None:
    if not counts:
        return None
    top = max(counts.values())
    return min(lbl for lbl, n in counts.items() if n == top)


def grow(cells: list[tuple[tuple, int, int]], features: list[str]):
    """Grow the tree from cells (values tuple, label, count); returns a nested node structure."""

    def node(rows, used, parent_major, depth):
        counts = {}
        for _vals, lbl, n in rows:
            counts[lbl] = counts.get(lbl, 0) + n
        if not counts:
            return {"leaf": parent_major, "depth": depth}
        major = _majority(counts)
        free = [i for i in range(len(features)) if i not in used]
        if len(counts) == 1 or not free:
            return {"leaf": major, "depth": depth}

        def score(i):
            total = 0
            for v in (False, True):
                sub = {}
                for vals, lbl, n in rows:
                    if vals[i] == v:
                        sub[lbl] = sub.get(lbl, 0) + n
                total += max(sub.values()) if sub else 0
            return total

        best = max(free, key=lambda i: (score(i), -i))
        return {
            "feature": best,
            "branches": {v: node([r for r in rows if r[0][best] == v], used | {best}, major, depth + 1) for v in (False, True)},
        }

    return node(cells, frozenset(), None, 0)


def predict(tree, values: tuple) -> tuple[int | None, int]:
    while "leaf" not in tree:
        tree = tree["branches"][values[tree["feature"]]]
    return tree["leaf"], tree["depth"]


def majority_tree(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Prediction and leaf depth for every combination of the boolean features."""
    rows = df.groupBy(*features, label).agg(F.count(F.lit(1)).alias("n")).collect()
    cells = [(tuple(bool(r[f]) for f in features), int(r[label]), int(r["n"])) for r in rows]
    tree = grow(cells, features)
    out = []
    for combo in itertools.product([False, True], repeat=len(features)):
        pred, depth = predict(tree, combo)
        out.append((*combo, pred, depth))
    schema = ", ".join(f"{f} boolean" for f in features) + ", prediction int, depth int"
    return df.sparkSession.createDataFrame(out, schema)
