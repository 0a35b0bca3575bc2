import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, rank int"


def _expected(rows, every, positives=5, negatives=10):
    """All pairs, in Python's integers."""
    whole = []
    for k, label, v, *_ in rows:
        if k is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole.append((k, label, [math.floor(256 * x) for x in v]))
    out = []
    for k, label, v in sorted(whole):
        if k % every:
            continue
        scored = sorted(((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in whole if j != k))
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [(n, i) for n, i, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p]
            out += [(k, j, r, i, -p, -n) for r, (n, i) in enumerate(fit[:negatives], 1)]
    return sorted(out)


def _rows(seed, n, width=12, scale=1.0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(9, width))
    return [(k, int(rng.integers(4)), (scale * (centres[k % 9] + rng.normal(size=width) * 0.4) * rng.uniform(0.5, 2)).tolist(), 1) for k in range(n)]


@pytest.mark.parametrize("scale", [1.0, 2e5])
def test_equals_brute_force(spark, monkeypatch, scale):
    """Clustered made-up vectors, ties, odd rows; large components need exact integers. Several blocks and windows."""
    monkeypatch.setattr(hard_negatives, "ANCHORS", 30)
    monkeypatch.setattr(hard_negatives, "WINDOW", 16)
    rows = _rows(1, 500, scale=scale)
    rows += [(1000 + k, k % 4, rows[0][2], 1) for k in range(40)]
    rows += [(2000, 1, None, 1), (2010, None, rows[0][2], 1), (2020, 1, [0.0] * 12, 1), (2030, 2, [], 1), (2040, 2, [1.0, None], 1), (2050, 2, [float("nan")] * 12, 1), (2060, 2, [float("inf")] * 12, 1), (None, 2, rows[0][2], 1)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = hard_negatives.mine_negatives(df, F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == _expected(rows, 10)
    assert hard_negatives.mine_negatives(df.limit(0), F.col("id") % 10 == 0).count() == 0


def test_windows_out_of_reach_are_not_scored():
    """Bounds hold for every pair, and rows in other directions are left out."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 24)) * 5
    rows = np.floor(64 * np.concatenate([c + rng.normal(size=(100, 24)) * 0.3 for c in centres]))
    unit, norms = hard_negatives._unit(rows)
    angles = np.arccos(np.clip(unit @ hard_negatives._unit(centres)[0].T, -1, 1))
    own = {"id": np.arange(0, 600, 50), "label": np.zeros(12, np.int64), "rows": rows[::50], "angles": angles[::50], "norm": norms[::50]}
    best = (own["rows"] @ rows.T).max(axis=1)[:, None]
    search = hard_negatives._Search(own, best * 0.8, best, 600, False, True)
    scored = 0
    for k in range(0, 600, 100):
        part = slice(k, k + 100)
        least, most = search.bounds(angles[part], norms[part])
        products = own["rows"] @ rows[part].T
        assert (products.min(axis=1) >= least).all() and (products.max(axis=1) <= most).all()
        scored += search.add(np.arange(600)[part], np.ones(100, np.int64), rows[part], angles[part], norms[part])
    assert scored < 12 * 6 / 2
    anchor, _, score, _ = search.best()
    assert len(anchor) == (own["rows"] @ rows.T >= best * 0.8).sum()
