import numpy as np

from tessera.functions import quantiles


def test_ties_and_odd_columns(spark, monkeypatch):
    """A coarse grid, so that several rounds are needed; one value fills most of a column."""
    monkeypatch.setattr(quantiles, "_GRID", [0.0, 0.3, 0.6, 1.0])
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=3_000), np.where(rng.random(3_000) < 0.8, 5.0, rng.integers(0, 9, 3_000))
    df = spark.createDataFrame([(float(x), float(y), None, float("nan") if k else 2.0) for k, (x, y) in enumerate(zip(a, b))], "a double, b double, c double, d double").repartition(3)
    probs = [0.0, 0.1, 0.25, 0.5, 0.777, 0.99, 1.0]
    got = quantiles.exact_quantiles(df, list("abcd"), probs)
    assert np.allclose(got["a"], np.quantile(a, probs), rtol=0, atol=1e-12) and np.allclose(got["b"], np.quantile(b, probs))
    assert got["c"] == [None] * 7 and got["d"] == [2.0] * 7
