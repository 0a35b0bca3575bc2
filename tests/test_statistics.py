import math

import numpy as np
import pytest

from tessera.functions.quantiles import exact_quantiles
from tessera.operators import clean, stats


def test_shape_moments_golden(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 4, 9, 20]], "x double")
    r = stats.shape_moments(df, ["x"]).first()
    assert r["skewness"] == pytest.approx(1.490120, abs=1e-6)
    assert r["kurtosis"] == pytest.approx(1.895432, abs=1e-6)


def test_quantile_golden(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 4, 9, 20]], "x double")
    assert exact_quantiles(df, ["x"], [0.9])["x"][0] == pytest.approx(15.6)


def test_median_impute_golden(spark):
    vals = [98, None, 99, 87, 90, None, 82]
    df = spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate(vals)], "id long, m double")
    out = [r["m"] for r in clean.impute_median(df, ["m"]).orderBy("id").collect()]
    assert out == [98, 90, 99, 87, 90, 90, 82]


def test_even_median_interpolates(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "x double")
    assert clean.medians(df, ["x"])["x"] == 2.5


def test_exact_quantiles_match_numpy_with_ties_nan_and_nulls(spark):
    rng = np.random.default_rng(7)
    vals = np.round(rng.normal(size=3000), 2)
    vals[:900] = 0.25  # a third of the rows share one value
    rows = [(float(v),) for v in vals] + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "x double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.9, 0.999, 1.0]
    got = exact_quantiles(df, ["x"], probs)["x"]
    want = [float(np.quantile(vals, p)) for p in probs]
    assert got == pytest.approx(want, abs=1e-12)


def test_correlation_is_null_for_constant_column(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, float("nan")), (None, 1.0)], "a double, b double")
    rows = {(r["a"], r["b"]): r for r in stats.correlation_matrix(df, ["a", "b"]).collect()}
    assert rows[("a", "b")]["r"] is None and rows[("a", "b")]["pairs"] == 2
    assert rows[("b", "b")]["r"] == pytest.approx(1.0)


def test_histogram_counts_sum_to_present_values(spark):
    df = spark.createDataFrame([(float(i), i % 2 if i % 5 else None) for i in range(50)] + [(float("nan"), 1)], "x double, y int")
    h = stats.histogram(df, ["x"], "y", 10)
    assert sum(r["count"] for r in h.collect()) == 50
    assert max(r["bin"] for r in h.where("count > 0").collect()) == 10


def test_stratified_sample_is_exact_per_class_and_stable(spark):
    df = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(2000)], "id long, y int")
    a = clean.stratified_sample(df, "id", "y", 100, seed=42)
    b = clean.stratified_sample(df.repartition(7), "id", "y", 100, seed=42)
    counts = {r["y"]: r["count"] for r in a.groupBy("y").count().collect()}
    assert counts == {0: 100, 1: 100}
    assert sorted(r["id"] for r in a.collect()) == sorted(r["id"] for r in b.collect())


def test_split_is_stable_and_near_share(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    s1 = clean.split_sides(df, "k", 0.2, 42)
    share = s1.where("side = 'test'").count() / 20000
    assert abs(share - 0.2) < 0.01
    s2 = clean.split_sides(df.repartition(5), "k", 0.2, 42)
    assert s1.exceptAll(s2).count() == 0
    assert s1.join(clean.split_sides(df, "k", 0.2, 43), ["k", "side"]).count() < 20000


def test_sqrt_guard():
    assert math.isclose(stats.inverse_normal(0.95), 1.644854, abs_tol=1e-6)
