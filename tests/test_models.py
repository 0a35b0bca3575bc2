import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import evaluate, trees
from tessera.plans import water, water_models


def test_perceptron_separable_golden(spark):
    x = spark.createDataFrame([(1, 2.0, 3.0, 1.0), (2, 3.0, 4.0, 1.0), (3, 1.0, 1.0, -1.0), (4, 2.0, 1.0, -1.0)],
                              "sample_id long, x1 double, x2 double, y double").coalesce(1)
    r = water_models.train_perceptron(x).first()
    assert r["error_rate"] == 0.0


def test_pca_laws(spark, sf):
    pcs = water_models.pca(spark, sf).toPandas()
    assert abs(pcs["pc1"].mean()) < 1e-6 and abs(pcs["pc2"].mean()) < 1e-6
    assert abs(np.corrcoef(pcs["pc1"], pcs["pc2"])[0, 1]) < 1e-6
    assert pcs["pc1"].var() >= pcs["pc2"].var()


def test_majority_tree_small(spark):
    rows = [(True, True, False, 1)] * 3 + [(True, False, False, 0)] * 2 + [(False, True, True, 0)] * 4 + [(False, False, True, 1)]
    df = spark.createDataFrame(rows, "a boolean, b boolean, c boolean, y int")
    got = {(r["a"], r["b"], r["c"]): (r["prediction"], r["depth"]) for r in trees.majority_tree(df, ["a", "b", "c"], "y").collect()}
    assert len(got) == 8
    assert got[(True, True, False)][0] == 1 and got[(True, False, False)][0] == 0 and got[(False, True, True)][0] == 0


def test_cluster_agreement_known_values():
    perfect = evaluate.cluster_agreement_from_cells([(0, 1, 5), (1, 0, 5)])
    assert perfect["homogeneity"] == pytest.approx(1) and perfect["ari"] == pytest.approx(1) and perfect["ami"] == pytest.approx(1)
    mixed = evaluate.cluster_agreement_from_cells([(0, 0, 2), (0, 1, 1), (1, 0, 1), (1, 1, 2)])
    assert mixed["ari"] == pytest.approx((2 - 2.4) / (6 - 2.4), abs=1e-12)


def test_log_loss_perfect(spark):
    df = spark.createDataFrame([(1, 1.0), (0, 0.0)], "y int, p double")
    assert evaluate.log_loss(df, "y", "p").first()["log_loss"] == pytest.approx(1e-15, rel=0.01)


def test_potability_pipeline_laws(spark, sf):
    metrics = {r["metric"]: (r["value"], r["n_test"]) for r in water_models.potability_training(spark, sf).collect()}
    labelled = water.distinct_samples(spark, sf).where("Potability is not null").count()
    n_test = metrics["accuracy"][1]
    assert 0.15 * labelled <= n_test <= 0.25 * labelled
    p, r, f1 = metrics["precision"][0], metrics["recall"][0], metrics["f1"][0]
    assert f1 == pytest.approx(0 if p + r == 0 else 2 * p * r / (p + r))
    test = water_models.labelled_sides(spark, sf).where("side = 'test'")
    share1 = test.agg(F.avg("Potability")).first()[0]
    assert metrics["accuracy"][0] >= max(share1, 1 - share1) - 0.02
    scored = water_models.potability_scoring(spark, sf)
    assert scored.where("valid and message is null").count() == 0
    assert scored.where("not valid and prediction is not null").count() == 0
