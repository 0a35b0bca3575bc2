"""What trained water models promise whatever the data, on the small tables."""

import pytest

from tessera.plans import water_models
from tessera.plans.water import LABEL


@pytest.fixture(scope="module")
def truth(spark, sf):
    test = water_models.labelled_sides(spark, sf).where("side = 'test'")
    return {r["sample_id"]: r[LABEL] for r in test.select("sample_id", LABEL).collect()}


def test_network_is_no_worse_than_the_larger_class(spark, sf, truth):
    rows = water_models.mlp_classifier(spark, sf).collect()
    share = sum(truth.values()) / len(truth)
    assert {r.sample_id for r in rows} == set(truth)
    assert all(abs(r.p0 + r.p1 - 1) < 1e-9 and r.prediction == (r.p1 > r.p0) for r in rows)
    assert sum(r.prediction == truth[r.sample_id] for r in rows) / len(rows) >= max(share, 1 - share) - 0.02


@pytest.mark.parametrize("job", [water_models.relabel_training, water_models.pessimistic_training, water_models.logistic_regression])
def test_probabilities_and_predictions_agree(spark, sf, truth, job):
    rows = job(spark, sf).collect()
    assert {r.sample_id for r in rows} == set(truth)
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability >= 0.5) for r in rows)


def test_samples_lie_in_the_cluster_of_the_nearest_mean(spark, sf):
    data = water_models.complete_standardized(spark, sf)
    rows = data.join(water_models.kmeans_best(spark, sf, k=4, restarts=2), "sample_id").select("cluster", "v").collect()
    means = {}
    for r in rows:
        means.setdefault(r.cluster, []).append(r.v)
    means = {k: [sum(x) / len(x) for x in zip(*v)] for k, v in means.items()}
    away = lambda v, m: sum((a - b) ** 2 for a, b in zip(v, m))
    assert all(away(r.v, means[r.cluster]) <= min(away(r.v, m) for m in means.values()) + 1e-9 for r in rows)


def test_comparison_lists_each_candidate_once(spark, sf, truth):
    rows = water_models.model_comparison(spark, sf).collect()
    assert len({r.candidate for r in rows}) == len(rows) == 5
    assert all(0 <= r.accuracy <= 1 and r.n_test == len(truth) for r in rows)
