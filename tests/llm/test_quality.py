import numpy as np

from tessera.llm import quality


def test_labellers_are_weighed_by_how_often_they_are_right():
    """Made-up votes: two labellers are right in nine of ten texts, one in half of them, and often abstains."""
    rng = np.random.default_rng(2)
    good = rng.random(50_000) < 0.7
    right = rng.random((50_000, 4)) < [0.9, 0.9, 0.85, 0.5]
    votes = np.where(right == good[:, None], 2, 1)
    votes[:, 3][rng.random(50_000) < 0.5] = 0
    patterns, at, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    posterior, chances = quality.weigh(patterns, counts.astype(float))
    assert ((posterior[at.ravel()] > 0.5) == good).mean() > 0.93
    assert abs(chances[1, 0, 2] - 0.9) < 0.02 and abs(chances[1, 3, 2] / chances[1, 3, 1:].sum() - 0.5) < 0.05


def test_agrees_with_labels(spark, data_root):
    root = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet").selectExpr("doc_id", "quality AS label")
    got = quality.document_quality(spark, root).join(labels, "doc_id").collect()
    assert sum(r.keep == (r.label == 1) for r in got) > 0.97 * len(got)
    assert sum(r.keep for r in got if r.label) > 0.98 * sum(r.label for r in got)


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "  ", 0), (4, "One plain sentence of some words here.", 0), (4, "One plain sentence of some words here.", 0), (None, "x", 1)], "doc_id long, text string, quality int")
    got = quality.score_quality(docs).collect()
    assert len(got) == 6 and all(0 <= r.quality <= 1 for r in got)
    assert not any(r.keep for r in got if r.doc_id in (1, 2, 3))
    assert quality.score_quality(docs.limit(0)).count() == 0
