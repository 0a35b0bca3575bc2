import numpy as np

from tessera.llm import vector_links


def _expected(rows, least=0.9):
    unit = {}
    for k, (_, v) in enumerate(rows):
        if v and all(x is not None and np.isfinite(x) for x in v) and any(v) and len(v) == 16:
            unit[k] = np.array(v, np.float64) / np.linalg.norm(v)
    links = {k: {j for j in unit if k in unit and j != k and unit[k] @ unit[j] >= least} for k in range(len(rows))}
    out = []
    for k, (i, _) in enumerate(rows):
        seen, todo = {k}, [k]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        least_id = min(rows[j][0] for j in seen)
        out.append((i, len(links[k]), least_id, i == least_id))
    return sorted(out)


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK", 50)
    rng = np.random.default_rng(0)
    rows = []
    for _ in range(60):
        base = rng.normal(size=16)
        rows += [(base + rng.normal(size=16) * s).astype(np.float32).tolist() for s in (0, 0, 0.05, 0.1, 0.2)]
    rows += [rows[0]] * 40 + [[2 * x for x in rows[0]], None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15, [1.0, 2.0], [1.0, 2.0]]
    rows = list(enumerate(rows, 5))
    df = spark.createDataFrame([(k, v, 1) for k, v in rows], "vec_id long, embedding array<float>, key int").repartition(4)
    got = sorted(map(tuple, vector_links.link_vectors(df).collect()))
    want = _expected(rows)
    assert [g[0] for g in got] == [w[0] for w in want]
    found, there = sum(g[1] for g in got), sum(w[1] for w in want)
    assert 0.98 * there <= found <= there
    assert sum(g == w for g, w in zip(got, want)) >= 0.97 * len(want)
    assert vector_links.link_vectors(df.limit(0)).count() == 0


def test_embedding_links(spark, sf):
    got = vector_links.embedding_links(spark, sf).collect()
    assert len(got) == spark.read.parquet(f"{sf}/embeddings.parquet").count()
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
