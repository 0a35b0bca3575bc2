import random

import numpy as np

from tessera.llm import decontaminate


def test_common_subsequence():
    rng = random.Random(1)
    for _ in range(500):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(1, 12))] for _ in "ab")
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert decontaminate.common_subsequence(np.array(a), np.array(b)) == best[-1][-1]


def test_copied_and_reworded_items(spark, monkeypatch):
    """Made-up questions; blocks of three items each."""
    monkeypatch.setattr(decontaminate, "BLOCK_ITEMS", 3)
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("ba", "ke", "lo", "mu", "ti", "so", "ra", "ne") for b in ("ren", "dal", "vik", "mos", "tun", "pel", "gor", "sis")]
    some = lambda n: [rng.choice(words) for _ in range(n)]
    items = [(k, some(20) + some(3)) for k in range(7)]
    reworded = list(items[5][1])
    for i in range(0, 19, 3):
        reworded[i] = "new"
    changed = [w if i % 2 else "other" for i, w in enumerate(items[6][1][:20])] + some(3)
    texts = [" ".join(some(150)) for _ in range(60)]
    texts += [" ".join(some(33) + item + some(41)).upper() for _, item in items[:4]]
    texts += [" ".join(some(50) + reworded), " ".join(changed), None, "", " ".join(items[4][1]), " ".join(items[4][1])]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts[:-1])] + [(68, texts[-1], 0)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(k, " ".join(t[:20]) + "? " + " ".join(t[20:])) for k, t in items] + [(8, None), (9, "")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in decontaminate.find_contamination(docs, benchmark).collect())
    assert got == [(60, 0), (61, 1), (62, 2), (63, 3), (64, 5), (68, 4), (68, 4)]
    assert decontaminate.find_contamination(docs, benchmark.limit(0)).count() == 0
    assert decontaminate.find_contamination(docs.limit(0), benchmark).count() == 0


def test_changed_items_in_a_third_of_all_documents(spark):
    """Made-up questions: one lost five rare words, one half of its words but not its answer; each copied into many documents."""
    rng = random.Random(6)
    words = [f"{a}{b}{c}" for a in ("ba", "ke", "lo", "mu", "ti", "so") for b in ("ren", "dal", "vik", "mos", "tun") for c in ("a", "o", "im", "es", "ur", "en", "ix", "ol")]
    some = lambda n: [rng.choice(words) for _ in range(n)]
    rare = [f"rare{k}" for k in range(30)]
    lost = rng.sample(words, 40)
    for k, i in enumerate(range(3, 40, 5)):
        lost[i] = rare[k]
    cut = [f"new{w}" if w in rare else w for w in lost]
    asked, answer = rng.sample(words, 36), rng.sample(words, 4)
    for k, i in enumerate(range(0, 36, 2)):
        asked[i] = rare[k + 8]
    changed = [f"new{w}" if w in rare else w for w in asked] + answer
    texts = [" ".join(some(k % 20) + cut + some(30)) for k in range(100)] + [" ".join(some(k % 20) + changed + some(30)) for k in range(100)]
    texts += [" ".join(some(90)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(lost)), (2, " ".join(asked) + "? " + " ".join(answer))], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_contamination(docs, benchmark).collect()}
    assert got == {(k, 1 + k // 100) for k in range(200)}


def test_contaminated_documents(spark, sf):
    docs = {r.doc_id: " ".join((r.text or "").lower().split()) for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    items = {r.item_id: " ".join(r.text.lower().split()) for r in spark.read.parquet(f"{sf}/benchmark.parquet").collect()}
    got = {(r.doc_id, r.item_id) for r in decontaminate.contaminated_documents(spark, sf).collect()}
    copied = {(d, i) for d, text in docs.items() for i, item in items.items() if item in text}
    assert copied and copied <= got and len(got) <= 1.2 * len(copied)


def test_candidates_come_from_the_latent_space(spark, monkeypatch):
    """Made-up documents: without places in that space, not even an exact copy is found."""
    rng = random.Random(8)
    some = lambda n: " ".join(f"word{''.join(rng.choices('abcdefgh', k=3))}" for _ in range(n))
    items = [(k, some(25)) for k in range(5)]
    docs = spark.createDataFrame([(k, f"{some(30)} {items[k % 5][1]} {some(20)}") for k in range(10)] + [(10, some(80))], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = lambda: sorted((r.doc_id, r.item_id) for r in decontaminate.find_contamination(docs, benchmark).collect())
    assert found() == [(k, k % 5) for k in range(10)]
    fit = decontaminate._latent_basis
    monkeypatch.setattr(decontaminate, "_latent_basis", lambda sample, items: 0 * fit(sample, items))
    assert found() == []


def test_latent_space_is_fitted_on_all_documents(spark, monkeypatch):
    """Made-up documents: five of 6,000 hold two words together that no other text does, and the space tells so."""
    items = [[f"word{'abcdefgh'[k]}{c}" for c in "abcd"] for k in range(8)]
    pairs = [(items[k][0], items[k + 1][1]) for k in range(5)]
    texts = [" ".join(items[7][:2])] * 6_000
    for k, pair in enumerate(pairs):
        texts[1_100 * k + 7] = " ".join(pair)
    fit, fitted = decontaminate._latent_basis, []

    def keep(texts, items):
        fitted.append((items, fit(texts, items)))
        return fitted[-1][1]

    monkeypatch.setattr(decontaminate, "_latent_basis", keep)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    decontaminate.find_contamination(docs, benchmark).collect()
    known, basis = fitted[0]
    assert np.allclose(basis.T @ basis, np.eye(basis.shape[1]), atol=1e-4) and basis.shape[1] < len(basis)
    for pair in pairs:
        row = np.zeros(len(basis))
        numbers = known.known(np.concatenate(decontaminate._terms(list(pair))))[1]
        row[numbers] = known.weights[numbers]
        assert np.linalg.norm(row @ basis) > 0.99 * np.linalg.norm(row)
