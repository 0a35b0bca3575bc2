import random
import re
from fractions import Fraction

import numpy as np
import pytest

from tessera.llm import ngram_join


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} - {()}


def _classes(rows, size, percent):
    sets = {k: _shingles(t, size) for k, t in rows}
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {(k, len(sets[k]), find(k)) for k in sets}


@pytest.mark.parametrize(("size", "percent", "tree"), [(4, 85, 2_000_000), (5, 80, 300)])
def test_classes_are_those_of_all_pairs(spark, monkeypatch, size, percent, tree):
    """Made-up texts with edits of every extent, a shared passage, copies, short and empty texts."""
    monkeypatch.setattr(ngram_join, "TREE_HASHES", tree)
    rng = random.Random(size)
    word = lambda: f"w{rng.randrange(5_000)}"
    passage = " ".join(word() for _ in range(30))
    rows = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice((6, 12, 40, 150)))]
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            text = list(base)
            for _ in range(edits):
                text[rng.randrange(len(text))] = word()
            rows.append(" ".join(text).upper() if edits == 1 else "\t ".join(text))
    rows += [f"{passage} {' '.join(word() for _ in range(n))}" for n in (3, 3, 20, 60, 60)]
    rows += [None, "", " \n", None, "a", "a", "a b", "b a", "É é", "é é"]
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, component_id string").repartition(5)
    got = {tuple(r) for r in ngram_join.similar_classes(docs, size=size, percent=percent).collect()}
    assert got == _classes(rows, size, percent)


@pytest.mark.parametrize("sizes", [(3_000, 3_000), (3_000, 40), (10, 900), (700, None)])
def test_traversal_drops_pairs_of_nodes_without_losing_links(sizes):
    """Made-up sets in groups of near copies; trees of equal and of different heights, and one tree with itself."""
    rng = np.random.default_rng(4)
    bases = [rng.integers(1 << 62, size=rng.integers(20, 300), dtype=np.int64) for _ in range(100)]

    def tree(n, first):
        sets = {}
        for k in range(n):
            s = bases[k % 100].copy()
            s[: len(s) // 20] = rng.integers(1 << 62, size=len(s) // 20, dtype=np.int64)
            sets[first + k] = np.unique(s.astype(np.uint64))
        return ngram_join._Tree(sets)

    left = tree(sizes[0], 0)
    right = tree(sizes[1], 10_000) if sizes[1] else left
    share = Fraction(4, 5)
    i, j = ngram_join._node_pairs(left, right, share)
    found = set(zip(i.tolist(), j.tolist()))
    assert len(found) == len(i) and (len(left.levels) > 2 or sizes[0] < 200)
    for a in range(0, len(left.ids), max(1, len(left.ids) // 60)):
        for b, other in enumerate(right.sets):
            both = len(np.intersect1d(left.sets[a], other, assume_unique=True)) if left.ids[a] % 100 == right.ids[b] % 100 else 0
            if both and both >= share * (len(left.sets[a]) + len(other) - both):
                pair = a // 16, b // 16
                assert pair in found or left is right and pair[::-1] in found
    every = len(left.levels[0][0]) * len(right.levels[0][0])
    assert len(found) < every / 3 or min(len(left.ids), len(right.ids)) < 100  # few sets have little in common


def test_repeated_rows_and_no_rows(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(4, text), (4, text), (2, text), (None, text), (None, None), (9, "other words")], "doc_id long, text string")
    got = sorted(map(tuple, ngram_join.similar_classes(docs).collect()), key=repr)
    assert got == [(2, 3, 2), (4, 3, 2), (4, 3, 2), (9, 1, 9), (None, 0, None), (None, 3, 2)]
    assert ngram_join.similar_classes(docs.limit(0)).count() == 0


def test_document_shingle_classes(spark, sf):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf}/documents.parquet").collect()][:300]
    got = {r.doc_id: r for r in ngram_join.document_shingle_classes(spark, sf).collect()}
    for k, n, least in _classes(rows, 4, 85):
        assert got[k].n_shingles == n and got[k].component_id == got[least].component_id
