import hashlib
import random

from tessera.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def expected(conversations):
    """The nodes of ``{conversation: [(role, text), ...]}``, by walking every conversation."""
    members, ends = {}, {}
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
        ends.setdefault(turns, []).append(c)
    leaves, saved, children = dict.fromkeys(members, 0), dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, of in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(of) - 1) * len(node[-1][1]) if node else 0
    return sorted((of[0], len(n), members[n[:-1]][0] if n else None, len(of), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends.get(n, []))).encode()).hexdigest()) for n, of in members.items())


def _nodes(df):
    return sorted(map(tuple, df.collect()))


def test_equals_a_plain_walk(spark):
    """Made-up turns: shared beginnings, copies, a long conversation, nulls, repeated turn numbers, extra columns."""
    rng = random.Random(3)
    rows = [(c, d, rng.choice("ua"), "x" * rng.randrange(3), 1) for c in range(300) for d in range(rng.randrange(1, 7))]
    rows += [(c, d, "u", f"same {d}", None) for c in range(400, 460) for d in range(12)]
    rows += [(500, d, "u", str(d * d), None) for d in range(150)]
    rows += [(600, None, None, None, 1), (600, 1, "", None, 1), (600, 1, "u", "b", 1), (600, 1, "u", "a", 1), (600, 1, "u", "a", 1), (None, 1, "u", "a", 1)]
    rng.shuffle(rows)
    conversations = {}
    for c, _, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        conversations.setdefault(c, []).append((role or "", text or ""))
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    marks = conversation_trie.turn_marks(df)
    assert _nodes(conversation_trie.prefix_trie(marks)) == expected(conversations)
    more = spark.createDataFrame([(None,), (600,), (7000,), (7000,)], "conv_id long")
    assert _nodes(conversation_trie.prefix_trie(marks, more)) == expected(conversations | {7000: []})
    assert conversation_trie.prefix_trie(conversation_trie.turn_marks(df.limit(0))).count() == 0


def test_long_chains_need_few_rounds(spark, monkeypatch):
    """One chain of 600 nodes: raking alone would take as many rounds."""
    rounds = []
    keep = conversation_trie.persist_table
    monkeypatch.setattr(conversation_trie, "persist_table", lambda df, name: (rounds.append(name), keep(df, name))[1])
    nodes = spark.createDataFrame([(k, -k, k - 1 if k else None, 1 - k if k else None, k) for k in range(600)], "a long, b long, up_a long, up_b long, v long")
    got = {r.a: r.v for r in conversation_trie.subtree_totals(nodes, ["v"]).collect()}
    assert got == {k: sum(range(k, 600)) for k in range(600)}
    assert rounds.count("trie-raked") < 40
