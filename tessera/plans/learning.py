"""Learning action values from logged transitions (batch Q-learning by averaged sweeps)."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def q_values(transitions: DataFrame, gamma: float = 0.99, rate: float = 0.1, sweeps: int = 50) -> DataFrame:
    """Q(s, a) and the greedy action per state from (state, action, reward, next_state) rows.

    Every sweep needs, per (state, action), only the transition count, the reward sum and the count
    per next state; one aggregate gives those, so the sweeps run on that small summary rather than
    re-reading the log 50 times.
    """
    summary = transitions.groupBy("state", "action", "next_state").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(F.col("reward").cast("double"), F.lit(0.0))).alias("r"))
    rows = summary.collect()
    per_sa = defaultdict(lambda: [0, 0.0, []])
    for row in rows:
        entry = per_sa[(row["state"], row["action"])]
        entry[0] += row["n"]
        entry[1] += row["r"]
        entry[2].append((row["next_state"], row["n"]))
    q = {sa: 0.0 for sa in per_sa}
    actions = defaultdict(list)
    for s, a in per_sa:
        actions[s].append(a)
    for _ in range(sweeps):
        best = {s: max(q[(s, a)] for a in acts) for s, acts in actions.items()}
        new = {}
        for sa, (n, r, nexts) in per_sa.items():
            future = sum(cnt * best.get(ns, 0.0) for ns, cnt in nexts if ns is not None)
            target = (r + gamma * future) / n
            new[sa] = (1 - rate) * q[sa] + rate * target
        q = new
    greedy = {s: min(acts, key=lambda a: (-q[(s, a)], a)) for s, acts in actions.items()}
    out = [(s, int(a), float(v), greedy[s] == a) for (s, a), v in q.items()]
    return transitions.sparkSession.createDataFrame(out, "state string, action int, q double, greedy boolean")
