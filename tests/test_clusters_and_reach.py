"""k-means over many configurations and nearest points within reach, compared with plain NumPy."""

from __future__ import annotations

import numpy as np

from tessera.operators import neighbors


def test_only_points_within_reach_are_kept():
    rng = np.random.default_rng(4)
    queries, points = rng.random((70, 3)), rng.random((500, 3))
    reach = np.where(np.arange(70) % 2, 0.15, np.inf)
    (q, p), distances = neighbors._within(queries, points, np.arange(500), reach**2, 5)
    for i in range(70):
        away = np.sqrt(((points - queries[i]) ** 2).sum(axis=1))
        want = [j for j in np.argsort(away, kind="stable")[:5] if away[j] <= reach[i]]
        assert p[q == i].tolist() == want and np.allclose(distances[q == i], away[want])
