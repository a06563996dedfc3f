"""Tree Shapley values against the hand-computed case and brute-force Shapley values."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from panelcast.operators import explain


def test_one_split_tree(spark):
    leaves = explain.leaves_from_table([
        (0, 0, 15.0, 100, 1, 2, 0, 5.0),
        (0, 1, 10.0, 75, -1, -1, -1, 0.0),
        (0, 2, 30.0, 25, -1, -1, -1, 0.0),
    ])
    phi, base = explain.shap_matrix(np.array([[1.0], [9.0]]), leaves)
    assert base == pytest.approx(15.0)
    assert phi[:, 0].tolist() == pytest.approx([-5.0, 15.0])
    df = spark.createDataFrame([(1, 1.0), (2, 9.0)], "id int, x double")
    rows = {r.id: r for r in explain.shap_values(df, leaves, ["x"], ["id"]).collect()}
    assert rows[1].shap == pytest.approx([-5.0]) and rows[2].base_value == pytest.approx(15.0)


def _random_tree(rng, n_features, depth=3):
    """A random depth-3 tree as node rows, with consistent training counts."""
    rows = []
    counter = itertools.count()

    def grow(d, count):
        node = next(counter)
        if d == depth or count < 2:
            rows.append([0, node, rng.uniform(-10, 10), count, -1, -1, -1, 0.0])
            return node
        left_count = rng.randint(1, count - 1)
        row = [0, node, 0.0, count, None, None, rng.randrange(n_features), rng.uniform(0, 1)]
        rows.append(row)
        row[4] = grow(d + 1, left_count)
        row[5] = grow(d + 1, count - left_count)
        return node

    grow(0, 1000)
    return [tuple(r) for r in rows]


def _brute_force(x, rows, n_features):
    nodes = {r[1]: r for r in rows}

    def expected(node_id, subset):
        _, _, value, count, left, right, feat, thr = nodes[node_id]
        if left < 0:
            return value
        if feat in subset:
            return expected(left if x[feat] <= thr else right, subset)
        lc, rc = nodes[left][3], nodes[right][3]
        return (lc * expected(left, subset) + rc * expected(right, subset)) / count

    phi = np.zeros(n_features)
    players = range(n_features)
    for j in players:
        others = [k for k in players if k != j]
        for size in range(len(others) + 1):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(n_features - size - 1) / math.factorial(n_features)
                phi[j] += w * (expected(0, set(s) | {j}) - expected(0, set(s)))
    return phi, expected(0, set())


def test_matches_brute_force_on_random_trees():
    rng = random.Random(7)
    for _ in range(40):
        m = rng.randint(1, 4)
        rows = _random_tree(rng, m)
        leaves = explain.leaves_from_table(rows)
        x = np.array([[rng.uniform(0, 1) for _ in range(m)] for _ in range(5)])
        phi, base = explain.shap_matrix(x, leaves)
        for i in range(len(x)):
            want, want_base = _brute_force(x[i], rows, m)
            assert phi[i] == pytest.approx(want, abs=1e-9)
            assert base == pytest.approx(want_base, abs=1e-9)


def test_global_importance_averages_sizes_and_ranks(spark):
    rows = spark.createDataFrame([([1.0, -4.0, 0.0],), ([-3.0, 2.0, 0.0],), ([2.0, 0.0, -2.0],)], "shap array<double>")
    found = [tuple(r) for r in explain.global_importance(rows, ["b", "a", "c"]).orderBy("rank").collect()]
    assert [f[:1] + f[2:] for f in found] == [("a", 1), ("b", 2), ("c", 3)]  # equal sizes are ordered by name
    assert [f[1] for f in found] == pytest.approx([2.0, 2.0, 2 / 3])
