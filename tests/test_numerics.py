"""Numerical operators checked against plain brute-force versions on small
rows built here (including repeated points and tied keys)."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd
import pytest

from riverbank.operators import policy as PO
from riverbank.operators.model import LeafPaths


def _points(spark, rows):
    return spark.createDataFrame(rows, "client_id string, churned int, a double, b double")


ODD_POINTS = [
    ("c01", 1, 0.0, 0.0), ("c02", 1, 0.0, 0.0), ("c03", 1, 0.0, 0.0),  # repeated point
    ("c04", 1, 1.0, 0.0), ("c05", 1, 0.0, 2.0), ("c06", 1, 5.0, 5.0),
    ("c07", 1, -3.0, 1.0), ("c08", 1, 2.0, -2.0), ("c09", 1, 0.5, 0.5),
    ("c10", 0, 9.0, 9.0), ("c11", 0, 8.0, 1.0), ("c12", 0, 7.0, 3.0), ("c13", 0, 4.0, 4.0),
    ("c14", 0, 4.0, 4.0), ("c15", 0, -1.0, -1.0), ("c16", 0, 3.0, 0.0), ("c17", 0, 6.0, 2.0),
] + [(f"m{i:02d}", 0, float(i % 7), float(i % 3)) for i in range(30)]


def _brute_knn(rows, k):
    pts = {r[0]: np.array(r[2:], dtype=float) for r in rows}
    out = {}
    for key, p in pts.items():
        others = sorted((float(np.linalg.norm(p - q)), nk) for nk, q in pts.items() if nk != key)
        out[key] = others[:k]
    return out


# A hot point (many copies) and a hot value of one column, beside spread points.
HOT_POINTS = ([(f"h{i:02d}", 1, 1.0, 1.0) for i in range(12)]
              + [(f"v{i:02d}", 1, 1.0, float(i) / 2) for i in range(10)]
              + [(f"s{i:02d}", 1, float(i % 4) - 1.5, float(i // 4)) for i in range(8)])


def test_ridge_policy_matches_numpy_solve(spark):
    rng = np.random.default_rng(5)
    months = [dt.date(2025, m, 1) for m in (1, 2, 3)]
    actions = ["none", "email"]
    rows = []
    for i in range(150):
        m = months[i % 3] if i < 120 else months[2]
        a = actions[0] if i % 4 else actions[1]
        ctx = rng.normal(size=PO.DIM).tolist()
        rows.append((m, a, ctx, float(rng.normal() * 100)))
    train = spark.createDataFrame(rows, "month date, action string, context array<double>, reward double")
    mf = spark.createDataFrame([(m,) for m in months], "month date")
    af = spark.createDataFrame([(a,) for a in actions], "action string")
    sched = spark.createDataFrame([(m, i, a, 2.0) for i, m in enumerate(months) for a in actions],
                                  "month date, m int, action string, alpha double")
    pol = PO.fit_policy(PO.gram_statistics(train, mf, af), sched).collect()
    assert len(pol) == len(months) * len(actions)
    for p in pol:
        sel = [r for r in rows if r[0] <= p.month and r[1] == p.action]
        assert p.n == len(sel)
        if len(sel) < PO.DIM:
            assert not p.fitted and p.theta == [0.0] * PO.DIM
            continue
        x = np.array([r[2] for r in sel])
        y = np.array([r[3] for r in sel])
        want = np.linalg.solve(x.T @ x + 2.0 * np.eye(PO.DIM), x.T @ y)
        assert p.fitted
        np.testing.assert_allclose(p.theta, want, rtol=1e-9, atol=1e-9)


def _random_tree(rng, depth, tree=0):
    """Nodes of a tree that splits on the same few features again and again."""
    rows = []

    def grow(level, cover):
        own = len(rows)
        rows.append(None)
        left = right = feature = -1
        threshold = value = 0.0
        if level < depth and (level == 0 or rng.random() < 0.8):
            part = rng.uniform(0.1, 0.9)
            feature, threshold = int(rng.integers(3)), rng.uniform(-1, 1)
            left, right = grow(level + 1, cover * part), grow(level + 1, cover * (1 - part))
        else:
            value = rng.normal()
        rows[own] = (tree, 0.5 + tree, own, left, right, feature, threshold, value, cover)
        return own

    grow(0, 100.0)
    return pd.DataFrame(rows, columns=["tree", "weight", "id", "left", "right", "feature", "threshold", "value", "cover"])


def _known_value(tree, x, known, at=0):
    node = tree.iloc[at]
    if node.left < 0:
        return node.weight * node.value
    if node.feature in known:
        return _known_value(tree, x, known, int(node.left if x[int(node.feature)] <= node.threshold else node.right))
    return sum(tree.iloc[int(j)].cover / node.cover * _known_value(tree, x, known, int(j)) for j in (node.left, node.right))


def test_tree_shapley_matches_enumeration():
    rng, n = np.random.default_rng(3), 3
    trees = [_random_tree(rng, depth, i) for i, depth in enumerate((0, 1, 3, 5))]
    x = np.vstack([rng.uniform(-1, 1, (6, n)), [trees[2].threshold.iloc[0]] * n])
    paths = LeafPaths.of(pd.concat(trees))
    value = lambda row, known: sum(_known_value(t, row, known) for t in trees)
    for cells in (1, 1 << 20):  # one leaf at a time, and all at once
        found = paths.attributions(x, cells)
        for row, phi in zip(x, found):
            for i in range(n):
                others = [j for j in range(n) if j != i]
                want = sum(math.factorial(k) * math.factorial(n - k - 1) / math.factorial(n) * (value(row, {*s, i}) - value(row, {*s}))
                           for k in range(n) for s in itertools.combinations(others, k))
                assert math.isclose(phi[i], want, abs_tol=1e-10)
            assert math.isclose(paths.mean + phi.sum(), value(row, {0, 1, 2}), abs_tol=1e-10)


def test_correlation_matrix_matches_pairwise_complete_pandas(spark):
    from riverbank.operators.profiling import correlation_matrix

    nan = None
    rows = [
        (1.0, 2.0, 5.0, 1.0), (2.0, nan, 5.0, nan), (3.0, 1.0, 5.0, nan), (4.0, 7.0, 5.0, nan),
        (nan, 3.0, 5.0, nan), (6.0, 2.5, 5.0, nan), (7.0, 9.0, 5.0, nan), (1e6 + 1, 4.0, 5.0, nan),
    ]
    cols = ["a", "b", "const", "once"]
    df = spark.createDataFrame(rows, "a double, b double, const double, once double")
    got = {(r.feature_a, r.feature_b): r.r for r in correlation_matrix(df, cols).collect()}
    want = pd.DataFrame(rows, columns=cols, dtype=float).corr(min_periods=2)
    assert len(got) == len(cols) ** 2
    for a in cols:
        for b in cols:
            w = want.loc[a, b]
            if a == b and not math.isnan(w):
                w = 1.0
            if math.isnan(w):
                assert got[(a, b)] is None, (a, b)
            else:
                assert math.isclose(got[(a, b)], w, rel_tol=1e-9, abs_tol=1e-12), (a, b)
