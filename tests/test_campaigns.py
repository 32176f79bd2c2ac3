"""Campaign plans and readouts, and histograms with caps, against plain recomputation."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import numpy as np
import pytest

from oracle import compare, duck
from riverbank.operators.campaigns import budget_plan
from riverbank.operators.profiling import Scale, capped_histograms
from riverbank.plans import campaigns

ACTIONS = {"no_action": 0.0, "push_notification": 0.5, "email": 8.0, "call": 80.0}


def _plan(spark, gains, opted_out, per_decision):
    """The plan for decisions of one client each, whose gains over no action are given in the order of ACTIONS."""
    day = dt.date(2025, 3, 9)
    dec = spark.createDataFrame([(i, f"c{i}", day, day.replace(day=1), *map(float, g)) for i, g in enumerate(gains)],
                                "decision_id long, client_id string, reference_date date, month date, " + ", ".join(f"er_{a} double" for a in ACTIONS))
    allowed = [(f"c{i}", a, day) for i in range(len(gains)) for a in ACTIONS if (i, a) not in opted_out]
    eligibility = spark.createDataFrame(allowed + allowed[:3] + [("c0", "call", dt.date(2025, 3, 10))], "client_id string, action string, allowed_since date")
    catalog = spark.createDataFrame([(i, a, c) for i, (a, c) in enumerate(ACTIONS.items())], "action_idx int, action string, cost double")
    return {r.decision_id: r for r in budget_plan(dec, eligibility, catalog, per_decision).collect()}


def test_budget_plan_comes_close_to_the_best_plan(spark):
    rng = np.random.default_rng(5)
    gains = [[7.0, *(7 + rng.normal(size=3) * [3, 20, 90])] for _ in range(6)]
    opted_out = {(0, "call"), (1, "email")}
    options = [[(c, g[k] - g[0], a) for k, (a, c) in enumerate(ACTIONS.items()) if (i, a) not in opted_out] for i, g in enumerate(gains)]
    most = max(o[1] for own in options for o in own)
    for per_decision in (0.0, 0.4, 10.0, 30.0, 100.0):
        found = _plan(spark, gains, opted_out, per_decision)
        best = max(sum(o[1] for o in plan) for plan in itertools.product(*options) if sum(o[0] for o in plan) <= 6 * per_decision)
        assert len(found) == 6 and sum(r.cost for r in found.values()) <= 6 * per_decision
        assert all(any(np.allclose((r.cost, r.gain), o[:2]) and r.action == o[2] for o in options[i]) and r.gain >= 0 for i, r in found.items())
        assert best - most <= sum(r.gain for r in found.values()) <= best + 1e-9
    assert all(np.isclose(found[i].gain, max(o[1] for o in own)) for i, own in enumerate(options))  # the last budget pays for all


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_readout_equals_its_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert not compare(campaigns.experiment_readout(spark, base), duck(base), campaigns.EXPERIMENT_READOUT_SQL)
    plan = campaigns.budget_capped_plan(spark, base).toPandas()
    assert plan["decision_id"].is_unique and (plan["gain"] >= 0).all()
    months = plan.groupby("month")["cost"]
    assert (months.sum() <= 10 * months.size()).all()


def test_capped_histograms(spark):
    rng = np.random.default_rng(3)
    x = {("amount", 0): rng.exponential(50, 300), ("amount", 1): rng.exponential(80, 40), ("visits", 0): rng.integers(0, 900, 200) * 1.0,
         ("products", 0): rng.integers(1, 8, 90) * 1.0, ("products", 1): np.array([1.0, 5.0, 5.0, 9.0]), ("visits", 1): np.array([700.0, 500.0])}
    rows = [(m, c, float(v)) for (m, c), values in x.items() for v in values] + [("amount", 0, None), ("amount", 1, float("nan"))]
    scales = {"amount": Scale(bins=30, quantile=0.99), "visits": Scale(bins=40, cap=500), "products": Scale(edges=(1, 2, 3, 4, 5))}
    found = capped_histograms(spark.createDataFrame(rows, "measure string, churned int, x double"), "churned", scales).toPandas()
    assert len(found) == 2 * (30 + 40 + 4)
    for (m, c), values in x.items():
        own = found[(found["measure"] == m) & (found["churned"] == c)].sort_values("bin")
        if (m, c) == ("visits", 1):  # both values count as 500
            assert own["n"].tolist() == [2] + [0] * 39 and own["density"].isna().all()
            continue
        capped = np.minimum(values, {"amount": np.quantile(values, 0.99), "visits": 500, "products": np.inf}[m])
        n, edges = np.histogram(capped, scales[m].edges or scales[m].bins)
        assert own["n"].tolist() == n.tolist()
        assert np.allclose(own["lower"], edges[:-1]) and np.allclose(own["upper"], edges[1:])
        assert np.allclose(own["density"], n / (n.sum() * np.diff(edges)))
