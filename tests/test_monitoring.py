"""Monitoring jobs against hand-made tables and direct recomputation."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbank.plans import monitoring as mon
from riverbank.plans import policy

D = dt.date


@pytest.fixture(scope="module")
def run(spark, data_root):
    return policy.load_run(spark, os.path.join(data_root, "sf0.01"))


@pytest.fixture()
def holdout(run, monkeypatch):
    monkeypatch.setattr(mon, "load_run", lambda *_: run)
    return policy.holdout_policy(run).select(
        "churn_risk_score", "policy_action", (F.col("policy_er") - F.col("er_no_action")).alias("gain")).toPandas()


def test_gain_by_risk_decile(spark, run, holdout):
    found = mon.policy_gain_by_risk_decile(spark, "").toPandas().set_index("decile").sort_index()
    edges = np.quantile(holdout["churn_risk_score"], np.arange(1, 10) / 10)
    groups = holdout.groupby(1 + np.searchsorted(edges, holdout["churn_risk_score"], side="left"))
    assert (found["n"] == groups.size()).all() and np.allclose(found["policy_gain"], groups["gain"].mean())
    learned = policy.holdout_comparison(run).where("policy = 'learned'").first().gain
    assert np.isclose(np.average(found["policy_gain"], weights=found["n"]), learned)


def test_campaign_economics(spark, run, holdout):
    cost = {r.action: r.cost for r in run.catalog.collect()}
    found = mon.campaign_economics_by_threshold(spark, "").collect()
    assert len(found) == 90
    for r in found:
        on = holdout[holdout["churn_risk_score"] > r.threshold]
        assert (r.activated, r.contacted) == (len(on), (on["policy_action"] != "no_action").sum())
        assert np.isclose(r.spend, on["policy_action"].map(cost).sum()) and np.isclose(r.gain, on["gain"].sum())


def test_survival_of_core_relationships(spark):
    rows = [
        ("a", "ACCOUNTS", D(2025, 1, 1), D(2025, 1, 11)), ("a", "LOANS", D(2025, 1, 11), D(2025, 1, 21)),   # touching: 20 days
        ("a", "ACCOUNTS", D(2025, 2, 1), None), ("a", "ACCOUNTS", D(2025, 2, 1), None),                     # a return, still open
        ("b", "DEPOSITS", D(2025, 1, 1), D(2025, 1, 11)), ("b", "CARDS", D(2025, 1, 1), None),              # cards don't count
        ("c", "ACCOUNTS", D(2025, 3, 1), D(2025, 3, 1)), ("c", "ACCOUNTS", None, None), (None, "LOANS", D(2025, 1, 1), None),
        ("d", "ACCOUNTS", D(2025, 3, 21), D(2025, 4, 1)),                                                   # ends after the date
    ]
    products = spark.createDataFrame(rows, "client_id string, product_domain string, opening_date date, closing_date date")
    found = [tuple(r) for r in mon.relationship_survival(products, D(2025, 3, 31)).orderBy("duration_days").collect()]
    assert found == [(10, 4, 1, 0.75), (20, 2, 1, 0.375)]


def test_activity_panel(spark):
    t = dt.datetime
    products = spark.createDataFrame(
        [("p", "a", "ACCOUNTS", D(2020, 1, 1), None), ("p", "a", "ACCOUNTS", D(2020, 1, 1), None), ("p", "b", "LOANS", D(2020, 1, 1), None)],
        "product_id string, client_id string, product_domain string, opening_date date, closing_date date")
    txn = [("p", t(2025, 1, 31, 23, 59), 5.0)] * 3 + [("p", t(2025, 4, 1), None), ("p", None, 9.0), (None, t(2025, 4, 1), 9.0)]
    tables = {"bank_products": products,
              "bank_transactions": spark.createDataFrame(txn, "product_id string, txn_time timestamp_ntz, amount double"),
              "bank_contacts": spark.createDataFrame([("b", t(2025, 2, 28, 12))] * 2, "client_id string, created_at timestamp_ntz")}
    rows = mon.activity_panel(tables, D(2026, 1, 1), D(2025, 1, 1), D(2025, 12, 1)).orderBy("client_id", "month").collect()
    assert len(rows) == 24
    a, b = rows[:12], rows[12:]
    assert [r.n_txn for r in a] == [r.n_txn for r in b] == [3, 0, 0, 1] + [0] * 8
    assert [r.amount for r in a[:4]] == [15.0, 0.0, 0.0, 0.0] and [r.n_contacts for r in b[:3]] == [0, 2, 0]
    assert [r.txn_mean_3m for r in a[:4]] == [None, None, 1.0, pytest.approx(1 / 3)]
    assert a[4].txn_mean_6m is None and a[5].txn_mean_6m == pytest.approx(4 / 6)
    assert a[4].txn_change is None and a[5].txn_change == pytest.approx(1 / 3 - 1)


def test_stability_index(spark):
    base, other = D(2026, 1, 1), D(2025, 12, 1)
    rows = [(base, float(i), 1.0) for i in range(1, 11)] + [(other, 1.0, 1.0)] * 5 + [(other, 99.0, 2.0)] * 5
    snaps = spark.createDataFrame(rows, "ref_date date, f double, g double")
    found = {(r.ref_date, r.feature): r.psi for r in mon.stability_index(snaps, base, ["f", "g"]).collect()}
    assert found[base, "f"] == found[base, "g"] == 0
    empty, low = 0.0001, 0.1
    assert np.isclose(found[other, "f"], 2 * 0.4 * math.log(5) + 8 * (empty - low) * math.log(empty / low))
    assert np.isclose(found[other, "g"], (0.5 - 1) * math.log(0.5) + (0.5 - empty) * math.log(0.5 / empty))
