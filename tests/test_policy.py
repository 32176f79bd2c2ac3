"""The learned policy, its choices and its reports, recomputed with numpy and pandas."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riverbank.config import FEATURES, ModelSpec
from riverbank.operators.model import fit_fixed, score_with
from riverbank.operators.policy import DIM
from riverbank.plans import policy


@pytest.fixture(scope="module")
def run(spark, data_root):
    return policy.load_run(spark, os.path.join(data_root, "sf0.01"))


@pytest.fixture(scope="module")
def chosen(run):
    """Every decision with its best action by direct scoring; ``er`` is that action's expected reward."""
    snapshots = {(r.month, r.action): np.array(r.theta) for r in run.policy.collect()}
    rows = run.dec.select("decision_id", "month", "m", "context", "customer_value_score", "churn_risk_score",
                          *[f"er_{a}" for a in run.actions]).toPandas()
    scores = np.array([[snapshots[m, a] @ np.array(x) for a in run.actions] for m, x in zip(rows["month"], rows["context"])])
    rows["best"], rows["predicted"] = np.array(run.actions)[scores.argmax(axis=1)], scores.max(axis=1)
    rows["er"] = [r[f"er_{r['best']}"] for _, r in rows.iterrows()]
    return rows


@pytest.fixture()
def reports(run, monkeypatch):
    monkeypatch.setattr(policy, "load_run", lambda *_: run)
    return policy


def test_greedy_actions_match_direct_scoring(spark, reports, chosen):
    found = reports.greedy_policy_actions(spark, "").toPandas().set_index("decision_id").loc[chosen["decision_id"]]
    assert np.allclose(found["predicted"], chosen["predicted"])
    assert (found["policy_action"].to_numpy() == chosen["best"].to_numpy()).all()
    assert chosen["best"].nunique() > 1


def test_exploration_replaces_only_the_drawn_decisions(spark, run, reports, chosen):
    found = reports.epsilon_greedy_actions(spark, "").toPandas().set_index("decision_id").loc[chosen["decision_id"]]
    kept = ~found["explored"].to_numpy()
    assert (found["chosen_action"].to_numpy() == chosen["best"].to_numpy())[kept].all()
    assert 0 < (~kept).mean() < 0.25 and set(found["chosen_action"]) <= set(run.actions)


def test_monthly_report_and_savings(spark, reports, chosen):
    report = reports.policy_monthly_report(spark, "").toPandas().set_index("month").sort_index()
    by_month = chosen.groupby("month")
    gain = by_month["er"].mean() - by_month["er_no_action"].mean()
    assert (report["n"] == by_month.size()).all() and np.allclose(report["gain"], gain)
    assert np.allclose(report["cumul_revenue_saved"], (gain * by_month.size()).cumsum())
    assert np.allclose(report[[c for c in report if c.startswith("frac_")]].sum(axis=1), 1)

    factor = 600 / chosen["customer_value_score"].mean() * 0.08 / chosen["churn_risk_score"].mean() * 500_000
    rows = reports.savings_projection(spark, "").toPandas().set_index("label")
    assert np.allclose(rows.loc["month"].sort_values("month")["cumulative_saving"], (gain * factor / 12).cumsum())
    assert np.isclose(rows.loc["steady", "annual_saving"], (gain * factor)[12:].mean())
    last = chosen[chosen["m"] >= 18]
    year = (last["er"] - last["er_no_action"]).mean() * factor
    assert np.isclose(rows.loc["holdout_year", "cumulative_saving"], year)
    assert np.isclose(rows.loc["holdout_two_years", "cumulative_saving"], 2 * year)


def test_policies_compared_on_the_last_months(spark, run, reports, chosen):
    found = reports.policy_holdout_comparison(spark, "").toPandas().set_index("policy")
    last = chosen[chosen["m"] >= 18]
    er = last[[f"er_{a}" for a in run.actions]]
    expected = {a: er[f"er_{a}"].mean() for a in run.actions} | {
        "random": er.mean(axis=1).mean(), "learned": last["er"].mean(), "oracle": er.max(axis=1).mean()}
    assert np.allclose(found["mean_er"], pd.Series(expected)[found.index])
    assert found["rank"].idxmin() == "oracle"
    beaten = found["mean_er"] < found.loc["learned", "mean_er"]  # its own sum: another order of adding may round differently
    assert (found["beaten"] == beaten).all()


def test_shares_cover_every_group(spark, run, reports, chosen):
    mix = reports.action_mix_by_decile(spark, "").toPandas()
    assert np.allclose(mix.groupby(["dimension", "decile"])["share"].sum(), 1)
    grid = reports.call_share_risk_value_grid(spark, "").toPandas()
    assert len(grid) == 25 and grid["n"].sum() == (chosen["m"] >= 18).sum()
    call = reports.call_share_by_value_decile(spark, "").toPandas()
    assert len(call) == 3 * chosen["month"].nunique() and call["call_share"].between(0, 1).all()
    evolution = reports.policy_evolution_by_segment(spark, "").toPandas()
    sums = evolution.groupby(["snapshot", "archetype", "bin"])["share"].sum()
    assert len(evolution) == 9 * 8 * len(run.actions) and (np.isclose(sums, 1) | (sums == 0)).all() and sums.max() > 0
    profiles = reports.archetype_profiles(spark, "").toPandas()
    assert set(profiles["archetype"]) == {"low", "high"}
    phases = reports.early_late_phase_comparison(spark, "").toPandas().set_index("phase")
    assert phases["months"].to_dict() == {"early": 6, "late": 6}


def test_norms_and_audited_predictions(spark, run, reports):
    norms = {(r.month, r.action): r.theta_norm for r in reports.policy_parameter_norms(spark, "").collect()}
    assert all(np.isclose(norms[r.month, r.action], np.linalg.norm(r.theta)) for r in run.policy.collect())
    audit = reports.prediction_audit_sample(spark, "").toPandas()
    for _, g in audit.groupby("decision_id"):
        assert len(g) == len(run.actions)
        assert g.loc[g["is_predicted_best"], "predicted"].tolist() == [g["predicted"].max()]
        assert g.loc[g["is_expected_best"], "expected"].tolist() == [g["expected"].max()]


def test_without_churners_every_risk_is_low(spark):
    rows = spark.range(60).select(F.format_string("C%02d", "id").alias("client_id"), F.lit(0).alias("churned"),
                                  *[(F.col("id") % (i + 2)).cast("double").alias(f) for i, f in enumerate(FEATURES)])
    scored = score_with(fit_fixed(rows, ModelSpec(max_iter=2)), rows)
    assert scored.agg(F.max("churn_risk_score")).first()[0] < 0.5
