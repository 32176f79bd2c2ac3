"""Queries that plan campaigns and read their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbank.operators import campaigns as CP
from riverbank.plans.decisions import DEC, load
from riverbank.sources.tables import read_table

BUDGET_PER_DECISION = 10.0


def budget_capped_plan(spark: SparkSession, base_dir: str, per_decision: float = BUDGET_PER_DECISION) -> DataFrame:
    """One allowed action per decision, with each month's budget spent where it earns most."""
    dec, catalog = load(spark, base_dir)
    plan = CP.budget_plan(dec, read_table(spark, base_dir, "action_eligibility"), catalog, per_decision)
    return plan.select("decision_id", "client_id", "month", "action", "cost", "gain")


def experiment_readout(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each action really changed in churn and reward, for clients of equal risk."""
    dec, catalog = load(spark, base_dir)
    return CP.action_effects_by_band(dec, catalog)


EXPERIMENT_READOUT_SQL = f"""WITH {DEC},
b AS (SELECT *, CASE WHEN churn_risk_score < 0.10 THEN 0 WHEN churn_risk_score < 0.25 THEN 1 ELSE 2 END AS band FROM d),
g AS (SELECT c.action, r.band, (SELECT count(*) FROM b WHERE b.band = r.band) AS size,
    count(b.action) FILTER (b.action = c.action) AS n_action, count(b.action) FILTER (b.action = 'no_action') AS n_control,
    avg(churned_90d) FILTER (b.action = c.action) - avg(churned_90d) FILTER (b.action = 'no_action') AS ce,
    sqrt(var_samp(churned_90d) FILTER (b.action = c.action) / count(churned_90d) FILTER (b.action = c.action)
       + var_samp(churned_90d) FILTER (b.action = 'no_action') / count(churned_90d) FILTER (b.action = 'no_action')) AS cr,
    avg(reward) FILTER (b.action = c.action) - avg(reward) FILTER (b.action = 'no_action') AS re,
    sqrt(var_samp(reward) FILTER (b.action = c.action) / count(reward) FILTER (b.action = c.action)
       + var_samp(reward) FILTER (b.action = 'no_action') / count(reward) FILTER (b.action = 'no_action')) AS rr
  FROM action_catalog c CROSS JOIN range(3) r(band) LEFT JOIN b ON b.band = r.band
  WHERE c.action <> 'no_action' GROUP BY c.action, r.band),
e AS (SELECT action, CAST(band AS INT) AS band, size, n_action, n_control, CASE WHEN cr IS NOT NULL THEN ce END AS churn_effect, cr AS churn_error,
    CASE WHEN rr IS NOT NULL THEN re END AS reward_effect, rr AS reward_error FROM g)
SELECT * EXCLUDE (size) FROM e
UNION ALL
SELECT action, NULL, sum(n_action), sum(n_control),
  sum(size * churn_effect) / sum(size) FILTER (churn_effect IS NOT NULL), sqrt(sum(pow(size * churn_error, 2))) / sum(size) FILTER (churn_effect IS NOT NULL),
  sum(size * reward_effect) / sum(size) FILTER (reward_effect IS NOT NULL), sqrt(sum(pow(size * reward_error, 2))) / sum(size) FILTER (reward_effect IS NOT NULL)
FROM e GROUP BY action"""
