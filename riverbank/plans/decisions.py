"""Queries over the decision log: economics, ranks and bins, classifier
evaluation of the logged risk score, and log summaries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbank.config import PolicySpec
from riverbank.functions.columns import clip, keyed_uniform
from riverbank.operators import economics as EC
from riverbank.operators import metrics as MT
from riverbank.operators.decisions import (
    catalog_actions, decision_months, decisions, last_periods, with_month_index,
)
from riverbank.operators.ranking import exact_quantiles, fixed_bins, ordinal_rank, quantile_bins, rank_normalize
from riverbank.plans.sqlparts import sql_uniform
from riverbank.session import ensure_checkpoint_dir
from riverbank.sources.sinks import write_table
from riverbank.sources.tables import read_catalog, read_decision_log, read_table

SEED = 42
THRESHOLD = 0.5
SWEEP_GRID = MT.threshold_grid(5, 94)


def load(spark: SparkSession, base_dir: str):
    """Distinct decisions (with ``month``) and the action catalog."""
    return decisions(read_decision_log(spark, base_dir)), read_catalog(spark, base_dir)


def customer_value_scores(spark: SparkSession, base_dir: str, u: float = 0.5) -> DataFrame:
    dec, _ = load(spark, base_dir)
    return dec.select("decision_id", EC.value_score(u=u).alias("value_score"))


def risk_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    dec, _ = load(spark, base_dir)
    return EC.risk_scorecard(dec)


def relationship_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    dec, _ = load(spark, base_dir)
    return dec.select("decision_id", EC.relationship_depth().alias("depth"))


def action_effect_multipliers(spark: SparkSession, base_dir: str) -> DataFrame:
    dec, _ = load(spark, base_dir)
    return EC.action_effects(dec)


def treatment_assignment(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    dec, cat = load(spark, base_dir)
    return EC.assign_treatments(dec, catalog_actions(cat), seed)


def realized_rewards(spark: SparkSession, base_dir: str, lam: float = 1.0) -> DataFrame:
    dec, cat = load(spark, base_dir)
    return EC.realized_reward(dec, cat, lam)


def expected_action_rewards(spark: SparkSession, base_dir: str) -> DataFrame:
    dec, cat = load(spark, base_dir)
    return EC.expected_rewards(EC.rewards_per_decision(dec, cat))


def best_expected_action(spark: SparkSession, base_dir: str) -> DataFrame:
    dec, cat = load(spark, base_dir)
    return EC.best_expected(EC.rewards_per_decision(dec, cat))


def monthly_risk_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    dec, _ = load(spark, base_dir)
    return rank_normalize(dec.select("decision_id", "month", "churn_risk_score"),
                          "churn_risk_score", "decision_id", ["month"]).drop("churn_risk_score")


def value_decile_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    dec, _ = load(spark, base_dir)
    d = dec.select("decision_id", "customer_value_score")
    return quantile_bins(d, "customer_value_score", 10, "decile").drop("customer_value_score")


def monthly_cohort_sample(spark: SparkSession, base_dir: str, n: int = 100, seed: int = SEED) -> DataFrame:
    """Exactly min(n, month size) decisions per month, chosen by a keyed
    uniform so the sample is repeatable and independent of partitioning."""
    dec, _ = load(spark, base_dir)
    d = dec.select("decision_id", "month", keyed_uniform(seed, "cohort", "decision_id").alias("u"))
    r = ordinal_rank(d, ["u", "decision_id"], ["month"], "_r", "_n")
    return r.where(F.col("_r") <= n).select("decision_id", "month")


def holdout_months(spark: SparkSession, base_dir: str, n: int = 6) -> DataFrame:
    dec, _ = load(spark, base_dir)
    return last_periods(dec, n).select("decision_id", "month", "m")


def segment_column(q: dict) -> F.Column:
    r, v = F.col("churn_risk_score"), F.col("customer_value_score")
    return (F.when((r > q["r80"]) & (v > q["v80"]), "both_top20")
            .when((r > q["r75"]) & (v > q["v75"]), "high_high")
            .when((r < q["r25"]) & (v < q["v25"]), "low_low").otherwise("other"))


def segment_quantiles(dec: DataFrame) -> dict:
    r = exact_quantiles(dec, "churn_risk_score", [0.25, 0.75, 0.8])
    v = exact_quantiles(dec, "customer_value_score", [0.25, 0.75, 0.8])
    return {"r25": r[0], "r75": r[1], "r80": r[2], "v25": v[0], "v75": v[1], "v80": v[2]}


def quantile_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    dec, _ = load(spark, base_dir)
    return dec.select("decision_id", segment_column(segment_quantiles(dec)).alias("segment"))


def scored(dec: DataFrame) -> DataFrame:
    return dec.select(F.col("churned_90d").alias("label"), F.col("churn_risk_score").alias("score"))


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    dec, _ = load(spark, base_dir)
    return MT.threshold_sweep(scored(dec), SWEEP_GRID)


def best_f1_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    dec, _ = load(spark, base_dir)
    return MT.best_threshold(MT.threshold_sweep(scored(dec), SWEEP_GRID))


def confusion_counts(spark: SparkSession, base_dir: str, t: float = THRESHOLD) -> DataFrame:
    dec, _ = load(spark, base_dir)
    return MT.confusion(scored(dec), t)


def classification_report(spark: SparkSession, base_dir: str, t: float = THRESHOLD) -> DataFrame:
    dec, _ = load(spark, base_dir)
    return MT.classification_report(scored(dec), t)


def roc_curve_points(spark: SparkSession, base_dir: str) -> DataFrame:
    dec, _ = load(spark, base_dir)
    return MT.roc_curve(scored(dec))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    dec, _ = load(spark, base_dir)
    return MT.roc_auc(scored(dec))


def precision_recall_points(spark: SparkSession, base_dir: str) -> DataFrame:
    dec, _ = load(spark, base_dir)
    return MT.pr_curve(scored(dec))


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    dec, _ = load(spark, base_dir)
    return MT.average_precision(scored(dec))


def risk_score_summary(spark: SparkSession, base_dir: str, t: float = THRESHOLD) -> DataFrame:
    dec, _ = load(spark, base_dir)
    p90 = exact_quantiles(dec, "churn_risk_score", [0.9])[0]
    s = F.col("churn_risk_score")
    return dec.agg(F.count(F.lit(1)).alias("n"), F.count_if(s >= t).alias("flagged"), F.avg(s).alias("mean_score")).select(
        "n", "flagged", F.try_divide(F.col("flagged"), F.col("n")).alias("flagged_share"), "mean_score",
        F.lit(p90).cast("double").alias("p90"))


def top_risk_customers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k highest-risk decisions of the latest month: a top-k report."""
    dec, _ = load(spark, base_dir)
    latest = dec.agg(F.max("month").alias("month"))
    top = (dec.join(F.broadcast(latest), "month")
           .orderBy(F.col("churn_risk_score").desc(), F.col("client_id").asc(), F.col("decision_id").asc()).limit(k))
    w = Window.orderBy(F.col("churn_risk_score").desc(), F.col("client_id").asc(), F.col("decision_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "client_id", "churn_risk_score")


def rescale_scores(df: DataFrame, score: str, t: float, key: str = "decision_id") -> DataFrame:
    """Min-max rescale scores; flag those at or above ``t`` mapped onto the
    same scale. Constant scores stay unscaled and compare with ``t``."""
    mm = df.agg(F.min(score).alias("lo"), F.max(score).alias("hi"))
    j = df.crossJoin(F.broadcast(mm))
    s, lo, hi = F.col(score), F.col("lo"), F.col("hi")
    const = hi == lo
    scaled = F.when(const, s).otherwise((s - lo) / (hi - lo))
    t_scaled = F.when(const, F.lit(t)).otherwise(clip((F.lit(t) - lo) / (hi - lo)))
    return j.select(key, scaled.alias("scaled_score"), (scaled >= t_scaled).cast("int").alias("flagged"))


def rescaled_risk_scores(spark: SparkSession, base_dir: str, t: float = THRESHOLD) -> DataFrame:
    dec, _ = load(spark, base_dir)
    return rescale_scores(dec, "churn_risk_score", t)


TENURE_EDGES = [0.0, 3.0, 8.0, 15.0, 50.0]
TENURE_LABELS = ["0-3 yr", "3-8 yr", "8-15 yr", "15+ yr"]


def tenure_band_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    dec, _ = load(spark, base_dir)
    b, lab = fixed_bins("tenure_years", TENURE_EDGES, TENURE_LABELS)
    return dec.select("decision_id", b.cast("int").alias("band"), lab.alias("label"))


def safe_quantile_bins(df: DataFrame, col: str, key: str, k: int, out: str = "bin") -> DataFrame:
    """Quantile bins at interpolated edges; if edges collide, rank bins
    ``1 + min(floor(r*k/(n+1)), k-1)`` instead. ``fallback`` tells which."""
    edges = exact_quantiles(df, col, [i / k for i in range(k + 1)])
    if all(e is not None for e in edges) and len(set(edges)) == len(edges):
        return quantile_bins(df, col, k, out, edges).withColumn("fallback", F.lit(False))
    r = ordinal_rank(df, [col, key], (), "_r", "_n")
    b = 1 + F.least(F.floor(F.col("_r") * k / (F.col("_n") + 1)), F.lit(k - 1))
    return r.withColumn(out, b.cast("int")).withColumn("fallback", F.lit(True)).drop("_r", "_n")


def safe_quartile_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    dec, _ = load(spark, base_dir)
    h = last_periods(dec, 6).select("decision_id", "digital_txn_ratio")
    return safe_quantile_bins(h, "digital_txn_ratio", "decision_id", 4, "quartile").select(
        "decision_id", "quartile", "fallback")


def action_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    dec, cat = load(spark, base_dir)
    counts = dec.groupBy("action").agg(F.count(F.lit(1)).alias("n"))
    levels = cat.select("action").unionByName(counts.select("action")).distinct()
    total = dec.agg(F.count(F.lit(1)).alias("_total"))
    j = levels.join(counts, "action", "left").crossJoin(F.broadcast(total))
    return j.select("action", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce(F.try_divide(F.coalesce("n", F.lit(0)), F.col("_total")), F.lit(0.0)).alias("share"))


def decision_log_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    dec, _ = load(spark, base_dir)
    g = dec.rollup("month").agg(
        F.count(F.lit(1)).alias("decisions"), F.count_distinct("client_id").alias("clients"),
        F.count_distinct("month").alias("months"), F.min("reference_date").alias("first_date"),
        F.max("reference_date").alias("last_date"), F.avg("churned_90d").alias("churn_rate"),
        F.count_if(F.col("action") == "call").alias("calls"), F.avg("reward").alias("mean_reward"))
    return g.select("month", *[F.col(c) for c in ["decisions", "clients", "months", "first_date", "last_date",
                                                 "churn_rate", "calls", "mean_reward"]])


def outcomes_by_action(spark: SparkSession, base_dir: str) -> DataFrame:
    dec, cat = load(spark, base_dir)
    g = dec.groupBy("action").agg(F.count(F.lit(1)).alias("n"), F.avg("churned_90d").alias("churn_rate"),
                                  F.avg("reward").alias("mean_reward"))
    return cat.select("action").join(g, "action", "left").select(
        "action", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "churn_rate", "mean_reward")


def incremental_action_rewards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net expected value of each allowed action over no action; ``best``
    marks the allowed action with the largest value (catalog order on ties)."""
    dec, cat = load(spark, base_dir)
    elig = read_table(spark, base_dir, "action_eligibility", ["client_id", "action", "allowed_since"]).distinct()
    actions = catalog_actions(cat)
    long = dec.select("decision_id", "client_id", "reference_date", *[f"er_{a}" for a in actions],
                      F.explode(F.array(*[F.lit(a) for a in actions])).alias("action"))
    long = long.withColumn("er", F.coalesce(*[F.when(F.col("action") == a, F.col(f"er_{a}")) for a in actions]))
    allowed = (long.join(elig, ["client_id", "action"], "left")
               .where((F.col("action") == "no_action") | (F.col("allowed_since") <= F.col("reference_date")))
               .dropDuplicates(["decision_id", "action"]))
    x = allowed.select("decision_id", "action", (F.col("er") - F.col("er_no_action")).alias("incremental"))
    x = x.join(F.broadcast(cat.select("action", "action_idx")), "action")
    w = Window.partitionBy("decision_id").orderBy(F.col("incremental").desc(), F.col("action_idx").asc())
    return x.select("decision_id", "action", "incremental", (F.row_number().over(w) == 1).alias("best"))


APPEND_COLUMNS = ["decision_id", "client_id", "reference_date", "action", "reward"]


def append_months(log: DataFrame, log_dir: str) -> DataFrame:
    """Append ``log`` to the table under ``log_dir`` month by month, repeats kept, as decisions arrive in
    production; the table has one partition per month. Returns the whole table."""
    months = [r.month for r in log.select(F.trunc("reference_date", "month").alias("month")).distinct().orderBy("month").collect()]
    for month in months:
        first = F.lit(month)
        batch = log.where((F.col("reference_date") >= first) & (F.col("reference_date") < F.add_months(first, 1)))  # reaches the scan
        write_table(batch.withColumn("month", first), log_dir, partition_by=["month"], mode="append")
    return log.sparkSession.read.parquet(log_dir).select(log.columns) if months else log


def decision_log_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build a new log from the decisions of each month in turn, and return it."""
    log = read_decision_log(spark, base_dir).select(*APPEND_COLUMNS)
    return append_months(log, f"{ensure_checkpoint_dir(spark).rstrip('/')}/decision_log/version-{uuid.uuid4().hex}")


def learning_schedule_frame(dec: DataFrame, cat: DataFrame, spec: PolicySpec = PolicySpec()) -> DataFrame:
    months = F.broadcast(decision_months(dec))
    j = months.crossJoin(F.broadcast(cat.select("action", "cost")))
    m = F.col("m")
    alpha = F.lit(spec.ridge_alpha) + F.lit(spec.cost_reg_scale) * F.pow(F.lit(spec.cost_reg_decay), m) * F.col("cost")
    eps = F.greatest(F.lit(spec.epsilon_floor), F.lit(spec.epsilon_start) * F.pow(F.lit(spec.epsilon_decay), m))
    ramp = F.when(F.col("action") == spec.ramp_action,
                  F.least(F.lit(1.0), m / F.lit(float(spec.call_ramp_months)))).otherwise(F.lit(1.0))
    return j.select("month", "m", "action", alpha.alias("alpha"), eps.alias("epsilon"), ramp.alias("ramp_share"))


def learning_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    dec, cat = load(spark, base_dir)
    return learning_schedule_frame(dec, cat)


# ---------------------------------------------------------------------------
# SQL statements of the same results (DuckDB, tables as views).

DEC = ("d AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, CAST(date_trunc('month', reference_date) AS DATE) AS month, "
       "row_number() OVER (PARTITION BY decision_id) AS _rn FROM decision_log) WHERE _rn = 1)")


def _clip(x, lo=0.0, hi=1.0):
    return f"(CASE WHEN ({x}) IS NULL THEN NULL ELSE least(greatest({x}, {lo}), {hi}) END)"


VALUE_SQL_EXPR = (f"100 + 19900 * pow(0.55 * (0.35 * {_clip('avg_balance / 10000.0')} + 0.30 * {_clip('avg_txn_amount / 500.0')}"
                  f" + 0.15 * {_clip('n_products / 8.0')} + 0.10 * has_deposit + 0.10 * has_loan) + 0.45 * 0.5, 2.5)")
CUSTOMER_VALUE_SCORES_SQL = f"WITH {DEC} SELECT decision_id, {VALUE_SQL_EXPR} AS value_score FROM d"

_Z = " + ".join([str(EC.SCORECARD_INTERCEPT)] + [f"({w}) * {_clip(c, lo, hi)}" for c, w, lo, hi in EC.SCORECARD_TERMS]
                + ["0.08 * pow((age - 50.0) / 20.0, 2)"])
RISK_SCORECARD_SQL = f"WITH {DEC}, z AS (SELECT decision_id, {_Z} AS z FROM d) SELECT decision_id, z, 1 / (1 + exp(-z)) AS risk FROM z"

DEPTH_SQL_EXPR = f"(0.40 * {_clip('tenure_years / 30.0')} + 0.35 * {_clip('n_products / 8.0')} + 0.25 * receives_salary)"
RELATIONSHIP_DEPTH_SQL = f"WITH {DEC} SELECT decision_id, {DEPTH_SQL_EXPR} AS depth FROM d"

_RANKS = f"""{DEC},
dd AS (SELECT *, {DEPTH_SQL_EXPR} AS depth, count(*) OVER (PARTITION BY month) AS _n,
         row_number() OVER (PARTITION BY month ORDER BY digital_txn_ratio, decision_id) AS _rd,
         row_number() OVER (PARTITION BY month ORDER BY {DEPTH_SQL_EXPR}, decision_id) AS _rr FROM d),
rk AS (SELECT *, CASE WHEN _n > 1 THEN (_rd - 1) / (_n - 1) ELSE 0.0 END AS r_digital,
         CASE WHEN _n > 1 THEN (_rr - 1) / (_n - 1) ELSE 0.0 END AS r_depth FROM dd),
eff AS (SELECT decision_id, 'no_action' AS action, 1.0 AS multiplier FROM rk
        UNION ALL SELECT decision_id, 'push_notification', 0.95 FROM rk
        UNION ALL SELECT decision_id, 'email', 1.10 - 0.75 * r_digital FROM rk
        UNION ALL SELECT decision_id, 'call', 0.75 - 0.45 * r_depth FROM rk)"""

ACTION_EFFECT_MULTIPLIERS_SQL = f"WITH {_RANKS} SELECT decision_id, action, multiplier::DOUBLE AS multiplier FROM eff"

_ER = f"""{_RANKS},
er AS (SELECT e.decision_id, e.action, c.action_idx,
         (1 - {_clip('d.churn_risk_score * e.multiplier', 0.001, 0.95)}) * d.customer_value_score - c.cost AS expected_reward
       FROM eff e JOIN d ON d.decision_id = e.decision_id JOIN action_catalog c ON c.action = e.action)"""
EXPECTED_ACTION_REWARDS_SQL = f"WITH {_ER} SELECT decision_id, action, expected_reward FROM er"
BEST_EXPECTED_ACTION_SQL = f"""WITH {_ER}, b AS (SELECT *, row_number() OVER (PARTITION BY decision_id
  ORDER BY expected_reward DESC, action_idx) AS rn FROM er)
SELECT decision_id, action AS best_action, expected_reward AS best_reward FROM b WHERE rn = 1"""


def _treatment_sql(seed=SEED):
    cases, props = [], []
    for b, (_, probs) in enumerate(EC.TREATMENT_BANDS, start=1):
        cum = 0.0
        for a, p in zip(["no_action", "push_notification", "email", "call"], probs):
            cum = round(cum + p, 10)
            cases.append(f"WHEN band = {b} AND u < {cum!r} THEN '{a}'")
            props.append(f"WHEN band = {b} AND u < {cum!r} THEN {p!r}")
        cases.append(f"WHEN band = {b} THEN 'call'")
        props.append(f"WHEN band = {b} THEN {probs[-1]!r}")
    return f"""WITH {DEC}, x AS (SELECT decision_id, CASE WHEN churn_risk_score < 0.10 THEN 1 WHEN churn_risk_score < 0.25 THEN 2 ELSE 3 END AS band,
  {sql_uniform(seed, 'treatment', 'decision_id')} AS u FROM d)
SELECT decision_id, band::INT AS band, CASE {' '.join(cases)} END AS assigned_action, CASE {' '.join(props)} END AS propensity FROM x"""


TREATMENT_ASSIGNMENT_SQL = _treatment_sql()

REALIZED_REWARDS_SQL = f"""WITH {DEC} SELECT decision_id, (1 - churned_90d) * customer_value_score - 1.0 * c.cost AS reward
FROM d LEFT JOIN action_catalog c USING (action)"""

MONTHLY_RISK_RANKS_SQL = f"""WITH {DEC}, r AS (SELECT decision_id, month, count(*) OVER (PARTITION BY month) AS n,
  row_number() OVER (PARTITION BY month ORDER BY churn_risk_score, decision_id) AS r FROM d)
SELECT decision_id, month, CASE WHEN n > 1 THEN (r - 1) / (n - 1) ELSE 0.0 END AS rank_norm FROM r"""


def _bins_sql(src: str, col: str, k: int, out: str, key: str = "decision_id") -> str:
    probs = ", ".join(repr(i / k) for i in range(1, k))
    inner = " + ".join(f"CASE WHEN e[{i}] < {col} THEN 1 ELSE 0 END" for i in range(1, k))
    return (f"SELECT {key}, (1 + {inner})::INT AS {out} FROM {src}, "
            f"(SELECT quantile_cont({col}, [{probs}]) AS e FROM {src}) q")


VALUE_DECILE_BINS_SQL = f"WITH {DEC} " + _bins_sql("d", "customer_value_score", 10, "decile")

MONTHLY_COHORT_SAMPLE_SQL = f"""WITH {DEC}, r AS (SELECT decision_id, month, row_number() OVER (PARTITION BY month
  ORDER BY {sql_uniform(SEED, 'cohort', 'decision_id')}, decision_id) AS r FROM d)
SELECT decision_id, month FROM r WHERE r <= 100"""

_MONTHS = f"""{DEC}, mo AS (SELECT month, (row_number() OVER (ORDER BY month) - 1)::INT AS m FROM (SELECT DISTINCT month FROM d)),
dm AS (SELECT d.*, mo.m FROM d JOIN mo USING (month)),
ho AS (SELECT * FROM dm WHERE m >= (SELECT count(*) FROM mo) - 6)"""
HOLDOUT_MONTHS_SQL = f"WITH {_MONTHS} SELECT decision_id, month, m FROM ho"

QUANTILE_SEGMENTS_SQL = f"""WITH {DEC}, q AS (SELECT quantile_cont(churn_risk_score, 0.25) r25, quantile_cont(churn_risk_score, 0.75) r75,
  quantile_cont(churn_risk_score, 0.8) r80, quantile_cont(customer_value_score, 0.25) v25,
  quantile_cont(customer_value_score, 0.75) v75, quantile_cont(customer_value_score, 0.8) v80 FROM d)
SELECT decision_id, CASE WHEN churn_risk_score > r80 AND customer_value_score > v80 THEN 'both_top20'
  WHEN churn_risk_score > r75 AND customer_value_score > v75 THEN 'high_high'
  WHEN churn_risk_score < r25 AND customer_value_score < v25 THEN 'low_low' ELSE 'other' END AS segment FROM d, q"""

_GRID = ", ".join(f"({k}, {k / 100!r})" for k in range(5, 95))
_SWEEP = f"""{DEC}, g(k, threshold) AS (VALUES {_GRID}),
c AS (SELECT g.threshold, count(*) FILTER (WHERE d.churn_risk_score >= g.threshold AND d.churned_90d = 1) AS tp,
        count(*) FILTER (WHERE d.churn_risk_score >= g.threshold AND d.churned_90d <> 1) AS fp,
        count(*) FILTER (WHERE d.churn_risk_score < g.threshold AND d.churned_90d = 1) AS fn
      FROM g CROSS JOIN d GROUP BY g.threshold),
s AS (SELECT threshold, tp, fp, fn,
        coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall FROM c),
sw AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM s)"""
THRESHOLD_SWEEP_SQL = f"WITH {_SWEEP} SELECT threshold, tp, fp, fn, precision, recall, f1 FROM sw"
BEST_F1_THRESHOLD_SQL = f"""WITH {_SWEEP}, b AS (SELECT * FROM sw ORDER BY f1 DESC, threshold LIMIT 1)
SELECT CASE WHEN f1 > 0 THEN threshold ELSE 0.5 END AS threshold, CASE WHEN f1 > 0 THEN f1 ELSE 0.0 END AS f1 FROM b"""

CONFUSION_COUNTS_SQL = f"""WITH {DEC} SELECT count(*) FILTER (WHERE churn_risk_score < 0.5 AND churned_90d <> 1) AS tn,
  count(*) FILTER (WHERE churn_risk_score >= 0.5 AND churned_90d <> 1) AS fp,
  count(*) FILTER (WHERE churn_risk_score < 0.5 AND churned_90d = 1) AS fn,
  count(*) FILTER (WHERE churn_risk_score >= 0.5 AND churned_90d = 1) AS tp FROM d"""

CLASSIFICATION_REPORT_SQL = f"""WITH {DEC}, c AS ({CONFUSION_COUNTS_SQL.replace(f'WITH {DEC} ', '')}),
m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r1,
        coalesce(tn / nullif(tn + fn, 0), 0.0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0.0) AS r0,
        tp + fn AS s1, tn + fp AS s0, tp + fn + tn + fp AS n FROM c),
f AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0.0) AS f1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0.0) AS f0,
        coalesce((tp + tn) / nullif(n, 0), 0.0) AS acc FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0.0), coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0.0),
  coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0.0), n FROM f"""

_CURVE = f"""{DEC}, g AS (SELECT churn_risk_score AS s, count(*) FILTER (WHERE churned_90d = 1) AS pos,
  count(*) FILTER (WHERE churned_90d <> 1) AS neg FROM d GROUP BY 1),
t AS (SELECT count(*) FILTER (WHERE churned_90d = 1) AS P, count(*) FILTER (WHERE churned_90d <> 1) AS N FROM d),
cu AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC) AS cp, sum(neg) OVER (ORDER BY s DESC) AS cn FROM g)"""
ROC_CURVE_POINTS_SQL = f"""WITH {_CURVE}
SELECT 'Infinity'::DOUBLE AS threshold, CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr FROM t
UNION ALL SELECT s, cn / nullif(N, 0), cp / nullif(P, 0) FROM cu, t"""
ROC_AUC_SQL = f"""WITH {_CURVE}, pts AS (SELECT cn / N AS fpr, cp / P AS tpr FROM cu, t WHERE P > 0 AND N > 0
  UNION ALL SELECT 0.0, 0.0 FROM t WHERE P > 0 AND N > 0),
o AS (SELECT fpr, tpr, lag(fpr) OVER (ORDER BY fpr, tpr) AS f0, lag(tpr) OVER (ORDER BY fpr, tpr) AS t0 FROM pts)
SELECT CASE WHEN (SELECT P FROM t) > 0 AND (SELECT N FROM t) > 0 THEN sum((fpr - f0) * (tpr + t0) / 2) END AS roc_auc
FROM o WHERE f0 IS NOT NULL"""
PRECISION_RECALL_POINTS_SQL = f"""WITH {_CURVE} SELECT s AS threshold, cp / (cp + cn) AS precision, cp / nullif(P, 0) AS recall,
  P / (P + N) AS prevalence FROM cu, t"""
AVERAGE_PRECISION_SQL = f"""WITH {_CURVE}, r AS (SELECT s, cp / (cp + cn) AS prec, cp / P AS rec FROM cu, t WHERE P > 0),
o AS (SELECT prec, rec - coalesce(lag(rec) OVER (ORDER BY s DESC), 0) AS dr FROM r)
SELECT CASE WHEN (SELECT P FROM t) > 0 THEN (SELECT sum(dr * prec) FROM o) END AS average_precision"""

RISK_SCORE_SUMMARY_SQL = f"""WITH {DEC} SELECT count(*) AS n, count(*) FILTER (WHERE churn_risk_score >= 0.5) AS flagged,
  (count(*) FILTER (WHERE churn_risk_score >= 0.5)) / nullif(count(*), 0) AS flagged_share,
  avg(churn_risk_score) AS mean_score, quantile_cont(churn_risk_score, 0.9) AS p90 FROM d"""

TOP_RISK_CUSTOMERS_SQL = f"""WITH {DEC}, l AS (SELECT * FROM d WHERE month = (SELECT max(month) FROM d))
SELECT (row_number() OVER (ORDER BY churn_risk_score DESC, client_id, decision_id))::INT AS position, client_id, churn_risk_score
FROM l ORDER BY churn_risk_score DESC, client_id, decision_id LIMIT 10"""

RESCALED_RISK_SCORES_SQL = f"""WITH {DEC}, mm AS (SELECT min(churn_risk_score) lo, max(churn_risk_score) hi FROM d),
x AS (SELECT decision_id, CASE WHEN hi = lo THEN churn_risk_score ELSE (churn_risk_score - lo) / (hi - lo) END AS scaled_score,
  CASE WHEN hi = lo THEN 0.5 ELSE {_clip('(0.5 - lo) / (hi - lo)')} END AS ts FROM d, mm)
SELECT decision_id, scaled_score, (scaled_score >= ts)::INT AS flagged FROM x"""

TENURE_BAND_ASSIGNMENT_SQL = f"""WITH {DEC} SELECT decision_id,
  (CASE WHEN tenure_years > 0 AND tenure_years <= 3 THEN 1 WHEN tenure_years > 3 AND tenure_years <= 8 THEN 2
   WHEN tenure_years > 8 AND tenure_years <= 15 THEN 3 WHEN tenure_years > 15 AND tenure_years <= 50 THEN 4 END)::INT AS band,
  CASE WHEN tenure_years > 0 AND tenure_years <= 3 THEN '0-3 yr' WHEN tenure_years > 3 AND tenure_years <= 8 THEN '3-8 yr'
   WHEN tenure_years > 8 AND tenure_years <= 15 THEN '8-15 yr' WHEN tenure_years > 15 AND tenure_years <= 50 THEN '15+ yr' END AS label
FROM d"""

SAFE_QUARTILE_BINS_SQL = f"""WITH {_MONTHS},
q AS (SELECT quantile_cont(digital_txn_ratio, [0.0, 0.25, 0.5, 0.75, 1.0]) AS e, count(*) AS n FROM ho),
f AS (SELECT e, n, len(list_distinct(e)) < 5 AS fb FROM q),
r AS (SELECT decision_id, digital_txn_ratio AS x, row_number() OVER (ORDER BY digital_txn_ratio, decision_id) AS r FROM ho)
SELECT decision_id, (CASE WHEN fb THEN 1 + least(floor(r * 4 / (n + 1)), 3)
  ELSE 1 + (CASE WHEN e[2] < x THEN 1 ELSE 0 END) + (CASE WHEN e[3] < x THEN 1 ELSE 0 END) + (CASE WHEN e[4] < x THEN 1 ELSE 0 END) END)::INT AS quartile,
  fb AS fallback FROM r, f"""

ACTION_VALUE_COUNTS_SQL = f"""WITH {DEC}, c AS (SELECT action, count(*) AS n FROM d GROUP BY 1),
lv AS (SELECT action FROM action_catalog UNION SELECT action FROM c), t AS (SELECT count(*) AS total FROM d)
SELECT lv.action, coalesce(c.n, 0)::BIGINT AS n, coalesce(coalesce(c.n, 0) / nullif(t.total, 0), 0.0) AS share
FROM lv LEFT JOIN c USING (action), t"""

DECISION_LOG_SUMMARY_SQL = f"""WITH {DEC} SELECT month, count(*) AS decisions, count(DISTINCT client_id) AS clients,
  count(DISTINCT month) AS months, min(reference_date) AS first_date, max(reference_date) AS last_date,
  avg(churned_90d) AS churn_rate, count(*) FILTER (WHERE action = 'call') AS calls, avg(reward) AS mean_reward
FROM d GROUP BY ROLLUP (month)"""

OUTCOMES_BY_ACTION_SQL = f"""WITH {DEC}, g AS (SELECT action, count(*) AS n, avg(churned_90d) AS churn_rate, avg(reward) AS mean_reward
  FROM d GROUP BY 1)
SELECT c.action, coalesce(g.n, 0)::BIGINT AS n, g.churn_rate, g.mean_reward FROM action_catalog c LEFT JOIN g USING (action)"""

INCREMENTAL_ACTION_REWARDS_SQL = f"""WITH {DEC}, e AS (SELECT DISTINCT client_id, action, allowed_since FROM action_eligibility),
l AS (SELECT decision_id, client_id, reference_date, 'no_action' AS action, er_no_action AS er, er_no_action AS base FROM d
  UNION ALL SELECT decision_id, client_id, reference_date, 'push_notification', er_push_notification, er_no_action FROM d
  UNION ALL SELECT decision_id, client_id, reference_date, 'email', er_email, er_no_action FROM d
  UNION ALL SELECT decision_id, client_id, reference_date, 'call', er_call, er_no_action FROM d),
a AS (SELECT DISTINCT l.decision_id, l.action, l.er - l.base AS incremental FROM l
  WHERE l.action = 'no_action' OR EXISTS (SELECT 1 FROM e WHERE e.client_id = l.client_id AND e.action = l.action
    AND e.allowed_since <= l.reference_date)),
r AS (SELECT a.*, row_number() OVER (PARTITION BY decision_id ORDER BY incremental DESC, c.action_idx) AS rn
  FROM a JOIN action_catalog c USING (action))
SELECT decision_id, action, incremental, rn = 1 AS best FROM r"""

DECISION_LOG_APPEND_SQL = "SELECT decision_id, client_id, reference_date, action, reward FROM decision_log"

LEARNING_SCHEDULE_SQL = f"""WITH {_MONTHS}
SELECT mo.month, mo.m, c.action, 1.0 + 1.0 * pow(0.85, mo.m) * c.cost AS alpha,
  greatest(0.02, 0.25 * pow(0.9, mo.m)) AS epsilon,
  CASE WHEN c.action = 'call' THEN least(1.0, mo.m / 10.0) ELSE 1.0 END AS ramp_share
FROM mo CROSS JOIN action_catalog c"""
