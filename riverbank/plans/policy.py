"""Policy queries: contexts, the monthly ridge policy and its reports."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.config import Portfolio, PolicySpec
from riverbank.functions.columns import keyed_uniform, l2_norm
from riverbank.operators import policy as PO
from riverbank.operators.decisions import (
    best_of, catalog_actions, decision_months, decisions, expected_reward_array, last_periods,
)
from riverbank.operators.ranking import exact_quantiles, fixed_bins, quantile_bins, rank_bins
from riverbank.plans.decisions import (
    _MONTHS, DEPTH_SQL_EXPR, TENURE_EDGES, TENURE_LABELS, learning_schedule_frame, safe_quantile_bins, segment_column,
    segment_quantiles,
)
from riverbank.plans.sqlparts import sql_uniform
from riverbank.session import checkpoint, ensure_checkpoint_dir
from riverbank.sources.sinks import stored
from riverbank.sources.tables import read_catalog, read_decision_log


@dataclass
class PolicyRun:
    dec: DataFrame          # distinct decisions with month, m and context
    catalog: DataFrame
    actions: list
    months: DataFrame
    scaler: PO.ContextScaler
    schedule: DataFrame
    train: DataFrame
    stats: DataFrame
    policy: DataFrame
    spec: PolicySpec


def run_policy(dec: DataFrame, catalog: DataFrame, spec: PolicySpec = PolicySpec()) -> PolicyRun:
    """The whole learning run over a decision log (already deduplicated)."""
    months = decision_months(dec)
    scaler, ctx = PO.fit_context(dec)
    ctx = ctx.join(F.broadcast(months), "month")
    sel = PO.ramp_selection(ctx.drop("m"), spec)
    train = sel.where("train").select("month", "action", "context", "reward")
    schedule = learning_schedule_frame(dec, catalog, spec)
    stats = checkpoint(PO.gram_statistics(train, months, catalog))
    policy = checkpoint(PO.fit_policy(stats, schedule))
    return PolicyRun(ctx, catalog, catalog_actions(catalog), months, scaler, schedule, sel, stats, policy, spec)


def load_run(spark: SparkSession, base_dir: str, spec: PolicySpec = PolicySpec()) -> PolicyRun:
    return run_policy(decisions(read_decision_log(spark, base_dir)), read_catalog(spark, base_dir), spec)


def context_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    dec = decisions(read_decision_log(spark, base_dir))
    scaler, ctx = PO.fit_context(dec)
    scaler.save()
    return ctx.select("decision_id", "context")


def call_ramp_selection(spark: SparkSession, base_dir: str, spec: PolicySpec = PolicySpec()) -> DataFrame:
    dec = decisions(read_decision_log(spark, base_dir))
    months = decision_months(dec)
    sel = PO.ramp_selection(dec, spec)
    return sel.select("decision_id", "m", "action", "train")


def action_gram_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_run(spark, base_dir).stats.select("month", "action", "n", "xtx", "xtr")


def policy_learning_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn the policy and write every month's snapshot, with the scaler and rank lookup that new contexts need."""
    run = load_run(spark, base_dir)
    out_dir = f"{ensure_checkpoint_dir(spark).rstrip('/')}/policy-{uuid.uuid4().hex}"
    run.scaler.save(out_dir)
    return stored(run.policy.select("month", "m", "action", "n", "fitted", "theta"), "policy", out_dir=out_dir)


def predictions(run: PolicyRun) -> DataFrame:
    return PO.predict(run.dec, run.policy)


def greedy_actions(run: PolicyRun) -> DataFrame:
    """Every decision with its greedy action and that action's predicted reward."""
    return PO.with_greedy_action(run.dec, run.policy, run.catalog)


def predicted_action_rewards(spark: SparkSession, base_dir: str) -> DataFrame:
    return predictions(load_run(spark, base_dir))


def greedy_policy_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return greedy_actions(load_run(spark, base_dir)).select("decision_id", "policy_action", "predicted")


def epsilon_greedy_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    run = load_run(spark, base_dir)
    g = greedy_actions(run)
    eps = run.schedule.select("month", "epsilon").distinct()
    return PO.epsilon_greedy(g, eps, run.actions, run.spec.seed)


def policy_decisions(run: PolicyRun) -> DataFrame:
    """Decisions with their policy action and that action's logged expected reward."""
    d = greedy_actions(run)
    er = expected_reward_array(run.actions)
    pos = F.array_position(F.array(*[F.lit(a) for a in run.actions]), F.col("policy_action"))
    return d.withColumn("policy_er", F.element_at(er, pos.cast("int")))


def monthly_report(run: PolicyRun) -> DataFrame:
    pd_ = policy_decisions(run)
    g = pd_.groupBy("month", "m").agg(
        F.count(F.lit(1)).alias("n"), F.avg("policy_er").alias("policy_er"), F.avg("er_no_action").alias("noaction_er"),
        *[F.avg((F.col("policy_action") == a).cast("double")).alias(f"frac_{a}") for a in run.actions])
    sched = run.schedule.where(F.col("action") == "call").select("month", "epsilon", F.col("alpha").alias("alpha_call"))
    g = g.join(F.broadcast(sched), "month").withColumn("gain", F.col("policy_er") - F.col("noaction_er"))
    g = g.withColumn("revenue_saved", F.col("gain") * F.col("n"))
    from pyspark.sql import Window
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)   # one row per month: small
    g = g.withColumn("cumul_revenue_saved", F.sum("revenue_saved").over(w)).withColumn("cumul_n", F.sum("n").over(w))
    return g.select("month", "m", "n", "epsilon", "alpha_call", "policy_er", "noaction_er", "gain", "revenue_saved",
                    "cumul_revenue_saved", F.col("cumul_n").cast("bigint").alias("cumul_n"),
                    *[F.col(f"frac_{a}") for a in ("no_action", "push_notification", "email", "call")])


def policy_monthly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_report(load_run(spark, base_dir))


def holdout_comparison(run: PolicyRun) -> DataFrame:
    pd_ = last_periods(policy_decisions(run).drop("m"), run.spec.holdout_months)
    er = expected_reward_array(run.actions)
    aggs = [F.avg(f"er_{a}").alias(a) for a in run.actions]
    aggs += [F.avg(F.aggregate(er, F.lit(0.0), lambda acc, v: acc + v) / len(run.actions)).alias("random"),
             F.avg("policy_er").alias("learned"), F.avg(F.array_max(er)).alias("oracle")]
    row = pd_.agg(*aggs)
    names = [*run.actions, "random", "learned", "oracle"]
    long = row.select(F.inline(F.array(*[F.struct(F.lit(n).alias("policy"), F.col(n).alias("mean_er")) for n in names])),
                      F.col("no_action").alias("_base"), F.col("learned").alias("_learned"))
    long = long.withColumn("gain", F.col("mean_er") - F.col("_base"))
    from pyspark.sql import Window
    w = Window.orderBy(F.col("gain").desc(), F.col("policy").asc())   # a handful of rows
    return long.select("policy", "mean_er", "gain", F.row_number().over(w).cast("int").alias("rank"),
                       ((F.col("policy") != "learned") & (F.col("_learned") - F.col("_base") > F.col("gain"))).alias("beaten"))


def policy_holdout_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return holdout_comparison(load_run(spark, base_dir))


def savings_projection(spark: SparkSession, base_dir: str, portfolio: Portfolio = Portfolio()) -> DataFrame:
    run = load_run(spark, base_dir)
    means = run.dec.agg(F.avg("customer_value_score").alias("v"), F.avg("churn_risk_score").alias("r"))
    factor = (F.lit(portfolio.revenue_per_year) / F.col("v")) * (F.lit(portfolio.churn_rate) / F.col("r")) * F.lit(float(portfolio.accounts))
    mon = monthly_report(run).crossJoin(F.broadcast(means)).withColumn("annual_saving", F.col("gain") * factor)
    from pyspark.sql import Window
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    mon = mon.withColumn("monthly_saving", F.col("annual_saving") / 12).withColumn(
        "cumulative_saving", F.sum("monthly_saving").over(w))
    monthly = mon.select(F.lit("month").alias("label"), "month", "annual_saving", "monthly_saving", "cumulative_saving")
    steady = mon.where(F.col("m") >= 12).agg(F.avg("annual_saving").alias("annual_saving")).select(
        F.lit("steady").alias("label"), F.lit(None).cast("date").alias("month"), "annual_saving",
        (F.col("annual_saving") / 12).alias("monthly_saving"), F.lit(None).cast("double").alias("cumulative_saving"))
    hold = holdout_comparison(run).where(F.col("policy") == "learned").crossJoin(F.broadcast(means))
    hold = hold.select((F.col("gain") * factor).alias("annual_saving"))
    rows = [monthly, steady]
    for label, years in (("holdout_year", 1), ("holdout_two_years", 2)):
        rows.append(hold.select(F.lit(label).alias("label"), F.lit(None).cast("date").alias("month"), "annual_saving",
                                (F.col("annual_saving") / 12).alias("monthly_saving"),
                                (F.col("annual_saving") * years).alias("cumulative_saving")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def call_share_by_value_decile(spark: SparkSession, base_dir: str, deciles=(1, 5, 10)) -> DataFrame:
    run = load_run(spark, base_dir)
    pd_ = quantile_bins(policy_decisions(run), "customer_value_score", 10, "decile")
    g = pd_.where(F.col("decile").isin(*deciles)).groupBy("month", "decile").agg(
        F.avg((F.col("policy_action") == "call").cast("double")).alias("call_share"))
    grid = run.months.select("month").crossJoin(
        spark.createDataFrame([(d,) for d in deciles], "decile int"))
    return grid.join(g, ["month", "decile"], "left").select(
        "month", "decile", F.coalesce("call_share", F.lit(0.0)).alias("call_share"))


def policy_parameter_norms(spark: SparkSession, base_dir: str) -> DataFrame:
    p = load_run(spark, base_dir).policy
    return p.select("month", "action", l2_norm("theta").alias("theta_norm"))


def early_late_phase_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    mon = monthly_report(load_run(spark, base_dir))
    phase = F.when(F.col("m") < 6, "early").when(F.col("m") >= 18, "late")
    return (mon.withColumn("phase", phase).where(F.col("phase").isNotNull()).groupBy("phase")
            .agg(F.count(F.lit(1)).cast("int").alias("months"), F.avg("gain").alias("mean_gain"),
                 F.avg("policy_er").alias("mean_policy_er"), F.avg("frac_call").alias("mean_frac_call")))


def holdout_policy(run: PolicyRun) -> DataFrame:
    return last_periods(policy_decisions(run).drop("m"), run.spec.holdout_months)


def action_mix_by_decile(spark: SparkSession, base_dir: str) -> DataFrame:
    run = load_run(spark, base_dir)
    h = holdout_policy(run)
    parts = []
    acts = spark.createDataFrame([(a,) for a in run.actions], "action string")
    for dim, col in (("value", "customer_value_score"), ("risk", "churn_risk_score")):
        b = quantile_bins(h, col, 10, "decile")
        g = b.groupBy("decile").agg(F.count(F.lit(1)).alias("_n"),
                                    *[F.count_if(F.col("policy_action") == a).alias(a) for a in run.actions])
        long = g.select("decile", "_n", F.inline(F.array(*[F.struct(F.lit(a).alias("action"), F.col(a).alias("_k"))
                                                           for a in run.actions])))
        parts.append(long.select(F.lit(dim).alias("dimension"), "decile", "action",
                                 (F.col("_k") / F.col("_n")).alias("share")))
    return parts[0].unionByName(parts[1])


def call_share_risk_value_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    run = load_run(spark, base_dir)
    h = holdout_policy(run).select("decision_id", "churn_risk_score", "customer_value_score", "policy_action")
    h = rank_bins(h, "churn_risk_score", "decision_id", 5, (), "risk_quintile")
    h = rank_bins(h, "customer_value_score", "decision_id", 5, (), "value_quintile")
    g = h.groupBy("risk_quintile", "value_quintile").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("policy_action") == "call").cast("double")).alias("call_share"))
    grid = spark.range(1, 6).select(F.col("id").cast("int").alias("risk_quintile")).crossJoin(
        spark.range(1, 6).select(F.col("id").cast("int").alias("value_quintile")))
    return grid.join(g, ["risk_quintile", "value_quintile"], "left").select(
        "risk_quintile", "value_quintile", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "call_share")


def archetypes(h: DataFrame) -> DataFrame:
    """Tag low-value and high-value archetypes by the frame's own quantiles."""
    v = exact_quantiles(h, "customer_value_score", [0.2, 0.8])
    mb = exact_quantiles(h, "avg_balance", [0.5])[0]
    mt = exact_quantiles(h, "avg_txn_per_month", [0.5])[0]
    low = ((F.col("customer_value_score") <= v[0]) & (F.col("n_products") <= 1)
           & (F.col("avg_balance") < mb) & (F.col("avg_txn_per_month") < mt))
    high = ((F.col("customer_value_score") >= v[1]) & (F.col("n_products") >= 3)
            & (F.col("avg_balance") >= mb) & (F.col("avg_txn_per_month") >= mt))
    return h.withColumn("archetype", F.when(low, "low").when(high, "high"))


def archetype_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    run = load_run(spark, base_dir)
    h = archetypes(holdout_policy(run))
    total = h.agg(F.count(F.lit(1)).alias("_total"))
    g = h.where(F.col("archetype").isNotNull()).groupBy("archetype").agg(
        F.count(F.lit(1)).alias("n"), F.avg("customer_value_score").alias("mean_value"),
        F.avg("churn_risk_score").alias("mean_risk"), F.avg("avg_balance").alias("mean_balance"),
        F.avg("n_products").alias("mean_products"), F.avg("tenure_years").alias("mean_tenure"),
        F.avg("policy_er").alias("mean_er"),
        *[F.avg((F.col("policy_action") == a).cast("double")).alias(f"frac_{a}") for a in run.actions])
    levels = spark.createDataFrame([("low",), ("high",)], "archetype string")
    j = levels.join(g, "archetype", "left").crossJoin(F.broadcast(total))
    return j.select("archetype", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce(F.col("n") / F.col("_total"), F.lit(0.0)).alias("share"),
                    "mean_value", "mean_risk", "mean_balance", "mean_products", "mean_tenure", "mean_er",
                    *[F.col(f"frac_{a}") for a in ("no_action", "push_notification", "email", "call")])


SNAPSHOT_POSITIONS = (0, 3, 6, 9, 12, 15, 18, 21, 23)


def policy_evolution_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rescore the holdout archetypes with each of nine policy snapshots:
    action shares by tenure band for the low-value archetype and by digital
    quartile (within the archetype) for the high-value one; 0 for empty bins."""
    run = load_run(spark, base_dir)
    h = archetypes(holdout_policy(run)).where(F.col("archetype").isNotNull())
    low = h.where(F.col("archetype") == "low")
    b, _ = fixed_bins("tenure_years", TENURE_EDGES, TENURE_LABELS)
    low = low.withColumn("bin", b.cast("int")).withColumn("bin_type", F.lit("tenure_band"))
    high = h.where(F.col("archetype") == "high")
    if high.limit(1).count():
        high = safe_quantile_bins(high, "digital_txn_ratio", "decision_id", 4, "bin").drop("fallback")
    else:
        high = high.withColumn("bin", F.lit(None).cast("int"))
    high = high.withColumn("bin_type", F.lit("digital_quartile"))
    seg = low.unionByName(high).select("decision_id", "archetype", "bin_type", "bin", "context")
    snaps = run.policy.where(F.col("m").isin(*SNAPSHOT_POSITIONS)).select(
        F.col("m").alias("snapshot"), "action", "theta")
    options = F.broadcast(PO.action_options(snaps, run.catalog, "snapshot"))   # nine rows
    best = seg.crossJoin(options).select("snapshot", "archetype", "bin_type", "bin", PO.best_option()["action"].alias("policy_action"))
    g = best.groupBy("snapshot", "archetype", "bin_type", "bin").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col("policy_action") == a).alias(a) for a in run.actions])
    long = g.select("snapshot", "archetype", "bin_type", "bin", "_n",
                    F.inline(F.array(*[F.struct(F.lit(a).alias("action"), F.col(a).alias("_k")) for a in run.actions])))
    bins = F.array(*[F.struct(F.lit(a).alias("archetype"), F.lit(t).alias("bin_type"), F.lit(i).alias("bin"))
                     for a, t in (("low", "tenure_band"), ("high", "digital_quartile")) for i in range(1, 5)])
    every = snaps.select("snapshot", "action").distinct().select("snapshot", "action", F.inline(bins))   # at most 9 x 4 x 8 rows
    keys = ["snapshot", "archetype", "bin_type", "bin", "action"]
    return every.join(long, keys, "left").select(*keys, F.coalesce(F.try_divide("_k", "_n"), F.lit(0.0)).alias("share"))


def best_action_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    dec = decisions(read_decision_log(spark, base_dir))
    cat = read_catalog(spark, base_dir)
    actions = catalog_actions(cat)
    seg = dec.select("decision_id", segment_column(segment_quantiles(dec)).alias("segment"),
                     best_of(actions, expected_reward_array(actions))[0].alias("best"))
    seg = seg.withColumn("segment", F.when(F.col("segment") == "both_top20", "high_high").otherwise(F.col("segment")))
    g = seg.where(F.col("segment").isin("high_high", "low_low")).groupBy("segment", "best").agg(F.count(F.lit(1)).alias("k"))
    tot = g.groupBy("segment").agg(F.sum("k").alias("_t"))
    grid = spark.createDataFrame([("high_high",), ("low_low",)], "segment string").crossJoin(F.broadcast(cat.select("action")))
    j = grid.join(g.withColumnRenamed("best", "action"), ["segment", "action"], "left").join(tot, "segment", "left")
    return j.select("segment", "action", F.coalesce("k", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce(F.col("k") / F.col("_t"), F.lit(0.0)).alias("share"))


def prediction_audit_sample(spark: SparkSession, base_dir: str, n: int = 2, seed: int = 42) -> DataFrame:
    run = load_run(spark, base_dir)
    q = segment_quantiles(run.dec)
    top = run.dec.where(segment_column(q) == "both_top20")
    from riverbank.operators.ranking import ordinal_rank
    s = ordinal_rank(top.select("decision_id", keyed_uniform(seed, "audit", "decision_id").alias("u")),
                     ["u", "decision_id"], (), "_r", "_n").where(F.col("_r") <= n).select("decision_id")
    last = run.policy.agg(F.max("month").alias("month"))
    final = run.policy.join(F.broadcast(last), "month").select("action", "theta")
    sample = run.dec.drop("action").join(s, "decision_id")
    from riverbank.functions.columns import dot
    j = sample.crossJoin(F.broadcast(final)).join(F.broadcast(run.catalog.select("action", "action_idx")), "action")
    j = j.withColumn("predicted", dot("theta", "context")).withColumn(
        "expected", F.coalesce(*[F.when(F.col("action") == a, F.col(f"er_{a}")) for a in run.actions]))
    from pyspark.sql import Window
    wp = Window.partitionBy("decision_id").orderBy(F.col("predicted").desc(), "action_idx")   # four rows per decision
    we = Window.partitionBy("decision_id").orderBy(F.col("expected").desc(), "action_idx")
    return j.select("decision_id", "action", "predicted", "expected",
                    (F.row_number().over(wp) == 1).alias("is_predicted_best"),
                    (F.row_number().over(we) == 1).alias("is_expected_best"))


# ---------------------------------------------------------------------------
# SQL statements (DuckDB) of the contexts, the ramp selection and the Gram
# statistics. The fitted policy and everything downstream of it are checked
# numerically instead.


_INPUT_SQL = {f: f for f in PO.CONTEXT_INPUTS}
_INPUT_SQL.update({
    "risk": "churn_risk_score", "value": "customer_value_score",
    "risk_x_value": "churn_risk_score * customer_value_score",
    "r_digital": "CASE WHEN _n > 1 THEN (_rd - 1) / (_n - 1) ELSE 0.0 END",
    "r_depth": "CASE WHEN _n > 1 THEN (_rr - 1) / (_n - 1) ELSE 0.0 END",
})
_INPUT_SQL["value_x_r_digital"] = f"customer_value_score * ({_INPUT_SQL['r_digital']})"
_INPUT_SQL["value_x_r_depth"] = f"customer_value_score * ({_INPUT_SQL['r_depth']})"

_CTX = f"""{_MONTHS},
ri AS (SELECT *, count(*) OVER () AS _n, row_number() OVER (ORDER BY digital_txn_ratio, decision_id) AS _rd,
         row_number() OVER (ORDER BY {DEPTH_SQL_EXPR}, decision_id) AS _rr FROM dm),
inp AS (SELECT decision_id, month, m, action, reward, {', '.join(f'({e}) AS i_{k}' for k, e in _INPUT_SQL.items())} FROM ri),
st AS (SELECT {', '.join(f'avg(i_{k}) AS m_{k}, stddev_pop(i_{k}) AS s_{k}' for k in _INPUT_SQL)} FROM inp),
ctx AS (SELECT decision_id, month, m, action, reward, [1.0, {', '.join(
    f'CASE WHEN s_{k} IS NULL OR s_{k} = 0 THEN 0.0 ELSE (i_{k} - m_{k}) / s_{k} END' for k in _INPUT_SQL)}] AS context
        FROM inp, st)"""

CONTEXT_VECTORS_SQL = f"WITH {_CTX} SELECT decision_id, context FROM ctx"

_RAMP = f"""{_CTX},
cr AS (SELECT decision_id, month, m, row_number() OVER (PARTITION BY month ORDER BY {sql_uniform(42, 'ramp', 'decision_id')}, decision_id) AS r,
         count(*) OVER (PARTITION BY month) AS c FROM dm WHERE action = 'call' AND m < 10),
sel AS (SELECT dm.decision_id, dm.m, dm.action, coalesce(cr.r <= floor(cr.c * cr.m / 10), true) AS train
        FROM dm LEFT JOIN cr USING (decision_id))"""

CALL_RAMP_SELECTION_SQL = f"WITH {_RAMP} SELECT decision_id, m, action, train FROM sel"

ACTION_GRAM_STATISTICS_SQL = f"""WITH {_RAMP},
tr AS (SELECT ctx.* FROM ctx JOIN sel USING (decision_id) WHERE sel.train),
ix AS (SELECT i FROM generate_series(1, {PO.DIM}) t(i)),
grid AS (SELECT mo.month, c.action FROM mo CROSS JOIN action_catalog c),
cnt AS (SELECT g.month, g.action, count(tr.decision_id) AS k FROM grid g LEFT JOIN tr USING (month, action) GROUP BY 1, 2),
xx AS (SELECT tr.month, tr.action, a.i, b.i AS j, sum(tr.context[a.i] * tr.context[b.i]) AS v FROM tr, ix a, ix b GROUP BY 1, 2, 3, 4),
xr AS (SELECT tr.month, tr.action, a.i, sum(tr.context[a.i] * tr.reward) AS v FROM tr, ix a GROUP BY 1, 2, 3),
gx AS (SELECT g.month, g.action, a.i, b.i AS j, coalesce(xx.v, 0.0) AS v FROM grid g, ix a, ix b
       LEFT JOIN xx ON xx.month = g.month AND xx.action = g.action AND xx.i = a.i AND xx.j = b.i),
gr AS (SELECT g.month, g.action, a.i, coalesce(xr.v, 0.0) AS v FROM grid g, ix a
       LEFT JOIN xr ON xr.month = g.month AND xr.action = g.action AND xr.i = a.i),
cx AS (SELECT month, action, i, j, sum(v) OVER (PARTITION BY action, i, j ORDER BY month) AS v FROM gx),
cy AS (SELECT month, action, i, sum(v) OVER (PARTITION BY action, i ORDER BY month) AS v FROM gr),
cn AS (SELECT month, action, sum(k) OVER (PARTITION BY action ORDER BY month) AS n FROM cnt)
SELECT cn.month, cn.action, cn.n::BIGINT AS n,
  (SELECT list(v ORDER BY i, j) FROM cx WHERE cx.month = cn.month AND cx.action = cn.action) AS xtx,
  (SELECT list(v ORDER BY i) FROM cy WHERE cy.month = cn.month AND cy.action = cn.action) AS xtr
FROM cn"""
